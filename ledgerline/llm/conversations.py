"""Formatting logged conversations for chat training.

Chat services often log the whole conversation again after every turn, so a log holds
many prefixes of one final conversation. Each conversation gets a chain of hashes, one for
each number of first turns. A conversation whose last hash is an inner hash of another is
a prefix of it and is dropped; only maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import read_table


def prefix_hashes(turns: Column) -> Column:
    """For each number of first turns, a 128-bit hash of their roles and texts."""

    def extend(hashes: Column, turn: Column) -> Column:
        last = F.coalesce(F.get(hashes, F.size(hashes) - 1), F.lit(""))
        return F.array_append(hashes, F.md5(F.concat_ws(
            "\x1f", last, turn["role"], F.length(turn["text"]).cast("string"), turn["text"]
        )))

    return F.aggregate(turns, F.expr("cast(array() as array<string>)"), extend)


def render(turns: Column) -> Column:
    """The turns as one text with role markers, the form that chat models are trained on."""
    return F.array_join(F.transform(
        turns, lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n"))
    ), "")


def format_conversations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per maximal conversation: its id, ``n_turns`` and the rendered ``text``.

    Turns are ordered by ``turn``, nulls first, then role and text. Exact copies of a message
    row count once. A null role is ``user`` and a null text empty. Of equal conversations the
    smallest id stays; messages without a conversation id are left out, as are other columns.
    """
    chosen = messages.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("id"),
        F.struct(
            F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("user")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("message"),
    )
    whole = chosen.groupBy("id").agg(F.array_sort(F.collect_set("message")).alias("turns"))
    hashed = whole.select("id", prefix_hashes(F.col("turns")).alias("hashes"))
    inner = hashed.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("hash")).distinct()
    maximal = (
        hashed.groupBy(F.element_at("hashes", -1).alias("hash")).agg(F.min("id").alias("id"))
        .join(inner, "hash", "left_anti")
    )
    return whole.join(maximal.select("id"), "id", "left_semi").select(
        F.col("id").alias(conversation), F.size("turns").alias("n_turns"), render(F.col("turns")).alias("text")
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    return format_conversations(read_table(spark, folder, "conversations"))
