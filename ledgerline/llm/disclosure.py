"""Personal data in documents, and the words around it that give it away.

Addresses and numbers are found by form. A word can disclose them all the same: if a
name appears in the corpus only beside one phone number, hiding the number hides
nothing. Corpus counts measure this. With the information content of an entity ``c``,
``IC(c) = log2(N / n(c))``, and its pointwise mutual information with a word ``t`` seen
beside it, ``PMI(t, c) = log2(N * n(t, c) / (n(t) * n(c)))``, the share ``PMI / IC`` says how
much of the entity the word reveals, 1 being all of it. Most entities stand in one or two
texts, where a word may be beside them by chance, so the information is estimated with
caution: the fewer texts show the pair, the more is taken off. Words above one threshold
are generalised, above a higher one removed. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.spans import count_kind, find_spans, listed, no_spans
from ledgerline.session import fresh_path, materialized, read_table

# Each run of an address or number is tried once, from its start: a later start could not
# match either, and long runs would otherwise take quadratic time.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# A run of digits with single spaces or hyphens between them, holding 16 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Words that can name somebody: capitalised, three letters or more.
NAME = r"(?<![\p{L}\p{N}])\p{Lu}[\p{L}\p{N}]{2,}+"
# Characters on each side of an entity in which words count as seen beside it.
REACH = 100
# A name's chance of standing beside an entity is taken as low as the texts leave credible: a chance
# ``p`` would show it in all of ``n`` texts with probability ``p ** n``, which must reach this.
BELIEVED = 0.3
GENERALISE = 0.7
REMOVE = 0.9


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` satisfy the Luhn checksum of card numbers."""
    places = F.transform(
        F.split(F.reverse(digits(value)), ""),
        lambda d, i: (F.when(i % 2 == 1, d.cast("int") * 2).otherwise(d.cast("int"))),
    )
    total = F.aggregate(places, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def base_spans(text: Column) -> Column:
    """Email addresses, IPv4 addresses, card and phone numbers, by kind and then start."""
    ips = F.filter(
        find_spans(text, "ip", IP),
        lambda s: F.forall(
            F.split(s["value"], r"\."),
            # A longer part may not fit an integer; leading zeros don't count.
            lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike("^([0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"),
        ),
    )
    cards = F.filter(find_spans(text, "card", CARD), lambda s: passes_luhn(s["value"]))
    phones = F.filter(
        find_spans(text, "phone", PHONE), lambda s: F.length(digits(s["value"])).between(8, 15)
    )
    return F.concat(find_spans(text, "email", EMAIL), ips, cards, phones)


def _beside(marked: DataFrame) -> DataFrame:
    """One row per entity mention and name beside it: ``row, copy, entity, name``.

    One character more than ``REACH`` is read on each side. Where the text goes on that far, what
    stands there belongs to a word that is only partly within reach, which is left out.
    """
    mention = marked.select("row", "copy", "text", F.explode("spans").alias("span"))
    start, end = F.col("span.start"), F.col("span.end")
    before = F.substring(F.col("text"), F.greatest(start - REACH - 1, F.lit(0)) + 1, F.least(start, F.lit(REACH + 1)))
    before = F.when(start > REACH, F.regexp_replace(before, r"^\S++", "")).otherwise(before)
    after = F.substring(F.col("text"), end + 1, F.lit(REACH + 1))
    after = F.when(F.length(after) > REACH, F.regexp_replace(after, r"\S++$", "")).otherwise(after)
    context = F.concat_ws(" \n ", before, after)
    value = F.when(F.col("span.kind").isin("card", "phone"), digits(F.col("span.value"))).otherwise(
        F.lower("span.value")
    )
    return mention.select(
        "row", "copy", value.alias("entity"),
        F.explode(F.array_distinct(F.regexp_extract_all(context, F.lit(NAME), F.lit(0)))).alias("name"),
    )


def disclosing_names(found: DataFrame, documents: DataFrame, text: str = "text") -> DataFrame:
    """How much each name reveals of an entity it stands beside: ``entity, name, share``.

    Counts are over different texts, so copies of one document prove nothing. Every pair is
    judged, also those of a single text, by the lowest information its texts make believable.
    """
    spark = found.sparkSession
    marked = found.where(F.size("spans") > 0)
    together = _beside(marked).groupBy("entity", "name").agg(F.count_distinct("copy").alias("n_both"))
    together = materialized(together, fresh_path(spark, "disclosure"))
    value = F.explode(F.transform("spans", lambda s: F.when(
        s["kind"].isin("card", "phone"), digits(s["value"])).otherwise(F.lower(s["value"]))))
    entities = marked.select("copy", value.alias("entity")).groupBy("entity").agg(
        F.count_distinct("copy").alias("n_entity")
    )
    names = (
        documents.select(
            F.xxhash64(text).alias("copy"),
            F.explode(F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(NAME), F.lit(0)))).alias("name"),
        )
        .join(together.select("name").distinct(), "name", "left_semi")
        .groupBy("name").agg(F.count_distinct("copy").alias("n_name"))
    )
    total = found.agg(F.count_distinct("copy")).first()[0]
    content = F.log2(F.lit(float(max(total, 1))) / F.col("n_entity"))
    observed = F.log2(total * F.col("n_both") / (F.col("n_name") * F.col("n_entity")).cast("double"))
    shared = observed + math.log2(BELIEVED) / F.col("n_both")
    return (
        together.join(entities, "entity").join(names, "name")
        .select("entity", "name", F.when(content > 0, shared / content).otherwise(0.0).alias("share"))
    )


def find_personal_data(
    documents: DataFrame, key: str = "doc_id", text: str = "text",
    generalise: float = GENERALISE, remove: float = REMOVE,
) -> DataFrame:
    """Personal data of each document: ``key`` and ``spans`` (kind, start, end, value).

    Besides the four fixed kinds, spans of kind ``generalised`` and ``removed`` mark names
    that disclose an entity of the same document; ``spans.replace_spans`` writes the
    sanitised text. One row is returned per input row, repeated rows and null keys
    included; null and empty texts have no spans. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    based = documents.withColumn("spans", base_spans(F.col("text")))
    found = materialized(
        based.select(
            F.monotonically_increasing_id().alias("row"), "key", F.xxhash64("text").alias("copy"), "spans",
            F.when(F.size("spans") > 0, F.col("text")).alias("text"),
        ),
        fresh_path(spark, "disclosure"),
    )
    shares = disclosing_names(found, documents).where(F.col("share") >= generalise)
    marked = found.where(F.size("spans") > 0)
    told = (
        _beside(marked).join(shares, ["entity", "name"])
        .groupBy("row", "name").agg(F.max("share").alias("share"))
        .groupBy("row").agg(
            F.sort_array(F.collect_list(F.when(F.col("share") < remove, F.col("name")))).alias("generalised"),
            F.sort_array(F.collect_list(F.when(F.col("share") >= remove, F.col("name")))).alias("removed"),
        )
    )

    def named(kind: str) -> Column:
        pattern = F.concat(
            F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(kind, "|"), F.lit(r")(?![\p{L}\p{N}])")
        )
        outside = F.filter(
            find_spans(F.col("text"), kind, pattern),
            lambda s: ~F.exists("spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        )
        return F.when(F.size(kind) > 0, outside).otherwise(no_spans())

    added = marked.join(told, "row").select("row", F.concat(named("generalised"), named("removed")).alias("added"))
    return found.select("row", "key", "spans").join(added, "row", "left").select(
        F.col("key").alias(key),
        F.concat("spans", F.coalesce("added", no_spans())).alias("spans"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the places, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        count_kind(spans, "generalised").alias("n_generalised"),
        count_kind(spans, "removed").alias("n_removed"),
    )
