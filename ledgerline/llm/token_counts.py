"""Counting tokens of whole documents."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import raw
from ledgerline.llm.vocabulary import byte_level_encoding, send_file, vocabulary_path
from ledgerline.session import read_table

TOKEN_LIMIT = 512
# Characters after which a long text is cut at the next safe place.
STRETCH = 1 << 20
# No token spans the end of a word and the space after it.
SAFE_CUT = re.compile(r"(?<=[0-9A-Za-z])(?= )")
# The encoder's pattern overflows on a million white-space characters before a word; such runs are cut out from this length.
LONG_GAP = 100_000
GAP = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{%d,}" % LONG_GAP)


def stretches(text: str, added: Collection[str] = (), size: int = STRETCH) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters whose tokens are those of the whole.

    ``added`` are the vocabulary's added tokens. Very long runs of white space are parts of
    their own, without the last character where a word follows, as that joins the word.
    """
    start = 0
    for gap in GAP.finditer(text) if len(text) > LONG_GAP else ():
        joins = gap.end() < len(text) and not text.startswith(tuple(added), gap.end())
        yield from _between_words(text[start:gap.start()], size)
        start = gap.end() - joins
        yield text[gap.start():start]
    yield from _between_words(text[start:] if start else text, size)


def _between_words(text: str, size: int) -> Iterator[str]:
    start = 0
    while len(text) - start > size and (cut := SAFE_CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode(encoding: tiktoken.Encoding, text: bytes) -> Iterator[np.ndarray]:
    """The token ids of a UTF-8 text, in stretches; added tokens are recognised."""
    added = encoding.special_tokens_set
    for part in stretches(text.decode("utf-8", "replace"), added):
        yield encoding.encode_to_numpy(part, allowed_special=added)


def count_tokens(documents: DataFrame, path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Adds ``into``: how many tokens each text has under the vocabulary file at ``path``.

    Only the counts leave the Arrow function. Each batch is encoded a bounded number of
    bytes at a time, and long texts in stretches. Null and empty texts have none. A column
    named ``into`` is replaced.
    """
    vocabulary = send_file(documents.sparkSession, path)
    loaded: list = []  # filled once per task

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        if not loaded:
            loaded.append(byte_level_encoding(vocabulary.value))
        return pa.array([sum(map(len, encode(loaded[0], t))) for t in raw(texts)], pa.int64())

    return documents.withColumn(into, lengths(F.col(text)))


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(documents, vocabulary_path("byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
