"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's shingles, so texts that
share most shingles differ in few bits. Close pairs are found through blocks: with the
64 bits cut into four blocks, two fingerprints that differ in at most two bits agree on
at least two whole blocks, and joining on each pair of blocks finds them all.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.text_batches import raw
from ledgerline.session import fresh_path, materialized, read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCKS = 4
SEED = 42
# Fingerprints sharing a pair of blocks beyond which they are not compared pair by pair.
CROWD = 32
# Shingles hashed before their bits are added up, which bounds memory for long texts.
STRETCH = 1 << 15


def fingerprint_of(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if set in over half of the shingle hashes.

    A-Z are lower-cased and words are separated by ASCII white space. Repeated shingles
    count each time. A text of fewer words is one shingle; without words the result is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, dtype="int64")
    for start in range(0, n, STRETCH):
        part = words[start:start + STRETCH + words_per_shingle - 1]
        shingles = zip(*(part[i:] for i in range(words_per_shingle))) if len(words) >= words_per_shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """``fingerprint_of`` as a column, a signed 64-bit integer; null texts count as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, words_per_shingle) for t in raw(texts)], pa.int64())

    return fingerprints(text)


def _block_masks() -> list[int]:
    """For every two of the four blocks, the bits of both, as signed 64-bit integers."""
    width = 64 // BLOCKS
    masks = []
    for chosen in combinations(range(BLOCKS), BLOCKS - MAX_DISTANCE):
        mask = sum(((1 << width) - 1) << (width * b) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def close_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` joining all fingerprints (column ``fingerprint``, distinct) within two bits.

    Fingerprints that share a pair of blocks with few others are compared pair by pair.
    Where many share one, pairs would grow with the square of their number. There, each
    fingerprint is listed with its 64 one-bit neighbours: two fingerprints within two bits
    have such a neighbour in common, and any two that have one are within two bits. Linking
    all holders of a neighbour to the smallest of them keeps every group together exactly.
    """
    spark = fingerprints.sparkSession
    keyed = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _block_masks()])).alias("blocks", "key"),
    )
    shared = keyed.groupBy("blocks", "key").agg(F.count("*").alias("holders")).where("holders > 1")
    candidates = materialized(keyed.join(shared, ["blocks", "key"]), fresh_path(spark, "simhash"))

    few = candidates.where(F.col("holders") <= CROWD)
    left = few.select("blocks", "key", F.col("fingerprint").alias("a"))
    right = few.select("blocks", "key", F.col("fingerprint").alias("b"))
    pairs = (
        left.join(right, ["blocks", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE))
        .select("a", "b")
    )

    crowded = candidates.where(F.col("holders") > CROWD).select("fingerprint").distinct()
    flips = [0, *[(1 << b) - (1 << 64 if b == 63 else 0) for b in range(64)]]
    near = crowded.select(
        F.col("fingerprint").alias("b"),
        F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(f)) for f in flips])).alias("neighbour"),
    )
    smallest = near.groupBy("neighbour").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1")
    through = near.join(smallest, "neighbour").where(F.col("a") < F.col("b")).select("a", "b")
    return pairs.union(through).distinct()


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """The group of every document: ``key, fingerprint`` (signed integer) and ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked, and linked
    documents share a component, named by its smallest key. One row is returned per input
    row; rows repeating a key are one document. Null and empty texts have fingerprint 0
    and are linked like any other. Other columns are ignored.
    """
    spark = documents.sparkSession
    signed = materialized(
        documents.select(F.col(key).alias("key"), fingerprint(F.col(text), words_per_shingle).alias("fingerprint")),
        fresh_path(spark, "simhash"),
    )
    groups = signed.groupBy("fingerprint").agg(F.min("key").alias("first"))
    roots = connected_components(close_links(groups.select("fingerprint")))
    placed = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    members = placed.join(named, "root").select("fingerprint", "component_id")
    return signed.join(members, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
