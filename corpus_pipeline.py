"""From raw documents to packed training sequences, in stages that are stored one by one.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with their
columns; the last returns packed sequences. A failed run can resume from the last stored
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, language_id, packing, secret_scan, simhash
from ledgerline.llm.spans import replace_spans
from ledgerline.llm.vocabulary import vocabulary_path
from ledgerline.session import fresh_path, materialized, read_table

# Share of the probability below which a language is no clear winner.
CLEAR = 0.5


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those that fit no language clearly.

    Where no document has a language to learn from, all with a text stay.
    """
    model = language_id.train(
        docs.where(~language_id.held_out()), vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    if not model.languages:
        return docs.where(F.col("text").isNotNull())
    found = unused_name(docs, "language_found")
    judged = docs.withColumn(found, language_id.identify(F.col("text"), spark, model))
    return judged.where((F.col(found)["language"] != language_id.UNKNOWN) & (F.col(found)["score"] >= CLEAR)).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat an id are documents of their own, so of exact copies one row stays and a
    different text under a used id is not lost. Documents without an id give way to others.
    The rows are numbered and stored first, which tells repeated rows apart.
    """
    row = unused_name(docs, "row_number")
    numbered = materialized(docs.withColumn(row, F.monotonically_increasing_id()), fresh_path(spark, "corpus"))
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(numbered.select(place.alias("place"), "text"), key="place")
    copies = groups.where("place.row <> component_id.row").select(F.col("place.row").alias(row))
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    leaks = unused_name(docs, "leaks")
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark"), into=leaks)
    return found.where(F.size(F.col(leaks)["runs"]) == 0).drop(leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces every secret by its kind in brackets; all documents stay, ``n_chars`` is brought up to date."""
    secrets = unused_name(docs, "secrets")
    clean = secret_scan.find_secrets(docs, into=secrets).withColumn("text", replace_spans(F.col("text"), F.col(secrets)))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn(
            "n_chars", F.when(F.size(secrets) > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars"))
        )
    return clean.drop(secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens; one row per piece of a document."""
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``folder``, storing each result for the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), fresh_path(spark, "corpus"))
    return docs
