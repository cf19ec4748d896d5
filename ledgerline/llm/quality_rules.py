"""Scoring text quality with a sparse set of readable rules.

Trees are grown over a few statistics of the text. Every path from a root is a rule, such
as "few letters and many symbols". A logistic regression with an L1 penalty keeps the few
rules that matter and weighs them; the result is one Spark expression.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import raw
from ledgerline.session import fresh_path, materialized, read_table

STATISTICS = [
    "log_bytes", "letters", "capitals", "digits", "stops", "symbols", "line_breaks", "word_bytes",
    "distinct_words", "distinct_lines",
]
# Labelled documents that a model is fitted to, at most; chosen by a hash of their id.
FITTED_ROWS = 20_000
TREES = 20
DEPTH = 3
# Strength of the L1 penalty on rule weights.
LASSO = 0.002
ACCEPT = 0.3

_classes = np.zeros((256, 6))
for _column, _bytes in enumerate([
    [*range(65, 91), *range(97, 123), *range(128, 256)], range(65, 91), range(48, 58),
    b".,;:!?'\"()-", [c for c in range(33, 127) if not chr(c).isalnum() and c not in b".,;:!?'\"()-"], b"\n",
]):
    _classes[list(_bytes), _column] = 1
BYTE_CLASSES = _classes.tolist()


def statistics_of(text: bytes, classes: np.ndarray) -> list[float]:
    """The values of ``STATISTICS``: shares of all bytes, words or lines; zeros for an empty text."""
    if not text:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(np.frombuffer(text, dtype="uint8"), minlength=256) @ classes / len(text)
    words, lines = text.split(), text.split(b"\n")
    n = max(len(words), 1)
    return [
        float(np.log1p(len(text))), *shares.tolist(), len(text) / n, len(set(words)) / n, len(set(lines)) / len(lines)
    ]


def statistics(text: Column) -> Column:
    """``statistics_of`` as an array column; null texts count as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        classes = np.array(BYTE_CLASSES)
        return pa.array([statistics_of(t, classes) for t in raw(texts)], pa.list_(pa.float64()))

    return measure(text)


Rule = tuple[tuple[int, str, float], ...]


def tree_rules(description: str) -> set[Rule]:
    """Every path of conditions from the root of a tree, given Spark's text form of the tree."""
    path: list[tuple[int, str, float]] = []
    rules = set()
    for depth, feature, sign, threshold in re.findall(
        r"^( +)(?:If|Else) \(feature (\d+) (<=|>) ([-0-9.Ee]+)\)", description, re.M
    ):
        path[len(depth.removeprefix("  ")):] = [(int(feature), sign, float(threshold))]
        rules.add(tuple(sorted(path)))
    return rules


def holds(rule: Rule, values: Column) -> Column:
    """Whether all conditions of ``rule`` hold for an array of statistics."""
    tests = [values[i] <= t if sign == "<=" else values[i] > t for i, sign, t in rule]
    return reduce(lambda a, b: a & b, tests)


def fit(labelled: DataFrame, values: str = "statistics", label: str = "label") -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules fitted to ``labelled`` rows (statistics and a label of 0 or 1).

    With labels of one kind only, or none, there are no rules and the intercept states the
    share of label 1, kept away from certainty.
    """
    kinds = {int(r[0]): r[1] for r in labelled.groupBy(label).count().collect()}
    if len(kinds) < 2:
        share = (kinds.get(1, 0) + 1) / (sum(kinds.values()) + 2)
        return float(np.log(share / (1 - share))), []
    rows = labelled.select(F.col(label).cast("double").alias("label"), F.col(values).alias("values"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featuresCol="vector").fit(
        rows.withColumn("vector", array_to_vector("values"))
    )
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return float(np.log(kinds[1] / kinds[0])), []
    fired = F.array(*[holds(rule, F.col("values")).cast("double") for rule in rules])
    model = LogisticRegression(
        regParam=LASSO, elasticNetParam=1.0, standardization=False, featuresCol="fired", maxIter=60
    ).fit(rows.select("label", array_to_vector(fired).alias("fired")))
    weights = model.coefficients.toArray()
    return float(model.intercept), [(rule, float(w)) for rule, w in zip(rules, weights) if w]


def score(values: Column, intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """Probability of label 1 for an array of statistics."""
    total = reduce(
        lambda s, r: s + F.when(holds(r[0], values), r[1]).otherwise(0.0), rules, F.lit(intercept)
    )
    return 1 / (1 + F.exp(-total))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out.

    One document in five, by the checksum of its id, is held out. At most ``FITTED_ROWS``
    labelled documents are fitted; every document is scored.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    measured = materialized(
        read_table(spark, folder, "documents").select("doc_id", statistics(F.col("text")).alias("statistics")),
        fresh_path(spark, "quality"),
    )
    labels = (
        read_table(spark, folder, "labels").where(~held_out & F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(FITTED_ROWS)
    )
    fitted = materialized(measured.join(labels, "doc_id").select("statistics", "label"), fresh_path(spark, "quality"))
    intercept, rules = fit(fitted)
    scored = measured.select(
        "doc_id", held_out.alias("held_out"), score(F.col("statistics"), intercept, rules).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
