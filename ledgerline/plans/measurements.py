"""Functional-test measurement jobs: unpack, load strictly, vectorise and infer a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.measurements import binds_strictly, measurement_array, measurement_struct
from ledgerline.session import new_version, read_table

MEASUREMENT_COLUMNS = ["TEST_ID", "sn", "pos", "item", "value", "lo", "hi", "unit"]


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    tests = read_table(spark, folder, "func_test")
    return tests.select("TEST_ID", "sn", "RESULT_JSON", measurement_array(F.col("RESULT_JSON")).alias("_arr"))


def judged_tests(parsed: DataFrame, accepted: Column) -> DataFrame:
    """Per test, whether it is ``accepted``, with its measurements if so and else its text and the reason."""
    reason = (
        F.when(F.col("RESULT_JSON").isNull(), "no text")
        .when(F.col("_arr").isNull(), "not a list of JSON objects")
        .otherwise("unexpected fields or kinds")
    )
    return parsed.withColumn("accepted", F.coalesce(accepted, F.lit(False))).select(
        "TEST_ID", "sn",
        F.when(F.col("accepted"), F.transform("_arr", measurement_struct)).alias("measurements"),
        F.when(~F.col("accepted"), F.col("RESULT_JSON")).alias("RESULT_JSON"),
        F.when(~F.col("accepted"), reason).alias("reason"),
        "accepted",
    )


def _load(judged: DataFrame, name: str) -> DataFrame:
    """Stores accepted and refused tests in a folder each, in one pass, and returns the accepted measurements."""
    path = new_version(judged.sparkSession, "measurements", name)
    judged.write.partitionBy("accepted").parquet(path)
    stored = judged.sparkSession.read.schema(judged.schema).parquet(path).where("accepted")
    rows = stored.select("TEST_ID", "sn", F.posexplode("measurements").alias("_pos", "_m"))
    return rows.select("TEST_ID", "sn", (F.col("_pos") + 1).cast("int").alias("pos"), "_m.*")


def test_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """One row per measurement object of every functional test.

    Tests whose text does not parse as objects are stored beside the others, with their
    text and the reason.
    """
    return _load(judged_tests(_parsed(spark, folder), F.col("_arr").isNotNull()), "tolerant")


def test_measurements_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of tests whose every object has exactly the expected keys and kinds.

    Tests that do not bind give no rows at all; they are stored beside the others, with
    their text and the reason.
    """
    return _load(judged_tests(_parsed(spark, folder), binds_strictly(F.col("_arr"))), "strict")


def test_value_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per functional test with measurements: the values in text order as an array."""
    parsed = _parsed(spark, folder).where(F.size("_arr") > 0)
    values = F.transform("_arr", lambda e: measurement_struct(e)["value"])
    return parsed.select("TEST_ID", values.alias("values"))


def measurement_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One nested schema covering every measurement object, merged across all tests."""
    parsed = _parsed(spark, folder)
    objects = parsed.select(F.explode("_arr").alias("obj"))
    return objects.agg(F.schema_of_variant_agg("obj").alias("schema"), F.count(F.lit(1)).alias("objects"))


def test_capability(spark: SparkSession, folder: str) -> DataFrame:
    """Process capability per tester, measured quantity and limits."""
    return capability(read_table(spark, folder, "func_test"))


def capability(tests: DataFrame) -> DataFrame:
    """How well measured values keep within their limits: mean, spread, values outside and ``cpk``.

    ``cpk`` is the distance from the mean to the nearer limit in units of three standard
    deviations; it is NULL for a single value or equal ones. Copies of a test count once.
    """
    once = tests.select("TEST_ID", "TESTER", "RESULT_JSON").distinct()
    values = once.select("TESTER", F.explode(measurement_array(F.col("RESULT_JSON"))).alias("_obj")).select(
        "TESTER", measurement_struct(F.col("_obj")).alias("_m")
    ).select("TESTER", "_m.*").dropna(subset=["item", "value", "lo", "hi"])
    stats = values.groupBy("TESTER", "item", "unit", "lo", "hi").agg(
        F.count(F.lit(1)).alias("n"), F.mean("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.count(F.when((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")), 1)).alias("outside"),
        (F.min("value") < F.max("value")).alias("_varies"),
    )
    nearer = F.least(F.col("hi") - F.col("mean"), F.col("mean") - F.col("lo"))
    return stats.withColumn("cpk", F.when(F.col("_varies"), nearer / (3 * F.col("stddev")))).drop("_varies")
