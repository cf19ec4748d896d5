"""Running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import fresh_path, materialized


def totals_above(df: DataFrame, value: str) -> DataFrame:
    """Per distinct ``value``: ``above``, the sum of all larger values, and ``total``, of all; repeats count.

    Equal values are folded first, so none of them fills a task. The rest is cut into ranges,
    each summed on its own, and only one total per range is put in order. The ranges are stored,
    so that a task that runs again finds the same ones. NULL values are left out.
    """
    spark = df.sparkSession
    folded = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.sum(value).alias("_sum"))
    ranges = materialized(
        folded.repartitionByRange(F.col(value).desc()).withColumn("_range", F.spark_partition_id()),
        fresh_path(spark, "scores", "ranges"),
    )
    sums = ranges.groupBy("_range").agg(F.sum("_sum").alias("_range_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        "_range", F.sum("_range_sum").over(earlier).alias("_before"),
        F.sum("_range_sum").over(Window.partitionBy()).alias("total"),
    )
    larger = Window.partitionBy("_range").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.select(value, "_range", F.sum("_sum").over(larger).alias("_inside"))
    above = F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    return inside.join(before, "_range").select(value, above.alias("above"), "total")
