"""Heavy hitters in one pass, from mergeable summaries of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, share: float, max_error_share: float) -> DataFrame:
    """Values of ``col`` whose estimated count is at least ``share`` of all rows, as ``value`` and ``est``.

    Every task keeps a summary of a fixed number of counters, and only summaries are
    merged, however many distinct values there are. With L rows, every value with a true
    count of at least ``share`` * L appears, and each ``est`` lies between the true count and
    ``max_error_share`` * L above it. NULL values are not counted.
    """
    # The summary's error is at most 3.5 / counters of all rows.
    counters = math.ceil(4 / max_error_share)
    # No more values than this can have an estimate that large.
    most = math.ceil(1 / (share - max_error_share)) + 1
    summary = df.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(`{col}`, {most}, {counters})").alias("top")
    )
    return summary.select("rows", F.inline("top").alias("value", "est")).where(
        F.col("est") >= F.col("rows") * F.lit(share)
    ).select("value", "est")
