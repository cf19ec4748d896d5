"""Relational database tables as DataFrames, read in parallel and written with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads ``table`` split into ``partitions`` ranges of the numeric ``column``.

    Every range becomes one query with a ``WHERE`` on ``column``, run by its own
    task; rows outside [lower, upper) land in the first or last range, so none
    are lost. Filters and projections on the result are pushed into those
    queries.
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=properties or {},
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Writes ``df`` to ``table``; ``column_types`` declares column types in the created table.

    Example types: ``"SUB_UNIT_NAME VARCHAR(200)"``.
    """
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
