"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "tml_hdr", "tml_dtl", "cash_dtl", "product_basic", "sub_unit", "pay_type", "dump_lines",
    "inspection", "process_rec", "work_order", "func_test", "fix_rec",
]


def _connect(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def duck_types(sql: str, folder: str) -> list[str]:
    return [r[1] for r in _connect(folder).execute(f"DESCRIBE {sql}").fetchall()]


_SIMPLE = {
    "LongType": "BIGINT", "IntegerType": "INTEGER", "DoubleType": "DOUBLE", "StringType": "VARCHAR",
    "BooleanType": "BOOLEAN", "DateType": "DATE", "TimestampNTZType": "TIMESTAMP", "BinaryType": "BLOB",
}


def duck_type_of(dtype) -> str:
    """The DuckDB spelling of a Spark type, for comparing result schemas."""
    name = type(dtype).__name__
    if name in _SIMPLE:
        return _SIMPLE[name]
    if name == "ArrayType":
        return duck_type_of(dtype.elementType) + "[]"
    if name == "StructType":
        inner = ", ".join(f"{f.name} {duck_type_of(f.dataType)}" for f in dtype.fields)
        return f"STRUCT({inner})"
    if name == "MapType":
        return f"MAP({duck_type_of(dtype.keyType)}, {duck_type_of(dtype.valueType)})"
    return name


def norm(v, places: int = 6):
    if isinstance(v, Row):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(df: DataFrame, sql: str, folder: str, places: int = 6) -> int:
    """Spark rows and DuckDB rows agree as multisets, column names in order."""
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    spark_types = [duck_type_of(f.dataType) for f in df.schema.fields]
    assert spark_types == duck_types(sql, folder), list(zip(cols, spark_types, duck_types(sql, folder)))
    got = Counter(norm(r, places) for r in df.collect())
    want = Counter(norm(r, places) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:2]}"
    )
    return sum(want.values())
