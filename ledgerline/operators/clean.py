"""Row filters and projections used to clean raw exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numbers import is_integer_zero, numeric_equals

FLAG = "DATA_SIGN"


def keep_fields(df: DataFrame, names: Iterable[str], as_type: str | None = None) -> DataFrame:
    """Whitelist projection: listed columns in order; a missing one becomes NULL."""
    present = set(df.columns)
    cols = []
    for name in names:
        if name in present:
            c = F.col(f"`{name}`")
            cols.append(c.cast(as_type).alias(name) if as_type else c)
        else:
            cols.append(F.lit(None).cast(as_type or "string").alias(name))
    return df.select(*cols)


def keep_live_rows(df: DataFrame, flag: str = FLAG) -> DataFrame:
    """Rows whose flag is exactly the text ``0`` (live data)."""
    return df.where(F.col(flag) == "0")


def keep_live_rows_numeric(df: DataFrame, flag: str = FLAG) -> DataFrame:
    """Rows whose flag is an integer numeral equal to zero (``0``, ``00``)."""
    return df.where(is_integer_zero(flag))


def drop_test_rows(df: DataFrame, flag: str = FLAG) -> DataFrame:
    """Drops rows whose flag is NULL or equals 1 as a number; ``2`` and junk stay."""
    return df.where(F.col(flag).isNotNull() & ~numeric_equals(flag, 1))


def keep_valid_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drops rows whose key is NULL or the text ``null``."""
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull() & (F.col(k).cast("string") != "null")
    return df.where(cond)


def fill_null_text(df: DataFrame, token: str = "null") -> DataFrame:
    """Replaces NULL in text columns by ``token``; other types keep NULL."""
    return df.na.fill(token, subset=[f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])


def cast_all(df: DataFrame, type_name: str = "string") -> DataFrame:
    """Casts every column to one type in a single projection."""
    return df.select(*[F.col(f"`{c}`").cast(type_name).alias(c) for c in df.columns])


def clean_table(df: DataFrame, names: Iterable[str], token: str = "null", keep_integers: bool = False) -> DataFrame:
    """Export cleaning, in this order: drop test rows, whitelist, fill text, cast to text.

    With ``keep_integers`` whole numbers keep their type, to be joined and moved in less room
    than their text takes. ``cast_all`` makes them text afterwards.
    """
    filled = fill_null_text(keep_fields(drop_test_rows(df), names), token)
    if not keep_integers:
        return cast_all(filled)
    return filled.select(*[
        F.col(f"`{f.name}`") if isinstance(f.dataType, T.IntegralType) else F.col(f"`{f.name}`").cast("string").alias(f.name)
        for f in filled.schema.fields
    ])


def same_text(left: DataFrame, left_id: str, right: DataFrame, right_id: str) -> Column:
    """Whether two ids of cleaned tables read the same. Two whole numbers are compared as numbers."""
    a, b = left[left_id], right[right_id]
    integers = all(isinstance(df.schema[c].dataType, T.IntegralType) for df, c in ((left, left_id), (right, right_id)))
    return a == b if integers else a.cast("string") == b.cast("string")
