"""Picking one row per key and nesting child rows into arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return not isinstance(dtype, (T.VariantType,))


def first_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str | Column], tie_break: bool = True
) -> DataFrame:
    """One row per key: the first by ``order_by``; the others are dropped.

    With ``tie_break`` the remaining columns, in schema order and ascending
    with NULLs last, extend the order: the choice is the same however rows
    arrive (a recomputed task picks the same row), and among tied rows the one
    with values wins over one with gaps.
    A partial top-1 per key runs before the hash shuffle on the key; the output
    stays partitioned on the key, so a following join on it reuses the exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = _order_cols(order_by)
    if tie_break:
        named = {c for c in order_by if isinstance(c, str)} | set(keys)
        order += [
            F.col(f"`{f.name}`").asc_nulls_last()
            for f in df.schema.fields if f.name not in named and _orderable(f.dataType)
        ]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def nest_rows(
    df: DataFrame,
    key: str,
    name: str,
    fields: Sequence[str],
    sort_first: str | None = None,
    sort_key: Column | None = None,
) -> DataFrame:
    """All rows of a key as an array of structs, repeats kept.

    With ``sort_first`` the struct leads with that field and the array is sorted
    ascending, so elements come in that field's order (ties ordered by the
    remaining fields). ``sort_key`` orders by any expression instead, such as a
    numeric reading of a text id. ``collect_list`` is combined map-side before
    the shuffle, so only one partial list per key and map task crosses it.
    """
    ordered = list(fields)
    lead: list[Column] = []
    if sort_key is not None:
        lead = [sort_key.alias("_order")]
    elif sort_first is not None:
        ordered = [sort_first] + [f for f in ordered if f != sort_first]
    collected = F.collect_list(F.struct(*lead, *[F.col(f) for f in ordered]))
    if sort_key is not None or sort_first is not None:
        collected = F.sort_array(collected)
    nested = df.groupBy(key).agg(collected.alias(name))
    if lead or ordered != list(fields):
        nested = nested.withColumn(
            name, F.transform(name, lambda s: F.struct(*[s[f].alias(f) for f in fields]))
        )
    return nested


def empty_if_null(col: str | Column, like: DataFrame, name: str) -> Column:
    """``col`` with NULL replaced by an empty array of the same element type."""
    c = F.col(col) if isinstance(col, str) else col
    dtype = like.schema[name].dataType
    return F.coalesce(c, F.array().cast(dtype))
