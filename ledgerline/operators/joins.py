"""Joins of tables that share column names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overlay_columns(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Drops from ``left`` the non-key columns ``right`` also has, so the right side wins."""
    clash = [c for c in left.columns if c != key and c in set(right.columns)]
    return left.drop(*clash)


def overlay_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Joins on ``key``; on a shared column name the right side's value wins, NULL included."""
    return overlay_columns(left, right, key).join(right, key, how)
