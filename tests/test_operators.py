from __future__ import annotations

from ledgerline.operators.clean import drop_test_rows
from ledgerline.operators.nest import first_per_key


def test_first_per_key_prefers_earliest_then_complete_rows(spark):
    df = spark.createDataFrame(
        [(1, 10, None), (1, 10, "b"), (1, 11, "a"), (2, 5, "z"), (2, 5, "z")], "k int, t int, v string"
    )
    got = sorted(map(tuple, first_per_key(df, "k", ["t"]).collect()))
    assert got == [(1, 10, "b"), (2, 5, "z")]


def test_flags_and_quantities_are_numbers_only_in_decimal_form(spark):
    df = spark.createDataFrame([("1",), (" 1.0",), ("1d",), ("1F",), ("2",), (None,), ("1\n",)], "DATA_SIGN string")
    assert [r[0] for r in drop_test_rows(df).collect()] == ["1d", "1F", "2", "1\n"]
