from __future__ import annotations

from ledgerline.operators.clean import cast_all, clean_table, fill_null_text, keep_fields, keep_valid_keys


def test_keep_fields_tolerates_missing_names(spark):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    out = keep_fields(df, ["name", "absent", "id"])
    assert out.columns == ["name", "absent", "id"]
    assert out.collect()[0].absent is None


def test_fill_then_cast_keeps_numeric_nulls(spark):
    # A NULL text becomes 'null'; a NULL number stays NULL after the cast to text.
    df = spark.createDataFrame([(None, None), ("x", 5)], "t string, n long")
    out = cast_all(fill_null_text(df)).collect()
    assert [(r.t, r.n) for r in out] == [("null", None), ("x", "5")]


def test_clean_table_order_of_steps(spark):
    df = spark.createDataFrame(
        [("1", "a", 1), (" 1", "b", 2), ("2", None, None), ("X", "d", 4), (None, "e", 5), ("1.0", "f", 6)],
        "DATA_SIGN string, NAME string, N long",
    )
    out = sorted(map(tuple, clean_table(df, ["N", "NAME", "DATA_SIGN"]).collect()), key=str)
    assert out == sorted([(None, "null", "2"), ("4", "d", "X")], key=str)


def test_valid_keys_drop_null_and_null_text(spark):
    df = spark.createDataFrame([("1",), (None,), ("null",), ("NULL",)], "k string")
    assert sorted(r.k for r in keep_valid_keys(df, "k").collect()) == ["1", "NULL"]
