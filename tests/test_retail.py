from __future__ import annotations

from ledgerline.plans import reference_sql, retail
from tests.oracle import assert_same_rows


def test_sale_documents_match_sql(spark, sf001):
    n = assert_same_rows(retail.sale_documents(spark, sf001), reference_sql("sale_documents"), sf001)
    assert n > 1000


def test_order_time_fields_match_sql(spark, sf001):
    assert_same_rows(retail.order_time_fields(spark, sf001), reference_sql("order_time_fields"), sf001)


def test_slim_sale_documents_match_sql(spark, sf001):
    df = retail.slim_sale_documents(spark, sf001)
    assert "QTY_raw" not in df.columns and "qty" in df.columns
    assert_same_rows(df, reference_sql("slim_sale_documents"), sf001)


def test_overlay_join_right_side_wins(spark):
    from ledgerline.operators.joins import overlay_join

    left = spark.createDataFrame([(1, "old", "x")], "k long, name string, keep string")
    right = spark.createDataFrame([(1, None), (1, "new")], "k long, name string")
    rows = overlay_join(left, right, "k").collect()
    assert {(r.k, r.name, r.keep) for r in rows} == {(1, "new", "x"), (1, None, "x")}


def test_order_time_edge_cases(spark):
    import datetime as dt

    from ledgerline.plans.retail import order_time_columns

    # Made-up order times: midnight and noon forms, no space after the month, a short
    # fraction, an impossible date, and text that holds no time at all.
    rows = [
        ("01-8月 -18 12.00.00.000000000 上午",), ("01-8月 -18 12.00.00.000000000 下午",),
        ("05-11月-18 01.02.03.0 下午",), ("31-2月 -18 10.15.00.000000000 上午",), ("N/A",), (None,),
    ]
    df = order_time_columns(spark.createDataFrame(rows, "ORDER_DATE string"))
    got = [(r.order_pdate, r.f_week, r.bad_date) for r in df.collect()]
    assert got == [
        (dt.datetime(2018, 8, 1, 0, 0), 4, False),
        (dt.datetime(2018, 8, 1, 12, 0), 4, False),
        (dt.datetime(2018, 11, 5, 13, 2, 3), 2, False),
        (None, None, True),
        (None, None, None),
        (None, None, None),
    ]


def test_flag_rules(spark):
    from ledgerline.operators.clean import drop_test_rows, keep_live_rows, keep_live_rows_numeric

    df = spark.createDataFrame([(f,) for f in ["0", "1", "2", "X", None, "00", " 1", "1.0"]], "DATA_SIGN string")
    assert [r.DATA_SIGN for r in keep_live_rows(df).collect()] == ["0"]
    assert sorted(r.DATA_SIGN for r in keep_live_rows_numeric(df).collect()) == ["0", "00"]
    assert sorted(r.DATA_SIGN for r in drop_test_rows(df).collect()) == ["0", "00", "2", "X"]


def test_measures_parse(spark):
    from ledgerline.functions.numbers import text_to_double

    vals = ["2", "x", " 2", "-1", "0.125", "1,200.00", "NaN", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(text_to_double("v").alias("d"))
    assert [r.d for r in df.collect()] == [2.0, None, 2.0, -1.0, 0.125, None, None, None, None]


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from ledgerline.__main__ import main

    out = str(tmp_path / "labels")
    main(["reports.store_name_labels", sf001, out, "--format", "json"])
    rows = spark.read.json(out).collect()
    assert rows and all(r.label.startswith("Name: ") for r in rows)


def test_documents_without_broadcasts_match_sql(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = retail.sale_documents_frame(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert_same_rows(df, reference_sql("sale_documents"), sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
