from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import reference_sql, reports
from tests.oracle import assert_same_rows

SQL_CHECKED = [
    "member_spend", "item_daily_sales", "hourly_sales", "daily_store_sales", "payment_mix",
    "header_dedupe", "payment_lists", "clean_headers", "sales_wide", "orphan_report",
    "duplicate_headers", "measure_profile", "lines_qty_between", "store_name_labels", "sql_on_files",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_same_rows(df, reference_sql(name), sf001, places=4)


def test_first_sale_lines_are_the_smallest_ids(spark, sf001):
    df = reports.first_sale_lines(spark, sf001)
    assert_same_rows(df, reference_sql("first_sale_lines"), sf001)


def test_orphan_report_has_all_checks(spark, sf001):
    checks = {r["check"] for r in reports.orphan_report(spark, sf001).collect()}
    assert checks == {
        "line_without_header", "line_unknown_item", "payment_without_order",
        "payment_unknown_type", "header_unknown_store",
    }


def test_heavy_hitters_within_bounds(spark, sf001):
    from collections import Counter

    items = [r.ITEM_NUM_ID for r in spark.read.parquet(f"{sf001}/tml_dtl.parquet").collect() if r.ITEM_NUM_ID is not None]
    true = Counter(items)
    total = len(items)
    got = {r.ITEM_NUM_ID: r.est_lines for r in reports.approx_item_popularity(spark, sf001).collect()}
    for item, c in true.items():
        if c >= 0.01 * total:
            assert item in got
        if c < 0.009 * total:
            assert item not in got
    for item, est in got.items():
        assert abs(est - true[item]) <= 0.001 * total


def test_distinct_members_within_bounds(spark, sf001):
    from collections import defaultdict

    cards = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/tml_hdr.parquet").collect():
        if r.SUB_UNIT_NUM_ID is not None and r.VIP_NO is not None:
            cards[r.SUB_UNIT_NUM_ID].add(r.VIP_NO)
    got = {r.SUB_UNIT_NUM_ID: r.members for r in reports.approx_vip_per_store(spark, sf001).collect()}
    assert got.keys() == cards.keys()
    for store, s in cards.items():
        assert abs(got[store] - len(s)) <= max(0.05 * len(s), 5)


def test_order_balance_matches_sql(spark, sf001):
    assert_same_rows(reports.order_balance(spark, sf001), reference_sql("order_balance"), sf001, places=4)


def small_tables(spark):
    """Made-up POS tables: order 1 has two lines and three payments, order 2 two lines and none."""
    from ledgerline.plans.retail import RetailTables

    hdr = spark.createDataFrame(
        [(1, 10, "0", "01-8月 -18 03.04.05.0 下午", "2018-08-01 15:04:05"),
         (2, 10, "0", "02-8月 -18 03.04.05.0 下午", "2018-08-02 15:04:05")],
        "TML_NUM_ID long, SUB_UNIT_NUM_ID long, DATA_SIGN string, ORDER_DATE string, CREATE_DTME string",
    ).withColumn("CREATE_DTME", F.col("CREATE_DTME").cast("timestamp_ntz"))
    for c in ["VIP_TYPE", "TYPE_NUM_ID", "TRAN_TYPE_NUM_ID", "PRV_NUM_ID", "TENANT_NUM_ID", "SO_FROM_TYPE",
              "VIP_NO", "CHANNEL_NUM_ID"]:
        hdr = hdr.withColumn(c, F.lit(None).cast("string"))
    hdr = hdr.withColumn("USR_NUM_ID", F.lit(None).cast("bigint"))
    lines = spark.createDataFrame(
        [(11, 1, 100, "2", "0"), (12, 1, 100, "1", "0"), (21, 2, 100, "3", "0"), (22, 2, 100, "x", "0")],
        "TML_LINE_ID long, TML_NUM_ID long, ITEM_NUM_ID long, QTY string, DATA_SIGN string",
    )
    for c in ["TENANT_NUM_ID", "DEDUCT_AMOUNT", "ITEM_NAME", "SALES_TYPE_NUM_ID", "F_AMOUNT", "SIM_ITEM_NAME"]:
        lines = lines.withColumn(c, F.lit(None).cast("string"))
    products = spark.createDataFrame([(100, "bag", "990101", "0")], "ITEM_NUM_ID long, ITEM_NAME string, PTY_NUM_3 string, DATA_SIGN string")
    for c in ["ITEMID", "ITEM_GRADE", "PTY_NUM_1", "PTY_NUM_2", "TENANT_NUM_ID", "PURCHASE_TYPE_NUM_ID", "BRAND_ID"]:
        products = products.withColumn(c, F.lit(None).cast("string"))
    stores = spark.createDataFrame([(10, "s", "1", "0")], "SUB_UNIT_NUM_ID long, SUB_UNIT_NAME string, SUB_UNIT_TYPE string, DATA_SIGN string")
    pays = spark.createDataFrame(
        [(1, 1, 1, "5.00", "1", "0"), (2, 1, 1, "6.00", "1", "0"), (3, 1, 1, "7.00", "1", "0")],
        "CASH_NUM_ID long, RESERVED_NO long, PAY_TYPE_ID long, PAY_AMOUNT string, CASH_TYPE_NUM_ID string, DATA_SIGN string",
    )
    types = spark.createDataFrame([(1, "cash", "Y", "0")], "PAY_TYPE_ID long, PAY_TYPE_NAME string, IS_REAL string, DATA_SIGN string")
    return RetailTables(hdr, lines, products, stores, pays, types)


def test_documents_and_wide_table_differ_as_designed(spark):
    from ledgerline.plans.retail import build_sale_documents

    t = small_tables(spark)
    docs = build_sale_documents(t).collect()
    assert sorted((d.TML_NUM_ID, len(d.cashList)) for d in docs) == [(1, 3), (1, 3), (2, 0), (2, 0)]
    assert {d.TML_LINE_ID: d.qty for d in docs} == {11: 2.0, 12: 1.0, 21: 3.0, 22: None}
    wide = reports.sales_wide_table(t)
    assert len(wide.columns) == len(set(wide.columns))
    counts = {}
    for r in wide.select("TML_NUM_ID").collect():
        counts[r.TML_NUM_ID] = counts.get(r.TML_NUM_ID, 0) + 1
    assert counts == {"1": 6}


def test_wide_table_moves_ids_as_numbers(spark):
    import re

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = reports.sales_wide_table(small_tables(spark))
        moved = re.findall(r"hashpartitioning\(\w+#\d+(L?)", wide._jdf.queryExecution().executedPlan().toString())
        assert moved and set(moved) == {"L"}
        assert {f.dataType.simpleString() for f in wide.schema.fields} == {"string"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_wide_table_compares_ids_as_text(spark):
    t = small_tables(spark)
    # Made-up text ids beside numbers: "01" is another order than 1, and no text breaks the job.
    ids = spark.createDataFrame([("1",), ("01",), ("x",), ("null",), (None,)], "TML_NUM_ID string")
    t = replace(t, headers=t.headers.where("TML_NUM_ID = 1").drop("TML_NUM_ID").crossJoin(ids))
    assert [r.TML_NUM_ID for r in reports.sales_wide_table(t).select("TML_NUM_ID").collect()] == ["1"] * 6


def test_payments_of_repeated_types_are_moved_once(spark):
    from ledgerline.plans.retail import build_sale_documents, joined_documents

    t = small_tables(spark)
    again = spark.createDataFrame([(1, "cash", "Y", "0")] * 40 + [(1, "coins", "Y", "0")] * 2, t.pay_types.schema)
    t = replace(t, pay_types=again)
    moved = {d.TML_LINE_ID: d.cashList for d in joined_documents(t).collect()}
    assert [(c.CASH_NUM_ID, c.PAY_TYPE_NAME, c.times) for c in moved[11]] == [
        (n, name, times) for n in (1, 2, 3) for name, times in (("cash", 40), ("coins", 2))
    ]
    assert moved[21] == []
    docs = {d.TML_LINE_ID: d.cashList for d in build_sale_documents(t).collect()}
    assert [(c.CASH_NUM_ID, c.PAY_TYPE_NAME) for c in docs[12]] == [
        (n, name) for n in (1, 2, 3) for name in ["cash"] * 40 + ["coins"] * 2
    ]
    assert docs[22] == []


@pytest.mark.parametrize(
    "name", ["member_spend", "item_daily_sales", "hourly_sales", "daily_store_sales", "payment_mix", "order_balance"]
)
def test_reports_over_the_stored_collection(spark, sf001, name):
    from ledgerline.plans import retail

    stored = retail.sale_documents(spark, sf001)
    df = getattr(reports, f"{name}_of")(stored)
    assert_same_rows(df, reference_sql(name), sf001, places=4)


def test_member_repeat_rate_matches_sql(spark, sf001):
    assert_same_rows(reports.member_repeat_rate(spark, sf001), reference_sql("member_repeat_rate"), sf001)
