from __future__ import annotations

import pytest

from ledgerline.operators.running import totals_above
from ledgerline.plans import reference_sql, reports, turnover
from ledgerline.plans.retail import RetailTables
from tests.oracle import assert_same_rows


def test_revisions_match_sql(spark, sf001, data_root):
    assert assert_same_rows(turnover.turnover_revisions(spark, sf001), reference_sql("turnover_revisions"), sf001, places=4)
    odd = str(data_root / "odd")
    assert_same_rows(turnover.turnover_revisions(spark, odd), reference_sql("turnover_revisions"), odd, places=4)


def test_final_amounts_are_the_daily_sales(spark, sf001):
    final = {(r.SUB_UNIT_NUM_ID, r.day): r for r in turnover.turnover_revisions(spark, sf001).collect()}
    daily = {(r.SUB_UNIT_NUM_ID, r.day): r.amount for r in reports.daily_store_sales(spark, sf001).collect()}
    assert final.keys() == daily.keys()
    for key, row in final.items():
        assert abs((row.final_amount or 0) - (daily[key] or 0)) < 1e-6
        assert row.late_orders or row.first_amount == row.week_amount == row.final_amount
    assert any(row.late_orders for row in final.values())


def test_orders_and_lines_join_without_moving(spark, sf001):
    """Matching buckets are read together; only the totals per store and day are shuffled."""
    tables = turnover.bucket_by_order(RetailTables.load(spark, sf001))
    joined = tables.lines.join(tables.headers.hint("merge"), "TML_NUM_ID").groupBy("TML_NUM_ID").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    plan = turnover.turnover_revisions_of(tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(SUB_UNIT_NUM_ID" in plan


def test_earlier_results_stay_readable(spark, sf001, sf0001):
    first = turnover.turnover_revisions(spark, sf0001)
    expected = first.count()
    turnover.turnover_revisions(spark, sf001)
    assert first.count() == expected


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_item_grades_match_sql(spark, data_root, table_set):
    folder = str(data_root / table_set)
    assert assert_same_rows(turnover.item_grades(spark, folder), reference_sql("item_grades"), folder, places=4)


def test_totals_above_equal_plain_sums(spark):
    values = [5, 5, 0, 0, 0, -2, 9, None, 1, 7, 5] + list(range(100, 160))
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    known = [v for v in values if v is not None]
    assert sorted(map(tuple, totals_above(df, "v").collect())) == sorted(
        (v, sum(w for w in known if w > v), sum(known)) for v in set(known)
    )
    assert totals_above(df.limit(0), "v").count() == 0
