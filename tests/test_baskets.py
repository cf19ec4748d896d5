from __future__ import annotations

import pytest

from ledgerline.plans import baskets

CHECKED = [
    "order_baskets", "basket_sizes", "basket_filter", "frequent_itemsets", "association_rules",
    "grouped_rules", "basket_analysis", "basket_recommendations", "store_basket_rules",
]


def test_rules_example(spark):
    from ledgerline.operators import mining

    b = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"]), (3, ["a", "c"])], "k long, items array<string>")
    model = mining.fit_fpgrowth(b, 0.1, 0.0)
    grouped = {tuple(r.antecedent): [(x.consequent, round(x.confidence, 4)) for x in r.rules]
               for r in mining.group_rules(mining.rules_of(model)).collect()}
    assert grouped[("a",)] == [("b", 0.6667), ("c", 0.3333)]


def test_grouped_mining_matches_global_fpgrowth(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators import mining

    rows = [(i, ["x", "y", "z"][: 1 + i % 3] + (["w"] if i % 4 == 0 else [])) for i in range(40)]
    b = spark.createDataFrame(rows, "k long, items array<string>").withColumn("items", F.sort_array("items"))
    mined, _ = mining.mine_by_group(b, [], "k", F.lit(3))
    want = {tuple(r.items): r.freq for r in mining.itemsets_of(mining.fit_fpgrowth(b, 3 / 40, 0.5)).collect()}
    got = {tuple(r.items): r.freq for r in mined.collect()}
    assert got == want


def test_basket_analysis_writes_itemsets_and_report(spark, sf001):
    from ledgerline.session import latest_version

    grouped = baskets.basket_analysis(spark, sf001)
    n_groups = grouped.count()
    itemsets = spark.read.parquet(latest_version(spark, "mining", "frequent_itemsets"))
    report = [r.value for r in spark.read.text(latest_version(spark, "mining", "report")).collect()]
    rule_lines = [line for line in report if " ==> " in line]
    assert len(rule_lines) == n_groups
    assert len(report) - len(rule_lines) == itemsets.count()
    assert all(line.startswith("[") and "], " in line for line in report if " ==> " not in line)
