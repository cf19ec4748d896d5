"""Basket-mining jobs over the sale documents.

A basket is the set of third-level categories (PTY_NUM_3) of an order's
documents. Itemsets, rules and recommendations all start from the same
baskets, which are built with a single aggregation on the order id that
reuses the documents' order-id partitioning.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowthModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import mining
from ledgerline.plans.retail import sale_documents_frame
from ledgerline.session import fresh_path, materialized, new_version

MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.04
STORE_MIN_SHARE = 0.02
STORE_MIN_BASKETS = 2
# Categories matched by the basket filter: the shopping-bag family and codes ending in 12.
FILTER_PATTERNS = ("^99", "12$")


def order_baskets_frame(spark: SparkSession, folder: str, with_store: bool = False) -> DataFrame:
    docs = sale_documents_frame(spark, folder)
    extra = ["SUB_UNIT_NUM_ID"] if with_store else []
    return mining.build_baskets(docs, "TML_NUM_ID", "PTY_NUM_3", extra)


def order_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket per order: its distinct categories, sorted."""
    return order_baskets_frame(spark, folder)


def basket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many baskets have each number of distinct categories, and their share.

    The share's denominator is a window over the per-size counts, which hold one
    row per distinct size, so the final step is tiny whatever the data volume.
    """
    baskets = order_baskets_frame(spark, folder)
    counts = baskets.groupBy(F.size("items").alias("size")).agg(F.count(F.lit(1)).alias("baskets"))
    total = F.sum("baskets").over(Window.partitionBy())
    return counts.select("size", "baskets", (F.col("baskets") / total).alias("share"))


def _fit(
    spark: SparkSession, folder: str, store_model: bool = True
) -> tuple[DataFrame, FPGrowthModel]:
    """Baskets and the FP-growth model fitted on them.

    The baskets are written once to a folder of this run, so the fit and later scoring
    read them instead of rebuilding the documents. With ``store_model`` the model is saved
    and reloaded: saving mines the itemsets once, and rule generation, reports and scoring
    then read them from the stored model instead of mining again.
    """
    run = fresh_path(spark, "mining", "run")
    baskets = materialized(order_baskets_frame(spark, folder), f"{run}/baskets", by="TML_NUM_ID")
    model = mining.fit_fpgrowth(baskets, MIN_SUPPORT, MIN_CONFIDENCE)
    if not store_model:
        return baskets, model
    model.write().save(f"{run}/model")
    return baskets, FPGrowthModel.load(f"{run}/model")


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Category sets in at least 0.1% of baskets (rounded up), of every size, with counts."""
    _, model = _fit(spark, folder, store_model=False)
    return mining.itemsets_of(model)


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Single-consequent rules among frequent category sets with confidence at least 0.04."""
    _, model = _fit(spark, folder)
    return mining.rules_of(model)


def grouped_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules grouped by antecedent, consequents by falling confidence."""
    _, model = _fit(spark, folder)
    return mining.group_rules(mining.rules_of(model))


def _report_lines(itemsets: DataFrame, grouped: DataFrame) -> DataFrame:
    """Text report: ``[a, b], 12`` per itemset, ``[a] ==> [b:0.666667, c:0.333333]`` per antecedent."""
    item_lines = itemsets.select(
        F.format_string("[%s], %d", F.array_join("items", ", "), "freq").alias("value")
    )
    rule_text = F.transform(
        "rules", lambda r: F.format_string("%s:%.6f", r["consequent"], r["confidence"])
    )
    rule_lines = grouped.select(
        F.format_string("[%s] ==> [%s]", F.array_join("antecedent", ", "), F.array_join(rule_text, ", ")).alias("value")
    )
    return item_lines.unionByName(rule_lines)


def basket_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end mining: itemsets and a text report are written; grouped rules are returned."""
    _, model = _fit(spark, folder)
    itemsets = mining.itemsets_of(model)
    grouped = mining.group_rules(mining.rules_of(model))
    itemsets.write.mode("overwrite").parquet(new_version(spark, "mining", "frequent_itemsets"))
    _report_lines(itemsets, grouped).write.mode("overwrite").text(new_version(spark, "mining", "report"))
    return grouped


def basket_filter(spark: SparkSession, folder: str, patterns: tuple[str, ...] = FILTER_PATTERNS) -> DataFrame:
    """Baskets with at least one category matching at least one regular expression."""
    baskets = order_baskets_frame(spark, folder)

    def matches(x):
        cond = F.lit(False)
        for p in patterns:
            cond = cond | x.rlike(p)
        return cond

    return baskets.where(F.exists("items", matches))


def store_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules mined separately per store, each store with its own count threshold."""
    baskets = order_baskets_frame(spark, folder, with_store=True)
    baskets = baskets.where(F.col("SUB_UNIT_NUM_ID").isNotNull())
    min_count = F.greatest(F.lit(STORE_MIN_BASKETS), F.ceil(F.col("n_baskets") * STORE_MIN_SHARE))
    itemsets, sizes = mining.mine_by_group(baskets, ["SUB_UNIT_NUM_ID"], "TML_NUM_ID", min_count)
    return mining.rules_from_itemsets(itemsets, sizes, ["SUB_UNIT_NUM_ID"], MIN_CONFIDENCE)


def basket_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Categories suggested for every basket by the mined rules.

    The fitted model is saved and reloaded, so recommendations come from the
    stored model exactly as a later scoring job would use it; its rule table
    is stored once and matched against the stored baskets.
    """
    baskets, model = _fit(spark, folder)
    rules = materialized(mining.rules_of(model), fresh_path(spark, "mining", "rules"))
    items = mining.itemsets_of(model).where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    out = mining.apply_rules(baskets, rules, "TML_NUM_ID", item_freq=items)
    return out.select("TML_NUM_ID", "items", "prediction")
