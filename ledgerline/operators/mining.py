"""Market-basket mining: baskets, frequent itemsets, association rules and their use.

Global mining uses Spark ML's parallel FP-growth. Mining per group (one rule
set per store, each with its own threshold) runs as a level-wise search
written with joins and aggregations: level k+1 extends each basket's frequent
k-itemsets by the basket's larger frequent items, then counts per
(group, itemset) with map-side partial aggregation. Work is keyed by basket id
and by itemset, never by group, so a store holding a large share of all
baskets is spread over the whole cluster like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_root


def build_baskets(df: DataFrame, key: str, item: str, extra: Sequence[str] = ()) -> DataFrame:
    """One row per key with ``items``: its distinct non-NULL item values, sorted ascending.

    Keys without any non-NULL item get no basket. ``collect_set`` deduplicates
    map-side before the shuffle.
    """
    rows = df.where(F.col(item).isNotNull()).select(key, *extra, F.col(item).cast("string").alias("_item"))
    aggs = [F.sort_array(F.collect_set("_item")).alias("items")]
    aggs += [F.min(c).alias(c) for c in extra]
    return rows.groupBy(key).agg(*aggs)


def fit_fpgrowth(
    baskets: DataFrame, min_support: float, min_confidence: float, num_partitions: int | None = None
) -> FPGrowthModel:
    """Fits parallel FP-growth; an itemset is frequent in at least ceil(min_support * N) baskets.

    Mining runs in ``num_partitions`` groups (default: the session's shuffle
    partition count) rather than inheriting the input's partitioning.
    """
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    partitions = num_partitions or int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp = fp.setNumPartitions(partitions)
    return fp.fit(baskets.select("items"))


def itemsets_of(model: FPGrowthModel) -> DataFrame:
    """Frequent itemsets of a fitted model: items sorted ascending, basket count."""
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))


def rules_of(model: FPGrowthModel) -> DataFrame:
    """Single-consequent rules of a fitted model with confidence, lift and support."""
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence", "lift", "support",
    )


def group_rules(rules: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per antecedent, its (consequent, confidence) pairs by falling confidence, then consequent."""
    entry = F.struct(
        (-F.col("confidence")).alias("_k"), F.col("consequent"), F.col("confidence")
    )
    grouped = rules.groupBy(*group, "antecedent").agg(F.sort_array(F.collect_list(entry)).alias("_r"))
    return grouped.select(
        *group, "antecedent",
        F.transform("_r", lambda e: F.struct(e["consequent"].alias("consequent"), e["confidence"].alias("confidence")))
        .alias("rules"),
    )


def key_by_rarest_item(antecedents: DataFrame, item_freq: DataFrame) -> DataFrame:
    """Adds ``_key`` to a table of distinct antecedents: its item found in the fewest baskets.

    Ties go to the smaller item. ``item_freq`` (``item``, ``freq``) has one row
    per frequent item, so it is bounded by the number of distinct items.
    """
    freq = item_freq.select(F.col("item").alias("_item"), F.col("freq").alias("_freq"))
    per_item = antecedents.select("antecedent", F.explode("antecedent").alias("_item")).join(freq, "_item")
    keys = per_item.groupBy("antecedent").agg(F.min(F.struct("_freq", "_item"))["_item"].alias("_key"))
    return antecedents.join(keys, "antecedent")


def apply_rules(baskets: DataFrame, rules: DataFrame, key: str, item_freq: DataFrame | None = None) -> DataFrame:
    """Adds ``prediction``: consequents of every rule whose antecedent the basket contains,
    minus items already in the basket, sorted ascending; ``[]`` when none applies.

    Rules are first grouped by antecedent. Each antecedent is keyed by one of
    its items (the rarest when ``item_freq`` is given, else the first), and
    each basket item meets only the antecedents keyed on it, so common items
    such as the shopping bag meet few of them. Containment of the other items
    is a chain of ``array_contains`` tests, one per antecedent position, which
    stays in generated code. Where Spark broadcasts the antecedent table,
    baskets are not shuffled for the match, and regrouping by the basket key reuses
    their partitioning.
    """
    by_antecedent = rules.groupBy("antecedent").agg(F.collect_set("consequent").alias("_then"))
    if item_freq is not None:
        keyed = key_by_rarest_item(by_antecedent, item_freq)
    else:
        keyed = by_antecedent.withColumn("_key", F.col("antecedent")[0])
    keyed = keyed.select("_key", "antecedent", "_then")
    longest = keyed.agg(F.max(F.size("antecedent"))).first()[0] or 0
    contained = F.lit(True)
    for i in range(longest):
        contained = contained & F.coalesce(F.array_contains("items", F.get("antecedent", i)), F.lit(True))
    exploded = baskets.select(key, "items", F.explode("items").alias("_key"))
    hits = (
        exploded.join(keyed, "_key")
        .where(contained)
        .groupBy(key)
        .agg(F.array_distinct(F.flatten(F.collect_list("_then"))).alias("_then"))
    )
    out = baskets.join(hits, key, "left")
    prediction = F.sort_array(F.array_except(F.coalesce("_then", F.array().cast("array<string>")), F.col("items")))
    return out.withColumn("prediction", prediction).drop("_then")


def _cut(df: DataFrame) -> DataFrame:
    """Materialises a level in the checkpoint directory, cutting lineage between levels."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def mine_by_group(
    baskets: DataFrame,
    group: Sequence[str],
    key: str,
    min_count: Column,
    max_size: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Frequent itemsets of every group's baskets, each group with its own threshold.

    ``baskets`` has the group columns, ``key`` and ``items`` (distinct,
    sorted). ``min_count`` is an expression over the group's basket count
    ``n_baskets``. Returns (itemsets with group, items, freq) and the per-group
    basket counts. The baskets are checkpointed first, so every level reads
    them from the checkpoint instead of recomputing their lineage.
    """
    g = list(group)
    if not g:
        baskets = baskets.withColumn("_all", F.lit(0))
        g = ["_all"]
    baskets = _cut(baskets.select(*g, key, "items"))
    sizes = baskets.groupBy(*g).agg(F.count(F.lit(1)).alias("n_baskets"))
    thresholds = sizes.select(*g, "n_baskets", min_count.alias("min_count"))
    thresholds = _cut(thresholds)

    items = baskets.select(*g, key, F.explode("items").alias("item"))
    single = (
        items.groupBy(*g, "item").agg(F.count(F.lit(1)).alias("freq"))
        .join(thresholds, g)
        .where(F.col("freq") >= F.col("min_count"))
        .select(*g, F.array("item").alias("items"), "freq")
    )
    single = _cut(single)
    frequent_items = _cut(items.join(single.select(*g, F.col("items")[0].alias("item")), [*g, "item"], "left_semi"))

    levels = [single]
    occ = frequent_items.select(*g, key, F.array("item").alias("items"), F.col("item").alias("last"))
    size = 1
    while max_size is None or size < max_size:
        ext = _cut(
            occ.join(frequent_items.withColumnRenamed("item", "_next"), [*g, key])
            .where(F.col("_next") > F.col("last"))
            .select(*g, key, F.concat("items", F.array("_next")).alias("items"), F.col("_next").alias("last"))
        )
        counted = (
            ext.groupBy(*g, "items").agg(F.count(F.lit(1)).alias("freq"))
            .join(thresholds, g)
            .where(F.col("freq") >= F.col("min_count"))
            .select(*g, "items", "freq")
        )
        counted = _cut(counted)
        if counted.isEmpty():
            break
        levels.append(counted)
        occ = _cut(ext.join(counted.select(*g, "items"), [*g, "items"], "left_semi"))
        size += 1

    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    if g == ["_all"]:
        return out.drop("_all"), sizes.drop("_all")
    return out, sizes


def rules_from_itemsets(
    itemsets: DataFrame, sizes: DataFrame, group: Sequence[str], min_confidence: float
) -> DataFrame:
    """Single-consequent rules X => y with confidence freq(X+y)/freq(X) and support freq(X+y)/N."""
    g = list(group)
    cand = itemsets.where(F.size("items") >= 2).select(
        *g, F.col("freq").alias("freq_xy"), F.explode("items").alias("consequent"), "items"
    ).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    base = itemsets.select(*g, F.col("items").alias("antecedent"), F.col("freq").alias("freq_x"))
    rules = cand.join(base, [*g, "antecedent"]).withColumn("confidence", F.col("freq_xy") / F.col("freq_x"))
    rules = rules.where(F.col("confidence") >= min_confidence)
    if g:
        rules = rules.join(sizes, g)
        n_baskets = F.col("n_baskets")
    else:
        n_baskets = F.lit(sizes.first()["n_baskets"])
    return rules.select(
        *g, "antecedent", "consequent", "confidence", (F.col("freq_xy") / n_baskets).alias("support"),
    )
