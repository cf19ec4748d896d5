"""Sales reports over the sale documents, and data-quality checks on the raw exports.

Reports aggregate in stages so every shuffle carries pre-combined rows: lines
are first folded per order (documents arrive partitioned by order id, so this
step is nearly shuffle-free), then per report key. Hot keys such as the
busiest store or the shopping-bag item are absorbed by map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numbers import is_integer_zero, text_to_double
from ledgerline.operators.clean import cast_all, clean_table, keep_live_rows, keep_valid_keys, same_text
from ledgerline.operators.nest import first_per_key, nest_rows
from ledgerline.operators.sketches import heavy_hitters
from ledgerline.plans.retail import RetailTables, build_sale_documents, sale_documents_frame
from ledgerline.session import fresh_path, materialized, new_version, read_table

RETURN_SALES_TYPE = "2"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return sale_documents_frame(spark, folder)


def member_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per loyalty card: orders, lines, amount, first and last order time, stores visited."""
    return member_spend_of(_documents(spark, folder))


def member_spend_of(docs: DataFrame) -> DataFrame:
    """``member_spend`` over any sale documents (built here or read from a stored collection)."""
    docs = docs.where(F.col("VIP_NO").isNotNull())
    per_order = docs.groupBy("VIP_NO", "SUB_UNIT_NUM_ID", "TML_NUM_ID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("f_amount").alias("amount"),
        F.min("order_pdate").alias("first_order"),
        F.max("order_pdate").alias("last_order"),
    )
    per_store = per_order.groupBy("VIP_NO", "SUB_UNIT_NUM_ID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("amount").alias("amount"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
    return per_store.groupBy("VIP_NO").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("amount").alias("amount"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.count(F.lit(1)).alias("stores"),
    )


def item_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and day: lines, quantity, amount and return lines."""
    return item_daily_sales_of(_documents(spark, folder))


def item_daily_sales_of(docs: DataFrame) -> DataFrame:
    """``item_daily_sales`` over any sale documents."""
    docs = docs.where(F.col("order_pdate").isNotNull())
    return docs.groupBy("ITEM_NUM_ID", F.to_date("order_pdate").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("qty"),
        F.sum("f_amount").alias("amount"),
        F.count(F.when(F.col("SALES_TYPE_NUM_ID") == RETURN_SALES_TYPE, 1)).alias("return_lines"),
    )


def item_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quantity per store, product and day for the week after the last sales day."""
    return item_demand_forecast_of(_documents(spark, folder))


FORECAST_WEEKS = 4


def item_demand_forecast_of(docs: DataFrame) -> DataFrame:
    """``item_demand_forecast`` over any sale documents.

    A day's forecast is the mean quantity of the same weekday in the last four weeks, days
    without sales counting 0. Returns and lines without a readable quantity or time are left
    out. Sales are folded per store, product and day and stored first: the last day must be
    known before the weeks can be told apart.
    """
    sold = docs.where(F.col("order_pdate").isNotNull() & (F.col("qty") > 0))
    daily = materialized(
        sold.groupBy("SUB_UNIT_NUM_ID", "ITEM_NUM_ID", F.to_date("order_pdate").alias("day")).agg(F.sum("qty").alias("qty")),
        fresh_path(docs.sparkSession, "scores", "daily_demand"),
    )
    last = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    age = F.date_diff(last, "day")
    weekdays = [F.sum(F.when((age + ahead) % 7 == 0, F.col("qty")).otherwise(0.0)) / FORECAST_WEEKS for ahead in range(1, 8)]
    pairs = daily.where(age < 7 * FORECAST_WEEKS).groupBy("SUB_UNIT_NUM_ID", "ITEM_NUM_ID").agg(
        *[total.alias(f"day{i}") for i, total in enumerate(weekdays)]
    )
    week = F.posexplode(F.array(*[f"day{i}" for i in range(7)])).alias("ahead", "forecast")
    return pairs.select("SUB_UNIT_NUM_ID", "ITEM_NUM_ID", week).select(
        "SUB_UNIT_NUM_ID", "ITEM_NUM_ID", F.date_add(last, F.col("ahead") + 1).alias("day"), "forecast"
    )


def hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of week (Sunday 1) and hour: lines, distinct orders, quantity and amount."""
    return hourly_sales_of(_documents(spark, folder))


def hourly_sales_of(docs: DataFrame) -> DataFrame:
    """``hourly_sales`` over any sale documents."""
    docs = docs.where(F.col("f_week").isNotNull() & F.col("f_hour").isNotNull())
    per_order = docs.groupBy("f_week", "f_hour", "TML_NUM_ID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"), F.sum("f_amount").alias("amount")
    )
    return per_order.groupBy("f_week", "f_hour").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").alias("qty"),
        F.sum("amount").alias("amount"),
    )


def daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and calendar day: orders, lines, amount, discount and return lines."""
    return daily_store_sales_of(_documents(spark, folder))


def daily_store_sales_of(docs: DataFrame) -> DataFrame:
    """``daily_store_sales`` over any sale documents.

    The store name is part of the grouping key (a store has one name), which
    keeps every aggregation buffer fixed-width so Spark aggregates by hashing.
    """
    docs = docs.where(F.col("order_pdate").isNotNull())
    per_order = docs.groupBy(
        "SUB_UNIT_NUM_ID", "SUB_UNIT_NAME", F.to_date("order_pdate").alias("day"), "TML_NUM_ID"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("f_amount").alias("amount"),
        F.sum("deduct_amount").alias("deduct"),
        F.count(F.when(F.col("SALES_TYPE_NUM_ID") == RETURN_SALES_TYPE, 1)).alias("returns"),
    )
    out = per_order.groupBy("SUB_UNIT_NUM_ID", "SUB_UNIT_NAME", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("amount").alias("amount"),
        F.sum("deduct").alias("deduct"),
        F.sum("returns").cast("bigint").alias("returns"),
    )
    return out.select("SUB_UNIT_NUM_ID", "day", "SUB_UNIT_NAME", "orders", "lines", "amount", "deduct", "returns")


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment type: distinct payments, orders and amount of payments carried by documents.

    Documents repeat an order's payments on every line, so the payments are
    taken from the order ids that have documents (a semi join) instead of
    exploding ``cashList`` line by line. Rows sharing a CASH_NUM_ID are copies,
    so a row-level ``distinct`` counts each payment once, with hash aggregation.
    """
    t = RetailTables.load(spark, folder)
    order_ids = build_sale_documents(t).select("TML_NUM_ID").distinct()
    types = keep_live_rows(t.pay_types).select("PAY_TYPE_ID", "PAY_TYPE_NAME")
    pays = (
        keep_live_rows(t.payments)
        .where(F.col("RESERVED_NO").isNotNull())
        .join(types, "PAY_TYPE_ID")
        .join(order_ids, F.col("RESERVED_NO") == order_ids["TML_NUM_ID"], "left_semi")
        .select("CASH_NUM_ID", "RESERVED_NO", "PAY_TYPE_ID", "PAY_TYPE_NAME",
                text_to_double("PAY_AMOUNT").alias("pay_amount"))
        .distinct()
    )
    return _mix(pays)


def _mix(pays: DataFrame) -> DataFrame:
    """Per payment type (its name in the key: one name per type, so aggregation hashes)."""
    out = pays.groupBy("PAY_TYPE_ID", "PAY_TYPE_NAME").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("RESERVED_NO").alias("orders"),
        F.sum("pay_amount").alias("amount"),
    )
    return out.select("PAY_TYPE_ID", "PAY_TYPE_NAME", "payments", "orders", "amount")


def payment_mix_of(docs: DataFrame) -> DataFrame:
    """``payment_mix`` over any sale documents: entries of ``cashList``, each CASH_NUM_ID once.

    Documents of one order sit in the same partition after they are built, so
    most repeated entries are removed by the map-side part of the
    de-duplication before anything is shuffled.
    """
    entries = docs.select(F.explode("cashList").alias("c")).select(
        "c.CASH_NUM_ID", "c.RESERVED_NO", "c.PAY_TYPE_ID", "c.PAY_TYPE_NAME", "c.pay_amount"
    ).distinct()
    return _mix(entries)


def header_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One header per order id: the first to reach the database (earliest CREATE_DTME)."""
    hdr = read_table(spark, folder, "tml_hdr")
    return first_per_key(hdr, "TML_NUM_ID", ["CREATE_DTME"]).select(*hdr.columns)


PAYMENT_LIST_FIELDS = ["CASH_NUM_ID", "PAY_TYPE_ID", "PAY_AMOUNT", "CASH_TYPE_NUM_ID", "DATA_SIGN"]


def payment_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment of an order, flags ignored, as one list per order id (by CASH_NUM_ID)."""
    cash = read_table(spark, folder, "cash_dtl").where(F.col("RESERVED_NO").isNotNull())
    nested = nest_rows(cash, "RESERVED_NO", "payments", PAYMENT_LIST_FIELDS, sort_first="CASH_NUM_ID")
    return nested.select("RESERVED_NO", F.size("payments").cast("bigint").alias("n"), "payments")


# Export whitelists of the six POS tables, as the wide export lays them out.
EXPORT_HEADER_FIELDS = [
    "DATA_SIGN", "VIP_TYPE", "TYPE_NUM_ID", "TRAN_TYPE_NUM_ID", "PRV_NUM_ID", "TML_NUM_ID",
    "TENANT_NUM_ID", "SO_FROM_TYPE", "SUB_UNIT_NUM_ID", "USR_NUM_ID", "VIP_NO", "CHANNEL_NUM_ID",
    "ORDER_DATE",
]
EXPORT_LINE_FIELDS = [
    "TML_NUM_ID", "ITEM_NUM_ID", "TENANT_NUM_ID", "DEDUCT_AMOUNT", "ITEM_NAME", "SALES_TYPE_NUM_ID",
    "F_AMOUNT", "QTY", "SIM_ITEM_NAME",
]
EXPORT_PRODUCT_FIELDS = [
    "ITEM_NUM_ID", "ITEM_NAME", "ITEMID", "ITEM_GRADE", "PTY_NUM_1", "PTY_NUM_2", "PTY_NUM_3",
    "TENANT_NUM_ID", "PURCHASE_TYPE_NUM_ID", "BRAND_ID",
]
EXPORT_STORE_FIELDS = ["SUB_UNIT_NUM_ID", "SUB_UNIT_NAME", "SUB_UNIT_TYPE"]
EXPORT_PAYMENT_FIELDS = ["RESERVED_NO", "PAY_TYPE_ID", "CASH_NUM_ID", "PAY_AMOUNT", "CASH_TYPE_NUM_ID", "DATA_SIGN"]
EXPORT_PAY_TYPE_FIELDS = ["PAY_TYPE_ID", "PAY_TYPE_NAME", "IS_REAL"]


def clean_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header export: drop test rows, whitelist, fill missing text with 'null', all text."""
    return clean_table(read_table(spark, folder, "tml_hdr"), EXPORT_HEADER_FIELDS)


def _prefixed(df: DataFrame, prefix: str, taken: set[str]) -> DataFrame:
    """Renames columns already used by an earlier source to ``<prefix>_<name>``."""
    out = []
    for c in df.columns:
        name = c if c not in taken else f"{prefix}_{c}"
        taken.add(name)
        out.append(F.col(c).alias(name))
    return df.select(*out)


def sales_wide_table(t: RetailTables) -> DataFrame:
    """All whitelisted fields of the six cleaned tables, one row per combination of an order's
    header (with its store), line (with its product), header again, and payment (with its type).

    Every join but the dimension lookups is on the order id, so the four order-keyed inputs are
    each shuffled once and joined without further exchanges. Spark broadcasts the
    dimension tables where they are small. Ids that are numbers become text after the joins only.
    """
    hdr = keep_valid_keys(clean_table(t.headers, EXPORT_HEADER_FIELDS, keep_integers=True), "TML_NUM_ID")
    store = keep_valid_keys(clean_table(t.stores, EXPORT_STORE_FIELDS, keep_integers=True), "SUB_UNIT_NUM_ID")
    line = keep_valid_keys(clean_table(t.lines, EXPORT_LINE_FIELDS, keep_integers=True), "TML_NUM_ID", "ITEM_NUM_ID")
    product = keep_valid_keys(clean_table(t.products, EXPORT_PRODUCT_FIELDS, keep_integers=True), "ITEM_NUM_ID")
    pay = keep_valid_keys(clean_table(t.payments, EXPORT_PAYMENT_FIELDS, keep_integers=True), "RESERVED_NO", "PAY_TYPE_ID")
    pay_type = keep_valid_keys(clean_table(t.pay_types, EXPORT_PAY_TYPE_FIELDS, keep_integers=True), "PAY_TYPE_ID")

    taken: set[str] = set()
    h1 = _prefixed(hdr, "hdr", taken)
    s = _prefixed(store, "store", taken)
    ln = _prefixed(line, "dtl", taken)
    pr = _prefixed(product, "product", taken)
    h2 = _prefixed(hdr, "hdr2", taken)
    py = _prefixed(pay, "cash", taken)
    pt = _prefixed(pay_type, "paytype", taken)
    h1 = h1.join(s, same_text(h1, "SUB_UNIT_NUM_ID", s, "store_SUB_UNIT_NUM_ID"))
    ln = ln.join(pr, same_text(ln, "ITEM_NUM_ID", pr, "product_ITEM_NUM_ID"))
    py = py.join(pt, same_text(py, "PAY_TYPE_ID", pt, "paytype_PAY_TYPE_ID"))
    wide = (
        h1.join(ln, same_text(h1, "TML_NUM_ID", ln, "dtl_TML_NUM_ID"))
        .join(h2, same_text(h1, "TML_NUM_ID", h2, "hdr2_TML_NUM_ID"))
        .join(py, same_text(h1, "TML_NUM_ID", py, "RESERVED_NO"))
    )
    return cast_all(wide)


SALES_WIDE_COLUMNS = {
    "TML_NUM_ID": "TML_NUM_ID",
    "SUB_UNIT_NAME": "SUB_UNIT_NAME",
    "ITEM_NUM_ID": "ITEM_NUM_ID",
    "ITEM_NAME": "ITEM_NAME",
    "PTY_NUM_3": "PTY_NUM_3",
    "CASH_NUM_ID": "CASH_NUM_ID",
    "PAY_AMOUNT": "PAY_AMOUNT",
    "PAY_TYPE_NAME": "PAY_TYPE_NAME",
}


def sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the full wide table and returns its main columns, all text."""
    wide = sales_wide_table(RetailTables.load(spark, folder))
    path = new_version(spark, "tables", "sales_wide")
    wide.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(src).alias(name) for name, src in SALES_WIDE_COLUMNS.items()])


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of broken references between the POS tables, one row per kind of break."""
    t = RetailTables.load(spark, folder)

    def unmatched(df: DataFrame, key: str, keys: DataFrame, check: str) -> DataFrame:
        broken = df.select(key).join(keys, F.col(key) == F.col("_k"), "left_anti")
        return broken.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(check).alias("check"), "rows")

    def key_set(ref: DataFrame, ref_key: str) -> DataFrame:
        return ref.select(F.col(ref_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()

    items, types = key_set(t.products, "ITEM_NUM_ID"), key_set(t.pay_types, "PAY_TYPE_ID")
    stores = key_set(t.stores, "SUB_UNIT_NUM_ID")
    orders = key_set(t.headers, "TML_NUM_ID")
    parts = [
        unmatched(t.lines, "TML_NUM_ID", orders, "line_without_header"),
        unmatched(t.lines, "ITEM_NUM_ID", items, "line_unknown_item"),
        unmatched(t.payments, "RESERVED_NO", orders, "payment_without_order"),
        unmatched(t.payments, "PAY_TYPE_ID", types, "payment_unknown_type"),
        unmatched(t.headers, "SUB_UNIT_NUM_ID", stores, "header_unknown_store"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lost_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale line that gives no sale document, with the reason."""
    return lost_lines(RetailTables.load(spark, folder))


# What an order lacks, by how far its best header gets.
ORDER_LOSSES = ["header_flag", "no_store", "store_flag"]


def lost_lines(t: RetailTables) -> DataFrame:
    """Lines that ``build_sale_documents`` leaves out, with the first ``reason`` that holds.

    The line itself may not be live, then its product may be missing or not live, then the
    same is asked of its order's headers and their stores. Each order is reduced to how far
    its best header gets before it meets the lines.
    """
    live = F.coalesce(F.col("DATA_SIGN") == "0", F.lit(False))
    stores = t.stores.select("SUB_UNIT_NUM_ID", F.coalesce(is_integer_zero("DATA_SIGN"), F.lit(False)).alias("store_live"))
    stage = F.when(~live, 0).when(F.isnull("store_live"), 1).when(~F.col("store_live"), 2).otherwise(3)
    orders = t.headers.select("TML_NUM_ID", "SUB_UNIT_NUM_ID", "DATA_SIGN").join(stores, "SUB_UNIT_NUM_ID", "left").groupBy(
        "TML_NUM_ID"
    ).agg(F.max(stage).alias("stage"))
    products = t.products.groupBy("ITEM_NUM_ID").agg(F.max(live).alias("product_live"))
    lines = t.lines.select("TML_LINE_ID", "TML_NUM_ID", "ITEM_NUM_ID", "F_AMOUNT", live.alias("line_live"))
    reason = (
        F.when(~F.col("line_live"), "line_flag")
        .when(F.isnull("product_live"), "no_product")
        .when(~F.col("product_live"), "product_flag")
        .when(F.isnull("stage"), "no_header")
        .otherwise(F.get(F.array(*map(F.lit, ORDER_LOSSES)), F.col("stage")))
    )
    judged = lines.join(products, "ITEM_NUM_ID", "left").join(orders, "TML_NUM_ID", "left")
    return judged.select("TML_LINE_ID", "TML_NUM_ID", "ITEM_NUM_ID", "F_AMOUNT", reason.alias("reason")).where("reason is not null")


def duplicate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with two or more header rows: number of rows and of distinct versions."""
    hdr = read_table(spark, folder, "tml_hdr")
    versions = hdr.groupBy(*hdr.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("TML_NUM_ID")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def first_sale_lines(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first ``n`` sale lines by line id (a top-k, planned as per-partition top-k then merge)."""
    lines = read_table(spark, folder, "tml_dtl")
    return lines.orderBy("TML_LINE_ID").limit(n)


MEASURE_COLUMNS = ["QTY", "F_AMOUNT", "DEDUCT_AMOUNT"]


def measure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each text measure, in one scan."""
    lines = read_table(spark, folder, "tml_dtl")
    nums = lines.select(*[text_to_double(c).alias(c) for c in MEASURE_COLUMNS])
    aggs = []
    for c in MEASURE_COLUMNS:
        aggs += [
            F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
        ]
    one = nums.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
        )
        for c in MEASURE_COLUMNS
    ])
    return one.select(F.inline(rows))


def lines_qty_between(spark: SparkSession, folder: str, low: float = 10, high: float = 20) -> DataFrame:
    """Sale lines whose quantity lies in ``[low, high]``, selected through a SQL view."""
    read_table(spark, folder, "tml_dtl").createOrReplaceTempView("sale_lines")
    return spark.sql(
        """
        SELECT TML_LINE_ID, ITEM_NUM_ID, qty
        FROM (SELECT TML_LINE_ID, ITEM_NUM_ID,
                     CASE WHEN QTY RLIKE '^ *[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+) *\\\\z'
                          THEN try_cast(trim(QTY) AS DOUBLE) END AS qty
              FROM sale_lines)
        WHERE qty BETWEEN :low AND :high
        """,
        args={"low": low, "high": high},
    )


def store_name_labels(spark: SparkSession, folder: str, label: str = "Name: ") -> DataFrame:
    """Every store with its name prefixed by a fixed label (NULL name gives NULL)."""
    stores = read_table(spark, folder, "sub_unit")
    return stores.select("SUB_UNIT_NUM_ID", F.concat(F.lit(label), F.col("SUB_UNIT_NAME")).alias("label"))


def sql_on_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per sales type, by SQL directly over the sale-line Parquet file."""
    path = f"{folder.rstrip('/')}/tml_dtl.parquet"
    if "`" in path:
        raise ValueError("path must not contain backticks")
    return spark.sql(
        f"SELECT SALES_TYPE_NUM_ID, count(*) AS lines FROM parquet.`{path}` GROUP BY SALES_TYPE_NUM_ID"
    )


HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_ERROR = 0.001


def approx_item_popularity(
    spark: SparkSession, folder: str, share: float = HEAVY_HITTER_SHARE, error: float = HEAVY_HITTER_ERROR
) -> DataFrame:
    """Products on at least ``share`` of all sale lines, with estimated line counts.

    One pass with a bounded summary per task (``operators.sketches``):
    every product at or above the share is returned, each estimate is at most
    ``error`` of all lines above the true count, and only a bounded number of
    counters per task is shuffled, however many products there are.
    """
    lines = read_table(spark, folder, "tml_dtl")
    hits = heavy_hitters(lines, "ITEM_NUM_ID", share, error)
    return hits.select(F.col("value").alias("ITEM_NUM_ID"), F.col("est").alias("est_lines"))


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_vip_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct member cards per store, from a HyperLogLog++ sketch per store."""
    hdr = read_table(spark, folder, "tml_hdr").where(
        F.col("SUB_UNIT_NUM_ID").isNotNull() & F.col("VIP_NO").isNotNull()
    )
    return hdr.groupBy("SUB_UNIT_NUM_ID").agg(F.approx_count_distinct("VIP_NO", DISTINCT_RSD).alias("members"))


BALANCE_TOLERANCE = 0.005


def order_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per order with documents: line amount, discount, amount paid and whether they agree.

    ``paid`` sums the order's payments once (documents repeat them on every
    line). ``gap`` is paid minus line amount; ``balanced`` is true when the gap
    is under half a cent. NULL amounts are ignored; an order with no payment
    has ``paid`` NULL and is not balanced.
    """
    return order_balance_of(_documents(spark, folder))


def order_balance_of(docs: DataFrame) -> DataFrame:
    """``order_balance`` over any sale documents."""
    # Every document of an order carries the same cashList, so it joins the grouping key.
    per_order = docs.groupBy("TML_NUM_ID", F.col("cashList").alias("_cash")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("f_amount").alias("line_amount"),
        F.sum("deduct_amount").alias("deduct"),
    )
    paid = F.aggregate(
        F.filter("_cash", lambda c: c["pay_amount"].isNotNull()),
        F.lit(None).cast("double"),
        lambda acc, c: F.coalesce(acc, F.lit(0.0)) + c["pay_amount"],
    )
    out = per_order.withColumn("paid", paid).drop("_cash")
    gap = F.col("paid") - F.col("line_amount")
    return out.select(
        "TML_NUM_ID", "lines", "line_amount", "deduct", "paid", gap.alias("gap"),
        F.coalesce(F.abs(gap) < BALANCE_TOLERANCE, F.lit(False)).alias("balanced"),
    )


REPEAT_WINDOW_DAYS = 30


def member_repeat_rate(spark: SparkSession, folder: str, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per store of a member's first order: members, members who ordered again within ``days``, rate."""
    return member_repeat_rate_of(_documents(spark, folder), days)


def member_repeat_rate_of(docs: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """``member_repeat_rate`` over any sale documents.

    Orders are reduced to (card, order, time, store) first. A member's first
    order time and the next later order time come from two hash aggregations
    joined on the card, never from a list of a member's orders, so a card
    shared by a large share of orders stays spread over tasks. The first
    order's store is the smallest store id among orders at that first time.
    """
    orders = (
        docs.where(F.col("VIP_NO").isNotNull() & F.col("order_pdate").isNotNull())
        .groupBy("VIP_NO", "TML_NUM_ID")
        .agg(F.min("order_pdate").alias("t"), F.min("SUB_UNIT_NUM_ID").alias("store"))
    )
    first = orders.groupBy("VIP_NO").agg(F.min("t").alias("first_t"))
    with_first = orders.join(first, "VIP_NO")
    per_member = with_first.groupBy("VIP_NO", "first_t").agg(
        F.min(F.when(F.col("t") == F.col("first_t"), F.col("store"))).alias("store"),
        F.min(F.when(F.col("t") > F.col("first_t"), F.col("t"))).alias("next_t"),
    )
    within = F.col("next_t").isNotNull() & (F.col("next_t") <= F.col("first_t") + F.expr(f"INTERVAL {int(days)} DAYS"))
    out = per_member.groupBy(F.col("store").alias("SUB_UNIT_NUM_ID")).agg(
        F.count(F.lit(1)).alias("members"), F.count(F.when(within, 1)).alias("returned")
    )
    return out.withColumn("repeat_rate", F.col("returned") / F.col("members"))
