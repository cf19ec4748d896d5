"""Turnover reports: revisions by late orders, and grades of products.

For revisions, headers and lines are kept in tables bucketed by order id. Both have the same number of
buckets, so whatever joins or groups them by order reads matching buckets and moves no rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.running import totals_above
from ledgerline.plans.retail import (
    RetailTables, arrived_headers, live_headers, live_products, order_time_columns, sale_lines,
)
from ledgerline.session import new_version
from ledgerline.sources.files import save_bucketed_table

# Days after a sales day until its turnover is reported again.
REVISED_AFTER = 7
MONEY = "decimal(28,2)"
# Shares of turnover at which grades A and B end.
A_SHARE, B_SHARE = 0.8, 0.95


def bucket_by_order(tables: RetailTables) -> RetailTables:
    """``tables`` with headers and lines saved as catalog tables in buckets of order ids.

    There are as many buckets as the session has shuffle partitions, the size it is tuned for.
    A rerun replaces the catalog tables; results of earlier runs keep their own files.
    """
    spark = tables.headers.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def save(df: DataFrame, name: str) -> DataFrame:
        return save_bucketed_table(
            df, name, buckets, ["TML_NUM_ID"], sort_by=["TML_NUM_ID"], path=new_version(spark, "tables", name)
        )

    return replace(
        tables, headers=save(tables.headers, "headers_by_order"), lines=save(tables.lines, "lines_by_order")
    )


def turnover_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and sales day, the turnover known at its end, a week later and finally."""
    return turnover_revisions_of(bucket_by_order(RetailTables.load(spark, folder)))


def turnover_revisions_of(tables: RetailTables) -> DataFrame:
    """``turnover_revisions`` over any retail tables.

    An order counts from the day on which its header reached the database. ``late_orders`` are
    those that came after their sales day, and ``complete_at`` is the last arrival.
    """
    headers = order_time_columns(arrived_headers(tables)).where(F.col("order_pdate").isNotNull()).select(
        "TML_NUM_ID", "SUB_UNIT_NUM_ID", F.to_date("order_pdate").alias("day"), "CREATE_DTME"
    )
    sold = (
        sale_lines(tables).select("TML_NUM_ID", "ITEM_NUM_ID", "f_amount")
        .join(headers, "TML_NUM_ID")
        .join(live_products(tables).select("ITEM_NUM_ID"), "ITEM_NUM_ID")
    )
    orders = sold.groupBy("TML_NUM_ID", "SUB_UNIT_NUM_ID", "day", "CREATE_DTME").agg(F.sum("f_amount").alias("amount"))
    delay = F.date_diff(F.to_date("CREATE_DTME"), "day")
    return orders.groupBy("SUB_UNIT_NUM_ID", "day").agg(
        F.sum(F.when(delay <= 0, F.col("amount"))).alias("first_amount"),
        F.sum(F.when(delay <= REVISED_AFTER, F.col("amount"))).alias("week_amount"),
        F.sum("amount").alias("final_amount"),
        F.count(F.when(delay > 0, 1)).alias("late_orders"),
        F.max("CREATE_DTME").alias("complete_at"),
    )


def item_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every live product graded A, B or C by turnover, beside the product master's grade."""
    return item_grades_of(RetailTables.load(spark, folder))


def item_grades_of(tables: RetailTables) -> DataFrame:
    """``item_grades`` over any retail tables.

    Products are taken from the largest turnover down: those before which less than 80% of the
    whole turnover lies get an A, up to 95% a B, the others and all without turnover a C.
    Products with equal turnover get the same grade.
    """
    sold = sale_lines(tables).join(live_headers(tables).select("TML_NUM_ID"), "TML_NUM_ID")
    amounts = sold.groupBy("ITEM_NUM_ID").agg(F.round(F.sum("f_amount"), 2).cast(MONEY).alias("amount"))
    products = live_products(tables).select("ITEM_NUM_ID", "ITEM_GRADE").join(amounts, "ITEM_NUM_ID", "left")
    products = products.withColumn("amount", F.greatest("amount", F.lit(0).cast(MONEY)))
    share = F.col("above").cast("double") / F.nullif(F.col("total").cast("double"), F.lit(0.0))
    graded = products.join(totals_above(products, "amount"), "amount").withColumn("share_above", share)
    grade = F.when((F.col("amount") > 0) & (F.col("share_above") < A_SHARE), "A").when(
        (F.col("amount") > 0) & (F.col("share_above") < B_SHARE), "B").otherwise("C")
    return graded.select(
        "ITEM_NUM_ID", "ITEM_GRADE", F.col("amount").cast("double"), "share_above", grade.alias("grade"),
        (~grade.eqNullSafe(F.col("ITEM_GRADE"))).alias("differs"),
    )
