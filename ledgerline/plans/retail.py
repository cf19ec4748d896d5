"""Retail denormalisation: POS exports become nested sale-line documents.

A sale document is one live sale line with its order header, store, product,
the order's payments (``cashList``) and calendar fields parsed from the order
time. Downstream reports, basket mining and exports all start from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.json_columns import restore_documents
from ledgerline.functions.numbers import text_to_double
from ledgerline.functions.times import calendar_fields, oracle_time_parts, oracle_time_text
from ledgerline.operators.clean import keep_live_rows, keep_live_rows_numeric
from ledgerline.operators.nest import empty_if_null, first_per_key, nest_rows
from ledgerline.session import new_version, read_table
from ledgerline.sources.documents import KeyedDocumentTable, read_documents, write_documents

HEADER_FIELDS = [
    "TML_NUM_ID", "SUB_UNIT_NUM_ID", "DATA_SIGN", "VIP_TYPE", "TYPE_NUM_ID", "TRAN_TYPE_NUM_ID",
    "PRV_NUM_ID", "TENANT_NUM_ID", "SO_FROM_TYPE", "USR_NUM_ID", "VIP_NO", "CHANNEL_NUM_ID",
    "ORDER_DATE",
]
LINE_FIELDS = [
    "TML_NUM_ID", "ITEM_NUM_ID", "TENANT_NUM_ID", "DEDUCT_AMOUNT", "ITEM_NAME", "SALES_TYPE_NUM_ID",
    "F_AMOUNT", "QTY", "SIM_ITEM_NAME", "DATA_SIGN",
]
PRODUCT_FIELDS = [
    "ITEM_NUM_ID", "ITEM_NAME", "ITEMID", "ITEM_GRADE", "PTY_NUM_1", "PTY_NUM_2", "PTY_NUM_3",
    "TENANT_NUM_ID", "PURCHASE_TYPE_NUM_ID", "BRAND_ID", "DATA_SIGN",
]
STORE_FIELDS = ["SUB_UNIT_NUM_ID", "SUB_UNIT_NAME", "SUB_UNIT_TYPE", "DATA_SIGN"]
PAYMENT_FIELDS = ["RESERVED_NO", "PAY_TYPE_ID", "CASH_NUM_ID", "PAY_AMOUNT", "CASH_TYPE_NUM_ID", "DATA_SIGN"]
PAY_TYPE_FIELDS = ["PAY_TYPE_ID", "PAY_TYPE_NAME", "IS_REAL", "DATA_SIGN"]

# Text measures of a sale line and the numeric twin each one gets.
LINE_MEASURES = {"DEDUCT_AMOUNT": "deduct_amount", "F_AMOUNT": "f_amount", "QTY": "qty"}

CASH_ENTRY_FIELDS = [
    "CASH_NUM_ID", "RESERVED_NO", "PAY_TYPE_ID", "PAY_AMOUNT_raw", "pay_amount",
    "CASH_TYPE_NUM_ID", "DATA_SIGN", "PAY_TYPE_NAME", "IS_REAL",
]

DOCUMENT_COLUMNS = [
    "TML_LINE_ID", "TML_NUM_ID", "ITEM_NUM_ID", "SUB_UNIT_NUM_ID", "DATA_SIGN", "VIP_TYPE",
    "TYPE_NUM_ID", "TRAN_TYPE_NUM_ID", "PRV_NUM_ID", "TENANT_NUM_ID", "SO_FROM_TYPE", "USR_NUM_ID",
    "VIP_NO", "CHANNEL_NUM_ID", "ORDER_DATE", "SUB_UNIT_NAME", "SUB_UNIT_TYPE", "ITEM_NAME",
    "SALES_TYPE_NUM_ID", "SIM_ITEM_NAME", "DEDUCT_AMOUNT_raw", "F_AMOUNT_raw", "QTY_raw",
    "deduct_amount", "f_amount", "qty", "ITEMID", "ITEM_GRADE", "PTY_NUM_1", "PTY_NUM_2",
    "PTY_NUM_3", "PURCHASE_TYPE_NUM_ID", "BRAND_ID", "order_fdate", "order_pdate", "_exception",
    "f_year", "f_month", "f_day", "f_week", "f_hour", "cashList",
]

# Types of a document's columns that are not text.
DOCUMENT_TYPES = {
    "TML_LINE_ID": "bigint", "TML_NUM_ID": "bigint", "ITEM_NUM_ID": "bigint", "SUB_UNIT_NUM_ID": "bigint",
    "USR_NUM_ID": "bigint", "deduct_amount": "double", "f_amount": "double", "qty": "double",
    "order_pdate": "timestamp_ntz", "f_year": "int", "f_month": "int", "f_day": "int", "f_week": "int", "f_hour": "int",
    "cashList": "array<struct<CASH_NUM_ID:bigint,RESERVED_NO:bigint,PAY_TYPE_ID:bigint,PAY_AMOUNT_raw:string,"
                "pay_amount:double,CASH_TYPE_NUM_ID:string,DATA_SIGN:string,PAY_TYPE_NAME:string,IS_REAL:string>>",
}

RAW_MEASURES = ["DEDUCT_AMOUNT_raw", "F_AMOUNT_raw", "QTY_raw"]


@dataclass(frozen=True)
class RetailTables:
    """The six POS export tables."""

    headers: DataFrame
    lines: DataFrame
    products: DataFrame
    stores: DataFrame
    payments: DataFrame
    pay_types: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RetailTables:
        return cls(
            headers=read_table(spark, folder, "tml_hdr"),
            lines=read_table(spark, folder, "tml_dtl"),
            products=read_table(spark, folder, "product_basic"),
            stores=read_table(spark, folder, "sub_unit"),
            payments=read_table(spark, folder, "cash_dtl"),
            pay_types=read_table(spark, folder, "pay_type"),
        )


def order_time_columns(df: DataFrame, col: str = "ORDER_DATE") -> DataFrame:
    """Adds order_fdate, order_pdate, the calendar fields and ``bad_date``.

    ``bad_date`` is true for a well-formed Oracle time that is no real time
    (31 February), false for a real one and NULL when the text holds no Oracle
    time at all.
    """
    parts = oracle_time_parts(col)
    ts = parts["ts"]
    out = df.withColumns({"order_fdate": oracle_time_text(ts), "order_pdate": ts})
    out = out.withColumns(calendar_fields(F.col("order_pdate")))
    return out.withColumn("bad_date", ~parts["valid"])


def live_stores(t: RetailTables) -> DataFrame:
    return keep_live_rows_numeric(t.stores).select("SUB_UNIT_NUM_ID", "SUB_UNIT_NAME", "SUB_UNIT_TYPE")


def live_pay_types(t: RetailTables) -> DataFrame:
    return keep_live_rows(t.pay_types).select("PAY_TYPE_ID", "PAY_TYPE_NAME", "IS_REAL")


def live_products(t: RetailTables) -> DataFrame:
    return keep_live_rows(t.products).select(
        "ITEM_NUM_ID", "ITEMID", "ITEM_GRADE", "PTY_NUM_1", "PTY_NUM_2", "PTY_NUM_3",
        "PURCHASE_TYPE_NUM_ID", "BRAND_ID",
    )


def live_headers(t: RetailTables, stores: DataFrame | None = None) -> DataFrame:
    """Each order's earliest live header among those whose store is live, with the store's fields."""
    return arrived_headers(t, stores).drop("CREATE_DTME")


def arrived_headers(t: RetailTables, stores: DataFrame | None = None) -> DataFrame:
    """``live_headers`` with the time at which each header reached the database, ``CREATE_DTME``.

    Headers whose creation time is unknown come last. The earliest header is
    chosen first (a semi join checks for a live store); the store join comes
    after, so repeated store rows multiply matches as a join does.
    """
    stores = stores if stores is not None else live_stores(t)
    headers = (
        keep_live_rows(t.headers)
        .where(F.col("SUB_UNIT_NUM_ID").isNotNull())
        .select(*[c for c in HEADER_FIELDS if c not in ("DATA_SIGN", "TENANT_NUM_ID")], "CREATE_DTME")
        .join(stores.select("SUB_UNIT_NUM_ID"), "SUB_UNIT_NUM_ID", "left_semi")
    )
    first = first_per_key(headers, "TML_NUM_ID", [F.col("CREATE_DTME").asc_nulls_last()])
    return first.join(stores, "SUB_UNIT_NUM_ID")


def cash_lists(t: RetailTables, types: DataFrame | None = None) -> DataFrame:
    """Per order id, its live payments of a live payment type, ordered by CASH_NUM_ID.

    Ids held as text (staged dumps) are ordered by their numeric value. A payment type given
    several times makes as many entries of each payment; these are held as one with their
    number, ``times``, until ``write_out_payments`` repeats them.
    """
    types = types if types is not None else live_pay_types(t)
    types = types.groupBy(*types.columns).agg(F.count("*").cast("int").alias("times"))
    entry = [*CASH_ENTRY_FIELDS, "times"]
    pays = (
        keep_live_rows(t.payments)
        .where(F.col("RESERVED_NO").isNotNull())
        .join(types, "PAY_TYPE_ID")
        .withColumn("PAY_AMOUNT_raw", F.col("PAY_AMOUNT"))
        .withColumn("pay_amount", text_to_double("PAY_AMOUNT"))
    )
    if isinstance(pays.schema["CASH_NUM_ID"].dataType, T.StringType):
        by_number = F.col("CASH_NUM_ID").try_cast("decimal(38,0)")
        nested = nest_rows(pays, "RESERVED_NO", "cashList", entry, sort_key=by_number)
    else:
        nested = nest_rows(pays, "RESERVED_NO", "cashList", entry, sort_first="CASH_NUM_ID")
    return nested.withColumnRenamed("RESERVED_NO", "TML_NUM_ID")


def sale_lines(t: RetailTables) -> DataFrame:
    """Live lines with a key, raw measures kept as ``<NAME>_raw`` next to their doubles."""
    return with_numeric_measures(text_sale_lines(t))


def text_sale_lines(t: RetailTables) -> DataFrame:
    """Live lines with a key, measures only as text in ``<NAME>_raw``."""
    lines = keep_live_rows(t.lines).where(F.col("ITEM_NUM_ID").isNotNull())
    return lines.select("TML_LINE_ID", *[F.col(c).alias(f"{c}_raw" if c in LINE_MEASURES else c) for c in LINE_FIELDS])


def with_numeric_measures(lines: DataFrame) -> DataFrame:
    return lines.withColumns({num: text_to_double(f"{raw}_raw") for raw, num in LINE_MEASURES.items()})


def write_out_payments(docs: DataFrame) -> DataFrame:
    """``docs`` with every entry of ``cashList`` repeated as often as its ``times`` says."""
    def repeated(entry: Column) -> Column:
        return F.array_repeat(F.struct(*[entry[f].alias(f) for f in CASH_ENTRY_FIELDS]), entry["times"])

    return docs.withColumn("cashList", F.flatten(F.transform("cashList", repeated)))


def build_sale_documents(t: RetailTables) -> DataFrame:
    """One document per live sale line that joins a live product and a live order."""
    return write_out_payments(joined_documents(t))


def joined_documents(t: RetailTables) -> DataFrame:
    """The sale documents with equal entries of ``cashList`` held once, to be moved and sorted.

    Plan: products are joined first (Spark broadcasts a small side), then
    header and payments both on TML_NUM_ID, so those two joins share one hash
    partitioning of the lines. Measures are read as numbers after the joins,
    so lines travel with their texts only.
    """
    products, stores, types = live_products(t), live_stores(t), live_pay_types(t)
    headers = order_time_columns(live_headers(t, stores))
    headers = headers.withColumn(
        "_exception",
        F.when(F.col("bad_date"), F.concat(F.lit("unparseable order time: "), F.col("ORDER_DATE"))),
    ).drop("bad_date")
    payments = cash_lists(t, types)
    docs = (
        text_sale_lines(t)
        .join(products, "ITEM_NUM_ID")
        .join(headers, "TML_NUM_ID")
        .join(payments, "TML_NUM_ID", "left")
    )
    docs = with_numeric_measures(docs).withColumn("cashList", empty_if_null("cashList", payments, "cashList"))
    return docs.select(*DOCUMENT_COLUMNS)


def sale_documents_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Sale documents of the export tables in ``folder``, as a lazy DataFrame."""
    return build_sale_documents(RetailTables.load(spark, folder))


def write_document_collection(df: DataFrame, path: str, key: str) -> DataFrame:
    """Stores ``joined_documents`` as a collection keyed by ``key`` and returns the stored copy.

    A rerun overwrites the collection, so documents are replaced, never
    duplicated. Rows are clustered by key within files, which keeps Parquet
    min/max statistics tight for lookups by key. Repeated payments are written out after
    sorting, so they take no room in the sort.
    """
    write_documents(write_out_payments(df.sortWithinPartitions(key)), path)
    return read_documents(df.sparkSession, path)


def upsert_sale_documents(tables: RetailTables, target: KeyedDocumentTable) -> int:
    """Merges the documents of ``tables`` into ``target`` by line id; returns the table version.

    New lines are inserted and lines whose document changed (a new header,
    more payments) replaced; loading the same tables again changes nothing.
    """
    return target.merge(build_sale_documents(tables))


def sale_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the sale documents and writes them to the ``sale_documents`` collection."""
    docs = joined_documents(RetailTables.load(spark, folder))
    return write_document_collection(docs, new_version(spark, "collections", "sale_documents"), "TML_LINE_ID")


def slim_sale_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sale documents without the three top-level raw text measures, in a second collection."""
    slim = joined_documents(RetailTables.load(spark, folder)).drop(*RAW_MEASURES)
    return write_document_collection(slim, new_version(spark, "collections", "slim_sale_documents"), "TML_LINE_ID")


def order_time_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every header's order time parsed into a timestamp, its text and calendar fields."""
    hdr = read_table(spark, folder, "tml_hdr").select("TML_NUM_ID", "ORDER_DATE")
    return order_time_columns(hdr).select(
        "TML_NUM_ID", "ORDER_DATE", "order_fdate", "order_pdate",
        "f_year", "f_month", "f_day", "f_week", "f_hour", "bad_date",
    )


def restored_sale_documents(texts: DataFrame, col: str = "document") -> DataFrame:
    """Sale documents from JSON texts as a document store exports them, one row per text."""
    ddl = ", ".join(f"{name} {DOCUMENT_TYPES.get(name, 'string')}" for name in DOCUMENT_COLUMNS)
    return restore_documents(texts, col, T.StructType.fromDDL(ddl))
