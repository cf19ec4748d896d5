"""Restored documents, lost lines, demand forecasts and searches of staged records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.json_columns import restore_documents
from ledgerline.plans import reference_sql, reports, retail
from tests.oracle import assert_same_rows


def test_documents_are_restored_from_texts(spark):
    wanted = T.StructType.fromDDL(
        "id bigint, code string, amount double, at timestamp_ntz, note string, lines array<struct<n:int, tag:string, gone:double>>"
    )
    texts = [
        '{"id":9007199254740993,"code":"00","amount":0.1,"at":"2018-08-01T15:04:05.000","lines":[{"n":2},{"tag":" 购\\"物 ","n":1}]}',
        '{"lines":[],"amount":12,"Code":"other","extra":{"a":[1]}}', "{}", "no json", None, "[1]",
    ]
    texts.append(texts[0])
    rows = restore_documents(spark.createDataFrame([(t, 1) for t in texts], "doc string, id int"), "doc", wanted).collect()
    first = (9007199254740993, "00", 0.1, dt.datetime(2018, 8, 1, 15, 4, 5), None, [(2, None, None), (1, ' 购"物 ', None)])
    empty = (None,) * 6
    assert [tuple(r) for r in rows] == [first, (None, None, 12.0, None, None, []), empty, empty, empty, empty, first]
    none = restore_documents(spark.createDataFrame([("x",)], "doc string"), "doc", wanted)
    assert [tuple(r) for r in none.collect()] == [empty]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restored_sale_documents_equal_the_originals(spark, data_root, folder):
    source = str(data_root / folder)
    texts = retail.sale_documents_frame(spark, source).select(F.to_json(F.struct("*")).alias("document")).repartition(7)
    assert_same_rows(retail.restored_sale_documents(texts), reference_sql("sale_documents"), source, places=9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lost_lines_are_those_without_document(spark, data_root, folder):
    source = str(data_root / folder)
    lost = reports.lost_sale_lines(spark, source)
    n = assert_same_rows(lost, reference_sql("lost_sale_lines"), source)
    lines = spark.read.parquet(f"{source}/tml_dtl.parquet")
    documents = retail.sale_documents_frame(spark, source)
    assert 0 < n == lines.count() - documents.count()
    assert lost.join(documents, "TML_LINE_ID", "left_semi").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_match_sql(spark, data_root, folder):
    source = str(data_root / folder)
    assert assert_same_rows(reports.item_demand_forecast(spark, source), reference_sql("item_demand_forecast"), source) > 0


def test_forecast_is_the_mean_of_four_weekdays(spark):
    rows = [(1, 5, f"2018-09-{d:02d} 10:00:00", q) for d, q in [(3, 3.0), (10, 5.0), (16, 1.0), (16, -4.0)]] + [(1, 6, "2018-08-01 10:00:00", 9.0), (1, 7, None, 9.0)]
    docs = spark.createDataFrame(rows, "SUB_UNIT_NUM_ID long, ITEM_NUM_ID long, t string, qty double").withColumn(
        "order_pdate", F.col("t").cast("timestamp_ntz"))
    found = {r["day"].isoformat(): r["forecast"] for r in reports.item_demand_forecast_of(docs).collect()}
    assert found == {f"2018-09-{d}": {17: 2.0, 23: 0.25}.get(d, 0.0) for d in range(17, 24)}
    assert reports.item_demand_forecast_of(docs.limit(0)).count() == 0


def plain_search(rows, must, should):
    def holds(row, term):
        return (row["table_name"] if term[0] == "tableNam" else row["fields"].get(term[0])) == term[1]

    return {
        (r["file_name"], r["line_no"]) for r in rows
        if all(holds(r, t) for t in must) and (not should or any(holds(r, t) for t in should))
    }
