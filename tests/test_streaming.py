"""Streaming jobs over files the tests land themselves, stopped and restarted in between."""

from __future__ import annotations

import datetime as dt
import os
from ledgerline.streaming import inspection_stream

# Made-up dump statements: GBK text, a quoted comma, a short value list, a comment and a CR line end.
FILE_A = [
    "Insert into TEMP_SUB_UNIT (SUB_UNIT_NUM_ID,SUB_UNIT_NAME,DATA_SIGN) values (1,'东湖,广场店','0');",
    "-- 注释",
    "Insert into TEMP_SUB_UNIT (SUB_UNIT_NUM_ID,SUB_UNIT_NAME,DATA_SIGN) values (2,'南京路店');",
]
FILE_B = [
    "Insert into TEMP_TML_HDR (TML_NUM_ID,ORDER_DATE) values (7,to_timestamp('01-8月 -18 03.04.05.000000000 下午','DD-MON-RR HH.MI.SS.FF AM'));\r",
    "",
    "commit;",
]


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(b"\n".join(s.encode("gbk") for s in lines) + b"\n")


def test_hourly_counts_ignore_batching_late_rows_and_copies(spark, tmp_path):
    base = dt.datetime(2018, 8, 1, 10, 0, 0)
    # Made-up inspection records, in upload order: a copy, a late upload and lower-case results.
    recs = [
        (1, "SPI", base, base + dt.timedelta(minutes=1), "PASS"),
        (1, "SPI", base, base + dt.timedelta(minutes=1), "PASS"),
        (2, "SPI", base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=31), "fail"),
        (3, "AOI", base + dt.timedelta(minutes=50), base + dt.timedelta(hours=3), "FAIL"),
        (4, "AOI", base + dt.timedelta(hours=2), base + dt.timedelta(hours=3, minutes=59), "PASS"),
        (5, "SPI", base + dt.timedelta(hours=5), base + dt.timedelta(hours=5, minutes=2), "FAIL"),
    ]
    schema = "INSP_ID long, STATION string, INSPECT_TIME timestamp_ntz, UPLOAD_TIME timestamp_ntz, RESULT string"
    source, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    st = spark.createDataFrame(recs, schema).schema
    for i, chunk in enumerate([recs[:2], recs[2:4], recs[4:]]):
        part = str(tmp_path / "src" / f"chunk={i}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            stamp = 1_500_000_000 + i
            os.utime(os.path.join(part, f), (stamp, stamp))
        inspection_stream.start_hourly_stream(spark, source, st, out, ckpt, available_now=True).awaitTermination()
    got = {(r.STATION, r.window_start): (r.records, r.fails) for r in inspection_stream.read_hourly_counts(spark, out).collect()}
    assert got == {
        ("SPI", base): (2, 1),
        ("AOI", base + dt.timedelta(hours=2)): (1, 0),
        ("SPI", base + dt.timedelta(hours=5)): (1, 1),
    }


def test_hourly_counts_do_not_depend_on_batch_size(spark, tmp_path):
    base = dt.datetime(2018, 9, 1, 8, 0, 0)
    # Made-up records spread over four hourly upload chunks; every record appears twice (copies).
    recs = [(i % 37, "AOI" if i % 2 else "SPI", base + dt.timedelta(minutes=7 * (i % 37)),
             base + dt.timedelta(minutes=7 * (i % 37) + 3), "FAIL" if i % 5 == 0 else "PASS") for i in range(74)]
    schema = "INSP_ID long, STATION string, INSPECT_TIME timestamp_ntz, UPLOAD_TIME timestamp_ntz, RESULT string"
    df = spark.createDataFrame(recs, schema)
    source = str(tmp_path / "src")
    for i in range(4):
        lo, hi = base + dt.timedelta(hours=i), base + dt.timedelta(hours=i + 1)
        part = f"{source}/chunk={i}"
        df.where((df.UPLOAD_TIME >= lo) & (df.UPLOAD_TIME < hi)).coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            os.utime(os.path.join(part, f), (1_600_000_000 + i, 1_600_000_000 + i))
    results = []
    for per_batch in (1, 3):
        out, ckpt = str(tmp_path / f"out{per_batch}"), str(tmp_path / f"ckpt{per_batch}")
        inspection_stream.start_hourly_stream(
            spark, source, df.schema, out, ckpt, available_now=True, files_per_batch=per_batch
        ).awaitTermination()
        results.append(sorted(map(tuple, inspection_stream.read_hourly_counts(spark, out).collect())))
    assert results[0] == results[1] and results[0]


def test_small_files_share_a_batch(spark, tmp_path):
    # Made-up inspection records in five small files.
    base = dt.datetime(2018, 9, 1, 8, 0, 0)
    schema = "INSP_ID long, STATION string, INSPECT_TIME timestamp_ntz, UPLOAD_TIME timestamp_ntz, RESULT string"
    df = spark.createDataFrame([(i, "SPI", base, base, "PASS") for i in range(50)], schema)
    source, out, ckpt = (str(tmp_path / name) for name in ("src", "out", "ckpt"))
    df.repartition(5).write.parquet(source)
    query = inspection_stream.start_hourly_stream(spark, source, df.schema, out, ckpt, available_now=True)
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [50]
    assert [tuple(r) for r in inspection_stream.read_hourly_counts(spark, out).collect()] == [("SPI", base, 50, 0)]
