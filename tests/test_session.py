from __future__ import annotations

from ledgerline.session import fresh_path, materialized, output_path, shared_root


def test_outputs_live_below_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert output_path(spark, "a", "b") == f"{root}/ledgerline/a/b"
    assert fresh_path(spark, "x") != fresh_path(spark, "x")


def test_materialized_keeps_rows_and_spreads_them(spark):
    df = spark.range(100).withColumnRenamed("id", "k")
    back = materialized(df, fresh_path(spark, "tests", "m"), by="k")
    assert sorted(r.k for r in back.collect()) == list(range(100))


def test_delays_ignore_the_session_time_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from ledgerline.functions.times import micros_between

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Across the 2018-03-11 spring-forward change in that zone: wall-clock times, zone-less.
        start, end = dt.datetime(2018, 3, 11, 1, 30), dt.datetime(2018, 3, 11, 3, 30, 0, 250)
        df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
        got = df.select(micros_between("a", "b").alias("d")).first().d
        assert got == int((end - start).total_seconds() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
