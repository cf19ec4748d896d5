from __future__ import annotations

from collections import Counter

from ledgerline.operators.sketches import heavy_hitters


def check_bounds(rows, got, share, error):
    true = Counter(v for v in rows if v is not None)
    total = sum(true.values())
    for v, c in true.items():
        if c >= share * total:
            assert v in got, (v, c)
        if c < (share - error) * total:
            assert v not in got, (v, c)
    for v, est in got.items():
        assert true[v] <= est <= true[v] + error * total, (v, est, true[v])


def test_skewed_values_across_many_tasks(spark):
    # One value holds a third of all rows; a long tail of values appears once or twice.
    rows = [7] * 20000 + [11] * 900 + [13] * 650 + list(range(1000, 31000)) + list(range(1000, 10000)) + [None] * 50
    df = spark.createDataFrame([(v,) for v in rows], "v long").repartition(16)
    got = {r.value: r.est for r in heavy_hitters(df, "v", 0.01, 0.001).collect()}
    check_bounds(rows, got, 0.01, 0.001)
    assert 7 in got and 11 in got


def test_small_summaries_still_bound_the_error(spark):
    rows = [i % 50 for i in range(5000)] + [3] * 400
    df = spark.createDataFrame([(v,) for v in rows], "v long").repartition(7)
    got = {r.value: r.est for r in heavy_hitters(df, "v", 0.05, 0.02).collect()}
    check_bounds(rows, got, 0.05, 0.02)
