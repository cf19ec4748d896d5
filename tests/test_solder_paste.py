"""Clustering and sketch results checked with numpy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.plans import reference_sql
from ledgerline.plans import solder_paste as sp
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def points(spark, sf001):
    rows = sp.spi_feature_vectors(spark, sf001).collect()
    return {r.INSP_ID: np.array(r.features) for r in rows}, np.array([r.features for r in rows])


def python_points(spark, folder):
    import re

    num = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    pat = re.compile(rf"^ *{num} +{num} +{num} *\Z")
    out = []
    for r in spark.read.parquet(f"{folder}/inspection.parquet").collect():
        if r.STATION == "SPI" and r.READINGS is not None and pat.match(r.READINGS):
            out.append([float(x) for x in r.READINGS.split()])
    return np.array(out)


def test_points_match_python(spark, sf001, points):
    want = python_points(spark, sf001)
    got = points[1]
    assert got.shape == want.shape
    assert np.allclose(np.sort(got, axis=0), np.sort(want, axis=0))


def check_kmeans_laws(x, centers, sizes, cost):
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    assert sum(sizes) == len(x)
    for i, c in enumerate(centers):
        members = x[nearest == i]
        assert len(members) == sizes[i]
        if len(members):
            assert np.allclose(members.mean(axis=0), c, rtol=1e-3)
    assert cost == pytest.approx(d.min(axis=1).sum(), rel=1e-6)


def test_kmeans_laws(spark, sf001, points):
    rows = sorted(sp.spi_kmeans(spark, sf001).collect(), key=lambda r: r.cluster)
    assert [r.cluster for r in rows] == [0, 1]
    check_kmeans_laws(points[1], np.array([r.center for r in rows]), [r.size for r in rows], rows[0].cost)
    assert rows[0].cost == rows[1].cost


def test_assignment_is_nearest(spark, sf001):
    centers = np.array([r.center for r in sorted(sp.spi_kmeans(spark, sf001).collect(), key=lambda r: r.cluster)])
    for r in sp.spi_cluster_assign(spark, sf001).collect():
        d = ((centers - np.array(r.features)) ** 2).sum(axis=1)
        assert r.cluster == int(d.argmin())


def test_silhouette_matches_brute_force(spark, sf001):
    got = sp.spi_silhouette(spark, sf001).collect()[0].silhouette
    rows = sp.spi_cluster_assign(spark, sf001).collect()
    x = np.array([r.features for r in rows])
    lab = np.array([r.cluster for r in rows])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        n_own = own.sum()
        if n_own <= 1:
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = (b - a) / max(a, b)
    assert got == pytest.approx(s.mean(), rel=1e-9)


@pytest.mark.parametrize("table_set", ["odd", "sf0.001", "sf0.01"])
def test_k_sweep_laws(spark, data_root, table_set):
    folder = str(data_root / table_set)
    x = np.array([r["features"] for r in sp.spi_feature_vectors(spark, folder).collect()])
    rows = sp.spi_k_sweep(spark, folder).collect()
    assert [r.k for r in rows] == [2, 3, 4, 5, 6]
    for r in rows:
        centers = np.array(r.centers)
        assert len(centers) == r.k
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        sizes = [int((d.argmin(axis=1) == i).sum()) for i in range(r.k)]
        check_kmeans_laws(x, centers, sizes, r.cost)


def test_mixture_is_stationary(spark, sf001, points):
    x = points[1]
    comps = sp.spi_mixture(spark, sf001).collect()
    w = np.array([c.weight for c in comps])
    assert np.all(w > 0) and w.sum() == pytest.approx(1.0)
    dens = []
    for c in comps:
        mu, cov = np.array(c.mean), np.array(c.cov)
        assert np.allclose(cov, cov.T) and np.all(np.linalg.eigvalsh(cov) > 0)
        inv, det = np.linalg.inv(cov), np.linalg.det(cov)
        diff = x - mu
        dens.append(c.weight * np.exp(-0.5 * np.einsum("ij,jk,ik->i", diff, inv, diff)) / np.sqrt((2 * np.pi) ** 3 * det))
    dens = np.array(dens).T
    post = dens / dens.sum(axis=1, keepdims=True)
    for j, c in enumerate(comps):
        p = post[:, j]
        assert p.mean() == pytest.approx(c.weight, rel=1e-3)
        mu = (p[:, None] * x).sum(axis=0) / p.sum()
        assert np.allclose(mu, c.mean, rtol=1e-3)
        diff = x - mu
        cov = (p[:, None, None] * np.einsum("ij,ik->ijk", diff, diff)).sum(axis=0) / p.sum()
        assert np.allclose(cov, c.cov, rtol=1e-3, atol=1e-9)


def test_quantile_rank_error(spark, sf001):
    import collections

    vols = collections.defaultdict(list)
    for r in sp.spi_feature_vectors(spark, sf001).join(
        spark.read.parquet(f"{sf001}/inspection.parquet").select("INSP_ID", "MACHINE").distinct(), "INSP_ID"
    ).collect():
        vols[r.MACHINE].append(r.features[0])
    for r in sp.spi_reading_quantiles(spark, sf001).collect():
        v = sorted(vols[r.MACHINE])
        n = len(v)
        for p, q in ((0.01, r.q01), (0.5, r.q50), (0.99, r.q99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n


def test_libsvm_round_trip(spark, sf001):
    back = sorted((r.label, tuple(r.features)) for r in sp.libsvm_readings(spark, sf001).collect())
    pts = sp.spi_points(spark.read.parquet(f"{sf001}/inspection.parquet")).collect()
    want = sorted((1.0 if r.RESULT.upper() == "PASS" else 0.0, tuple(r.features)) for r in pts)
    assert back == want


@pytest.mark.parametrize("name", ["spi_feature_vectors", "libsvm_readings"])
def test_points_match_sql(spark, sf001, name):
    from ledgerline.plans import reference_sql
    from tests.oracle import assert_same_rows

    assert_same_rows(getattr(sp, name)(spark, sf001), reference_sql(name), sf001)


def test_defect_rate_takes_latest_reading_and_first_result(spark):
    from ledgerline.plans.solder_paste import defect_rate_by_volume

    rows = [
        (1, "SPI", "a", 1, "OK", "99 1 1"), (2, "SPI", "a", 2, "OK", " 74.99 1  1 "), (3, "SPI", "a", 3, "OK", "bad"),
        (4, "AOI", "a", 4, "fail", None), (5, "AOI", "a", 5, "PASS", None), (4, "AOI", "a", 4, "fail", None),
        (6, "SPI", "b", 1, "OK", "75.00 1 1"), (7, "AOI", "b", 1, None, None),
        (8, "SPI", "c", 1, "OK", "75 1 1"), (9, "AOI", "d", 1, "FAIL", None), (10, "SPI", None, 1, "OK", "75 1 1"),
        (11, "SPI", "e", 1, "OK", "-0.5 1 1"), (12, "AOI", "e", 1, "PASS", None),
    ]
    df = spark.createDataFrame(rows, "INSP_ID long, STATION string, sn string, t long, RESULT string, READINGS string")
    got = defect_rate_by_volume(df.selectExpr("*", "timestamp_seconds(t) as INSPECT_TIME")).collect()
    assert sorted(map(tuple, got)) == [(-5, 1, 0, 0.0), (70, 1, 1, 1.0), (75, 1, 0, 0.0)]


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_control_chart_matches_sql(spark, data_root, table_set):
    folder = str(data_root / table_set)
    assert assert_same_rows(sp.paste_control_chart(spark, folder), reference_sql("paste_control_chart"), folder, places=6)


def test_control_limits_of_few_readings(spark):
    from datetime import datetime

    # Made-up readings: one machine with a single reading a day, one with a day far off the others.
    rows = [(1, "A", 1, 90.0), (2, "A", 2, 99.0)]
    rows += [(10 * day + i, "B", day, 100.0 + i + (50 if day == 5 else 0)) for day in range(1, 6) for i in range(4)]
    df = spark.createDataFrame(
        [(i, "SPI", m, datetime(2018, 6, d), f" {v}  1 2 ") for i, m, d, v in rows] * 2,
        "INSP_ID long, STATION string, MACHINE string, INSPECT_TIME timestamp_ntz, READINGS string",
    )
    chart = {(r.MACHINE, r.day.day): r for r in sp.control_chart(df).collect()}
    assert chart["A", 1].lower is None and chart["A", 1].alarm is False
    assert chart["B", 5].alarm and chart["B", 5].readings == 4
