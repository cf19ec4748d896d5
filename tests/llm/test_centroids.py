"""Centroid clustering against a plain version over all pairs."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ledgerline.llm import centroids


def plain_clusters(rows, count, rounds):
    kept = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in kept[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(middle))[::-1]

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[0], []).append(v)
        middle = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(middle)]
    return middle, sorted((str(i), *nearest(v)) for i, v in kept)


def test_clusters_equal_the_plain_version(spark):
    rng = random.Random(5)
    homes = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(homes)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(40)]  # copies, so that centroids tie
    rows += [(300, None), (301, []), (302, [0.1] * 63), (303, [0.1] * 63 + [None]), (304, [0.1] * 63 + [float("nan")]),
             (305, [0.1] * 63 + [float("inf")]), (None, [0.1] * 64), (None, [0.2] * 64), (7, [0.3] * 64), (7, [0.3] * 64), (8, [60000.0] * 64)]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, key string")
    found = centroids.cluster_vectors(frame.repartition(5), count=9, rounds=3)
    middle, assigned = plain_clusters(rows, 9, 3)
    assert found.centroids.tolist() == middle
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in found.assigned.collect()) == assigned


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64)], "vec_id long, embedding array<float>")
    assert [r["cluster"] for r in centroids.cluster_vectors(frame).assigned.collect()] == [0, 0]
    assert centroids.cluster_vectors(frame.limit(0)).assigned.count() == 0


def test_transform_keeps_distances():
    matrix = centroids.hadamard()
    assert (matrix @ matrix.T == 64 * np.eye(64)).all()
    assert (np.diff((np.diff(matrix, axis=1) != 0).sum(axis=1)) == 1).all()


def test_report_sums_up_clusters(spark, sf0001):
    rows = centroids.cluster_report(spark, sf0001).collect()
    assert len({r["vec_id"] for r in rows}) == len(rows) > 0
    for cluster in {r["cluster"] for r in rows}:
        mine = [r for r in rows if r["cluster"] == cluster]
        assert {r["cluster_inertia"] for r in mine} == {sum(r["distance"] for r in mine)}
        assert len({r["centroid_sha256"] for r in mine}) == 1
    assert {r["inertia"] for r in rows} == {sum(r["distance"] for r in rows)}
