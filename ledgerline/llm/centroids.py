"""K-means clustering of embedding vectors in exact integers.

Components are turned into integers, so results don't depend on the order of additions.
The nearest centroid is found by a progressive search: the Walsh-Hadamard transform keeps
distances (times the number of components) and gathers most of a vector's energy in few
coefficients. Squared differences are added up from coarse to fine coefficients, and a
centroid whose sum exceeds the whole distance of another one is out of the race.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import fresh_path, materialized, read_table

# Components of a vector, a power of two.
SIZE = 64
# Integers that a component of 1.0 is divided into.
SCALE = 256
# Largest integer component; distances between any such vectors fit 64 bits, also after the transform.
LARGEST = 1 << 24
CENTROIDS = 40
ROUNDS = 5
# Coefficients summed after each step of the search.
STEPS = (4, 8, 16, 32, SIZE)
# Vectors searched together, which bounds a task's memory.
TOGETHER = 1 << 13


def hadamard(size: int = SIZE) -> np.ndarray:
    """The Walsh-Hadamard matrix with its rows from coarse to fine, by their number of sign changes."""
    matrix = np.ones((1, 1), dtype="int64")
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    changes = (np.diff(matrix, axis=1) != 0).sum(axis=1)
    return matrix[np.argsort(changes)]


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Components as integers: the floor of ``SCALE`` times each, at most ``LARGEST`` in size."""
    return np.clip(np.floor(values.astype("float64") * SCALE), -LARGEST, LARGEST).astype("int64")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each integer vector, the first of equally near ones, and its squared distance."""
    transform = hadamard(vectors.shape[1]).T
    mine, theirs = vectors @ transform, centroids @ transform

    def added(rows: np.ndarray, columns: np.ndarray, start: int, end: int) -> np.ndarray:
        return np.square(mine[rows, start:end] - theirs[columns, start:end]).sum(axis=1)

    every = np.arange(len(vectors))
    rows, columns = np.repeat(every, len(centroids)), np.tile(np.arange(len(centroids)), len(vectors))
    total = added(rows, columns, 0, STEPS[0])
    # The whole distance to the centroid that leads after the first step is the one to beat.
    leader = total.reshape(-1, len(centroids)).argmin(axis=1)
    bound = added(every, leader, 0, SIZE)
    for start, end in zip(STEPS, STEPS[1:]):
        left = total <= bound[rows]
        rows, columns = rows[left], columns[left]
        total = total[left] + added(rows, columns, start, end)
    # Sorted by vector, then distance, then number: the first of each vector wins.
    order = np.lexsort((columns, total, rows))
    first = order[np.unique(rows[order], return_index=True)[1]]
    return columns[first], total[first] // SIZE


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Keys and integer vectors of at most ``TOGETHER`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            yield part.column(0), whole_numbers(part.column(1).flatten().to_numpy(zero_copy_only=False)).reshape(-1, SIZE)


@dataclass
class Clustering:
    """``assigned`` has the key, ``cluster`` and squared ``distance`` of every vector; ``centroids`` one row per cluster."""

    centroids: np.ndarray
    assigned: DataFrame


def usable(vector: Column) -> Column:
    """Whether a vector has exactly ``SIZE`` components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == SIZE) & finite, F.lit(False))


def _first_centroids(vectors: DataFrame, count: int, salt: str) -> np.ndarray:
    """The vectors whose salted keys have the smallest hashes, which is a random choice that never changes."""
    rank = F.sha2(F.concat(F.lit(salt), F.col("key").cast("string")), 256)
    chosen = vectors.orderBy(rank.asc_nulls_last(), "vector").limit(count).collect()
    return whole_numbers(np.array([row["vector"] for row in chosen], dtype="float64").reshape(-1, SIZE))


def _moved(vectors: DataFrame, sent: Broadcast) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; unused ones stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = sent.value
        total = np.zeros((len(centroids), SIZE + 1), dtype="int64")
        for _, block in _batches(batches):
            cluster, _ = nearest(block, centroids)
            np.add.at(total, cluster, np.pad(block, ((0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["cluster", "sums"]
        )

    parts = vectors.select("key", "vector").mapInArrow(sums, "cluster int, sums array<bigint>")
    places = parts.select("cluster", F.posexplode("sums").alias("place", "part"))
    # At most one row per centroid and component reaches the driver.
    added = places.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    count = {row["cluster"]: int(row["total"]) for row in added if row["place"] == SIZE}
    centroids = sent.value.copy()
    for row in added:
        if row["place"] < SIZE:
            centroids[row["cluster"], row["place"]] = int(row["total"]) // count[row["cluster"]]
    return centroids


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
    count: int = CENTROIDS, rounds: int = ROUNDS, salt: str = "2:",
) -> Clustering:
    """Groups vectors around ``count`` centroids by ``rounds`` of k-means.

    Every round reads the vectors once and sends on one row of sums per task and centroid, so
    a cluster may hold any share of them. The result is the same for any partitioning.
    Vectors that are null, of another length, or have a null or infinite component are left
    out. Repeated rows are vectors of their own; those without a key become centroids last.
    Components beyond 65,536 count as that. With fewer vectors than ``count``, all of
    them are centroids. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    centroids = _first_centroids(kept, count, salt)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(kept, spark.sparkContext.broadcast(centroids))
    sent = spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, block in _batches(batches):
            cluster, distance = nearest(block, sent.value)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=["key", "cluster", "distance"]
            )

    schema = T.StructType([
        kept.schema["key"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())
    ])
    return Clustering(centroids, kept.mapInArrow(assign, schema).withColumnRenamed("key", key))


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from its centroid, and how tight the clusters are."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    assigned = materialized(found.assigned, fresh_path(spark, "clusters"))
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids.tolist())]
    # One row per centroid; sums too large for 64 bits are null.
    clusters = (
        assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread"))
        .join(spark.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster")
        .withColumn("all", F.sum("spread").over(Window.partitionBy()))
    )
    return assigned.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", F.col("spread").try_cast("bigint").alias("cluster_inertia"),
        F.col("all").try_cast("bigint").alias("inertia"), "centroid_sha256",
    )
