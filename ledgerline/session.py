"""Session helpers: where jobs keep their outputs and how they open export tables.

Every job that must persist something (document collections, staged dumps,
models, stream progress) writes below one shared root: the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder lives on shared
storage, so outputs and checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = "ledgerline"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is created and registered as the checkpoint
    directory. On a cluster a missing setting is an error: a machine-local
    folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) so job outputs survive executor loss"
            )
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark_ctx = spark.sparkContext
    if not spark_ctx.getCheckpointDir():
        spark_ctx.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable location below the shared root for a named job output."""
    return "/".join([shared_root(spark), _PACKAGE_DIR, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A location below the shared root that no earlier run has used."""
    return output_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def new_version(spark: SparkSession, *parts: str) -> str:
    """A location for a new version of a named output.

    Versions already written stay as they are, so results of earlier runs, also over other
    folders, can still be read. ``latest_version`` finds the newest.
    """
    return output_path(spark, *parts, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}")


def latest_version(spark: SparkSession, *parts: str, table: str = "") -> str | None:
    """The newest finished version of a named output, or of ``table`` inside it; None if there is none."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    home = hadoop.Path(output_path(spark, *parts))
    files = home.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [str(status.getPath().getName()) for status in files.listStatus(home)] if files.exists(home) else []
    for name in sorted((n for n in found if n.startswith("version-")), reverse=True):
        path = "/".join([output_path(spark, *parts), name, *filter(None, [table])])
        if files.exists(hadoop.Path(path, "_SUCCESS")):
            return path
    return None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open one export table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow JVM charsets such as GBK in ``decode``/``encode``.

    Spark 4 restricts ``decode`` to a short list of Unicode charsets unless
    ``spark.sql.legacy.javaCharsets`` is on; with
    ``spark.sql.legacy.codingErrorAction`` on, malformed input becomes U+FFFD
    instead of failing the task. Both are read when the plan executes, so they
    stay set on the session.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def materialized(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the stored copy.

    Used where a result feeds several later steps: they read the stored files
    instead of recomputing the plan, and the lineage is cut, so losing an
    executor later never forces the upstream work to run again. With ``by``
    the rows are first hash-partitioned on that column into the session's
    shuffle partition count, so the stored copy is read back with that much
    parallelism however small the data is.
    """
    if by is not None:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), by)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
