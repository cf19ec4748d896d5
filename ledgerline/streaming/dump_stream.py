"""Staging dump script files continuously as they land in a folder.

Files are read line by line, in as many pieces as their size calls for, and staged by the
same expressions as the batch job. A micro-batch holds whole files, so lines are numbered
within it. Each micro-batch writes its accepted records and rejects into folders named by
batch id, overwriting on replay, so a restart after a failure never loses or duplicates a
line. Progress is kept in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources import dump_files, dumps


def _write_batch(out_dir: str, root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = dumps.stage(dump_files.number_lines(batch, root))
        parsed.accepted.write.mode("overwrite").parquet(f"{out_dir}/staged/batch={batch_id}")
        parsed.rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")

    return write


def start_dump_stream(
    spark: SparkSession,
    watch_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts staging every file that appears in ``watch_dir``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps watching. Restarting with the same ``checkpoint_dir``
    resumes after the last committed batch.
    """
    dumps.enable_legacy_charsets(spark)
    lines = dump_files.raw_lines(spark.readStream, watch_dir)
    writer = lines.writeStream.foreachBatch(_write_batch(out_dir, watch_dir))
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_staged_stream(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejects written so far by the stream."""
    schema = T.StructType([*dumps.STAGED_SCHEMA.fields, T.StructField("batch", T.LongType())])
    staged = spark.read.schema(schema).parquet(f"{out_dir}/staged")
    rejects = spark.read.parquet(f"{out_dir}/rejects")
    return staged.select(*dumps.STAGED_COLUMNS), rejects.drop("batch")
