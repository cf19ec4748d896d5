"""Hourly inspection counts per station from a stream of inspection records.

Records arrive in upload order. A record uploaded more than two hours after
its inspection is late and left out, record by record, so the result does not
depend on how the stream is batched. Copies of a record (same INSP_ID) are
dropped by a stateful de-duplication whose state is bounded by an event-time
watermark of the same two hours: in upload order a kept record is never older
than the watermark. Each micro-batch then adds partial counts per station and
hour to the sink, in a folder named by batch id that a replay overwrites, so
counts are exactly-once; the final table sums the partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.times import micros_between

LATE_AFTER_US = 2 * 3600 * 1_000_000
# Event-time watermark bounding de-duplication state: the two-hour lateness
# rule plus one hour of slack for the zone-less to zoned conversion the
# watermark needs (a daylight-saving shift).
WATERMARK_DELAY = "3 hours"
WINDOW = "1 hour"
# Bytes of files that one micro-batch reads. Each batch has a fixed cost per state partition, so small files
# share one; the bound keeps the state of a batch, one entry per record, in memory.
BATCH_SIZE = 128 * 1024 * 1024


def on_time(records: DataFrame) -> DataFrame:
    """Records uploaded at most two hours after inspection."""
    return records.where(micros_between("INSPECT_TIME", "UPLOAD_TIME") <= LATE_AFTER_US)


def hourly_counts(records: DataFrame) -> DataFrame:
    """Per station and hour window of inspection time: records and fails (any case)."""
    fail = F.upper(F.col("RESULT")) == "FAIL"
    return records.groupBy("STATION", F.window("INSPECT_TIME", WINDOW).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(fail, 1)).alias("fails")
    )


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        hourly_counts(batch).write.mode("overwrite").parquet(f"{out_dir}/partials/batch={batch_id}")

    return write


def start_hourly_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Counts inspection records from Parquet files landing in ``source_dir``.

    A micro-batch takes ``files_per_batch`` files or, without it, files of ``BATCH_SIZE`` bytes together.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    stream = (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    deduped = (
        on_time(stream)
        .withColumn("_event", F.col("INSPECT_TIME").cast("timestamp"))
        .withWatermark("_event", WATERMARK_DELAY)
        .dropDuplicatesWithinWatermark(["INSP_ID"])
        .select("INSP_ID", "STATION", "INSPECT_TIME", "RESULT")
    )
    writer = deduped.writeStream.foreachBatch(_write_batch(out_dir)).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final counts: partial counts of all batches summed per station and hour."""
    partials = spark.read.parquet(f"{out_dir}/partials")
    return partials.groupBy("STATION", "window_start").agg(
        F.sum("records").cast("bigint").alias("records"), F.sum("fails").cast("bigint").alias("fails")
    )
