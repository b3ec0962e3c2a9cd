"""Streaming error metric and alarm over the landing counter's logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiplake import fs
from tiplake.operators.logs import LANDING_GROUP, alarm_transitions, error_flag
from tiplake.streaming.common import file_stream, run_until_caught_up

APP_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("log_group", T.StringType()),
    T.StructField("log_stream", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("message", T.StringType()),
])


def count_errors(spark: SparkSession, folder: str, counts_path: str, checkpoint: str, glob: str | None = None,
                 files_per_batch: int | None = None, repeats_within: str | None = None) -> None:
    """Count the landing counter's error lines per minute as they arrive.

    The counts are state of the stream, kept in ``checkpoint``, so a run reads
    new files only. Minutes never leave the state: a line counts however late
    it comes, for one small row per minute with errors. The ids of error lines
    are kept as well, to count a repeated line once; ``repeats_within`` (such
    as ``7 days``) forgets them that long after arrival, and then leaves out
    lines that were underway for longer.

    Each batch appends the new counts of the minutes that it changed. Counts only
    rise, so a batch written twice after a failure does no harm."""
    fs.mkdirs(spark, counts_path)  # there may be nothing to count yet
    logs = file_stream(spark, folder, APP_LOG_SCHEMA, glob, files_per_batch)
    errors = logs.where((F.col("log_group") == LANDING_GROUP) & (error_flag() == 1)).select(
        "event_id", "ingested_at", F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("window_start"))
    if repeats_within:
        arrived = errors.withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
        errors = arrived.withWatermark("ingested_at", repeats_within).dropDuplicatesWithinWatermark(["event_id"])
    else:
        errors = errors.dropDuplicates(["event_id"])
    counts = errors.groupBy("window_start").agg(F.count(F.lit(1)).alias("errors"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(counts_path)

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))


def current_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Errors so far per minute that has any."""
    written = spark.read.schema("window_start timestamp_ntz, errors bigint").parquet(counts_path)
    return written.groupBy("window_start").agg(F.max("errors").alias("errors"))


def alarm_stream(spark: SparkSession, folder: str, counts_path: str, checkpoint: str, glob: str | None = None,
                 files_per_batch: int | None = None, repeats_within: str | None = None) -> DataFrame:
    """Count the error lines that have arrived since the last run and return all
    ALARM/OK transitions, as late lines have changed them."""
    count_errors(spark, folder, counts_path, checkpoint, glob, files_per_batch, repeats_within)
    return alarm_transitions(current_counts(spark, counts_path))
