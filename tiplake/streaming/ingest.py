"""Streaming ingest of landed trip files into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiplake.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from tiplake.sources.trips import append_new_trips, read_raw_zone
from tiplake.streaming.common import file_stream, run_until_caught_up


def ingest_trip_stream(spark: SparkSession, folder: str, target: str, checkpoint: str, glob: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append each micro-batch's new trip ids to the raw zone.

    The write is idempotent: a batch replayed after a failure (written but
    not yet committed in the checkpoint) finds its trip ids already in the
    zone and appends nothing, so stops and restarts neither lose nor double
    a record.  Duplicate checks read only the landing months in the batch.
    """
    stream = file_stream(spark, folder, RAW_TRIP_SCHEMA, glob, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_trips(batch, target)

    run_until_caught_up(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return read_raw_zone(spark, target).select(*RAW_TRIP_COLUMNS)
