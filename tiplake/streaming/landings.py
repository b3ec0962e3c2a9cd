"""Streaming footer statistics of newly landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiplake.sources.footers import footer_stats
from tiplake.streaming.common import run_until_caught_up

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def monitor_landings(spark: SparkSession, root: str, sink: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Footer statistics for each file that lands below ``root``.

    Only paths and lengths are listed (file contents are never read); the
    footers are read on executors.  The file source remembers the files it
    has seen in the checkpoint and the Parquet sink commits each batch once,
    so every file is reported once across stops and restarts; a corrupt file
    gives an ERROR row and the stream goes on.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", True))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(root).select("path", "length")
    stats = footer_stats(files, root)
    run_until_caught_up(stats.writeStream.format("parquet").option("path", sink)
                        .option("checkpointLocation", checkpoint))
    return spark.read.parquet(sink)
