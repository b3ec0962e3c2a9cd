"""Training channels: headerless numeric CSV, target first, -1 for missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiplake import fs
from tiplake.schemas import CHANNEL_COLUMNS, FEATURES, TARGET

__all__ = ["CHANNEL_COLUMNS", "CHANNEL_SCHEMA", "channel_rows", "export_channel", "read_channel"]

SENTINEL = -1.0
CHANNEL_SCHEMA = T.StructType([T.StructField(c, T.FloatType()) for c in CHANNEL_COLUMNS])


class TargetNotEmpty(RuntimeError):
    pass


def channel_rows(features: DataFrame) -> DataFrame:
    """Target then the 16 features as 32-bit floats, NULL as -1."""
    return features.select(*[F.coalesce(F.col(c).cast("float"), F.lit(SENTINEL).cast("float")).alias(c)
                             for c in CHANNEL_COLUMNS])


def export_channel(features: DataFrame, path: str) -> None:
    """Write one channel as uncompressed headerless CSV; refuse a folder that
    already holds data files (an empty or absent folder is accepted)."""
    spark = features.sparkSession
    if fs.has_data_files(spark, path):
        raise TargetNotEmpty(f"channel target {path} is not empty")
    (channel_rows(features).write.mode("append").option("header", False)
     .option("compression", "none").csv(path))


def read_channel(spark: SparkSession, path: str, split_from_folder: bool = True, max_rows: int = 0) -> DataFrame:
    """Read channel files below ``path`` recursively (dot files are skipped),
    features back to double with -1 turned into missing; the target is kept.
    ``max_rows`` > 0 keeps only that many rows (a smoke-test subset); 0 reads all."""
    raw = (spark.read.schema(CHANNEL_SCHEMA).option("header", False).option("recursiveFileLookup", True)
           .csv(path))
    if max_rows:
        raw = raw.limit(max_rows)
    cols = [F.col(TARGET).cast("double").alias(TARGET)] + [
        F.when(F.col(c) == SENTINEL, F.lit(None).cast("double")).otherwise(F.col(c).cast("double")).alias(c)
        for c in FEATURES]
    if split_from_folder:
        split = F.regexp_extract(F.input_file_name(), r"/([^/]+)/[^/]+$", 1)
        return raw.select(split.alias("split"), *cols)
    return raw.select(*cols)
