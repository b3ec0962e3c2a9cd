"""Shared stages of the trip pipeline, written once per input folder.

A stage is built in a fresh folder and then renamed into place, so readers
only ever see a finished stage: a run that fails half-way, or a second run
racing the first, leaves at most an unused temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiplake import fs
from tiplake.operators import trips as ops
from tiplake.schemas import FEATURE_TABLE_COLUMNS, RAW_TRIP_COLUMNS
from tiplake.session import dataset_key, lake_path, table_path
from tiplake.sources.lake import register_external_table
from tiplake.sources.tables import database_for, is_complete, write_bucketed
from tiplake.sources.trips import append_new_trips, distinct_trips, read_raw_trips, read_raw_zone

BYTES_PER_PARTITION = 8_000_000

# What one task reads, and how many folders it writes side by side instead of
# sorting its rows by folder first. Values that a session was started with stay.
TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed scan of the landed trip files (copies included)."""
    return read_raw_trips(spark, table_path(source_dir, "trip_records"))


def db(spark: SparkSession, source_dir: str) -> str:
    return database_for(spark, dataset_key(spark, source_dir))


def stage_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Path of a stage. The session's shuffles get at least a partition for each
    8 MB of trip files, so that a task's share does not grow with the trips;
    adaptive execution joins those that turn out small, up to 16 MB."""
    started_with = spark.sparkContext.getConf()
    for setting, value in TASK_SETTINGS.items():
        if not started_with.contains(setting):
            spark.conf.set(setting, value)
    files = fs.listing(spark, table_path(source_dir, "trip_records"), depth=3)
    needed = sum(x.length for x in files if not x.is_folder) // BYTES_PER_PARTITION
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", needed)
    return lake_path(spark, source_dir, *parts)


def publish(spark: SparkSession, path: str, build: Callable[[str], None], rebuild: bool = False) -> str:
    """Build a stage at ``path`` unless it is already complete."""
    if rebuild or not is_complete(spark, path):
        tmp = f"{path}.tmp-{uuid.uuid4().hex[:12]}"
        build(tmp)
        if rebuild and fs.exists(spark, path):
            return tmp
        fs.rename(spark, tmp, path)
    return path


def raw_zone_path(spark: SparkSession, source_dir: str) -> str:
    def build(tmp: str) -> None:
        append_new_trips(raw_trips(spark, source_dir), tmp)
    return publish(spark, stage_path(spark, source_dir, "raw", "trips_once"), build)


def unique_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per trip id: the raw zone, de-duplicated once at landing, so
    queries over raw trips need no de-duplication shuffle of their own."""
    return read_raw_zone(spark, raw_zone_path(spark, source_dir)).select(*RAW_TRIP_COLUMNS)


def clean_table(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """The clean trip table in the processed zone, registered as ``<db>.clean_trips``."""
    def build(tmp: str) -> None:
        clean = ops.clean_trips(unique_raw(spark, source_dir), dedupe=False)
        clean.write.option("compression", "snappy").parquet(tmp)
    path = publish(spark, stage_path(spark, source_dir, "processed", "clean_trips"), build, rebuild)
    table = f"{db(spark, source_dir)}.clean_trips"
    if rebuild:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    register_external_table(spark, table, path, "parquet")
    return spark.table(table) if not rebuild else spark.read.parquet(path)


def partitioned_table(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """Clean trips by pickup year and month, two hash buckets per folder by pickup zone."""
    database = db(spark, source_dir)
    table = f"{database}.trips_by_month"
    final = stage_path(spark, source_dir, "processed", "trips_by_month")

    def build(tmp: str) -> None:
        staging = f"{database}.trips_by_month_{uuid.uuid4().hex[:8]}"
        write_bucketed(ops.with_year_month(clean_table(spark, source_dir)), tmp, staging,
                       ["year", "month"], "pulocationid", 2)
        spark.sql(f"DROP TABLE IF EXISTS {staging}")

    path = publish(spark, final, build, rebuild)
    if rebuild:
        table = f"{database}.trips_by_month_run"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields
                         if f.name not in ("year", "month"))
        spark.sql(f"CREATE TABLE {table} ({cols}, year int, month int) USING parquet "
                  f"PARTITIONED BY (year, month) CLUSTERED BY (pulocationid) INTO 2 BUCKETS LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def features_table(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """The feature table in the features zone, partitioned by split."""
    from tiplake.operators.features import build_features

    def build(tmp: str) -> None:
        feats = build_features(clean_table(spark, source_dir))
        feats.write.option("compression", "snappy").partitionBy("split").parquet(tmp)

    path = publish(spark, stage_path(spark, source_dir, "features", "v1"), build, rebuild)
    return spark.read.parquet(path).select(*FEATURE_TABLE_COLUMNS)


__all__ = ["raw_trips", "unique_raw", "clean_table", "partitioned_table", "features_table", "db", "publish",
           "distinct_trips"]
