"""Raw trip files: typed scan, de-duplication and the raw-zone ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplake import fs
from tiplake.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA


def read_raw_trips(spark: SparkSession, path: str, schema=RAW_TRIP_SCHEMA) -> DataFrame:
    """Typed scan of landed trip Parquet; file column names match ignoring case,
    output names are the declared (lower-case) ones."""
    return spark.read.schema(schema).parquet(path)


def distinct_trips(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """One row per trip id.  Rows sharing a trip id are whole-row copies, so
    dropping identical rows keeps exactly one per id.  ``distinct`` runs as a
    hash aggregate with a map-side partial step, so a hot group of copies
    collapses before the shuffle (a keyed ``dropDuplicates`` would aggregate
    ``first`` over every column, which falls back to sorting)."""
    return df.distinct()


def landing_month(source_file: str = "source_file") -> F.Column:
    """The YYYY-MM landing folder of a trip file ('other' when absent)."""
    month = F.regexp_extract(F.col(source_file), r"(?:^|/)(\d{4}-\d{2})/", 1)
    return F.coalesce(F.nullif(month, F.lit("")), F.lit("other"))


def new_trips(batch: DataFrame, existing: DataFrame | None, key: str = "trip_id") -> DataFrame:
    """Rows of ``batch`` whose trip id is not yet in ``existing``, once each.

    A re-delivered record is an identical copy, so it carries the same
    landing month; ``existing`` is partitioned by that month and only the
    months present in the batch are read for the check (a handful of small
    values reach the driver), so the check does not scan the whole zone.
    """
    fresh = distinct_trips(batch, key).withColumn("source_month", landing_month())
    if existing is not None:
        months = [r[0] for r in fresh.select("source_month").distinct().collect()]
        seen = existing.where(F.col("source_month").isin(months)).select("source_month", key)
        fresh = fresh.join(seen, ["source_month", key], "left_anti")
    return fresh


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """The raw zone as stored (declared types, partitioned by landing month)."""
    return spark.read.parquet(path)


def append_new_trips(batch: DataFrame, target: str) -> None:
    """Append the batch's unseen trip ids to the raw zone at ``target``."""
    spark = batch.sparkSession
    existing = read_raw_zone(spark, target) if fs.has_data_files(spark, target) else None
    (new_trips(batch.select(*RAW_TRIP_COLUMNS), existing)
     .write.mode("append").option("compression", "snappy").partitionBy("source_month").parquet(target))


def ingest_raw_trips(spark: SparkSession, source: str, target: str, table: str | None = None) -> DataFrame:
    """Land trip files into the raw zone.

    Appends only trip ids the raw table does not hold yet, so running again
    (or after a failed run, whose files Spark's commit protocol never
    published) over the same or a grown input keeps one row per trip id.
    """
    append_new_trips(read_raw_trips(spark, source), target)
    if table:
        register_external(spark, table, target, "parquet")
    return read_raw_zone(spark, target).select(*RAW_TRIP_COLUMNS)


def register_external(spark: SparkSession, table: str, path: str, fmt: str, schema=None,
                      options: dict | None = None) -> None:
    """Register an external table over a folder if it is not registered yet
    (partition folders are discovered)."""
    from tiplake.sources.lake import register_external_table
    register_external_table(spark, table, path, fmt, schema, options)


def pickup_in(df: DataFrame, start: str, end: str, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Half-open pickup range ``start <= ts < end`` (bounds as text or timestamps)."""
    c = F.col(ts)
    return df.where((c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz")))
