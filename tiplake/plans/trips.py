"""Jobs over the raw and clean trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplake.operators import trips as ops
from tiplake.plans import stages
from tiplake.schemas import CLEAN_COLUMNS
from tiplake.session import run_path
from tiplake.sources.trips import pickup_in


def trip_count_in_range(spark: SparkSession, source_dir: str,
                        start: str = ops.JANUARY[0], end: str = ops.JANUARY[1]) -> DataFrame:
    """Distinct raw trips with pickup in ``[start, end)``."""
    return ops.trip_count(stages.unique_raw(spark, source_dir).select("trip_id", "tpep_pickup_datetime"), start, end)


def tips_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """January raw trips per payment type with their mean tip, busiest first."""
    raw = stages.unique_raw(spark, source_dir).select("tpep_pickup_datetime", "payment_type", "tip_amount")
    return ops.tips_by_payment(pickup_in(raw, *ops.JANUARY))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """January trips and revenue per pickup day."""
    raw = stages.unique_raw(spark, source_dir).select("tpep_pickup_datetime", "total_amount")
    return ops.daily_revenue(pickup_in(raw, *ops.JANUARY))


def monthly_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per calendar month of pickup, stray dates included."""
    return ops.monthly_counts(stages.unique_raw(spark, source_dir).select("tpep_pickup_datetime"))


def raw_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-pass quality profile of the raw trips."""
    raw = stages.unique_raw(spark, source_dir).select(
        "passenger_count", "trip_distance", "total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    return ops.quality_profile(raw)


def landing_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: rows, repeats and pickups outside the file's month."""
    raw = stages.raw_trips(spark, source_dir).select("source_file", "trip_id", "tpep_pickup_datetime")
    return ops.landing_file_report(raw)


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the clean trip table (Snappy Parquet, registered) and return it as read back."""
    return stages.clean_table(spark, source_dir, rebuild=True).select(*CLEAN_COLUMNS)


def partition_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean trips by year/month, bucketed by pickup zone; return the table."""
    return stages.partitioned_table(spark, source_dir, rebuild=True).select(*CLEAN_COLUMNS, "year", "month")


def partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per year/month partition of the partitioned clean table."""
    return ops.partition_counts(stages.partitioned_table(spark, source_dir).select("year", "month"))


def tips_by_payment_pruned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips by payment type for January, reading only the 2024-01 partition."""
    part = stages.partitioned_table(spark, source_dir)
    jan = part.where((F.col("year") == 2024) & (F.col("month") == 1)).select("payment_type", "tip_amount")
    return ops.tips_by_payment(jan)


def tips_by_payment_time_range(spark: SparkSession, source_dir: str,
                               start: str = ops.JANUARY[0], end: str = ops.JANUARY[1]) -> DataFrame:
    """Tips by payment type for a pickup-time range over the partitioned clean
    table; the year/month predicate implied by the range is added, so only
    the partition folders the range touches are read."""
    part = stages.partitioned_table(spark, source_dir)
    return ops.tips_by_payment(ops.time_range_pruned(part, start, end).select("payment_type", "tip_amount"))


def zone_days(spark: SparkSession, source_dir: str, zone: int = 161) -> DataFrame:
    """Per day, the clean trips that one pickup zone had, their revenue and mean
    tip. The table is bucketed by zone, so only the zone's bucket is read."""
    trips = stages.partitioned_table(spark, source_dir).where(F.col("pulocationid") == zone)
    return (trips.groupBy(F.to_date("tpep_pickup_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"), F.avg("tip_amount").alias("avg_tip")).orderBy("day"))


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the trips that cleaning drops to a quarantine table and report why.
    Fails unless kept and rejected trips add up to the raw trips."""
    raw, path = stages.unique_raw(spark, source_dir), run_path(spark, source_dir, "quarantine", "rejected_trips")
    ops.rejected_trips(raw).write.parquet(path)
    rejected = spark.read.parquet(path)
    if rejected.count() + stages.clean_table(spark, source_dir).count() != raw.count():
        raise ValueError("kept and rejected trips do not add up to the raw trips")
    return rejected.select("trip_id", "source_file", "reasons")
