"""Cleaning, partitioning and profiling of raw trips.

Every aggregate here is one pass: a partial (map-side) aggregate and one small
shuffle.  Filters are written before de-duplication so they reach the scan
(copies of a trip are identical, so the order does not change the result).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.functions.columns import duration_minutes, round_dp, truncate_time
from tiplake.schemas import CLEAN_COLUMNS
from tiplake.sources.trips import distinct_trips, pickup_in

QUARTER_START = "2024-01-01 00:00:00"
QUARTER_END = "2024-04-01 00:00:00"
JANUARY = ("2024-01-01 00:00:00", "2024-02-01 00:00:00")


def narrow_types(df: DataFrame) -> DataFrame:
    """Codes stored as bigint in the files become int."""
    return df.withColumns({c: F.col(c).cast("int") for c in ("passenger_count", "ratecodeid", "payment_type")})


def clean_trips(raw: DataFrame, start: str = QUARTER_START, end: str = QUARTER_END, dedupe: bool = True) -> DataFrame:
    """The quarter's trips with positive distance and fare and a dropoff after
    pickup (NULL in any test drops the trip), codes narrowed, ``trip_minutes``
    added; one row per trip id (re-delivered copies are identical).  Pass
    ``dedupe=False`` for input that already holds one row per trip id."""
    kept = pickup_in(raw, start, end).where(
        (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0)
        & (F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")))
    out = narrow_types(kept).withColumn(
        "trip_minutes", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    out = out.select(*CLEAN_COLUMNS)
    return distinct_trips(out) if dedupe else out


def rejected_trips(raw: DataFrame, start: str = QUARTER_START, end: str = QUARTER_END) -> DataFrame:
    """The trips that ``clean_trips`` drops, with all their columns and the
    ``reasons``: each rule that a trip breaks, a NULL breaking it too."""
    pickup = F.col("tpep_pickup_datetime")
    rules = {"pickup": (pickup >= F.lit(start).cast("timestamp_ntz")) & (pickup < F.lit(end).cast("timestamp_ntz")),
             "distance": F.col("trip_distance") > 0, "fare": F.col("fare_amount") > 0,
             "duration": F.col("tpep_dropoff_datetime") > pickup}
    broken = [F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in rules.items()]
    return raw.withColumn("reasons", F.array_compact(F.array(*broken))).where(F.size("reasons") > 0)


def with_year_month(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    return df.withColumns({"year": F.year(ts).cast("int"), "month": F.month(ts).cast("int")})


def months_spanned(start: str, end: str) -> list[tuple[int, int]]:
    """(year, month) pairs that a half-open range [start, end) touches."""
    from datetime import datetime
    a = datetime.fromisoformat(start)
    b = datetime.fromisoformat(end)
    out, y, m = [], a.year, a.month
    while (y, m) < (b.year, b.month) or ((y, m) == (b.year, b.month) and b > datetime(b.year, b.month, 1)):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def time_range_pruned(df: DataFrame, start: str, end: str, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Half-open pickup range on a table partitioned by pickup year and month:
    the implied year/month predicate is added, so only the folders the range
    touches are listed and read (the optimizer does not derive it from the
    timestamp filter)."""
    ym = F.col("year") * 100 + F.col("month")
    keys = [y * 100 + m for y, m in months_spanned(start, end)]
    return pickup_in(df.where(ym.isin(keys)), start, end, ts)


def partition_filter(df: DataFrame, **keys) -> DataFrame:
    """Equality (a value) or membership (a list) on partition columns."""
    for name, value in keys.items():
        df = df.where(F.col(name).isin(list(value)) if isinstance(value, (list, tuple, set)) else F.col(name) == value)
    return df


def row_count(df: DataFrame, where=None) -> DataFrame:
    """Count of all rows, or of the rows meeting ``where``."""
    return (df.where(where) if where is not None else df).agg(F.count(F.lit(1)).alias("rows"))


def trip_count(trips: DataFrame, start: str = JANUARY[0], end: str = JANUARY[1]) -> DataFrame:
    """Trips (one row each) with ``start <= pickup < end``."""
    return pickup_in(trips, start, end).agg(F.count(F.lit(1)).alias("trips"))


def tips_by_payment(trips: DataFrame) -> DataFrame:
    """Per payment type (NULL its own group): trips and mean tip at 2 dp, busiest first."""
    return (trips.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"), round_dp(F.avg("tip_amount"), 2).alias("avg_tip"))
            .orderBy(F.desc("trips"), F.asc_nulls_last("payment_type")))


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Per pickup day: trips and total revenue rounded to 0 dp (NULL totals skipped)."""
    return (trips.groupBy(F.to_date("tpep_pickup_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), round_dp(F.sum("total_amount"), 0).alias("revenue"))
            .orderBy("day"))


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Trips per calendar month of pickup; stray dates get their own months."""
    return (trips.where(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy(truncate_time("tpep_pickup_datetime", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("month_start"))


def _hits(cond) -> F.Column:
    """Count of rows meeting ``cond``; NULL (not 0) when none does."""
    return F.sum(F.when(cond, F.lit(1))).cast("bigint")


def quality_profile(trips: DataFrame) -> DataFrame:
    """One-pass profile: rows, NULL passengers, bad distances, totals and times, pickup range."""
    return trips.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _hits(F.col("passenger_count").isNull()).alias("null_passengers"),
        _hits(F.col("trip_distance") <= 0).alias("bad_distance"),
        _hits(F.col("total_amount") <= 0).alias("bad_total"),
        _hits(F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")).alias("dropoff_before_pickup"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )


def landing_file_report(raw: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct trips, repeats and pickups outside the
    file's month (taken from the ``YYYY-MM`` folder of its path)."""
    month = F.regexp_extract("source_file", r"raw/yellow/(\d{4}-\d{2})/", 1)
    start = F.try_to_timestamp(F.concat(month, F.lit("-01 00:00:00")), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    pickup = F.col("tpep_pickup_datetime")
    outside = ~((pickup >= start) & (pickup < F.add_months(start, 1).cast("timestamp_ntz")))
    per_trip = (raw.select("source_file", "trip_id", pickup.alias("p"),
                           F.coalesce(outside, F.lit(True)).alias("outside"))
                .groupBy("source_file", "trip_id")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("p").alias("first_p"),
                     F.max("p").alias("last_p"), F.max("outside").alias("outside")))
    return (per_trip.groupBy("source_file")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_trips"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
                 F.count_if(F.col("outside")).cast("bigint").alias("outside_month"),
                 F.min("first_p").alias("first_pickup"),
                 F.max("last_p").alias("last_pickup")))


def partition_counts(df: DataFrame, keys=("year", "month")) -> DataFrame:
    """Rows per partition key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips")).orderBy(*keys)


# Reference SQL (DuckDB) over the raw tables, registered as views by name.

DISTINCT_TRIPS_SQL = "(SELECT DISTINCT * FROM trip_records)"

TRIP_COUNT_IN_RANGE_SQL = """
SELECT CAST(count(DISTINCT trip_id) AS BIGINT) AS trips
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
"""

TIPS_BY_PAYMENT_SQL = f"""
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips,
       CAST(round(CAST(avg(tip_amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_tip
FROM {DISTINCT_TRIPS_SQL} t
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
GROUP BY payment_type
ORDER BY trips DESC, payment_type ASC NULLS LAST
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, CAST(count(*) AS BIGINT) AS trips,
       CAST(round(CAST(sum(total_amount) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS revenue
FROM {DISTINCT_TRIPS_SQL} t
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
GROUP BY 1 ORDER BY 1
"""

MONTHLY_TRIP_COUNTS_SQL = """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS month_start,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS trips
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

RAW_QUALITY_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(sum(CASE WHEN passenger_count IS NULL THEN 1 END) AS BIGINT) AS null_passengers,
       CAST(sum(CASE WHEN trip_distance <= 0 THEN 1 END) AS BIGINT) AS bad_distance,
       CAST(sum(CASE WHEN total_amount <= 0 THEN 1 END) AS BIGINT) AS bad_total,
       CAST(sum(CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 1 END) AS BIGINT) AS dropoff_before_pickup,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM {DISTINCT_TRIPS_SQL} t
"""

CLEAN_TRIPS_SQL = f"""
SELECT trip_id, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
       CAST(ratecodeid AS INTEGER) AS ratecodeid, pulocationid, dolocationid,
       CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       CAST(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) / 60.0 AS trip_minutes,
       source_file
FROM {DISTINCT_TRIPS_SQL} t
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
  AND trip_distance > 0 AND fare_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
"""

PARTITION_TRIPS_SQL = f"""
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM ({CLEAN_TRIPS_SQL}) c
"""

PARTITION_COUNTS_SQL = f"""
SELECT year, month, CAST(count(*) AS BIGINT) AS trips FROM ({PARTITION_TRIPS_SQL}) p
GROUP BY 1, 2 ORDER BY 1, 2
"""

TIPS_BY_PAYMENT_PRUNED_SQL = f"""
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips,
       CAST(round(CAST(avg(tip_amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_tip
FROM ({PARTITION_TRIPS_SQL}) p
WHERE year = 2024 AND month = 1
GROUP BY payment_type ORDER BY trips DESC, payment_type ASC NULLS LAST
"""

LANDING_FILE_REPORT_SQL = """
WITH f AS (
  SELECT *, CAST(regexp_extract(source_file, 'raw/yellow/(\\d{4}-\\d{2})/', 1) || '-01' AS DATE) AS m
  FROM trip_records
)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT trip_id) AS BIGINT) AS distinct_trips,
       CAST(count(*) - count(DISTINCT trip_id) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT CASE WHEN NOT (tpep_pickup_datetime >= m AND tpep_pickup_datetime < m + INTERVAL 1 MONTH)
                              OR m IS NULL OR tpep_pickup_datetime IS NULL THEN trip_id END) AS BIGINT) AS outside_month,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM f GROUP BY source_file
"""

TIPS_BY_PAYMENT_TIME_RANGE_SQL = f"""
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips,
       CAST(round(CAST(avg(tip_amount) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_tip
FROM ({CLEAN_TRIPS_SQL}) c
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-02-01'
GROUP BY payment_type ORDER BY trips DESC, payment_type ASC NULLS LAST
"""

ZONE_DAYS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips, sum(total_amount) AS revenue, avg(tip_amount) AS avg_tip
FROM ({CLEAN_TRIPS_SQL}) c WHERE pulocationid = 161 GROUP BY 1 ORDER BY 1
"""
