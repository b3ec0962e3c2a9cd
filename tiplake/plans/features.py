"""Jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tiplake.operators import features as feat
from tiplake.operators import metrics, profile
from tiplake.operators.sampling import sample_exact
from tiplake.operators.trips import CLEAN_TRIPS_SQL
from tiplake.plans import stages
from tiplake.schemas import FEATURE_TABLE_COLUMNS
from tiplake.session import run_path


def build_trip_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the feature table (Parquet partitioned by split) and return it."""
    return stages.features_table(spark, source_dir, rebuild=True)


def _eligible(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.eligible_trips(stages.clean_table(spark, source_dir).select(
        "pulocationid", "payment_type", "trip_minutes", "trip_distance", "fare_amount", "tip_amount",
        "tpep_pickup_datetime"))


def zone_target_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone over training months: mean tip/fare and trip count."""
    return feat.target_encode(_eligible(spark, source_dir))


def overall_tip_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global mean tip/fare over training rows, the unseen-zone fallback."""
    return feat.overall_rate(_eligible(spark, source_dir))


def approx_tip_quantiles_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile tip per zone over eligible trips."""
    return profile.approx_quantiles(_eligible(spark, source_dir), "pulocationid", "tip_amount",
                                    (0.5, 0.9), ["tip_p50", "tip_p90"])


def split_three_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut features into train/validation/test, write each slice, check they add up."""
    feats = stages.features_table(spark, source_dir)
    out = run_path(spark, source_dir, "splits")
    sliced = feat.split_three_way(feats)
    total = feats.count()
    summary = sliced.groupBy("slice").agg(F.count(F.lit(1)).alias("rows"), F.avg("tip_amount").alias("avg_tip"))
    rows = summary.collect()
    if sum(r["rows"] for r in rows) != total:
        raise ValueError(f"slices hold {sum(r['rows'] for r in rows)} rows, input {total}")
    sliced.write.mode("errorifexists").partitionBy("slice").parquet(out)
    return summary.orderBy("slice")


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.split_summary(stages.features_table(spark, source_dir))


def feature_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.null_counts(stages.features_table(spark, source_dir))


def feature_column_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.column_ranges(stages.features_table(spark, source_dir))


def target_drift_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.target_by_split(stages.features_table(spark, source_dir))


def target_leakage_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    train = stages.features_table(spark, source_dir).where(F.col("split") == "train")
    return profile.target_correlation(train)


def sample_exact_trips(spark: SparkSession, source_dir: str, n: int = 1_500_000, seed: int = 42) -> DataFrame:
    train = stages.features_table(spark, source_dir).where(F.col("split") == "train")
    return sample_exact(train, n, seed).select(*FEATURE_TABLE_COLUMNS)


def _valid_pairs(feats: DataFrame, fallback) -> DataFrame:
    valid = feats.where(F.col("split") == "valid")
    return valid.select(F.col("tip_amount").alias("actual"),
                        metrics.rate_rule(valid, fallback).alias("predicted"))


def compare_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean baseline and zone rate rule on the valid split, one row each."""
    feats = stages.features_table(spark, source_dir)
    train = feats.where(F.col("split") == "train")
    train_mean = train.agg(F.avg("tip_amount")).scalar()
    train_rate = train.agg(F.avg(F.try_divide("tip_amount", "fare_amount"))).scalar()
    valid = feats.where(F.col("split") == "valid")
    preds = valid.select(F.col("tip_amount").alias("actual"),
                         train_mean.alias("mean"),
                         metrics.rate_rule(valid, train_rate).alias("rate_rule"))
    return metrics.compare_predictors(preds, ["mean", "rate_rule"])


def regression_metrics_rate_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.regression_metrics(_valid_pairs(stages.features_table(spark, source_dir), 0.2))


def error_by_tip_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.error_by_band(_valid_pairs(stages.features_table(spark, source_dir), 0.2))


# Reference SQL (DuckDB).

ELIGIBLE_SQL = f"""
SELECT * FROM ({CLEAN_TRIPS_SQL}) c
WHERE payment_type = 1 AND trip_minutes BETWEEN 1 AND 180 AND trip_distance < 100
  AND fare_amount BETWEEN 2.5 AND 500 AND tip_amount >= 0 AND tip_amount < 200
"""

ZONE_TARGET_ENCODING_SQL = f"""
SELECT pulocationid, avg(tip_amount / fare_amount) AS zone_tip_rate, CAST(count(*) AS BIGINT) AS zone_trips
FROM ({ELIGIBLE_SQL}) e WHERE tpep_pickup_datetime < TIMESTAMP '2024-03-01'
GROUP BY pulocationid
"""

OVERALL_TIP_RATE_SQL = f"""
SELECT avg(tip_amount / fare_amount) AS overall_rate, CAST(count(*) AS BIGINT) AS rows
FROM ({ELIGIBLE_SQL}) e WHERE tpep_pickup_datetime < TIMESTAMP '2024-03-01'
"""

BUILD_TRIP_FEATURES_SQL = f"""
WITH e AS ({ELIGIBLE_SQL}),
z AS ({ZONE_TARGET_ENCODING_SQL}),
w AS (
  SELECT *,
    avg(fare_amount) OVER (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime, trip_id
                           ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS zone_rolling_fare_20,
    lag(tip_amount) OVER (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime, trip_id) AS zone_prev_tip,
    date_sub('second', lag(tpep_pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime, trip_id),
             tpep_pickup_datetime) AS zone_seconds_since_prev
  FROM e
)
SELECT trip_id, w.pulocationid, dolocationid, passenger_count, trip_distance, trip_minutes, fare_amount,
       tolls_amount, trip_distance / trip_minutes * 60 AS avg_mph, fare_amount / trip_minutes AS fare_per_minute,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_dow,
       CASE WHEN isodow(tpep_pickup_datetime) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(tpep_pickup_datetime) BETWEEN 7 AND 9 OR hour(tpep_pickup_datetime) BETWEEN 16 AND 18
            THEN 1 ELSE 0 END AS is_rush_hour,
       z.zone_tip_rate, z.zone_trips, zone_rolling_fare_20, zone_prev_tip,
       CAST(zone_seconds_since_prev AS BIGINT) AS zone_seconds_since_prev, tip_amount, tpep_pickup_datetime,
       CASE WHEN tpep_pickup_datetime < TIMESTAMP '2024-03-01' THEN 'train' ELSE 'valid' END AS split
FROM w LEFT JOIN z ON w.pulocationid = z.pulocationid
"""

FEATURES_SQL = f"({BUILD_TRIP_FEATURES_SQL})"

SPLIT_THREE_WAY_SQL = f"""
SELECT CASE WHEN split = 'train' THEN 'train' WHEN day(tpep_pickup_datetime) <= 15 THEN 'validation'
            ELSE 'test' END AS slice,
       CAST(count(*) AS BIGINT) AS rows, avg(tip_amount) AS avg_tip
FROM {FEATURES_SQL} f GROUP BY 1 ORDER BY 1
"""

SPLIT_SUMMARY_SQL = f"""
SELECT split, CAST(round(CAST(avg(tip_amount) AS DECIMAL(38, 10)), 3) AS DOUBLE) AS avg_tip,
       CAST(round(CAST(avg(zone_tip_rate) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS avg_zone_rate,
       CAST(sum(CASE WHEN zone_tip_rate IS NULL THEN 1 END) AS BIGINT) AS null_zone_rate
FROM {FEATURES_SQL} f GROUP BY split ORDER BY split
"""

TARGET_DRIFT_BY_SPLIT_SQL = f"""
SELECT split, CAST(count(*) AS BIGINT) AS rows,
       CAST(round(CAST(avg(tip_amount) AS DECIMAL(38, 10)), 3) AS DOUBLE) AS mean_tip,
       CAST(round(CAST(median(tip_amount) AS DECIMAL(38, 10)), 3) AS DOUBLE) AS median_tip,
       CAST(round(CAST(max(tip_amount) AS DECIMAL(38, 10)), 3) AS DOUBLE) AS max_tip
FROM {FEATURES_SQL} f GROUP BY split ORDER BY split
"""

_VALID_RULE_PAIRS_SQL = f"""
(SELECT tip_amount AS actual, coalesce(zone_tip_rate, 0.2) * fare_amount AS predicted
 FROM {FEATURES_SQL} f WHERE split = 'valid')
"""


def _r(expr: str, dp: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {dp}) AS DOUBLE)"


REGRESSION_METRICS_RATE_RULE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_scored, {_r('avg(abs(predicted - actual))', 4)} AS mae,
       {_r('sqrt(avg((predicted - actual) * (predicted - actual)))', 4)} AS rmse,
       {_r('1 - avg((predicted - actual) * (predicted - actual)) / nullif(var_pop(actual), 0)', 4)} AS r2,
       {_r('avg(predicted)', 3)} AS mean_predicted, {_r('avg(actual)', 3)} AS mean_actual
FROM {_VALID_RULE_PAIRS_SQL} p
"""

_BAND_SQL = """CASE WHEN actual = 0 THEN 'a. $0 (no tip)' WHEN actual < 2 THEN 'b. under $2'
     WHEN actual < 5 THEN 'c. $2-5' WHEN actual < 10 THEN 'd. $5-10' ELSE 'e. $10+' END"""

ERROR_BY_TIP_BAND_SQL = f"""
SELECT {_BAND_SQL} AS tip_band, CAST(count(*) AS BIGINT) AS trips, {_r('avg(actual)', 2)} AS avg_actual,
       {_r('avg(predicted)', 2)} AS avg_predicted, {_r('avg(abs(predicted - actual))', 2)} AS mae
FROM {_VALID_RULE_PAIRS_SQL} p GROUP BY 1 ORDER BY 1
"""

COMPARE_BASELINES_SQL = f"""
WITH f AS {FEATURES_SQL},
s AS (SELECT avg(tip_amount) AS m, avg(tip_amount / fare_amount) AS r FROM f WHERE split = 'train'),
p AS (
  SELECT 'mean' AS predictor, tip_amount AS actual, s.m AS predicted FROM f, s WHERE split = 'valid'
  UNION ALL
  SELECT 'rate_rule', tip_amount, coalesce(zone_tip_rate, s.r) * fare_amount FROM f, s WHERE split = 'valid'
)
SELECT predictor, CAST(count(*) AS BIGINT) AS rows, {_r('avg(abs(predicted - actual))', 4)} AS mae,
       {_r('sqrt(avg((predicted - actual) * (predicted - actual)))', 4)} AS rmse,
       {_r('1 - avg((predicted - actual) * (predicted - actual)) / nullif(var_pop(actual), 0)', 4)} AS r2,
       {_r('avg(predicted)', 3)} AS mean_predicted, {_r('avg(actual)', 3)} AS mean_actual
FROM p GROUP BY predictor ORDER BY predictor
"""

SAMPLE_EXACT_TRIPS_COUNT_SQL = f"SELECT count(*) FROM {FEATURES_SQL} f WHERE split = 'train'"


_NUMERIC_FEATURE_COLUMNS = [c for c in FEATURE_TABLE_COLUMNS if c not in ("trip_id", "tpep_pickup_datetime", "split")]
_FLOATING = {"trip_distance", "trip_minutes", "fare_amount", "tolls_amount", "avg_mph", "fare_per_minute",
             "zone_tip_rate", "zone_rolling_fare_20", "zone_prev_tip", "tip_amount"}

FEATURE_NULL_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _FLOATING else "") + f") AS BIGINT) AS missing FROM {FEATURES_SQL} f"
    for c in FEATURE_TABLE_COLUMNS) + ") WHERE missing > 0"

FEATURE_COLUMN_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_r(f'min(CAST({c} AS DOUBLE))', 2)} AS min_value, "
    f"{_r(f'avg(CAST({c} AS DOUBLE))', 2)} AS mean_value, {_r(f'max(CAST({c} AS DOUBLE))', 2)} AS max_value "
    f"FROM {FEATURES_SQL} f" for c in _NUMERIC_FEATURE_COLUMNS)

TARGET_LEAKAGE_CORRELATION_SQL = "SELECT column_name, r, CASE WHEN r IS NULL THEN NULL ELSE abs(r) > 0.9 END AS suspicious FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    + _r(f"CASE WHEN regr_sxx(tip_amount, {c}) * regr_syy(tip_amount, {c}) > 0 THEN "
         f"regr_sxy(tip_amount, {c}) / sqrt(regr_sxx(tip_amount, {c}) * regr_syy(tip_amount, {c})) END", 3)
    + f" AS r FROM {FEATURES_SQL} f WHERE split = 'train'"
    for c in _NUMERIC_FEATURE_COLUMNS if c != "tip_amount") + ") ORDER BY r DESC NULLS LAST, column_name"
