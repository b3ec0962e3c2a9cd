"""Regression metrics, error bands, baselines and the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.functions.columns import round_dp, tip_band


def metric_columns(actual: str = "actual", predicted: str = "predicted", dp: int = 4, prefix: str = "") -> list:
    """MAE, RMSE and R^2 = 1 - MSE / population variance of actual (NULL when
    that variance is 0), as aggregate expressions."""
    err = F.col(predicted) - F.col(actual)
    mse = F.avg(err * err)
    return [
        round_dp(F.avg(F.abs(err)), dp).alias(prefix + "mae"),
        round_dp(F.sqrt(mse), dp).alias(prefix + "rmse"),
        round_dp(F.lit(1.0) - F.try_divide(mse, F.var_pop(actual)), dp).alias(prefix + "r2"),
    ]


def regression_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted",
                       rows_name: str = "rows_scored") -> DataFrame:
    """One row: rows, MAE, RMSE, R^2 (4 dp), mean prediction and mean actual (3 dp)."""
    return pairs.agg(F.count(F.lit(1)).alias(rows_name), *metric_columns(actual, predicted),
                     round_dp(F.avg(predicted), 3).alias("mean_predicted"),
                     round_dp(F.avg(actual), 3).alias("mean_actual"))


def error_by_band(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per band of the actual tip: trips, mean actual, mean predicted and MAE (2 dp)."""
    return (pairs.groupBy(tip_band(actual).alias("tip_band"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 round_dp(F.avg(actual), 2).alias("avg_actual"),
                 round_dp(F.avg(predicted), 2).alias("avg_predicted"),
                 round_dp(F.avg(F.abs(F.col(predicted) - F.col(actual))), 2).alias("mae"))
            .orderBy("tip_band"))


def band_report(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Bands plus an 'all' row (MAE at 4 dp there, 2 dp per band), in one
    pass: a rollup over the band."""
    err = F.abs(F.col(predicted) - F.col(actual))
    grouped = (pairs.withColumn("_band", tip_band(actual))
               .rollup("_band")
               .agg(F.count(F.lit(1)).alias("trips"), F.avg(err).alias("_mae"),
                    F.avg(actual).alias("_a"), F.avg(predicted).alias("_p"), F.grouping("_band").alias("_g")))
    is_all = F.col("_g") == 1
    return grouped.select(
        F.when(is_all, "all").otherwise(F.col("_band")).alias("tip_band"),
        "trips",
        F.when(is_all, round_dp("_mae", 4)).otherwise(round_dp("_mae", 2)).alias("mae"),
        round_dp("_a", 2).alias("avg_actual"),
        round_dp("_p", 2).alias("avg_predicted"),
    ).orderBy("tip_band")


def rate_rule(df: DataFrame, fallback, rate: str = "zone_tip_rate", fare: str = "fare_amount") -> F.Column:
    """Zone rate times fare; a zone without a rate uses ``fallback`` (a number or column)."""
    fb = fallback if isinstance(fallback, F.Column) else F.lit(float(fallback))
    return F.coalesce(F.col(rate), fb) * F.col(fare)


def compare_predictors(df: DataFrame, prediction_cols: list[str], actual: str = "actual") -> DataFrame:
    """One metrics row per prediction column: the columns are unpivoted and
    aggregated per predictor in one pass."""
    long = df.unpivot([actual], prediction_cols, "predictor", "predicted")
    return (long.groupBy("predictor")
            .agg(F.count(F.lit(1)).alias("rows"), *metric_columns(actual, "predicted"),
                 round_dp(F.avg("predicted"), 3).alias("mean_predicted"),
                 round_dp(F.avg(actual), 3).alias("mean_actual"))
            .orderBy("predictor"))


def gate(mae: float, max_mae: float = 1.30) -> bool:
    """Promotion passes when the 4 dp MAE is at most the bar."""
    return mae is not None and round(mae, 4) <= max_mae
