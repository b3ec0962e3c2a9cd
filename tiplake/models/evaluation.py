"""Scoring and evaluation of tip models as Spark jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.functions.columns import clip_strict, round_dp
from tiplake.models.boosting import predict
from tiplake.models.trees import BoostedTrees
from tiplake.operators.metrics import metric_columns, rate_rule
from tiplake.schemas import FEATURES, TARGET


def batch_score(model: BoostedTrees, df: DataFrame, key: str = "trip_id", dp: int = 4) -> DataFrame:
    """Score a whole table: the label is renamed away before the model runs,
    predictions are floored at 0 (a missing prediction fails the job)."""
    inputs = df.select(key, F.col(TARGET).alias("actual"), *FEATURES)
    scored = predict(model, inputs, "_p")
    return scored.select(key, "actual", round_dp(clip_strict("_p"), dp).alias("predicted"))


def scorecard_metrics(model: BoostedTrees, valid: DataFrame, train_mean: float, fallback: float) -> dict:
    """Model (floored at 0), mean baseline and rate rule on ``valid``, in one pass."""
    scored = predict(model, valid.select(TARGET, "zone_tip_rate", *[c for c in FEATURES if c != "zone_tip_rate"]), "_p")
    scored = scored.select(F.col(TARGET).alias("actual"), clip_strict("_p").alias("model"),
                           F.lit(float(train_mean)).alias("mean"), rate_rule(scored, fallback).alias("rule"))
    row = scored.agg(F.count(F.lit(1)).alias("rows"),
                     *metric_columns("actual", "model", prefix="model_"),
                     *metric_columns("actual", "mean", prefix="mean_"),
                     *metric_columns("actual", "rule", prefix="rule_")).first()
    return row.asDict()


def holdout_report(model: BoostedTrees, test: DataFrame, fallback: float = 0.2) -> dict:
    """Metrics of the floored model and of the rate rule on a test slice."""
    scored = predict(model, test.select(TARGET, *FEATURES), "_p")
    scored = scored.select(F.col(TARGET).alias("actual"), clip_strict("_p").alias("model"),
                           rate_rule(scored, fallback).alias("rule"))
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      *metric_columns("actual", "model", prefix="model_"),
                      *metric_columns("actual", "rule", prefix="rule_")).first().asDict()


def to_json(d: dict) -> str:
    return json.dumps(d, indent=2, default=str)
