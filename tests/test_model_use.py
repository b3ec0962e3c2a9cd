"""Where the tip model is used beyond its own trips: cash trips, drift of
requests, and months it has not seen."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tiplake.models import boosting as gb
from tiplake.operators import features as feat
from tiplake.operators.drift import feature_drift
from tiplake.plans import models, stages

QUICK = gb.BoostParams(max_rounds=6, patience=2, max_leaves=15, min_rows_per_leaf=20)


@pytest.mark.parametrize("rows_per_slice", [7, 1_000_000])
def test_cash_history_comes_from_card_trips(spark, rows_per_slice):
    # One pickup day for all trips, so that many share their second.
    clean = stages.clean_table(spark, data_dir("sf0.001")).withColumn(
        "tpep_pickup_datetime", F.expr("timestamp_ntz'2024-02-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, trip_id % 97)"))
    cards = [r for r in feat.eligible_trips(clean).collect()]
    got = feat.cash_features(clean, rows_per_slice=rows_per_slice).collect()
    assert len(got) == feat.plausible_trips(clean, feat.CASH).count() > 50

    def moment(r):
        return r.tpep_pickup_datetime, r.trip_id

    for row in got:
        before = sorted((c for c in cards if c.pulocationid == row.pulocationid and moment(c) < moment(row)), key=moment)
        if not before:
            assert row.zone_prev_tip is None and row.zone_rolling_fare_20 is None and row.zone_seconds_since_prev is None
            continue
        fares = [c.fare_amount for c in before[-20:]]
        assert row.zone_prev_tip == before[-1].tip_amount
        assert math.isclose(row.zone_rolling_fare_20, sum(fares) / len(fares))
        assert row.zone_seconds_since_prev == (row.tpep_pickup_datetime - before[-1].tpep_pickup_datetime).total_seconds()


def test_cash_tips_ignore_recorded_cash_tips(spark):
    clean = stages.clean_table(spark, data_dir("sf0.001"))
    raised = clean.withColumn("tip_amount", F.when(F.col("payment_type") == feat.CASH, 99.0).otherwise(F.col("tip_amount")))
    one, other = ({r.trip_id: tuple(r[c] for c in gb.FEATURES) for r in feat.cash_features(c).collect()} for c in (clean, raised))
    assert one == other


def test_drift_worked_by_hand(spark):
    train = spark.createDataFrame([(float(i), None) for i in range(1, 11)], "a double, b double")
    serving = spark.createDataFrame([(1.0, 2.0), (1.0, None), (50.0, None), (None, None)], "a double, b double")
    a, b = sorted(feature_drift(train, serving, ["a", "b"]).collect())
    shares = [2 / 3] + [0.0001] * 8 + [1 / 3]
    assert (a.train_trips, a.serving_trips, a.train_missing, a.serving_missing, a.train_mean) == (10, 4, 0.0, 0.25, 5.5)
    assert math.isclose(a.psi, sum((q - 0.1) * math.log(q / 0.1) for q in shares))
    assert (b.train_missing, b.serving_missing, b.train_mean, b.serving_mean, b.psi) == (1.0, 0.75, None, 2.0, None)
    nothing = feature_drift(train.limit(0), serving.limit(0), ["a"]).collect()
    assert [tuple(r) for r in nothing] == [("a", 0, 0, None, None, None, None, None)]


def test_backtest_beats_the_mean_in_each_month(spark):
    src = data_dir("sf0.01")
    feats = stages.features_table(spark, src)
    months = {str(r.m): r["count"] for r in feats.groupBy(F.trunc("tpep_pickup_datetime", "month").alias("m")).count().collect()}
    jan, feb, mar = (months[f"2024-0{i}-01"] for i in (1, 2, 3))
    folds = sorted(models.walk_forward_backtest(spark, src, params=QUICK).collect())
    assert [(str(f.test_month), f.train_rows, f.test_rows) for f in folds] == [("2024-02-01", jan, feb), ("2024-03-01", jan + feb, mar)]
    assert all(f.model_mae < f.mean_mae for f in folds)
