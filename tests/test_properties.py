"""Properties of the distributed operators: sliced windows equal the plain
form, exact sampling is exact and layout-independent, ranks are distributed
yet exact, approximate quantiles stay within their rank error, and features
do not leak."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tiplake.operators import features as feat
from tiplake.operators.profile import approx_quantiles
from tiplake.operators.windows import global_row_number
from tiplake.plans import stages

HISTORY_COLS = ["trip_id", "zone_rolling_fare_20", "zone_prev_tip", "zone_seconds_since_prev"]


def _hot_zone_rows(n=3000, seed=7):
    """A zone holding most trips, a few quiet zones, tied pickup times."""
    rnd = random.Random(seed)
    t0 = datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        zone = 161 if rnd.random() < 0.7 else rnd.choice([1, 2, 3, 265])
        ts = t0 + timedelta(seconds=rnd.randrange(0, 90 * 86400, 45))
        rows.append((i, zone, ts, round(rnd.uniform(3, 80), 2), round(rnd.uniform(0, 15), 2)))
    return rows


def test_sliced_zone_history_equals_plain_window(spark):
    df = spark.createDataFrame(_hot_zone_rows(), "trip_id long, pulocationid int, tpep_pickup_datetime timestamp_ntz, "
                                                 "fare_amount double, tip_amount double")
    plain = feat.zone_history_plain(df).select(*HISTORY_COLS).collect()
    for rows_per_slice in (7, 50, 400, 10_000):
        sliced = feat.zone_history(df, rows_per_slice=rows_per_slice).select(*HISTORY_COLS).collect()
        assert_same_rows(sliced, plain, tol=1e-9)


def test_sliced_history_on_real_features(spark):
    clean = stages.clean_table(spark, data_dir("sf0.01"))
    base = feat.calendar_features(feat.eligible_trips(clean))
    plain = feat.zone_history_plain(base).select(*HISTORY_COLS).collect()
    sliced = feat.zone_history(base, rows_per_slice=100).select(*HISTORY_COLS).collect()
    assert_same_rows(sliced, plain, tol=1e-9)


def test_features_do_not_depend_on_partitioning(spark):
    clean = stages.clean_table(spark, data_dir("sf0.001"))
    a = feat.build_features(clean).collect()
    b = feat.build_features(clean.repartition(7, "trip_id")).collect()
    assert_same_rows(a, b, tol=1e-12)


def test_march_tips_do_not_change_encodings_or_training_rows(spark):
    clean = stages.clean_table(spark, data_dir("sf0.001"))
    march = F.col("tpep_pickup_datetime") >= F.lit("2024-03-01").cast("timestamp_ntz")
    changed = clean.withColumn("tip_amount", F.when(march, F.col("tip_amount") * 0.5 + 1).otherwise(F.col("tip_amount")))
    base = feat.build_features(clean).where("split = 'train'").collect()
    other = feat.build_features(changed).where("split = 'train'").collect()
    assert_same_rows(base, other, tol=1e-12)
    assert_same_rows(feat.target_encode(feat.eligible_trips(clean)).collect(),
                     feat.target_encode(feat.eligible_trips(changed)).collect(), tol=1e-12)


def test_own_fare_and_tip_do_not_enter_own_windows(spark):
    rows = _hot_zone_rows(400)
    df = spark.createDataFrame(rows, "trip_id long, pulocationid int, tpep_pickup_datetime timestamp_ntz, "
                                     "fare_amount double, tip_amount double")
    bumped = df.withColumns({"fare_amount": F.when(F.col("trip_id") == 100, 999.0).otherwise(F.col("fare_amount")),
                             "tip_amount": F.when(F.col("trip_id") == 100, 99.0).otherwise(F.col("tip_amount"))})
    a = feat.zone_history(df, rows_per_slice=30).where("trip_id = 100").select(*HISTORY_COLS).collect()
    b = feat.zone_history(bumped, rows_per_slice=30).where("trip_id = 100").select(*HISTORY_COLS).collect()
    assert a == b


def test_global_row_number_is_a_total_order(spark):
    rnd = random.Random(3)
    rows = [(f"job-{i:04d}", None if i % 17 == 0 else round(rnd.uniform(1, 2), 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "job_name string, valid_mae double")
    got = global_row_number(df, [F.asc_nulls_last("valid_mae"), F.asc("job_name")], partitions=5).collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert [r.job_name for r in sorted(got, key=lambda r: r["rank"])] == [r[0] for r in expected]
    assert sorted(r["rank"] for r in got) == list(range(1, 501))


def test_approx_quantiles_stay_within_rank_error(spark):
    rnd = random.Random(11)
    rows = [(k, round(rnd.expovariate(0.3), 2)) for k in range(5) for _ in range(rnd.randrange(1, 3000))]
    df = spark.createDataFrame(rows, "k int, v double")
    got = approx_quantiles(df, "k", "v", (0.5, 0.9), ["p50", "p90"]).collect()
    for r in got:
        values = sorted(v for k, v in rows if k == r.k)
        n = len(values)
        assert r.trips == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate is an observed value"
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)
