"""Plan shapes that matter at scale, and the lake's sinks and tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tiplake.operators import trips as trip_ops
from tiplake.plans import features, stages, trips
from tiplake.schemas import RAW_TRIP_SCHEMA
from tiplake.sources import channels
from tiplake.sources.lake import compare_formats, parquet_to_csv, read_csv
from tiplake.sources.trips import ingest_raw_trips, read_raw_trips


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pruned_read_touches_one_partition_and_two_columns(spark):
    text = plan(trips.tips_by_payment_pruned(spark, data_dir("sf0.01")))
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text and "= 2024" in text
    assert "ReadSchema: struct<payment_type:int,tip_amount:double>" in text


def test_raw_scan_pushes_the_time_range(spark):
    text = plan(trips.tips_by_payment(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in text
    assert "trip_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_feature_windows_shuffle_on_zone_and_slice(spark):
    from tiplake.operators.features import build_features
    text = plan(build_features(stages.clean_table(spark, data_dir("sf0.01"))))
    assert "hashpartitioning(pulocationid" in text and "_slice" in text
    assert "WindowGroupLimit" in text


def test_partitioned_table_has_two_buckets_per_month(spark):
    src = data_dir("sf0.001")
    stages.partitioned_table(spark, src)
    root = spark.sql(f"DESCRIBE TABLE EXTENDED {stages.db(spark, src)}.trips_by_month").where(
        "col_name = 'Location'").first().data_type.replace("file:", "")
    for month in ("1", "2", "3"):
        folder = os.path.join(root, "year=2024", f"month={month}")
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 2


def test_ingest_is_idempotent(spark, scratch):
    src = data_dir("odd") + "/trip_records.parquet"
    target = os.path.join(scratch, "raw")
    first = ingest_raw_trips(spark, src, target).count()
    second = ingest_raw_trips(spark, src, target).count()
    distinct = read_raw_trips(spark, src).select("trip_id").distinct().count()
    assert first == second == distinct


def test_csv_copy_is_left_untouched(spark, scratch):
    df = stages.unique_raw(spark, data_dir("sf0.001"))
    target = os.path.join(scratch, "copy")
    assert parquet_to_csv(df, target) is True
    before = sorted(os.listdir(target))
    assert parquet_to_csv(df.limit(3), target) is False
    assert sorted(os.listdir(target)) == before
    back = read_csv(spark, target, RAW_TRIP_SCHEMA)
    assert back.count() == df.count() and back.columns == RAW_TRIP_SCHEMA.fieldNames()


def test_csv_is_bigger_than_parquet(spark, scratch):
    row = compare_formats(stages.unique_raw(spark, data_dir("sf0.001")),
                          os.path.join(scratch, "csv"), os.path.join(scratch, "pq")).first()
    assert row.csv_bytes > row.parquet_bytes > 0 and row.ratio > 1


def test_channel_refuses_a_non_empty_target(spark, scratch):
    feats = stages.features_table(spark, data_dir("sf0.001"))
    target = os.path.join(scratch, "train")
    os.makedirs(target)
    channels.export_channel(feats.where("split = 'train'"), target)
    with pytest.raises(channels.TargetNotEmpty):
        channels.export_channel(feats.where("split = 'train'"), target)
    back = channels.read_channel(spark, scratch)
    assert back.count() == feats.where("split = 'train'").count()
    assert back.where(F.col("zone_prev_tip").isNull()).count() == feats.where(
        "split = 'train' AND zone_prev_tip IS NULL").count()


def test_split_three_way_writes_and_adds_up(spark):
    out = {r.slice: r.rows for r in features.split_three_way(spark, data_dir("sf0.001")).collect()}
    assert sum(out.values()) == stages.features_table(spark, data_dir("sf0.001")).count()


def test_january_range_constant():
    assert trip_ops.JANUARY == ("2024-01-01 00:00:00", "2024-02-01 00:00:00")


def test_time_range_adds_the_partition_predicate(spark):
    part = stages.partitioned_table(spark, data_dir("sf0.01"))
    jan = trip_ops.time_range_pruned(part, *trip_ops.JANUARY).select("payment_type", "tip_amount")
    formatted = jan._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "year=2024/month=1]" in formatted
    assert "+ month#" in formatted.split("PartitionFilters:")[1].split("\n")[0]
    direct = part.where("year = 2024 AND month = 1").select("payment_type", "tip_amount")
    assert jan.count() == trip_ops.pickup_in(part, *trip_ops.JANUARY).count() <= direct.count()
    assert trip_ops.months_spanned("2024-01-01 00:00:00", "2024-02-01 00:00:00") == [(2024, 1)]
    assert trip_ops.months_spanned("2023-12-31 00:00:00", "2024-02-01 00:00:01") == [(2023, 12), (2024, 1), (2024, 2)]


def test_a_zone_is_read_from_its_bucket(spark):
    table = stages.partitioned_table(spark, data_dir("sf0.01"))
    zone = table.where("pulocationid = 161").select("trip_id")
    bucket = zone.select(F.regexp_extract("_metadata.file_name", r"_(\d{5})\.", 1)).first()[0]
    zone.collect()
    scan = zone._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    read = scan.metrics().apply("numOutputRows").value()
    assert read == table.where(F.col("_metadata.file_name").contains(f"_{bucket}.")).count() < table.count()


def test_gate_message_names_both_numbers():
    from tiplake.plans.models import gate_message
    assert gate_message(1.9582, 1.30) == "quality gate fails: test MAE 1.9582 against the bar 1.3000"
