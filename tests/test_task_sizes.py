"""Tasks get no larger as trips become more."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tiplake.operators.features import zone_history
from tiplake.plans import stages
from tiplake.sources import tables


def test_a_large_bucket_is_cut_into_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 100)
    rows = spark.range(1000, numPartitions=1).select("id", F.lit(7).alias("zone"), F.lit(1).alias("month"))
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # so few rows would be joined into one task
    spark.conf.set(joined, "false")
    try:
        got = tables.write_bucketed(rows, f"{scratch}/t", "cut_bucket", ["month"], "zone")
    finally:
        spark.conf.set(joined, "true")
    assert sorted(r.id for r in got.collect()) == list(range(1000))
    sizes = [r["count"] for r in got.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 800


def test_shuffles_grow_with_the_trip_files(spark, scratch, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.range(1000).write.parquet(f"{scratch}/trip_records.parquet")
    size = sum(os.path.getsize(f.path) for f in os.scandir(f"{scratch}/trip_records.parquet") if f.name.endswith(".parquet"))
    try:
        monkeypatch.setattr(stages, "BYTES_PER_PARTITION", size // 50)
        stages.stage_path(spark, scratch, "any")
        assert int(spark.conf.get(setting)) >= 50
        monkeypatch.setattr(stages, "BYTES_PER_PARTITION", size)
        stages.stage_path(spark, scratch, "any")
        assert int(spark.conf.get(setting)) >= 50
    finally:
        spark.conf.set(setting, before)


def test_stages_bound_what_a_task_reads_and_sorts(spark, scratch):
    spark.range(10).write.parquet(f"{scratch}/trip_records.parquet")
    stages.stage_path(spark, scratch, "any")
    for setting, value in stages.TASK_SETTINGS.items():
        assert spark.conf.get(setting) == value
