"""Scalar functions, small table helpers and readers."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tiplake.functions import columns as fx
from tiplake.operators import profile
from tiplake.operators.features import model_columns
from tiplake.operators.trips import partition_filter, row_count
from tiplake.plans import stages
from tiplake.schemas import CHANNEL_COLUMNS
from tiplake.sources.lake import folder_inventory, read_partitioned, read_predictions, write_report


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("raw/yellow/2024-01/caf%C3%A9+export.parquet", "198.51.100.7", "2001:db8::1", "secretvalue",
          "2024-01-05 10:11:12", "1.5,2,3", datetime(2024, 3, 1, 4, 36, 16), -2.0)],
        "key string, ip4 string, ip6 string, s string, t string, line string, ts timestamp_ntz, p double")
    r = df.select(
        fx.decode_key("key").alias("k"), fx.key_has_suffix("key").alias("suffix"),
        fx.strip_prefix(fx.decode_key("key"), "raw/").alias("stripped"),
        fx.mask_ipv4("ip4").alias("m4"), fx.mask_ipv4("ip6").alias("m6"), fx.mask_tail("s").alias("ms"),
        fx.parse_time("t").alias("pt"), fx.iso_utc("ts").alias("iso"), fx.run_stamp("ts").alias("stamp"),
        fx.split_record("line").alias("rec"), fx.clip_nonnegative("p").alias("clip"),
        fx.format_thousands(F.lit(1234567.891), 2).alias("th"), fx.usage_cost(F.lit(3600)).alias("cost"),
    ).first()
    assert r.k == "raw/yellow/2024-01/café export.parquet" and r.suffix
    assert r.stripped == "yellow/2024-01/café export.parquet"
    assert (r.m4, r.m6, r.ms) == ("198.51.x.x", "2001:db8::1", "se*********")
    assert r.pt == datetime(2024, 1, 5, 10, 11, 12)
    assert (r.iso, r.stamp) == ("2024-03-01T04:36:16Z", "2024-03-01-04-36-16")
    assert (r.rec.label, r.rec.features) == ("1.5", "2,3")
    assert r.clip == 0.0 and r.th == "1,234,567.89" and r.cost == 0.134


def test_clip_keeps_missing_visible(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (1.5,)], "p double")
    assert [r.c for r in df.select(fx.clip_nonnegative("p").alias("c")).collect()] == [None, None, 1.5]
    with pytest.raises(Exception):
        df.select(fx.clip_strict("p")).collect()


def test_table_helpers(spark):
    df = spark.createDataFrame([(i, i % 3, float(i)) for i in range(10)], "id int, g int, v double")
    assert [r.id for r in profile.top_k(df, "v", 3).collect()] == [9, 8, 7]
    assert profile.concat([df, df]).count() == 20
    assert profile.with_global_mean(df, "v").select("mean_v").distinct().first()[0] == 4.5
    assert row_count(df, F.col("g") == 0).first().rows == 4
    assert partition_filter(df, g=[0, 1]).count() == 7 and partition_filter(df, g=2).count() == 3
    sliced = df.withColumn("slice", F.when(F.col("g") == 0, "a").otherwise("b")).withColumn("tip_amount", F.col("v"))
    assert {r.slice: r.rows for r in profile.split_coverage(sliced, 10).collect()} == {"a": 4, "b": 6}
    with pytest.raises(Exception):
        profile.split_coverage(sliced, 11).collect()
    assert profile.numeric_columns(df, exclude=["id"]) == ["g", "v"]


def test_model_columns_order(spark):
    feats = stages.features_table(spark, data_dir("sf0.001"))
    assert model_columns(feats).columns == CHANNEL_COLUMNS


def test_readers_and_reports(spark, scratch):
    pairs = os.path.join(scratch, "pairs")
    spark.createDataFrame([(1.0, 0.5), (2.0, 2.5)], "a double, b double").write.csv(pairs)
    assert read_predictions(spark, pairs).columns == ["actual", "predicted"]
    assert read_predictions(spark, pairs).count() == 2
    report = os.path.join(scratch, "report")
    write_report(spark.createDataFrame([(1, "x")], "n int, s string")
                 .select(F.struct("n", "s").alias("inner"), F.lit(3).alias("k")), report)
    back = spark.read.json(report).first()
    assert back.inner.n == 1 and back.k == 3
    part = os.path.join(scratch, "part")
    spark.range(6).withColumn("m", F.col("id") % 3).write.partitionBy("m").parquet(part)
    assert read_partitioned(spark, part, F.col("m") == 1, ["id"]).count() == 2
    inv = {os.path.basename(r.folder): r.files for r in folder_inventory(spark, part).collect()}
    listed = {os.path.basename(d): sum(1 for f in fs if not f.startswith((".", "_")) and os.path.getsize(os.path.join(d, f)) > 0)
              for d, _, fs in os.walk(part) if os.path.basename(d).startswith("m=")}
    assert inv == listed and set(inv) == {"m=0", "m=1", "m=2"}
