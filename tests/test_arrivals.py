"""Input that arrives late, again, in folders, or malformed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tiplake.functions.columns import number_in
from tiplake.operators.logs import LANDING_GROUP
from tiplake.operators.runs import json_number
from tiplake.operators.windows import global_row_number
from tiplake.session import dataset_key
from tiplake.sources.footers import footer_stats, list_files

LOGS = "event_id long, log_group string, log_stream string, ts timestamp_ntz, ingested_at timestamp_ntz, message string"


def test_only_new_trip_files_make_stages_stale(spark, scratch):
    folder = f"{scratch}/t"
    os.makedirs(f"{folder}/trip_records.parquet/month=1")
    keys = [dataset_key(spark, folder)]
    for name in ("trip_records.parquet/a", "trip_records.parquet/month=1/b", "app_logs.parquet"):
        with open(f"{folder}/{name}", "w") as out:
            out.write("x")
        keys.append(dataset_key(spark, folder))
    assert len(set(keys[:3])) == 3 and keys[2] == keys[3]


def test_ranks_of_a_million_rows_are_one_to_n(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("key"))
    got = global_row_number(rows, ["key"], "rank", 16).agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (1_000_000, 1, 1_000_000)


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12", " 1.5 ", "-.5e3", "12d", "1f", "1, 2", "", "abc", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(number_in("t")).collect()] == [12.0, 1.5, -500.0] + [None] * 6
    quoted = spark.createDataFrame([("0.1",), ('"0.1"',), ("1, 2",), ('"12d"',)], "t string")
    assert [r[0] for r in quoted.select(json_number(F.col("t"))).collect()] == [0.1, 0.1, None, None]


def test_footers_of_sound_and_broken_files(spark, scratch):
    spark.range(5).coalesce(1).write.parquet(f"{scratch}/good")
    with open(f"{scratch}/bad.parquet", "w") as out:
        out.write("deliberately not Parquet, for the test")
    got = footer_stats(list_files(spark, scratch), scratch).collect()
    assert {(r.status, r.rows) for r in got if r.path.endswith(".parquet")} == {("LANDED", 5), ("ERROR", None)}
