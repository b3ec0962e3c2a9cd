"""Streams equal their batch twins across stops and restarts.

Input files are cut from the tables by arrival order and dropped into a
landing folder in two waves; the stream is stopped after the first wave and
restarted from its checkpoint after the second.
"""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, data_dir
from tiplake.operators.logs import LANDING_GROUP, alarm_transitions, error_counts
from tiplake.plans import stages
from tiplake.schemas import RAW_TRIP_COLUMNS
from tiplake.sources.footers import footer_stats, list_files
from tiplake.streaming.alarms import alarm_stream, current_counts
from tiplake.streaming.ingest import ingest_trip_stream
from tiplake.streaming.landings import monitor_landings


def _waves(table: pa.Table, folder: str, parts: int, sort_by: str | None = None):
    """Cut ``table`` into ``parts`` files; return the two waves of file paths."""
    os.makedirs(folder, exist_ok=True)
    if sort_by:
        table = table.sort_by(sort_by)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * size, size)))
    half = parts // 2
    return paths[:half], paths[half:]


def _drop(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


def test_trip_ingest_stream_survives_restart(spark, scratch):
    src = data_dir("sf0.001")
    table = pq.read_table(f"{src}/trip_records.parquet")
    landing = os.path.join(scratch, "landing")
    first, second = _waves(table, landing, 6)
    # A re-delivered file: the same records under a new name.
    second.append((os.path.join(landing, "part-redelivered.parquet"), first[0][1]))
    target, ckpt = os.path.join(scratch, "raw"), os.path.join(scratch, "ckpt")
    _drop(first)
    ingest_trip_stream(spark, landing, target, ckpt, files_per_batch=1)
    _drop(second)
    out = ingest_trip_stream(spark, landing, target, ckpt, files_per_batch=1)
    again = ingest_trip_stream(spark, landing, target, ckpt, files_per_batch=1)
    batch = stages.unique_raw(spark, src).select(*RAW_TRIP_COLUMNS)
    assert out.count() == again.count() == batch.count()
    assert_same_rows(out.collect(), batch.collect())


@pytest.mark.parametrize("repeats_within", [None, "30 days"])
def test_alarm_stream_equals_batch(spark, scratch, repeats_within):
    """Files come one by one, with a stop after each few; a file comes twice."""
    src = data_dir("odd")
    table = pq.read_table(f"{src}/app_logs.parquet")
    landing = os.path.join(scratch, "logs")
    first, second = _waves(table, landing, 6, sort_by="ingested_at")
    second.append((os.path.join(landing, "part-again.parquet"), first[1][1]))
    counts, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    for files in (first, second[:1], second[1:]):
        _drop(files)
        streamed = alarm_stream(spark, landing, counts, ckpt, files_per_batch=2, repeats_within=repeats_within).collect()
    logs = spark.read.parquet(f"{src}/app_logs.parquet").where(f"log_group = '{LANDING_GROUP}'").dropDuplicates(["event_id"])
    assert_same_rows(streamed, alarm_transitions(error_counts(logs)).collect())
    assert {r.state for r in streamed} == {"ALARM", "OK"}
    got = {r.window_start: r.errors for r in current_counts(spark, counts).collect()}
    assert got == {r.window_start: r.errors for r in error_counts(logs).where("errors > 0").collect()}


def test_alarm_stream_does_not_read_old_lines_again(spark, scratch):
    """Log lines made up for the test: the second run finds only the new file, and a line hours late ends an alarm's gap."""
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)

    def land(name, minutes):
        rows = [{"event_id": 100 * shipment + m, "log_group": LANDING_GROUP, "log_stream": "s", "ts": datetime(2024, 1, 1, 0, m),
                 "ingested_at": datetime(2024, 1, 1, 9), "message": "[ERROR] made up"} for shipment, m in minutes]
        pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([
            ("event_id", pa.int64()), ("log_group", pa.string()), ("log_stream", pa.string()), ("ts", pa.timestamp("us")),
            ("ingested_at", pa.timestamp("us")), ("message", pa.string())])), os.path.join(folder, name))

    run = lambda: [(r.minute_start.minute, r.state) for r in alarm_stream(spark, folder, scratch + "/counts", scratch + "/ckpt").collect()]
    land("a.parquet", [(1, 0), (1, 2)])
    assert run() == [(0, "ALARM"), (1, "OK"), (2, "ALARM"), (3, "OK")]
    os.remove(os.path.join(folder, "a.parquet"))
    land("b.parquet", [(2, 1), (1, 2)])
    assert run() == [(0, "ALARM"), (3, "OK")]
    assert run() == [(0, "ALARM"), (3, "OK")]
    assert {r.window_start.minute: r.errors for r in current_counts(spark, scratch + "/counts").collect()} == {0: 1, 1: 1, 2: 1}


def test_alarm_example_minutes(spark):
    rows = [(datetime(2024, 1, 1, 0, m), e) for m, e in [(0, 2), (1, 1), (3, 1)]]
    counts = spark.createDataFrame(rows, "window_start timestamp_ntz, errors long")
    got = [(r.minute_start.minute, r.state) for r in alarm_transitions(counts).collect()]
    assert got == [(0, "ALARM"), (2, "OK"), (3, "ALARM"), (4, "OK")]


def test_landing_monitor_reports_each_file_once(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "raw", "yellow", "2024-01"))
    table = pq.read_table(data_dir("sf0.001") + "/trip_records.parquet")
    pq.write_table(table, os.path.join(root, "raw", "yellow", "2024-01", "a.parquet"), row_group_size=1000)
    with open(os.path.join(root, "raw", "readme.txt"), "w") as f:
        f.write("notes\n")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    monitor_landings(spark, root, sink, ckpt)
    with open(os.path.join(root, "raw", "bad.parquet"), "w") as f:
        f.write("text made up for the test, not parquet\n")
    pq.write_table(table.slice(0, 10), os.path.join(root, "raw", "yellow", "2024-01", "b.parquet"))
    out = {r.path: r for r in monitor_landings(spark, root, sink, ckpt).collect()}
    assert set(out) == {"raw/yellow/2024-01/a.parquet", "raw/yellow/2024-01/b.parquet", "raw/readme.txt", "raw/bad.parquet"}
    a = out["raw/yellow/2024-01/a.parquet"]
    assert (a.status, a.rows, a.columns, a.row_groups) == ("LANDED", table.num_rows, 21, -(-table.num_rows // 1000))
    assert out["raw/readme.txt"].status == "SKIP" and out["raw/bad.parquet"].status == "ERROR"
    batch = footer_stats(list_files(spark, root), root).collect()
    assert_same_rows([tuple(r) for r in out.values()], batch)
