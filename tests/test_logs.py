"""Hand-made log lines for the landing, training and scorer parsers."""

from __future__ import annotations

from datetime import datetime, timedelta

from tiplake.operators import logs

T0 = datetime(2024, 1, 10, 12, 0, 0)


def _logs(spark, rows):
    return spark.createDataFrame(rows, "event_id long, log_group string, log_stream string, ts timestamp_ntz, "
                                       "ingested_at timestamp_ntz, message string")


def test_landing_lines(spark):
    # Made-up log lines for the test.
    rows = [
        (1, logs.LANDING_GROUP, "s", T0, T0, "[INFO]\t2024-01-10T12:00:00Z\tid-1\tLANDED  raw/yellow/2024-01/a+b.parquet  "
                                            "51339.8 MB  3,080,387 rows  19 cols  3 row groups"),
        (2, logs.LANDING_GROUP, "s", T0, T0, "[INFO]\t2024-01-10T12:00:00Z\tid-2\tSKIP    raw/readme.txt  (0.0 MB) - not parquet"),
        (3, logs.LANDING_GROUP, "s", T0, T0, "START RequestId: id-3 Version: $LATEST"),
        (4, logs.LANDING_GROUP, "s", T0, T0, "[INFO]\tx\tid-4\tLANDEDX raw/x.parquet 1 MB"),
    ]
    got = {r.event_id: r for r in logs.landing_lines(_logs(spark, rows)).collect()}
    assert set(got) == {1, 2}
    a = got[1]
    assert (a.status, a.key, a.size_mb, a.rows, a.cols, a.row_groups) == (
        "LANDED", "raw/yellow/2024-01/a+b.parquet", 51339.8, 3080387, 19, 3)
    b = got[2]
    assert (b.status, b.key, b.size_mb, b.rows, b.cols, b.row_groups) == ("SKIP", "raw/readme.txt", 0.0, None, None, None)


def test_job_metrics_take_the_last_valid_match_of_the_latest_line(spark):
    g, s = logs.TRAINING_GROUP, "job-a/algo-1-1"
    rows = [
        (1, g, s, T0, T0, "round 0: validation:mae=1.5; validation:r2=-0.0123; baseline:mae=1.4;"),
        (2, g, s, T0 + timedelta(seconds=5), T0, "validation:mae=1.3; validation:mae=1.25; validation:rmse=nan;"),
        (3, g, s, T0 + timedelta(seconds=9), T0, "validation:rmse=-inf; note"),
        (4, g, "job-b/algo-1-2", T0, T0, "validation:mae=2.0;"),
        (5, g, "job-b/algo-1-2", T0, T0, "validation:mae=2.5;"),
    ]
    got = {(r.job_name, r.metric): r.value for r in logs.job_metrics(_logs(spark, rows)).collect()}
    assert got == {("job-a", "validation:mae"): 1.25, ("job-a", "validation:r2"): -0.0123,
                   ("job-a", "baseline:mae"): 1.4, ("job-b", "validation:mae"): 2.5}


def test_cold_start_window(spark):
    g = logs.SCORER_GROUP

    def report(i, sec, dur, init=None):
        msg = f"REPORT RequestId: r{i}\tDuration: {dur} ms\tBilled Duration: {int(dur) + 1} ms\tMemory Size: 1024 MB"
        if init is not None:
            msg += f"\tInit Duration: {init} ms"
        return (i, g, "s", T0 + timedelta(seconds=sec), T0, msg)

    rows = [report(1, 0, 900.0, 11700.0), report(2, 100, 4.0), report(3, 400, 2.0, 9000.0),
            report(4, 500, 3.0), report(5, 600, 5.0)]
    r = logs.cold_start_report(_logs(spark, rows)).first()
    assert (r.last_init_ms, r.warm_calls, r.warm_median_ms) == (9000.0, 2, 4.0)


def test_error_minutes(spark):
    g = logs.LANDING_GROUP
    rows = [(1, g, "s", T0, T0, "[ERROR] boom"), (2, g, "s", T0 + timedelta(seconds=59), T0, "[error] lower case"),
            (3, g, "s", T0 + timedelta(seconds=60), T0, "fine")]
    got = [(r.window_start, r.window_end, r.errors) for r in logs.error_counts(_logs(spark, rows)).collect()]
    assert got == [(T0, T0 + timedelta(minutes=1), 1), (T0 + timedelta(minutes=1), T0 + timedelta(minutes=2), 0)]
