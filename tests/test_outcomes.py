"""What became of trips, promotion runs and written predictions."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from tests.conftest import data_dir
from tiplake import fs
from tiplake.operators.runs import gate_history
from tiplake.plans import models, ops, stages, trips
from tiplake.session import lake_path
from tiplake.sources.lake import parquet_to_csv, read_csv


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_trip_is_kept_or_rejected(spark, name):
    folder = data_dir(name)
    raw = {r.trip_id: r for r in stages.unique_raw(spark, folder).collect()}
    kept = {r.trip_id for r in stages.clean_table(spark, folder).select("trip_id").collect()}
    got = {r.trip_id: r.reasons for r in trips.rejected_trips(spark, folder).collect()}
    assert got.keys() | kept == raw.keys() and not got.keys() & kept
    for trip, reasons in got.items():
        r = raw[trip]
        inside = datetime(2024, 1, 1) <= r.tpep_pickup_datetime < datetime(2024, 4, 1)
        sound = {"pickup": inside, "distance": (r.trip_distance or 0) > 0, "fare": (r.fare_amount or 0) > 0,
                 "duration": r.tpep_dropoff_datetime > r.tpep_pickup_datetime}
        assert reasons == [rule for rule, holds in sound.items() if not holds]


def test_gate_history_of_odd_records(spark):
    at = datetime(2024, 4, 1)
    report = '{"regression": {"mae": %s, "rmse": 2}}'
    runs = {"a": ("{}", report % "1.3", 1.3, 1.3, True), "b": ('{"MaxTestMAE": "1.2"}', report % "1.25", 1.25, 1.2, False),
            "c": ('{"MaxTestMAE": 2}', None, None, 2.0, None), "d": ('{"MaxTestMAE": "2x"}', report % '"1.1"', None, 1.3, None),
            "e": ('{"maxtestmae": 9}', '{"regression": {"mae": 1', None, 1.3, None), "f": ("{}", '{"rows": 5}', None, 1.3, None),
            "g": ("{}", report % "1.1" + " tail", None, 1.3, None), "h": ("{}", report % "1.1" + ", {}", None, 1.3, None)}
    rows = [(k, at, p, e) for k, (p, e, *_) in runs.items()]
    table = spark.createDataFrame(rows + rows[:2], "execution_id string, started_at timestamp_ntz, parameters string, evaluation string")
    assert sorted(tuple(r) for r in gate_history(table).collect()) == [(k, at, *v[2:]) for k, v in runs.items()]


def test_metrics_follow_the_written_pairs(spark, scratch):
    folder = data_dir("sf0.001")
    with open(f"{scratch}/pairs.csv", "w") as out:
        out.write("1.0,2.0\n3.0,3.0\n5.0,3.0\n")
    fs.write_text(spark, lake_path(spark, folder, "outputs", "newest_pairs.txt"), f"{scratch}/pairs.csv")
    # Errors 1, 0 and 2: mean 1, mean square 5/3; the variance of 1, 3, 5 is 8/3.
    assert tuple(models.written_prediction_metrics(spark, folder).first()) == (3, 1.0, 1.291, 0.375, 2.667, 3.0)


def test_a_csv_copy_is_whole_or_an_error(spark, scratch):
    rows = spark.createDataFrame([(1, " Y "), (2, None), (3, "")], "Id long, Flag string")
    assert parquet_to_csv(rows, f"{scratch}/copy") and not parquet_to_csv(rows, f"{scratch}/copy")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/copy", rows.schema).collect())) == [(1, " Y "), (2, None), (3, "")]
    rows.write.csv(f"{scratch}/half")
    os.remove(f"{scratch}/half/_SUCCESS")
    with pytest.raises(FileExistsError):
        parquet_to_csv(rows, f"{scratch}/half")


def _training_jobs(spark, folder: str, artifact: str, other: str = "nowhere://other") -> str:
    """Two made-up runs; the second is the better one and has its model at ``artifact``."""
    rows = [(f"tips-gbm-{i}", datetime(2024, 3, i), "Completed", "{}", [("validation:mae", mae)], 60, path)
            for i, mae, path in ((1, 1.5, other), (2, 1.2, artifact))]
    spark.createDataFrame(rows, "job_name string, created_at timestamp_ntz, status string, hyperparameters string, final_metrics "
                          "array<struct<metric_name string, value double>>, billable_seconds long, artifact string"
                          ).write.parquet(f"{folder}/training_jobs.parquet")
    return folder


def _candidate(out: str) -> tuple[str, str]:
    with open(f"{out}/models/candidate/model.tar.gz") as copy, open(f"{out}/models/candidate/candidate.json") as record:
        return copy.read(), json.load(record)["artifact"].rsplit("/", 1)[1]


def _model(path: str) -> str:
    with open(path, "w") as model:
        model.write(os.path.basename(path))
    return path


def test_only_a_model_that_can_be_copied_is_promoted(spark, scratch):
    """The better run's model is out of reach at first: nothing is written."""
    out = f"{scratch}/lake"
    lost = ops.promote_best_run(spark, _training_jobs(spark, f"{scratch}/a", "nowhere://models/model.tar.gz"), out).first()
    assert lost.job_name == "tips-gbm-2" and not os.path.exists(out)
    kept = ops.promote_best_run(spark, _training_jobs(spark, f"{scratch}/b", _model(f"{scratch}/first")), out).first()
    assert kept.job_name == "tips-gbm-2" and kept.candidate_path == f"{out}/models/candidate/model.tar.gz"
    assert _candidate(out) == ("first", "first")


@pytest.mark.parametrize("step", ["write_text", "swap_in", "second rename"])
def test_a_stop_during_promotion_keeps_the_old_pair(spark, scratch, monkeypatch, step):
    """The job stops between model and record, before the swap, or within it."""
    out = f"{scratch}/lake"
    ops.promote_best_run(spark, _training_jobs(spark, f"{scratch}/a", _model(f"{scratch}/first")), out)
    second = _training_jobs(spark, f"{scratch}/b", _model(f"{scratch}/second"))
    real = fs.rename

    def stop(*args):
        if step != "second rename" or ".ready-" in args[1]:
            raise KeyboardInterrupt("stopped for the test")
        return real(*args)

    monkeypatch.setattr(fs, "rename" if step == "second rename" else step, stop)
    with pytest.raises(KeyboardInterrupt):
        ops.promote_best_run(spark, second, out)
    monkeypatch.undo()
    fs.restore(spark, f"{out}/models/candidate")
    assert _candidate(out) == ("first", "first")
    ops.promote_best_run(spark, second, out)
    assert _candidate(out) == ("second", "second")
