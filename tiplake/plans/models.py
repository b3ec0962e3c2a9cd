"""Training, scoring, evaluation and promotion jobs of the tip model."""

from __future__ import annotations

import logging
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplake import fs

from tiplake.functions.columns import clip_strict
from tiplake.models import boosting as gb
from tiplake.models.evaluation import batch_score, holdout_report, scorecard_metrics, to_json
from tiplake.models.serving import score_parsed_requests
from tiplake.models.trees import BoostedTrees
from tiplake.operators import features as feat
from tiplake.operators.metrics import band_report, gate, regression_metrics
from tiplake.operators.sampling import sample_exact
from tiplake.plans import stages
from tiplake.schemas import FEATURES, TARGET
from tiplake.session import lake_path, run_path
from tiplake.sources.lake import read_predictions

log = logging.getLogger(__name__)


def _splits(spark: SparkSession, source_dir: str):
    feats = stages.features_table(spark, source_dir)
    return feats.where(F.col("split") == "train"), feats.where(F.col("split") == "valid")


def train_and_record(spark: SparkSession, train: DataFrame, valid: DataFrame, params: gb.BoostParams,
                     model_path: str) -> dict:
    """Fit with early stopping on a holdout of ``train``, score ``valid`` and
    save the model with a JSON scorecard beside it."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("mean"),
                      F.avg(F.try_divide(TARGET, "fare_amount")).alias("rate")).first()
    fit = gb.fit_early_stopped(train, params)
    fit.model.save(spark, model_path + "/model")
    m = scorecard_metrics(fit.model, valid, stats["mean"], stats["rate"])
    card = {
        "model": "boosted regression trees",
        "trained_at_utc": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "train_rows": stats["n"], "valid_rows": m["rows"], "features": FEATURES, "target": TARGET,
        "params": params.as_dict(), "rounds": fit.rounds, "train_seconds": round(fit.seconds, 1),
        "valid": {k: m[f"model_{k}"] for k in ("mae", "rmse", "r2")},
        "baseline_mean": {k: m[f"mean_{k}"] for k in ("mae", "rmse", "r2")},
        "baseline_zone_rate_x_fare": {k: m[f"rule_{k}"] for k in ("mae", "rmse", "r2")},
        "top_features": [{"feature": r.feature, "importance": round(r.importance, 4)}
                         for r in gb.permuted_importance(fit.model, valid).collect()[:5]],
    }
    fs.write_text(spark, model_path + "/scorecard.json", to_json(card))
    return card


def _scorecard_row(spark: SparkSession, card: dict) -> DataFrame:
    return spark.createDataFrame(
        [(card["train_rows"], card["valid_rows"], card["rounds"], card["valid"]["mae"], card["valid"]["rmse"],
          card["valid"]["r2"], card["baseline_mean"]["mae"], card["baseline_zone_rate_x_fare"]["mae"])],
        "train_rows bigint, valid_rows bigint, rounds int, model_mae double, model_rmse double, "
        "model_r2 double, mean_mae double, rule_mae double")


def _training_run_id() -> str:
    """A new, sortable name for one training run."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:6]


def tip_model(spark: SparkSession, source_dir: str, setting: str = "default", retrain: bool = False):
    """The newest tip model of ``source_dir`` in the models zone, trained when
    there is none (or when ``retrain``).  Every training run writes its own
    folder, model and scorecard; the scorecard is written last, so a folder
    without it is an unfinished run and is skipped."""
    import json
    base = lake_path(spark, source_dir, "models", f"tip_{setting}")
    done = [d for d in fs.list_dirs(spark, base) if fs.exists(spark, f"{base}/{d}/scorecard.json")]
    if retrain or not done:
        train, valid = _splits(spark, source_dir)
        path = f"{base}/{_training_run_id()}"
        train_and_record(spark, train, valid, gb.NAMED_SETTINGS[setting], path)
    else:
        path = f"{base}/{done[-1]}"
    return BoostedTrees.load(spark, path + "/model"), json.loads(fs.read_text(spark, path + "/scorecard.json"))


def train_tip_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the default tip model (early-stopped on a training holdout) and report its scorecard."""
    _, card = tip_model(spark, source_dir, retrain=True)
    return _scorecard_row(spark, card)


def train_tip_model_validated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth-8 boosting with row and feature sampling, stopped on validation MAE."""
    train, valid = _splits(spark, source_dir)
    p = gb.BoostParams(max_rounds=500, max_leaves=255, min_rows_per_leaf=50, patience=20, subsample=0.8,
                       feature_fraction=0.8, stop_metric="absolute")
    fit = gb.fit_early_stopped(train, p, valid=valid)
    path = run_path(spark, source_dir, "models", "tip_validated")
    fit.model.save(spark, path + "/model")
    mean = train.agg(F.avg(TARGET)).first()[0]
    m = scorecard_metrics(fit.model, valid, mean, 0.2)
    card = {"rounds": fit.rounds, "valid_rows": m["rows"], "params": p.as_dict(), "seconds": round(fit.seconds, 1),
            "valid": {k: m[f"model_{k}"] for k in ("mae", "rmse", "r2")}, "mean_mae": m["mean_mae"]}
    fs.write_text(spark, path + "/scorecard.json", to_json(card))
    return spark.createDataFrame(
        [(fit.rounds, m["rows"], m["model_mae"], m["model_rmse"], m["model_r2"], m["mean_mae"])],
        "rounds int, valid_rows bigint, model_mae double, model_rmse double, model_r2 double, mean_mae double")


def hyperparameter_sweep(spark: SparkSession, source_dir: str, configs=("default", "shallow", "deep", "slow"),
                         parallel: int = 4) -> DataFrame:
    """Fit each named setting on one time split (no random folds); append one
    run record each.  Settings are fitted concurrently from driver threads,
    so their Spark jobs share the cluster instead of queueing."""
    from concurrent.futures import ThreadPoolExecutor
    train, valid = _splits(spark, source_dir)
    train = train.persist()

    def run(name: str):
        p = gb.NAMED_SETTINGS.get(name, gb.NAMED_SETTINGS["default"])
        t0 = time.time()
        fit = gb.fit_early_stopped(train, p)
        m = scorecard_metrics(fit.model, valid, 0.0, 0.2)
        return (name, fit.rounds, m["model_mae"], m["model_rmse"], m["model_r2"], round(time.time() - t0, 3))

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(configs)))) as pool:
        rows = list(pool.map(run, configs))
    train.unpersist()
    out = spark.createDataFrame(rows, "config string, rounds int, valid_mae double, valid_rmse double, "
                                      "valid_r2 double, seconds double")
    out.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(
        lake_path(spark, source_dir, "outputs", "runs"))
    return out


def learning_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation MAE after each boosting round of the tip model."""
    model, _ = tip_model(spark, source_dir)
    _, valid = _splits(spark, source_dir)
    maes = gb.learning_curve(model, valid.select(TARGET, *FEATURES))
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(maes)], "round int, mae double")


def permutation_importance(spark: SparkSession, source_dir: str, rows: int = 50_000, repeats: int = 3,
                           seed: int = 42) -> DataFrame:
    """Mean rise in validation MAE when one feature's values are permuted
    among ``rows`` sampled rows of the valid split."""
    model, _ = tip_model(spark, source_dir)
    _, valid = _splits(spark, source_dir)
    return gb.permuted_importance(model, sample_exact(valid, rows, seed), repeats, seed)


def model_top_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five features that matter most to the saved tip model, as its
    scorecard lists them. Equal importances are in order of name."""
    _, card = tip_model(spark, source_dir)
    top = sorted(card["top_features"], key=lambda f: (-f["importance"], f["feature"]))
    return spark.createDataFrame([(i, f["feature"], f["importance"]) for i, f in enumerate(top, 1)],
                                 "rank int, feature string, importance double")


def model_drift_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone, how the errors of the model and of the rate rule change
    from the training months to the validation months."""
    model, _ = tip_model(spark, source_dir)
    feats = stages.features_table(spark, source_dir)
    overall = feats.where("split = 'train'").agg(F.avg(F.try_divide(TARGET, "fare_amount"))).scalar()
    scored = gb.predict(model, feats.select("pulocationid", "split", TARGET, *FEATURES), "_p")
    errors = {"model": F.abs(clip_strict("_p") - F.col(TARGET)),
              "rule": F.abs(F.coalesce("zone_tip_rate", overall) * F.col("fare_amount") - F.col(TARGET))}
    splits = ("train", "valid")
    zones = scored.groupBy("pulocationid").agg(
        *[F.count_if(F.col("split") == s).alias(f"{s}_trips") for s in splits],
        *[F.avg(F.when(F.col("split") == s, e)).alias(f"{s}_{name}_mae") for name, e in errors.items() for s in splits])
    change = {name: (F.col(f"valid_{name}_mae") - F.col(f"train_{name}_mae")).alias(f"{name}_change") for name in errors}
    return zones.select("pulocationid", "train_trips", "valid_trips", "train_model_mae", "valid_model_mae", change["model"],
                        "train_rule_mae", "valid_rule_mae", change["rule"])


def estimate_cash_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup zone, the recorded tips of card trips and the tips that the
    model, learned from card trips, expects of the cash trips."""
    model, _ = tip_model(spark, source_dir)
    clean = stages.clean_table(spark, source_dir)
    cash = gb.predict(model, feat.cash_features(clean).select("pulocationid", *FEATURES), "_p")
    trips = (feat.eligible_trips(clean).select("pulocationid", F.col(TARGET).alias("card"), F.lit(None).cast("double").alias("cash"))
             .unionByName(cash.select("pulocationid", clip_strict("_p").alias("cash")), allowMissingColumns=True))
    return trips.groupBy("pulocationid").agg(
        F.count("card").alias("card_trips"), F.count("cash").alias("cash_trips"),
        F.coalesce(F.sum("card"), F.lit(0.0)).alias("card_tips"), F.coalesce(F.sum("cash"), F.lit(0.0)).alias("estimated_cash_tips"))


def walk_forward_backtest(spark: SparkSession, source_dir: str, months=("2024-02-01", "2024-03-01"),
                          params: gb.BoostParams = gb.NAMED_SETTINGS["default"]) -> DataFrame:
    """Error on each test month of a model trained on the months before it.
    A fold's features and zone rates come from trips before its month ends and
    begins; a month without trips on both sides gives no row."""
    from concurrent.futures import ThreadPoolExecutor
    clean = stages.clean_table(spark, source_dir)

    def fold(month: str) -> tuple | None:
        path = run_path(spark, source_dir, "backtest", month)
        ends = F.add_months(F.lit(month).cast("date"), 1).cast("timestamp_ntz")
        (feat.build_features(clean.where(F.col("tpep_pickup_datetime") < ends), cutoff=f"{month} 00:00:00")
         .write.partitionBy("split").parquet(path))
        rows = spark.read.schema(stages.features_table(spark, source_dir).schema).parquet(path)
        train, test = (rows.where(F.col("split") == s) for s in ("train", "valid"))
        base = train.agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("tip"), F.avg(F.try_divide(TARGET, "fare_amount")).alias("rate")).first()
        if not base.n or test.isEmpty():
            return None
        scored = gb.predict(gb.fit_early_stopped(train, params).model, test.select(TARGET, *FEATURES), "_p")
        guesses = clip_strict("_p"), F.lit(base.tip), F.coalesce("zone_tip_rate", F.lit(base.rate)) * F.col("fare_amount")
        return month, base.n, *scored.agg(F.count(F.lit(1)), *[F.avg(F.abs(g - F.col(TARGET))) for g in guesses]).first()

    with ThreadPoolExecutor(max_workers=len(months)) as pool:
        rows = [row for row in pool.map(fold, months) if row]
    return spark.createDataFrame(rows, "test_month string, train_rows bigint, test_rows bigint, model_mae double, mean_mae double, "
                                       "rule_mae double").withColumn("test_month", F.to_date("test_month"))


def model_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions of the model in memory and of the same model saved and loaded again."""
    model, _ = tip_model(spark, source_dir)
    path = run_path(spark, source_dir, "models", "round_trip")
    model.save(spark, path)
    reloaded = BoostedTrees.load(spark, path)
    _, valid = _splits(spark, source_dir)
    before = gb.predict(model, valid.select("trip_id", *FEATURES), "before")
    both = gb.predict(reloaded, before, "after")
    return both.select("trip_id", "before", "after")


def batch_score_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the whole valid split; write actual,predicted pairs and a keyed copy."""
    model, _ = tip_model(spark, source_dir)
    _, valid = _splits(spark, source_dir)
    out = run_path(spark, source_dir, "outputs", "batch_score")
    scored = batch_score(model, valid)
    scored.write.parquet(out + "/keyed")
    keyed = spark.read.parquet(out + "/keyed")
    keyed.select("actual", "predicted").write.csv(out + "/pairs")
    fs.write_text(spark, _newest_pairs(spark, source_dir), out + "/pairs")
    return keyed


def _newest_pairs(spark: SparkSession, source_dir: str) -> str:
    """The file that says where the newest complete prediction pairs lie."""
    return lake_path(spark, source_dir, "outputs", "newest_pairs.txt")


def written_prediction_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline metrics of the newest written actual,predicted pairs, read back
    from their files; the split is scored first only if no pairs were written."""
    newest = _newest_pairs(spark, source_dir)
    if not fs.exists(spark, newest):
        batch_score_valid(spark, source_dir)
    return regression_metrics(read_predictions(spark, fs.read_text(spark, newest)))


def scored_error_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline MAE and MAE per tip band of the model's batch predictions."""
    return band_report(batch_score_valid(spark, source_dir))


def _test_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    return feat.split_three_way(stages.features_table(spark, source_dir)).where(F.col("slice") == "test")


def _evaluation_row(spark: SparkSession, rep: dict, max_mae: float) -> DataFrame:
    passed = gate(rep["model_mae"], max_mae)
    return spark.createDataFrame(
        [(rep["test_rows"], rep["model_mae"], rep["model_rmse"], rep["model_r2"], rep["rule_mae"],
          rep["rule_rmse"], rep["rule_r2"], float(max_mae), passed)],
        "test_rows bigint, model_mae double, model_rmse double, model_r2 double, rule_mae double, "
        "rule_rmse double, rule_r2 double, max_mae double, passed boolean")


class GateFailed(RuntimeError):
    """The model did not clear the promotion bar."""


def gate_message(mae: float, max_mae: float) -> str:
    verdict = "passes" if gate(mae, max_mae) else "fails"
    return f"quality gate {verdict}: test MAE {mae:.4f} against the bar {max_mae:.4f}"


def evaluate_and_gate(spark: SparkSession, source_dir: str, max_mae: float = 1.30,
                      raise_on_fail: bool = False) -> DataFrame:
    """Model and rate rule on the test slice; the gate passes when the 4 dp
    model MAE is at most ``max_mae``.  Writes the evaluation report as JSON."""
    model, _ = tip_model(spark, source_dir)
    rep = holdout_report(model, _test_slice(spark, source_dir), 0.2)
    passed = gate(rep["model_mae"], max_mae)
    report = {"regression": {k: rep[f"model_{k}"] for k in ("mae", "rmse", "r2")},
              "baseline_rule": {k: rep[f"rule_{k}"] for k in ("mae", "rmse", "r2")},
              "test_rows": rep["test_rows"], "max_mae": max_mae, "passed": passed,
              "message": gate_message(rep["model_mae"], max_mae)}
    fs.write_text(spark, run_path(spark, source_dir, "outputs", "evaluation.json"), to_json(report))
    if not passed:
        log.warning(report["message"])
        if raise_on_fail:
            raise GateFailed(report["message"])
    return _evaluation_row(spark, rep, max_mae)


def train_evaluate_promote(spark: SparkSession, source_dir: str, max_mae: float = 1.30) -> DataFrame:
    """Split three ways, train the deep setting, evaluate on test, gate, and
    approve the model only when the gate passes."""
    execution = uuid.uuid4().hex[:16]
    root = run_path(spark, source_dir, "pipeline", execution)
    sliced = feat.split_three_way(stages.features_table(spark, source_dir))
    sliced.write.partitionBy("slice").parquet(root + "/slices")
    slices = spark.read.parquet(root + "/slices")
    counts = {r["slice"]: r["c"] for r in slices.groupBy("slice").agg(F.count(F.lit(1)).alias("c")).collect()}
    if sum(counts.values()) != stages.features_table(spark, source_dir).count():
        raise ValueError(f"the slices do not add up to the feature table: {counts}")
    train = slices.where(F.col("slice") == "train")
    validation = slices.where(F.col("slice") == "validation")
    card = train_and_record(spark, train, validation, gb.NAMED_SETTINGS["deep"], root + "/model")
    model = BoostedTrees.load(spark, root + "/model/model")
    rep = holdout_report(model, slices.where(F.col("slice") == "test"), 0.2)
    passed = gate(rep["model_mae"], max_mae)
    fs.write_text(spark, root + "/evaluation.json", to_json({
        "regression": {k: rep[f"model_{k}"] for k in ("mae", "rmse", "r2")},
        "baseline_rule": {k: rep[f"rule_{k}"] for k in ("mae", "rmse", "r2")},
        "test_rows": rep["test_rows"], "slices": counts, "rounds": card["rounds"],
        "message": gate_message(rep["model_mae"], max_mae)}))
    if not passed:
        log.warning(gate_message(rep["model_mae"], max_mae))
    if passed:
        approved = root + "/approved"
        model.save(spark, approved + "/model")
        fs.write_text(spark, approved + "/approved.json", to_json({
            "pipeline_execution": execution,
            "approved_at_utc": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
            "test_mae": rep["model_mae"]}))
    return spark.createDataFrame([(rep["test_rows"], rep["model_mae"], float(max_mae), passed, passed)],
                                 "test_rows bigint, test_mae double, max_mae double, passed boolean, approved boolean")




def score_request_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every logged JSON request with the tip model (loaded once)."""
    from tiplake.operators import requests as req
    from tiplake.session import table_path
    model, _ = tip_model(spark, source_dir)
    logged = req.distinct_requests(spark.read.parquet(table_path(source_dir, "score_requests")))
    return score_parsed_requests(model, req.parse_requests(logged))



def score_csv_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """One prediction per line of CSV payloads (16 features, -1 missing)."""
    from tiplake.operators import requests as req
    from tiplake.session import table_path
    model, _ = tip_model(spark, source_dir)
    logged = req.distinct_requests(spark.read.parquet(table_path(source_dir, "score_requests")))
    lines = req.csv_payload_lines(logged)
    scored = gb.predict(model, lines, "_p")
    return scored.select("request_id", "line_no", F.round(clip_strict("_p"), 4).alias("predicted"))
