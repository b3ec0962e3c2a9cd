"""Jobs over service logs, training runs, scoring requests, the audit trail,
the storage inventory, cost lines and resource tags."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplake import fs
from tiplake.functions.columns import iso_utc
from tiplake.models.evaluation import to_json
from tiplake.operators import logs, requests as req, runs, storage
from tiplake.operators.drift import feature_drift
from tiplake.operators.ordered import latest_before
from tiplake.operators.profile import approx_quantiles
from tiplake.plans import stages
from tiplake.schemas import FEATURES
from tiplake.session import lake_path, table_path

log = logging.getLogger(__name__)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def _group_logs(spark: SparkSession, source_dir: str, group: str) -> DataFrame:
    return logs.distinct_events(_table(spark, source_dir, "app_logs").where(F.col("log_group") == group))


# Logs

def error_counts_per_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """'[ERROR]' lines of the landing counter per tumbling minute."""
    return logs.error_counts(_group_logs(spark, source_dir, logs.LANDING_GROUP).select("ts", "message"))


def alarm_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """ALARM/OK changes of the per-minute error alarm."""
    return logs.alarm_transitions(error_counts_per_minute(spark, source_dir))


def landing_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """LANDED and SKIP lines of the landing counter as per-file statistics."""
    return logs.landing_lines(_group_logs(spark, source_dir, logs.LANDING_GROUP))


def extract_job_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final value of each training metric per job from the job logs."""
    return logs.job_metrics(_group_logs(spark, source_dir, logs.TRAINING_GROUP))


def cold_start_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest init time and median warm duration over the last five minutes of REPORT lines."""
    reports = (_table(spark, source_dir, "app_logs")
               .where((F.col("log_group") == logs.SCORER_GROUP) & F.col("message").startswith("REPORT")))
    return logs.cold_start_report(logs.distinct_events(reports))


# Training runs

def run_leaderboard(spark: SparkSession, source_dir: str, prefix: str = "tips-gbm-") -> DataFrame:
    return runs.leaderboard(runs.run_table(_table(spark, source_dir, "training_jobs"), prefix))


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.run_summary(run_leaderboard(spark, source_dir))


def latest_completed_run(spark: SparkSession, source_dir: str, name_contains: str = "tips-gbm") -> DataFrame:
    return runs.latest_run(_table(spark, source_dir, "training_jobs"), name_contains)


def gate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.gate_history(_table(spark, source_dir, "promotion_runs"))


def promote_best_run(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Make the best run's model the candidate, with a record of the run beside it.

    Both are written to a new folder, which then takes the place of the
    candidate's. So a record never describes another model, also when the job
    stops halfway. When the model cannot be reached, the candidate stays."""
    folder = f"{(root or lake_path(spark, source_dir)).rstrip('/')}/models/candidate"
    fs.restore(spark, folder)
    best = (run_leaderboard(spark, source_dir).where(F.col("rank") == 1)
            .select("job_name", "valid_mae", "baseline_mae", "artifact", F.lit(f"{folder}/model.tar.gz").alias("candidate_path")))
    for run in best.collect():
        if not run.artifact or not fs.reachable(spark, run.artifact):
            log.error("no model of %s at %s: nothing is promoted", run.job_name, run.artifact)
            continue
        ready = f"{folder}.ready-{uuid.uuid4().hex}"
        fs.mkdirs(spark, ready)
        fs.copy(spark, run.artifact, f"{ready}/model.tar.gz")
        fs.write_text(spark, f"{ready}/candidate.json", to_json(run.asDict()))
        fs.swap_in(spark, ready, folder)
    return best


# Scoring requests

def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return req.distinct_requests(_table(spark, source_dir, "score_requests"))


def parse_score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and trip count of each logged JSON request."""
    return req.parse_requests(_requests(spark, source_dir)).select("request_id", "endpoint", "status", "n")


def ignored_request_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = req.parse_requests(_requests(spark, source_dir)).where(F.col("status") == 200)
    return parsed.select("request_id", req.ignored_keys(F.col("trips")).alias("ignored_keys"))


def request_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return req.validation_report(req.parse_requests(_requests(spark, source_dir)))


def served_model_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which model answered each accepted request, by the latest deployment to
    its endpoint, with the model's validation error and training time."""
    accepted = (req.parse_requests(_requests(spark, source_dir)).where(F.col("status") == 200)
                .select("request_id", "endpoint", "received_at"))
    deployments = _table(spark, source_dir, "model_deployments").distinct()
    served = latest_before(accepted, deployments, "endpoint", "received_at", "deployed_at", "deployment_id")
    trained = (_table(spark, source_dir, "training_jobs").groupBy("job_name")
               .agg(F.max_by(F.struct(runs.metric_value("final_metrics", "validation:mae").alias("valid_mae"), "ended_at"),
                             "created_at").alias("job")))
    return (served.select("request_id", "endpoint", "event.deployment_id", "event.job_name").join(trained, "job_name", "left")
            .select("request_id", "endpoint", "deployment_id", "job_name", "job.valid_mae", iso_utc("job.ended_at").alias("trained_at")))


def training_serving_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature values of accepted scoring requests against the training split."""
    accepted = req.parse_requests(_requests(spark, source_dir)).where(F.col("status") == 200)
    serving = req.trip_features(accepted.select(F.explode("trips").alias("trip")))
    train = stages.features_table(spark, source_dir).where(F.col("split") == "train")
    return feature_drift(train, serving, FEATURES)


def endpoint_latency_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return req.latency_summary(_requests(spark, source_dir).select("endpoint", "latency_ms"))


def approx_latency_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    calls = (_requests(spark, source_dir).where(F.col("latency_ms").isNotNull())
             .select("endpoint", F.to_date("received_at").alias("day"), "latency_ms"))
    return approx_quantiles(calls, ["endpoint", "day"], "latency_ms", (0.5, 0.95, 0.99),
                            ["p50_ms", "p95_ms", "p99_ms"], count_name="calls")


# Audit, storage, cost, tags

def audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    events = _table(spark, source_dir, "audit_events").distinct()
    return storage.audit_trail(events)


def stale_object_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.stale_versions(_table(spark, source_dir, "object_versions"))


def retention_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.retention_report(_table(spark, source_dir, "object_versions"))


def file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.file_inventory(_table(spark, source_dir, "object_versions"))


def tagged_resource_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.tagged_resource_counts(_table(spark, source_dir, "tagged_resources"))


def monthly_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.monthly_cost(_table(spark, source_dir, "usage_costs").distinct())


# Reference SQL (DuckDB).

# Expects the accepted requests of parse_score_requests as a view.
SERVED_MODEL_LOG_SQL = """
WITH r AS (SELECT DISTINCT request_id, endpoint, received_at FROM score_requests SEMI JOIN accepted USING (request_id)),
s AS (SELECT r.request_id, r.endpoint, (
        SELECT max(struct_pack(t := d.deployed_at, i := d.deployment_id, j := d.job_name)) FROM model_deployments d
        WHERE d.endpoint = r.endpoint AND d.deployed_at <= r.received_at) AS m FROM r)
SELECT s.request_id, s.endpoint, m.i AS deployment_id, m.j AS job_name,
       list_filter(final_metrics, lambda x: x.metric_name = 'validation:mae')[1].value AS valid_mae,
       strftime(ended_at, '%Y-%m-%dT%H:%M:%SZ') AS trained_at
FROM s LEFT JOIN training_jobs t ON t.job_name = m.j
"""

def _r(expr: str, dp: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {dp}) AS DOUBLE)"


ERROR_COUNTS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 60 SECOND AS window_end,
       CAST(sum(CASE WHEN contains(message, '[ERROR]') THEN 1 ELSE 0 END) AS BIGINT) AS errors
FROM (SELECT DISTINCT * FROM app_logs WHERE log_group = '/fn/raw-row-counter') l
GROUP BY 1, 2 ORDER BY 1
"""

ALARM_TRANSITIONS_SQL = f"""
WITH c AS ({ERROR_COUNTS_PER_MINUTE_SQL}),
b AS (SELECT min(window_start) AS lo, max(window_start) + INTERVAL 1 MINUTE AS hi FROM c),
m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute_start FROM b),
s AS (SELECT m.minute_start, CASE WHEN coalesce(c.errors, 0) >= 1 THEN 'ALARM' ELSE 'OK' END AS state
      FROM m LEFT JOIN c ON c.window_start = m.minute_start),
t AS (SELECT minute_start, state, coalesce(lag(state) OVER (ORDER BY minute_start), 'OK') AS prev FROM s)
SELECT minute_start, state FROM t WHERE state <> prev ORDER BY 1
"""

LANDING_LOG_SUMMARY_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM app_logs WHERE log_group = '/fn/raw-row-counter'),
b AS (SELECT event_id, ts, string_split(message, chr(9))[-1] AS body FROM l),
s AS (SELECT *, regexp_extract(body, '^(LANDED|SKIP)(\s|$)', 1) AS status,
             regexp_extract(body, '^(?:LANDED|SKIP)\s+\S+(.*)$', 1) AS rest FROM b)
SELECT event_id, ts, status, regexp_extract(body, '^(?:LANDED|SKIP)\s+(\S+)', 1) AS key,
       TRY_CAST(nullif(replace(regexp_extract(rest, '([0-9][0-9.,]*)\s*MB', 1), ',', ''), '') AS DOUBLE) AS size_mb,
       CASE WHEN status = 'LANDED' THEN TRY_CAST(nullif(replace(regexp_extract(rest, '([0-9][0-9,]*)\s+rows', 1), ',', ''), '') AS BIGINT) END AS rows,
       CASE WHEN status = 'LANDED' THEN TRY_CAST(nullif(regexp_extract(rest, '([0-9]+)\s+cols', 1), '') AS INTEGER) END AS cols,
       CASE WHEN status = 'LANDED' THEN TRY_CAST(nullif(regexp_extract(rest, '([0-9]+)\s+row groups', 1), '') AS INTEGER) END AS row_groups
FROM s WHERE status <> ''
"""

EXTRACT_JOB_METRICS_SQL = "WITH l AS (SELECT DISTINCT * FROM app_logs WHERE log_group = '/jobs/training'), m AS (" + \
    " UNION ALL ".join(
        f"SELECT split_part(log_stream, '/', 1) AS job_name, ts, event_id, '{name}' AS metric, "
        f"regexp_extract_all(message, '{name}=({pattern});', 1) AS vals FROM l"
        for name, pattern in logs.JOB_METRICS) + """),
f AS (SELECT job_name, metric, TRY_CAST(vals[-1] AS DOUBLE) AS value,
             row_number() OVER (PARTITION BY job_name, metric ORDER BY ts DESC, event_id DESC) AS rn
      FROM m WHERE len(vals) > 0)
SELECT job_name, metric, value FROM f WHERE rn = 1
"""

COLD_START_REPORT_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM app_logs WHERE log_group = '/fn/tips-scorer' AND starts_with(message, 'REPORT')),
t AS (SELECT max(ts) AS t FROM r),
w AS (SELECT r.ts, r.event_id,
             TRY_CAST(nullif(regexp_extract(message, 'Init Duration:\s*([0-9.]+)', 1), '') AS DOUBLE) AS init,
             TRY_CAST(nullif(regexp_extract(message, 'Duration:\s*([0-9.]+)', 1), '') AS DOUBLE) AS dur,
             contains(message, 'Init Duration') AS cold
      FROM r, t WHERE r.ts > t.t - INTERVAL 5 MINUTE AND r.ts <= t.t)
SELECT (SELECT init FROM w WHERE init IS NOT NULL ORDER BY ts DESC, event_id DESC LIMIT 1) AS last_init_ms,
       CAST(count(*) FILTER (WHERE NOT cold) AS BIGINT) AS warm_calls,
       median(dur) FILTER (WHERE NOT cold) AS warm_median_ms
FROM w
"""

_PARAM_SQL = ", ".join(
    f"CASE WHEN json_valid(hyperparameters) AND json_valid(json_extract_string(hyperparameters, '$.\"{k}\"')) "
    f"THEN TRY_CAST(json_extract_string(json_extract_string(hyperparameters, '$.\"{k}\"'), '$') AS DOUBLE) END AS {n}"
    for k, n in runs.RUN_PARAMS)
_METRIC_SQL = ", ".join(
    _r(f"list_filter(final_metrics, lambda m: m.metric_name = '{k}')[1].value", 4) + f" AS {n}"
    for k, n in runs.RUN_METRICS)

RUN_LEADERBOARD_SQL = f"""
WITH r AS (
  SELECT job_name, {_PARAM_SQL}, {_METRIC_SQL},
         CAST(coalesce(billable_seconds, 0) AS BIGINT) AS billable_s,
         {_r('CAST(coalesce(billable_seconds, 0) AS DOUBLE) / 3600.0 * 0.134', 4)} AS cost_usd, artifact
  FROM training_jobs WHERE status = 'Completed' AND starts_with(job_name, 'tips-gbm-'))
SELECT CAST(row_number() OVER (ORDER BY valid_mae ASC NULLS LAST, job_name) AS INTEGER) AS rank, *
FROM r ORDER BY rank
"""

RUN_SUMMARY_SQL = f"""
WITH b AS ({RUN_LEADERBOARD_SQL})
SELECT CAST(count(*) AS BIGINT) AS runs, sum(cost_usd) AS total_cost, max(valid_mae) - min(valid_mae) AS mae_spread,
       (SELECT job_name FROM b WHERE rank = 1) AS best_job, (SELECT valid_mae FROM b WHERE rank = 1) AS best_mae,
       (SELECT baseline_mae FROM b WHERE rank = 1) AS best_baseline_mae
FROM b
"""

LATEST_COMPLETED_RUN_SQL = """
SELECT job_name, created_at, artifact FROM training_jobs
WHERE status = 'Completed' AND contains(job_name, 'tips-gbm')
ORDER BY created_at DESC, job_name DESC LIMIT 1
"""

ENDPOINT_LATENCY_SUMMARY_SQL = """
SELECT endpoint, CAST(count(*) AS BIGINT) AS calls, median(latency_ms) AS median_ms,
       list_sort(list(latency_ms))[CAST(ceil(0.95 * count(*)) AS BIGINT)] AS p95_ms, max(latency_ms) AS max_ms
FROM (SELECT DISTINCT * FROM score_requests) r WHERE latency_ms IS NOT NULL GROUP BY endpoint
"""

STALE_OBJECT_VERSIONS_SQL = """
SELECT bucket, CAST(count(*) AS BIGINT) AS versions,
       CAST(sum(CASE WHEN is_delete_marker THEN 0 ELSE coalesce(size, 0) END) AS DOUBLE) / 1e9 AS gb,
       CAST(sum(CASE WHEN is_delete_marker THEN 0 ELSE coalesce(size, 0) END) AS DOUBLE) / 1e9 * 0.025 AS monthly_cost
FROM object_versions WHERE NOT is_latest OR is_delete_marker GROUP BY bucket
"""

RETENTION_REPORT_SQL = """
WITH t AS (SELECT max(last_modified) AS t FROM object_versions),
r AS (SELECT bucket, key, version_id, CAST(date_sub('day', last_modified, t.t) AS INTEGER) AS age_days,
             CAST(row_number() OVER (PARTITION BY bucket, key ORDER BY last_modified DESC, version_id DESC) AS INTEGER) AS rank
      FROM object_versions, t)
SELECT *, CASE WHEN age_days > 30 AND rank > 3 THEN 'both' WHEN age_days > 30 THEN 'age' ELSE 'count' END AS reason
FROM r WHERE age_days > 30 OR rank > 3
"""

FILE_INVENTORY_SQL = r"""
WITH v AS (SELECT bucket, url_decode(replace(key, '+', ' ')) AS k, size FROM object_versions
           WHERE is_latest AND NOT is_delete_marker AND size > 0)
SELECT bucket, CASE WHEN contains(k, '/') THEN regexp_extract(k, '^(.*)/[^/]*$', 1) ELSE '' END AS folder,
       CAST(count(*) AS BIGINT) AS files, CAST(sum(size) AS DOUBLE) / 1e6 AS total_mb
FROM v GROUP BY 1, 2
"""

TAGGED_RESOURCE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT resource_arn FROM tagged_resources
           WHERE len(list_filter(tags, lambda t: t.key = 'project' AND t.value = 'tips-lab')) > 0)
SELECT string_split(resource_arn, ':')[3] AS service,
       split_part(string_split(resource_arn, ':')[6], '/', 1) AS kind, CAST(count(*) AS BIGINT) AS resources
FROM d GROUP BY 1, 2
"""

MONTHLY_COST_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', usage_start) AS DATE) AS month, service, unblended_cost
           FROM (SELECT DISTINCT * FROM usage_costs) u)
SELECT month, service, sum(unblended_cost) AS cost FROM m GROUP BY month, service
UNION ALL
SELECT month, NULL AS service, sum(unblended_cost) AS cost FROM m GROUP BY month
"""
