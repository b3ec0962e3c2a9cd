"""Training-run records: leaderboard, summary, latest run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.functions.columns import round_dp, usage_cost, number_in
from tiplake.operators.windows import global_row_number

# Hyperparameter keys of the tip trainer and their column names.
RUN_PARAMS = [
    ("learning-rate", "learning_rate"),
    ("max-iter", "max_iter"),
    ("max-leaf-nodes", "max_leaf_nodes"),
    ("min-samples-leaf", "min_samples_leaf"),
    ("l2-regularization", "l2_regularization"),
    ("max-rows", "max_rows"),
]

# Final metrics reported by a training job and their column names.
RUN_METRICS = [
    ("validation:mae", "valid_mae"),
    ("validation:rmse", "valid_rmse"),
    ("validation:r2", "valid_r2"),
    ("baseline:mae", "baseline_mae"),
]

HOURLY_RATE = 0.134


def json_number(text) -> F.Column:
    """Decode JSON text once: a number, or a string holding a number, gives
    that number; anything else is NULL."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(F.size(values) == 1, number_in(F.try_element_at(values, F.lit(1))))


def metric_value(metrics: str, name: str) -> F.Column:
    """Value of the first entry called ``name`` in a list of (metric_name, value)."""
    return F.try_element_at(F.filter(metrics, lambda m: m["metric_name"] == F.lit(name)), F.lit(1))["value"]


def run_table(jobs: DataFrame, prefix: str = "tips-gbm-", hourly_rate: float = HOURLY_RATE) -> DataFrame:
    """Completed jobs whose name starts with ``prefix``: parameters, metrics,
    billed seconds (0 if unknown), cost and artifact."""
    params = F.from_json("hyperparameters", "map<string,string>")
    cols = [json_number(F.try_element_at(params, F.lit(k))).alias(name) for k, name in RUN_PARAMS]
    mets = [round_dp(metric_value("final_metrics", k), 4).alias(name) for k, name in RUN_METRICS]
    billed = F.coalesce(F.col("billable_seconds"), F.lit(0)).cast("bigint")
    return (jobs.where((F.col("status") == "Completed") & F.col("job_name").startswith(prefix))
            .select("job_name", *cols, *mets, billed.alias("billable_s"),
                    usage_cost(billed, hourly_rate).alias("cost_usd"), "artifact"))


def leaderboard(runs: DataFrame) -> DataFrame:
    """Runs ranked 1.. by validation MAE (NULL last), ties by job name."""
    ranked = global_row_number(runs, [F.asc_nulls_last("valid_mae"), F.asc("job_name")], "rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    cols = ["rank", "job_name"] + [n for _, n in RUN_PARAMS] + [n for _, n in RUN_METRICS] + \
        ["billable_s", "cost_usd", "artifact"]
    return ranked.select(*cols).orderBy("rank")


def run_summary(board: DataFrame) -> DataFrame:
    """Run count, total cost, best-to-worst MAE spread and the winner."""
    best = F.min_by(F.struct("job_name", "valid_mae", "baseline_mae"), F.col("rank"))
    return board.agg(F.count(F.lit(1)).alias("runs"), F.sum("cost_usd").alias("total_cost"),
                     (F.max("valid_mae") - F.min("valid_mae")).alias("mae_spread"), best.alias("_b")) \
        .select("runs", "total_cost", "mae_spread", F.col("_b.job_name").alias("best_job"),
                F.col("_b.valid_mae").alias("best_mae"), F.col("_b.baseline_mae").alias("best_baseline_mae"))


def latest_run(jobs: DataFrame, name_contains: str = "tips-gbm", status: str = "Completed") -> DataFrame:
    """Newest matching job by creation time, ties to the larger name; no row if none."""
    newest = F.max_by(F.struct("job_name", "created_at", "artifact"), F.struct("created_at", "job_name"))
    return (jobs.where((F.col("status") == status) & F.col("job_name").contains(name_contains))
            .agg(newest.alias("r")).select("r.*").where(F.col("job_name").isNotNull()))


def gate_history(promotions: DataFrame, default_bar: float = 1.30) -> DataFrame:
    """Per promotion run: its test MAE, the bar it had to meet and whether it
    passed; NULL when the run ended before its evaluation."""
    def number(text: str, path: str, or_text: bool) -> F.Column:
        # In brackets, text after the object makes it unreadable or a second element.
        listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
        alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
        found = F.when(alone, F.try_variant_get(listed, path.replace("$", "$[0]", 1), "variant"))
        kind = F.schema_of_variant(found)
        return (F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(found, "$", "double"))
                .when((kind == "STRING") & F.lit(or_text), number_in(F.try_variant_get(found, "$", "string"))))

    return (promotions.distinct()
            .select("execution_id", "started_at", number("evaluation", "$.regression.mae", False).alias("test_mae"),
                    F.coalesce(number("parameters", "$.MaxTestMAE", True), F.lit(default_bar)).alias("max_mae"))
            .withColumn("passed", F.col("test_mae") <= F.col("max_mae")))
