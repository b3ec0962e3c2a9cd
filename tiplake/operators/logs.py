"""Service-log analytics: error minutes, alarm transitions, landing lines,
training metrics and cold starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.functions.columns import truncate_time, try_cast

LANDING_GROUP = "/fn/raw-row-counter"
SCORER_GROUP = "/fn/tips-scorer"
TRAINING_GROUP = "/jobs/training"
ERROR_MARK = "[ERROR]"


def distinct_events(logs: DataFrame, key: str = "event_id") -> DataFrame:
    """A re-delivered log event (same id, identical row) counts once; whole-row
    ``distinct`` combines copies map-side before the shuffle."""
    return logs.distinct()


def error_flag(message: str = "message") -> F.Column:
    return F.when(F.col(message).contains(ERROR_MARK), 1).otherwise(0)


def error_counts(logs: DataFrame, ts: str = "ts") -> DataFrame:
    """Per tumbling minute holding lines: the number of '[ERROR]' lines (0 when none)."""
    start = truncate_time(ts, "minute")
    return (logs.groupBy(start.alias("window_start"))
            .agg(F.sum(error_flag()).cast("bigint").alias("errors"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).alias("window_end"),
                    "errors")
            .orderBy("window_start"))


def alarm_transitions(counts: DataFrame, start: str = "window_start", errors: str = "errors",
                      threshold: int = 1) -> DataFrame:
    """State changes of a per-minute alarm: ALARM when a minute has at least
    ``threshold`` errors, OK otherwise (a minute without a row is OK, and so
    is the state before the first minute).

    Only minutes in alarm matter: an alarm minute whose predecessor is not in
    alarm starts an ALARM, and the minute after an alarm minute that is not
    itself in alarm returns to OK.  Both tests are anti-joins of the alarm
    minutes with themselves shifted by one minute, so no gap filling and no
    single-partition ordering is needed.
    """
    minute = F.expr("INTERVAL 60 SECONDS")
    alarm = counts.where(F.col(errors) >= threshold).select(F.col(start).alias("m")).distinct()
    shifted = alarm.select((F.col("m") + minute).alias("m"))
    starts = alarm.join(shifted, "m", "left_anti").select(F.col("m").alias("minute_start"), F.lit("ALARM").alias("state"))
    ends = shifted.join(alarm, "m", "left_anti").select(F.col("m").alias("minute_start"), F.lit("OK").alias("state"))
    return starts.unionByName(ends).orderBy("minute_start")


def landing_lines(logs: DataFrame) -> DataFrame:
    """LANDED and SKIP lines of the landing counter as per-file statistics.
    The status word starts the text after the line's tab-separated prefix;
    the key is the next token and the numbers are read after the key."""
    body = F.element_at(F.split(F.col("message"), "\t"), -1)
    status = F.regexp_extract(body, r"^(LANDED|SKIP)(\s|$)", 1)
    rest = F.regexp_extract("_body", r"^(?:LANDED|SKIP)\s+\S+(.*)$", 1)

    def number(pattern: str, kind: str) -> F.Column:
        text = F.regexp_replace(F.regexp_extract("_rest", pattern, 1), ",", "")
        return try_cast(F.nullif(text, F.lit("")), kind)

    landed = F.col("status") == "LANDED"
    return (logs.select("event_id", "ts", body.alias("_body"), status.alias("status"))
            .where(F.col("status") != "")
            .withColumn("_rest", rest)
            .select("event_id", "ts", "status",
                    F.regexp_extract("_body", r"^(?:LANDED|SKIP)\s+(\S+)", 1).alias("key"),
                    number(r"([0-9][0-9.,]*)\s*MB", "double").alias("size_mb"),
                    F.when(landed, number(r"([0-9][0-9,]*)\s+rows", "bigint")).alias("rows"),
                    F.when(landed, number(r"([0-9]+)\s+cols", "int")).alias("cols"),
                    F.when(landed, number(r"([0-9]+)\s+row groups", "int")).alias("row_groups")))


# Training metrics written as 'name=value;' in job logs: name and the value pattern.
JOB_METRICS = [
    ("validation:mae", r"[0-9.]+"),
    ("validation:rmse", r"[0-9.]+"),
    ("validation:r2", r"-?[0-9.]+"),
    ("baseline:mae", r"[0-9.]+"),
]


def job_metrics(logs: DataFrame) -> DataFrame:
    """Final value of each metric per job: the last match in the job's latest
    line (by ts, then event id) that holds the metric."""
    job = F.substring_index("log_stream", "/", 1)
    per_metric = [
        F.struct(F.lit(name).alias("metric"),
                 F.try_element_at(F.regexp_extract_all(
                     "message", F.lit(name.replace(".", r"\.") + "=(" + pattern + ");"), F.lit(1)), F.lit(-1)).alias("raw"))
        for name, pattern in JOB_METRICS
    ]
    found = (logs.select(job.alias("job_name"), "ts", "event_id",
                         F.explode(F.filter(F.array(*per_metric), lambda m: m["raw"].isNotNull())).alias("m"))
             .select("job_name", "ts", "event_id", "m.metric", try_cast("m.raw", "double").alias("value")))
    return (found.groupBy("job_name", "metric")
            .agg(F.max_by("value", F.struct("ts", "event_id")).alias("value")))


def cold_start_report(reports: DataFrame, minutes: int = 5) -> DataFrame:
    """From REPORT lines in (T - minutes, T], T the latest of them: the latest
    initialization time and the count and median of warm durations."""
    latest = reports.agg(F.max("ts")).scalar()
    init = try_cast(F.nullif(F.regexp_extract("message", r"Init Duration:\s*([0-9.]+)", 1), F.lit("")), "double")
    dur = try_cast(F.nullif(F.regexp_extract("message", r"Duration:\s*([0-9.]+)", 1), F.lit("")), "double")
    recent = (reports
              .where((F.col("ts") > latest - F.expr(f"INTERVAL {minutes} MINUTES")) & (F.col("ts") <= latest))
              .select("ts", "event_id", F.col("message").contains("Init Duration").alias("_cold"),
                      init.alias("_init"), dur.alias("_dur")))
    return recent.agg(
        F.max_by(F.col("_init"), F.when(F.col("_init").isNotNull(), F.struct("ts", "event_id"))).alias("last_init_ms"),
        F.count_if(~F.col("_cold")).cast("bigint").alias("warm_calls"),
        F.median(F.when(~F.col("_cold"), F.col("_dur"))).alias("warm_median_ms"),
    )
