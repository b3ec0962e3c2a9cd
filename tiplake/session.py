"""Spark session and shared-folder helpers.

Jobs that write tables, models or checkpoints put them under one *lake root*.
On a cluster that root must be a shared folder: it is read from the session
setting ``spark.tiplake.lakeRoot`` or, failing that, derived from the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only when neither is
set (a laptop or a test) does the library create a private folder and point
the checkpoint directory there.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

from tiplake import fs

LAKE_ROOT_CONF = "spark.tiplake.lakeRoot"

# Layout version of the stages written to the lake; raising it makes every
# job rebuild its shared stages instead of reading ones written by older code.
STAGE_FORMAT = "5"


def build_session(master: str | None = None, app: str = "tiplake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs rely on: UTC, ANSI on, AQE on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.python.unix.domain.socket.enabled": "true",  # saves each Python task a network round trip
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set here only when unset."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        current = spark.sparkContext.getCheckpointDir()
        if current is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tiplake-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake zones (raw, processed, features, models, outputs)."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = checkpoint_root(spark) + "/tiplake-lake"
        spark.conf.set(LAKE_ROOT_CONF, root)
    return root.rstrip("/")


def dataset_key(spark: SparkSession, source_dir: str) -> str:
    """A short folder name for one input folder and its current trip files, by
    their names, sizes and times. What is derived from trips is built again when
    these change, but not when files of other tables arrive."""
    files = [x for x in fs.listing(spark, table_path(source_dir, "trip_records"), depth=3) if not x.is_folder]
    content = hashlib.sha1("\n".join(map(str, files)).encode()).hexdigest()[:8] if files else "absent"
    return f"{_folder_name(source_dir)}-{content}-f{STAGE_FORMAT}"


def _folder_name(source_dir: str) -> str:
    src = source_dir.rstrip("/")
    return re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(src)) + "-" + hashlib.sha1(src.encode()).hexdigest()[:6]


def stream_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Path for a stream's checkpoint and sink. It stays the same when files
    arrive in ``source_dir``, so that the stream goes on where it stopped."""
    return "/".join([lake_root(spark), "streams", _folder_name(source_dir), *parts])


def lake_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Stable path in the lake for data derived from ``source_dir``."""
    return "/".join([lake_root(spark), dataset_key(spark, source_dir), *parts])


def run_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A fresh path for one run of a job (never reused, never cleaned up)."""
    return lake_path(spark, source_dir, "runs", uuid.uuid4().hex[:12], *parts)


def table_path(source_dir: str, name: str) -> str:
    """Path of a raw input table stored as ``<dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
