"""Writing tables to the lake and registering them in the catalog."""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplake import fs

ROWS_PER_FILE = 1_000_000


def database_for(spark: SparkSession, key: str) -> str:
    """A catalog database per input folder, created on first use."""
    db = "tl_" + re.sub(r"[^A-Za-z0-9_]", "_", key).lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    return db


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by a finished Spark job (it holds ``_SUCCESS``)."""
    return fs.exists(spark, path.rstrip("/") + "/_SUCCESS")


def materialize(df: DataFrame, path: str, table: str | None = None, partition_by=None,
                mode: str = "errorifexists") -> DataFrame:
    """CTAS: write Snappy Parquet at ``path`` and register ``table`` over it in one step."""
    spark = df.sparkSession
    writer = df.write.mode(mode).format("parquet").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        writer.option("path", path).saveAsTable(table)
        return spark.table(table)
    writer.save(path)
    return spark.read.parquet(path)


def write_bucketed(df: DataFrame, path: str, table: str, partition_by, bucket_col: str,
                   n_buckets: int = 2, files_per_bucket: int | None = None) -> DataFrame:
    """Partition by ``partition_by`` and hash-bucket each partition by ``bucket_col``.

    Rows are first shuffled so that each (partition, bucket, salt) lands in one
    task: every partition folder then holds ``n_buckets * files_per_bucket``
    files.  The salt (a hash of the whole row's key) keeps a hot bucket from
    landing in a single task; by default the largest bucket is cut into files of
    about a million rows, so a task sorts no more as the data grows.
    """
    spark = df.sparkSession
    bucket_id = F.pmod(F.hash(F.col(bucket_col)), F.lit(n_buckets))
    if files_per_bucket is None:
        largest = df.groupBy(*partition_by, bucket_id).count().agg(F.max("count")).first()[0] or 1
        files_per_bucket = ceil(largest / ROWS_PER_FILE)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_bucket))
    spread = df.repartition(*[F.col(c) for c in partition_by], bucket_id, salt)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    (spread.write.mode("errorifexists").format("parquet").option("compression", "snappy")
     .option("path", path).partitionBy(*partition_by).bucketBy(n_buckets, bucket_col)
     .saveAsTable(table))
    return spark.table(table)


def show_create(spark: SparkSession, table: str) -> str:
    return spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
