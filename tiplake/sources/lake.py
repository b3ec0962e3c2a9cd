"""Lake utilities: CSV copies, format comparison, schema inference and
external tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiplake import fs
from tiplake.sources.footers import file_sizes

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parquet_to_csv(df: DataFrame, path: str) -> bool:
    """Write a headed CSV copy (lower-case names, NULL as an empty field,
    timestamps to the second, spaces kept); a finished copy is left untouched.
    Returns True when this call wrote the copy. The copy is written beside
    ``path`` and renamed, so a run that fails leaves none there; anything else
    at ``path`` is an error."""
    spark = df.sparkSession
    if fs.exists(spark, f"{path}/_SUCCESS"):
        return False
    fresh = f"{path}.tmp-{uuid.uuid4().hex[:12]}"
    (df.toDF(*[c.lower() for c in df.columns]).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", CSV_TIME_FORMAT).option("timestampFormat", CSV_TIME_FORMAT).csv(fresh))
    if not fs.rename(spark, fresh, path):
        raise FileExistsError(f"{path} holds something other than a finished copy")
    return True


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Typed CSV scan by position; empty and unreadable cells are NULL, and
    empty text in quotes is text."""
    return (spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE").option("nullValue", "\0")
            .option("timestampNTZFormat", CSV_TIME_FORMAT).option("timestampFormat", CSV_TIME_FORMAT).csv(path))


def csv_to_parquet(df: DataFrame, path: str, timestamp_cols=()) -> DataFrame:
    """Restore timestamp types and write Snappy Parquet."""
    typed = df.withColumns({c: F.col(c).try_cast("timestamp_ntz") for c in timestamp_cols})
    typed.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return df.sparkSession.read.parquet(path)


def compare_formats(df: DataFrame, csv_path: str, parquet_path: str) -> DataFrame:
    """Size of the same rows as headed CSV and as Snappy Parquet, and the ratio."""
    spark = df.sparkSession
    df.write.mode("errorifexists").option("header", True).csv(csv_path)
    df.write.mode("errorifexists").option("compression", "snappy").parquet(parquet_path)
    csv_b = file_sizes(spark, csv_path).scalar()
    pq_b = file_sizes(spark, parquet_path).scalar()
    return (spark.range(1).select(csv_b.alias("csv_bytes"), pq_b.alias("parquet_bytes"))
            .withColumn("ratio", F.col("csv_bytes") / F.col("parquet_bytes")))


def parquet_types(spark: SparkSession, path: str) -> DataFrame:
    """Column names and types stored in Parquet files (from their footers)."""
    schema = spark.read.parquet(path).schema
    return spark.createDataFrame([(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)],
                                 "position int, column string, inferred_type string")


def compare_declared(inferred: DataFrame, declared: T.StructType, source: str) -> DataFrame:
    """Join inferred types to the declared ones by name, ignoring case."""
    spark = inferred.sparkSession
    decl = spark.createDataFrame([(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(declared.fields)],
                                 "d_position int, declared_column string, declared_type string")
    return (inferred.join(decl, F.lower("column") == F.lower("declared_column"), "full")
            .select(F.lit(source).alias("source"), F.coalesce("position", "d_position").alias("position"),
                    "column", "inferred_type", "declared_column", "declared_type",
                    F.coalesce(F.col("inferred_type") == F.col("declared_type"), F.lit(False)).alias("matches")))


def register_external_table(spark: SparkSession, table: str, path: str, fmt: str, schema: T.StructType | None = None,
                            options: dict | None = None) -> str:
    """Register ``table`` over ``path`` if absent and return its DDL."""
    cols = f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema.fields)}) " if schema else ""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {cols}USING {fmt} "
              + (f"OPTIONS ({opts}) " if opts else "") + f"LOCATION '{path}'")
    if spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = '# Partition Information'").count() > 0:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.sql(f"SHOW CREATE TABLE {table}").first()[0]


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a catalog entry; an external table's files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Typed scan of a multi-file Parquet folder; names match ignoring case."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_partitioned(spark: SparkSession, path: str, where=None, columns=None) -> DataFrame:
    """Scan a ``key=value`` partitioned folder: partition columns come back
    from the folder names, and a filter on them lists only matching folders."""
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df


PREDICTION_SCHEMA = T.StructType([T.StructField("actual", T.DoubleType()), T.StructField("predicted", T.DoubleType())])


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``actual,predicted`` pairs."""
    return spark.read.schema(PREDICTION_SCHEMA).option("header", False).csv(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a (small) report as nested JSON: every row becomes one object."""
    df.select(F.struct(*df.columns).alias("report")).select("report.*").coalesce(1).write.mode("errorifexists").json(path)


def folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty files below ``root`` per directory: file count and MB (10^6 bytes).
    Only paths and lengths are listed; file contents are not read."""
    from tiplake.sources.footers import list_files
    files = list_files(spark, root).where(F.col("length") > 0)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return (files.groupBy(folder.alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"), (F.sum("length") / 1e6).alias("total_mb")))
