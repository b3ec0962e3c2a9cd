"""The CSV copy of trips, parsed by position with the declared CSV schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiplake.functions.columns import number_in, try_cast
from tiplake.schemas import CSV_TRIP_SCHEMA

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _typed(field: F.Column, kind: T.DataType) -> F.Column:
    """Text to the column's type; empty or unreadable text is NULL."""
    if isinstance(kind, T.LongType):
        return F.when(field.rlike(_INTEGER), try_cast(F.trim(field), "bigint"))
    if isinstance(kind, T.TimestampNTZType):
        return F.when(field.rlike(_TIMESTAMP), try_cast(field, "timestamp_ntz"))
    if isinstance(kind, T.DoubleType):
        return number_in(field)
    return field


def _fields() -> F.Column:
    """The fields of a line: split at commas, one pair of quotes around each removed."""
    return F.transform(F.split(F.regexp_replace("line", "\r$", ""), ","), lambda x: F.regexp_replace(x, '^"(.*)"$', "$1"))


def parse_trip_lines(lines: DataFrame, schema: T.StructType = CSV_TRIP_SCHEMA) -> DataFrame:
    """One row per non-header line: fields split at commas, one pair of
    surrounding quotes removed, a trailing carriage return ignored, missing
    trailing fields NULL and fields past the schema ignored."""
    body = lines.where(F.col("line_no") != 1)
    body = body.select("file_name", "line_no", _fields().alias("_fields"))
    cols = []
    for i, f in enumerate(schema.fields):
        text = F.nullif(F.try_element_at("_fields", F.lit(i + 1)), F.lit(""))
        cols.append(_typed(text, f.dataType).cast(f.dataType).alias(f.name))
    return body.select("file_name", "line_no", *cols)


# Types that text can have, the narrowest first, by the names reports give them.
KINDS = {"bigint": T.LongType(), "double": T.DoubleType(), "timestamp": T.TimestampNTZType(), "string": T.StringType()}


def _narrowest(unread: dict[str, F.Column]) -> F.Column:
    """The first kind without unread values."""
    return F.coalesce(*(F.when(unread[kind] == 0, kind) for kind in KINDS))


def file_columns(lines: DataFrame) -> DataFrame:
    """What each file says of its columns: ``(file_name, position, column_name,
    values, unread)``. Names come from line 1; ``values`` counts the non-empty
    ones below, and the map ``unread`` those that a kind cannot hold. Fields beyond the
    header are left out."""
    placed = lines.select("file_name", "line_no", F.posexplode(_fields()).alias("_i", "_text")).withColumn("position", F.col("_i") + 1)
    header = placed.where("line_no = 1").select("file_name", "position", F.trim("_text").alias("column_name"))
    text = F.nullif("_text", F.lit(""))
    counted = placed.where("line_no <> 1").groupBy("file_name", "position").agg(
        F.count(text).alias("values"),
        F.create_map(*(x for kind, t in KINDS.items() for x in (F.lit(kind), F.count_if(text.isNotNull() & _typed(text, t).isNull())))).alias("unread"))
    return header.join(counted, ["file_name", "position"], "left")


def schema_drift(lines: DataFrame, schema: T.StructType = CSV_TRIP_SCHEMA) -> DataFrame:
    """Per file, its header's columns against the declared ones: the same, moved,
    new, or missing; the type of the values there, and how many of them the
    declared type of that name cannot hold."""
    spark = lines.sparkSession
    names = {kind.typeName(): name for name, kind in KINDS.items()}
    declared = spark.createDataFrame([(f.name.lower(), i, names[f.dataType.typeName()]) for i, f in enumerate(schema.fields, 1)],
                                     "name string, place int, kind string")
    columns = file_columns(lines).withColumn("name", F.lower("column_name"))
    found = columns.join(declared, "name", "left")
    status = F.when(F.col("place").isNull(), "new").when(F.col("place") != F.col("position"), "moved").otherwise("same")
    present = found.select(
        "file_name", "position", "column_name", status.alias("status"),
        F.when(F.col("values") > 0, _narrowest({kind: F.col("unread")[kind] for kind in KINDS})).alias("inferred_type"),
        F.when(F.col("place").isNotNull(), F.coalesce(F.col("unread")[F.col("kind")], F.lit(0))).alias("bad_values"))
    lacking = (lines.select("file_name").distinct().join(F.broadcast(declared))  # a row per declared column
               .join(columns, ["file_name", "name"], "left_anti")
               .select("file_name", F.lit(None).cast("int").alias("position"), F.col("name").alias("column_name"), F.lit("missing").alias("status"),
                       F.lit(None).cast("string").alias("inferred_type"), F.lit(None).cast("long").alias("bad_values")))
    return present.union(lacking)


def column_types(lines: DataFrame) -> DataFrame:
    """``(position, column, inferred_type)``: the type of each column over all
    files whose header names it, wherever it stands there."""
    named = file_columns(lines).groupBy(F.lower("column_name").alias("column")).agg(
        F.min("position").alias("position"), F.sum("values").alias("values"), *(F.sum(F.col("unread")[kind]).alias(kind) for kind in KINDS))
    kind = F.when(F.col("values") > 0, _narrowest({kind: F.col(kind) for kind in KINDS})).otherwise("string")
    return named.select("position", "column", F.when(kind == "timestamp", "timestamp_ntz").otherwise(kind).alias("inferred_type"))
