"""Columns of CSV files whose headers differ. All lines are made up."""

from __future__ import annotations

from pyspark.sql import types as T

from tiplake.sources.csv_lines import column_types, schema_drift

SCHEMA = T.StructType([T.StructField("Id", T.LongType()), T.StructField("at", T.TimestampNTZType()),
                       T.StructField("fare", T.DoubleType()), T.StructField("flag", T.StringType())])
FILES = {
    "as-declared": ["id,at,fare,flag\r", '1,2024-01-01 00:00:00,1.5,"Y"\r', "2,,abc,N,beyond,the header", "x,2024-01-01 00:00:00,7,"],
    "moved": [' FARE ,"id",at,note', "1.5,1,2024-01-01 00:00:00,5", "2,2.5,2024-01-01 00:00:00,6"],
    "empty": ["id,at,fare,flag"],
}


def _lines(spark):
    rows = [(name, i, line) for name, lines in FILES.items() for i, line in enumerate(lines, 1)] + [("headless", 2, "1,2")]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_each_file_is_compared_by_its_own_header(spark):
    got = {}
    for r in schema_drift(_lines(spark), SCHEMA).collect():
        got.setdefault(r.file_name, set()).add(tuple(r[1:]))
    assert got == {
        "as-declared": {(1, "id", "same", "string", 1), (2, "at", "same", "timestamp", 0), (3, "fare", "same", "string", 1), (4, "flag", "same", "string", 0)},
        "moved": {(1, "FARE", "moved", "double", 0), (2, "id", "moved", "double", 1), (3, "at", "moved", "timestamp", 0),
                  (4, "note", "new", "bigint", None), (None, "flag", "missing", None, None)},
        "empty": {(i, c, "same", None, 0) for i, c in enumerate(("id", "at", "fare", "flag"), 1)},
        "headless": {(None, c, "missing", None, None) for c in ("id", "at", "fare", "flag")},
    }


def test_types_are_merged_by_name(spark):
    got = {r.column: r.inferred_type for r in column_types(_lines(spark).where("file_name <> 'as-declared'")).collect()}
    assert got == {"id": "double", "at": "timestamp_ntz", "fare": "double", "flag": "string", "note": "bigint"}
