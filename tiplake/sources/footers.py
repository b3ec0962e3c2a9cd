"""Parquet footer statistics read on executors, never whole files."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplake.fs import arrow_filesystem

FOOTER_SCHEMA = "path string, status string, size_mb double, rows bigint, columns int, row_groups int"


def _footer_batches(root: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        from pyarrow.lib import ArrowInvalid
        prefix = root.rstrip("/") + "/"
        for pdf in batches:
            out = []
            for path, length in zip(pdf["path"], pdf["length"]):
                rel = path.split(prefix, 1)[1] if prefix in path else path
                rec = {"path": rel, "size_mb": length / 1e6, "rows": None, "columns": None, "row_groups": None}
                if not rel.endswith(".parquet"):
                    rec["status"] = "SKIP"
                else:
                    fsys, inner = arrow_filesystem(path)
                    try:
                        with fsys.open_input_file(inner) as fh:
                            meta = pq.read_metadata(fh)
                        rec.update(status="LANDED", rows=meta.num_rows, columns=meta.num_columns,
                                   row_groups=meta.num_row_groups)
                    except (ArrowInvalid, OSError) as error:  # report an unreadable footer, but not a failing store
                        if not isinstance(error, ArrowInvalid) and "deserialize" not in str(error):
                            raise
                        rec["status"] = "ERROR"
                out.append(rec)
            yield pd.DataFrame(out, columns=["path", "status", "size_mb", "rows", "columns", "row_groups"]).astype(
                {"rows": "Int64", "columns": "Int32", "row_groups": "Int32"})
    return read


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Path and length of every file below ``root``; file contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
            .select("path", "length"))


def footer_stats(files: DataFrame, root: str) -> DataFrame:
    """Per file: LANDED with rows, columns and row groups from the footer;
    SKIP when the name is not '.parquet'; ERROR when the footer is unreadable.
    Paths are reported relative to ``root`` (given as a URI or plain path)."""
    if root.startswith("file://"):
        uri_root = "file:" + root[len("file://"):]
    elif "://" in root or root.startswith("file:"):
        uri_root = root
    else:
        uri_root = "file:" + root
    return files.select("path", "length").mapInPandas(_footer_batches(uri_root), FOOTER_SCHEMA)


def file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Total bytes of non-empty files below ``root``."""
    return list_files(spark, root).where(F.col("length") > 0).agg(F.sum("length").cast("bigint").alias("bytes"))
