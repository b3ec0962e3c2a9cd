"""Merge the small files of a partitioned table.

The merged files go to new folders. Once every row is found again in them, one
record makes them current; a job that stops before that leaves the table as it
was. Files that are no longer current stay until the store's own retention rule
removes them, so readers that have begun can finish.
"""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplake import fs
from tiplake.sources import versions

SMALLEST, TARGET, LARGEST = 128_000_000, 400_000_000, 1_000_000_000


def _files(spark: SparkSession, root: str, parts: dict[str, str]) -> dict[str, list[int]]:
    """Bytes of the files in each partition folder."""
    return {folder: [x.length for x in fs.listing(spark, f"{root}/part={part}/{folder}") if x.path.endswith(".parquet")]
            for folder, part in parts.items()}


def _needs_merging(sizes: list[int], smallest: int, largest: int) -> bool:
    """One file may be small; any other must be neither small nor too large."""
    return sum(size < smallest for size in sizes) > 1 or any(size > largest for size in sizes)


def _checksums(rows: DataFrame, folder: F.Column) -> dict[str, tuple]:
    """Per folder the number of rows, and sums of two hashes of all their values.
    They don't depend on the order of rows."""
    columns = sorted(rows.columns)
    total = lambda *first: F.sum(F.xxhash64(*first, *columns).cast("decimal(38,0)"))
    return {r[0]: tuple(r[1:]) for r in rows.groupBy(folder).agg(F.count(F.lit(1)), total(), total(F.lit("second"))).collect()}


def compact(spark: SparkSession, root: str, smallest: int = SMALLEST, target: int = TARGET, largest: int = LARGEST) -> DataFrame:
    """Merge files of each partition of the table at ``root`` into files of about
    ``target`` bytes. Returns one row per partition: its values, ``rows``,
    ``files_before`` and ``files_after``. Partitions whose files have a sensible
    size are left alone. All others are merged in one job, and a row goes to its
    file by hash, so no file depends on the order of rows."""
    number, record = versions.current(spark, root)
    parts = record["parts"]
    before = _files(spark, root, parts)
    small = {folder: parts[folder] for folder, sizes in before.items() if _needs_merging(sizes, smallest, largest)}
    columns = [pair.split("=")[0] for pair in next(iter(parts)).split("/")]
    folder = F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in columns))
    if small:
        counts = {name: ceil(sum(before[name]) / target) for name in small}
        first, plan = 0, []
        for name, count in counts.items():
            plan.append((name, first, count))
            first += count
        rows, part = versions.read_parts(spark, root, small), uuid.uuid4().hex
        files = F.broadcast(spark.createDataFrame(plan, "_folder string, _first int, _count int"))  # a row per partition
        placed = rows.withColumn("_folder", folder).join(files, "_folder")
        file = F.col("_first") + F.pmod(F.xxhash64(*rows.columns), F.col("_count")).cast("int")
        (placed.repartitionById(first, file).drop("_folder", "_first", "_count")
         .write.option("compression", "snappy").partitionBy(*columns).parquet(f"{root}/part={part}"))
        merged = dict.fromkeys(small, part)
        if _checksums(rows, folder) != _checksums(versions.read_parts(spark, root, merged), folder):
            raise ValueError(f"merged files of {root} do not hold the same rows; the table is unchanged")
        parts = parts | merged
        versions.publish(spark, root, number, record | {"parts": parts})
    after = _files(spark, root, parts)
    sizes = spark.createDataFrame([(name, len(before[name]), len(after[name])) for name in parts], "_folder string, files_before int, files_after int")
    counted = versions.read_parts(spark, root, parts).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("_folder", folder).join(sizes, "_folder").select(*columns, "rows", "files_before", "files_after")
