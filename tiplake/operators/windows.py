"""Ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiplake.session import checkpoint_root

# monotonically_increasing_id() keeps the partition number above this bit.
_ROW_BITS = 33


def global_row_number(df: DataFrame, order: list, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in a total order, without moving every
    row to one partition: rows are range-partitioned on the order, numbered
    within their range, and offset by the row counts of the earlier ranges
    (one small count per range).

    The ranges come from a sample, so the partitioned rows are checkpointed
    and both the counts and the numbers are taken from that one copy."""
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
    placed = (ranged.sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright("_at", _ROW_BITS)).checkpoint())
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1) + 1)
            .drop("_at", "_range", "_before"))
