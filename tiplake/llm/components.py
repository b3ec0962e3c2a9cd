"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.session import checkpoint_root


def _lowest(edges: DataFrame) -> DataFrame:
    """Per node ``u``: the smallest of its neighbours ``v`` and itself."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def _stars_of_larger(edges: DataFrame) -> DataFrame:
    """Tie each larger neighbour of a node to the node's lowest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.where("v > u").join(_lowest(both), "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _stars_of_smaller(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the lowest of them."""
    low = _lowest(edges)
    moved = edges.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v"))).where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge; the component is
    its smallest node.

    ``edges`` has two long columns; direction, repeats and loops don't matter.
    Large-star and small-star steps alternate until nothing changes, a number
    of rounds that grows with the logarithm of the graph. Nodes are only ever
    aggregated and joined, so no task holds all neighbours of a node."""
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct().checkpoint()
    state = None
    while True:
        before, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        now = _stars_of_smaller(_stars_of_larger(now)).checkpoint()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct())
