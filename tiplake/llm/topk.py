"""Exact top-k search by inner product with two cover trees.

Queries and data are each held in a tree of nested balls. A pair of balls
bounds the inner product of every query in one with every vector in the
other; the pair is skipped when that bound is below the worst k-th score of
the query ball so far. Large tables are dealt into blocks, and each pair of a
query block and a data block is searched by a task of its own.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HIT_SCHEMA = "query_id long, vec_id long, score long"
_LEAF, _CHILDREN = 64, 12


class Ball:
    """A node of a cover tree: the rows it covers, the centre row and the
    distance to the farthest row."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: int):
        self.rows, self.centre = rows, points[centre]
        away = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius, self.norm, self.children = float(away.max()), float(np.linalg.norm(self.centre)), []
        if len(rows) <= _LEAF or not self.radius:
            self.parts = np.array_split(rows, ceil(len(rows) / _LEAF))
            return
        centres, nearest, own = [centre], away, np.zeros(len(rows), np.int64)
        while len(centres) < _CHILDREN and nearest.max() > self.radius / 2:
            centres.append(rows[nearest.argmax()])
            to = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            own[to < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, to)
        self.children = [Ball(points, rows[own == i], c) for i, c in enumerate(centres) if (own == i).any()]

    def bound(self, other: "Ball") -> float:
        """No inner product of a row here and a row there is larger."""
        return (self.centre @ other.centre + self.radius * other.norm + other.radius * self.norm
                + self.radius * other.radius) * (1 + 1e-9) + 1e-3


class Search:
    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.ids, self.k = queries, query_ids, data, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)
        self.visit(*(Ball(x, np.arange(len(x)), 0) for x in (queries, data)))

    def visit(self, group: Ball, ball: Ball) -> None:
        if group.bound(ball) < self.scores[group.rows, -1].min():
            return
        if group.children and (not ball.children or group.radius > ball.radius):
            for child in group.children:
                self.visit(child, ball)
        elif ball.children:
            for child in sorted(ball.children, key=group.bound, reverse=True):
                self.visit(group, child)
        else:
            for rows in group.parts:
                for part in ball.parts:
                    self.compare(rows, part)

    def compare(self, group: np.ndarray, part: np.ndarray) -> None:
        """Score all rows of two leaves; whole numbers stay exact in doubles."""
        scores = self.queries[group] @ self.data[part].T
        scores[self.query_ids[group][:, None] == self.ids[part][None, :]] = -np.inf
        better = (scores >= self.scores[group, -1:]).any(axis=1)
        group, scores = group[better], scores[better]
        scores = np.hstack([self.scores[group], scores])
        ids = np.hstack([self.found[group], np.broadcast_to(self.ids[part], (len(group), len(part)))])
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[group], self.found[group] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def hits(self) -> pd.DataFrame:
        row, column = np.nonzero(self.scores > -np.inf)
        return pd.DataFrame({"query_id": self.query_ids[row], "vec_id": self.found[row, column],
                             "score": self.scores[row, column].astype(np.int64)})


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``(vec_id, vector)`` with each component ``x`` as ``floor(scale * x)``.

    Rows without an id or a vector, or with a null or non-finite component,
    are left out. Of rows that share an id, the largest vector stays."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select("vec_id", x.alias("x")).where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
            .groupBy("vec_id").agg(F.max(F.transform("x", lambda v: F.floor(v * scale))).alias("vector")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, data_rows: int = 100_000, query_rows: int = 20_000) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors:
    ``(query_id, rank, vec_id, score)``, ties to the smaller ``vec_id``.

    Both tables have ``(vec_id, vector)`` with whole components and unique ids.
    Vectors of different lengths are not compared. A query with fewer than
    ``k`` partners gets all of them."""
    blocks = [max(1, ceil(table.count() / rows)) for table, rows in ((vectors, data_rows), (queries, query_rows))]

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (table.select("vec_id", "vector", F.size("vector").alias("parts"), F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    def search(asked: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(data):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        points = [np.stack(x["vector"]).astype(np.float64) for x in (asked, data)]
        return Search(points[0], asked["vec_id"].to_numpy(), points[1], data["vec_id"].to_numpy(), k).hits()

    keys = ["parts", "data_block", "query_block"]
    hits = (dealt(queries, "query_block", blocks[1], "data_block", blocks[0]).groupBy(*keys)
            .cogroup(dealt(vectors, "data_block", blocks[0], "query_block", blocks[1]).groupBy(*keys))
            .applyInPandas(search, HIT_SCHEMA))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
