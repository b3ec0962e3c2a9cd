"""Whitening: project vectors on the directions in which they vary most, and
give each direction unit variance.

Equal vectors count once in the fit, so that copies of a hot vector do not bend
the directions. Means and covariances are summed by Spark; only matrices of
the vectors' length squared reach the driver. It brings the covariance to
tridiagonal form with Householder reflections, finds the largest eigenvalues by
bisection on Sturm counts, and their vectors by inverse iteration. The
projection is broadcast and applied to every row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.session import checkpoint_root

RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
          "explained double, identity_error double")


class Model(NamedTuple):
    """For vectors of one length: how many were fitted, their sums, and per
    component its direction (a column), eigenvalue and part of all variance."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.values)


def whole_vectors(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``(vec_id, x)`` with each component ``c`` as ``floor(scale * c) + shift``.

    Null and empty vectors are left out, and so are those with a null or
    non-finite component, or one beyond 2**40, which no long could hold exactly
    in the sums."""
    c = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall("c", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) <= 2.0 ** 40)) & (F.size("c") > 0)
    return (vectors.select("vec_id", c.alias("c")).where(F.coalesce(sound, F.lit(False)))
            .select("vec_id", F.transform("c", lambda v: F.floor(v * scale) + shift).alias("x")))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, beside, q)`` with ``matrix = q @ T @ q.T`` for the
    tridiagonal ``T``, by one Householder reflection per column."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``at``: the sign changes of the
    Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, count = np.ones_like(at), np.zeros(len(at), int)
    for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
        pivot = d - at - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest ``count`` eigenvalues, falling, each halved down to the last bit."""
    around = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    order = len(diagonal) - 1 - np.arange(min(count, len(diagonal)))
    low = np.full(len(order), (diagonal - around).min() - 1.0)
    high = np.full(len(order), (diagonal + around).max() + 1.0)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, beside, middle) <= order
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration. Those of eigenvalues
    that lie close together are kept at right angles to each other."""
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm, found = np.abs(matrix).sum(axis=0).max(), np.zeros((len(diagonal), len(values)))
    rng = np.random.default_rng(0)
    for i, value in enumerate(values):
        cluster = found[:, :i][:, values[:i] - value < 1e-3 * norm]
        shifted = matrix - (value + 1e-14 * norm) * np.eye(len(matrix))  # off the exact value, where it is singular
        vector = rng.normal(size=len(matrix))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):  # a second time for what rounding left
                vector /= np.linalg.norm(vector)
                vector -= cluster @ (cluster.T @ vector)
        found[:, i] = vector / np.linalg.norm(vector)
    return found


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their vectors as columns;
    directions without variance are left out."""
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    values = values[values > 1e-10 * max(values[0], 0.0)]
    return values, q @ eigenvectors(diagonal, beside, values)


def _sums(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per length of ``x``: the number of vectors and their exact sums."""
    rows = (vectors.select(F.size("x").alias("length"), F.posexplode("x")).groupBy("length", "pos")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("col").alias("total")).orderBy("length", "pos").toPandas())
    return {int(length): (int(own["n"].iloc[0]), own["total"].to_numpy(np.int64)) for length, own in rows.groupby("length")}


def _covariances(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Per length of ``x``: the sum of products of ``centred(x)`` with itself.
    Each task adds up its own rows first."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {}
        for batch in batches:
            for length, own in batch.groupby(batch["x"].map(len)):
                y = centred(np.stack(own["x"]))
                total[length] = total.get(length, 0.0) + y.T @ y
        for length, matrix in total.items():
            i, j = np.triu_indices(len(matrix))
            yield pd.DataFrame({"length": length, "i": i, "j": j, "value": matrix[i, j]})

    rows = (vectors.select("x").mapInPandas(products, "length int, i int, j int, value double")
            .groupBy("length", "i", "j").agg(F.sum("value").alias("value")).toPandas())
    found = {}
    for length, own in rows.groupby("length"):
        i, j = own["i"].to_numpy(), own["j"].to_numpy()
        matrix = found[int(length)] = np.zeros((i.max() + 1, i.max() + 1))
        matrix[i, j] = matrix[j, i] = own["value"]
    return found


def fit(vectors: DataFrame, components: int = 16) -> dict[int, Model]:
    """A model for each length of vector in ``vectors (x)``, from its distinct vectors."""
    spark = vectors.sparkSession
    path = f"{checkpoint_root(spark)}/whitening-{uuid.uuid4().hex}"
    vectors.select("x").distinct().write.parquet(path)  # read three times
    distinct = spark.read.parquet(path)
    sums, models = _sums(distinct), {}
    centred = lambda x: x - sums[x.shape[1]][1] / sums[x.shape[1]][0]
    for length, matrix in _covariances(distinct, centred).items():
        n, total = sums[length]
        values, directions = leading_components(matrix / n, components)
        models[length] = Model(n, total, directions, values, values / np.trace(matrix / n) if len(values) else values)
    models = {length: model for length, model in models.items() if len(model.values)}
    varied = distinct.where(F.size("x").isin(list(models)))
    for length, matrix in _covariances(varied, lambda x: models[x.shape[1]].project(x)).items():
        model = models[length]
        models[length] = model._replace(identity_error=float(np.abs(matrix / model.n - np.eye(len(matrix))).max()))
    return models


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Per row of ``vectors (vec_id, x)`` and component from 1: the ``whitened``
    value; the row's ``deviation`` from the mean, as the exact sum of
    ``(n * x - sums) ** 2``; and, alike for all rows, ``n`` fitted vectors, the
    variance ``explained`` and the largest ``identity_error`` of the whitened covariance.

    There are fewer components than asked for where vectors are short or vary
    in fewer directions, and none where all are equal. Each length of vector has
    a model of its own. Repeated ids are projected each on their own."""
    models = vectors.sparkSession.sparkContext.broadcast(fit(vectors, components))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch["x"].map(len)):
                model = models.value[length]
                x, k = np.stack(own["x"]), len(model.values)
                away = [Decimal(sum(v * v for v in row)) for row in (model.n * x - model.sums).tolist()]
                yield pd.DataFrame({
                    "vec_id": own["vec_id"].repeat(k).to_numpy(), "component": np.tile(np.arange(1, k + 1), len(x)), "n": model.n,
                    "deviation": np.repeat(np.array(away, object), k), "whitened": model.project(x).ravel(),
                    "explained": np.tile(model.explained, len(x)), "identity_error": model.identity_error})

    return vectors.where(F.size("x").isin(list(models.value))).select("vec_id", "x").mapInPandas(project, RESULT)
