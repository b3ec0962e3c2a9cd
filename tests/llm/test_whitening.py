"""Eigenvectors and whitened vectors against numpy's own solver."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tiplake.llm.whitening import leading_components, whiten, whole_vectors


def _matrices():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 10, 40):
        a = rng.normal(size=(size, 3 * size))
        yield a @ a.T
    q = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    yield q @ np.diag([9.0] * 5 + [9 - 1e-9] * 5 + [2.0] * 20) @ q.T  # clusters
    yield np.diag([5.0, 5.0, 1.0, 0.0])
    yield np.ones((6, 6))  # one direction only
    yield np.diag(np.geomspace(1, 1e-8, 12))


@pytest.mark.parametrize("matrix", list(_matrices()))
def test_components_are_unit_eigenvectors(matrix):
    values, vectors = leading_components(matrix, 16)
    want = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert np.allclose(values, want[:len(values)], rtol=1e-9, atol=1e-13 * want[0])
    assert (want[len(values):] < 1e-9 * want[0]).all()
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * len(matrix) * want[0]


def test_whitening_equals_a_plain_fit(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1 / (j + 1)) for j in range(20)]) for i in range(600)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]  # a hot vector counts once
    odd = [(1, None), (2, []), (3, [None] * 20), (4, [math.nan] * 20), (5, [math.inf] + [0.0] * 19), (6, [1e300] * 20),
           (2000, [0.1, 0.9, 0.3]), (2001, [0.5, 0.2, 0.4]), (2002, [1.0] * 5), (None, rows[3][1]), rows[4]]
    table = spark.createDataFrame([(*r, 1, 0.5) for r in rows + odd], "vec_id long, embedding array<double>, n int, whitened double").repartition(5)
    got = defaultdict(list)
    for r in whiten(whole_vectors(table)).orderBy("component").collect():
        got[r.vec_id].append(r)
    whole = [(i, [math.floor(64 * c) + 1_000_000 for c in v]) for i, v in rows + [odd[-2]]]
    fitted = np.array(sorted({tuple(x) for _, x in whole}))
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    plain = {i: (np.array(x) - sums / n) @ vectors / np.sqrt(values) for i, x in whole}
    sign = np.sign([r.whitened for r in got[0]] * plain[0])
    for i, x in whole:
        own = got[i][::2] if i == 4 else got[i]
        assert [r.component for r in own] == list(range(1, 17)) and len(got[i]) == (32 if i == 4 else 16)
        assert np.allclose([r.whitened for r in own], sign * plain[i], atol=1e-8)
        assert {(r.n, int(r.deviation)) for r in own} == {(n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums)))}
    assert np.allclose([r.explained for r in got[0]], values / np.trace(np.cov(fitted.T, bias=True)))
    assert 0 < got[0][0].identity_error < 1e-9
    assert len(got[2000]) == 1 and 2002 not in got and set(got) == {i for i, _ in whole} | {2000, 2001}
    assert whiten(whole_vectors(table.where("vec_id < 0"))).count() == 0
