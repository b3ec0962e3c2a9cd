"""Exact search against a comparison with all vectors."""

import math
import random

from tiplake.llm.topk import top_k, whole_vectors


def test_search_equals_brute_force(spark):
    rng = random.Random(9)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.05) for x in centres[i % 5]]) for i in range(900)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]  # many ties
    odd = [(2000, None), (2001, [None] * 8), (2002, [math.nan] * 8), (2003, [math.inf] * 8), (None, rows[0][1]), rows[5], (2100, [0.5] * 3), (2200, [0.1] * 3)]
    table = whole_vectors(spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, score int"))
    plain = {i: [math.floor(1024 * x) for x in v] for i, v in [*rows, odd[-2], odd[-1]]}
    want = []
    for q in (i for i in plain if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(plain[q], v)), i) for i, v in plain.items() if i != q and len(v) == len(plain[q]))
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)]
    for blocks in ({}, {"data_rows": 200, "query_rows": 4}):
        got = top_k(table, table.where("vec_id % 100 = 0"), 10, **blocks)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert top_k(table, table.where("vec_id < 0")).count() == 0
