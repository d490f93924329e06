"""Top-k search against scoring every pair."""

from __future__ import annotations

import math
import random

from recengine.llm import vector_search as module

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = set()
    for q, a in usable.items():
        if q % 50 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b)), i) for i, b in usable.items() if i != q and len(b) == len(a)]
            result |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return result


def search(spark, rows, k=5):
    vectors = module.whole_numbers(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    return {tuple(r) for r in module.top_k(vectors, vectors.where("vec_id % 50 = 0"), k).collect()}


def test_same_as_all_pairs(spark):
    rng = random.Random(2)
    numbers = lambda: [rng.randrange(-32, 32) / 16 for _ in range(6)]
    rows = [(i, numbers(), 0) for i in range(5000)]
    common = numbers()
    rows += [(5000 + i, common, 0) for i in range(200)]
    rows += [(6000, None, 0), (6050, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (6100, [float("nan")] * 6, None), (6150, [float("inf")] * 6, 0)]
    rows += [(7000, [0.0] * 6, 0), (7050, [1.0, 2.0], 0), (7001, [3.0, -1.0], 0)]
    assert search(spark, rows) == all_pairs(rows, 5)


def test_few_and_no_vectors(spark):
    rows = [(0, [0.5, 1.0], 1), (3, [-1.0, 0.25], 1)]
    assert search(spark, rows) == all_pairs(rows, 5) == {(0, 1, 3, -128 * 256 + 256 * 64)}
    assert search(spark, []) == set()
