"""Explanations of recommendations against a plain least-squares computation."""

from __future__ import annotations

import random

import numpy as np

from recengine.operators.explanations import explain_recommendations

VECTORS = {p: [((p * 5 + i * i * 7) % 17 - 8) / 16 for i in range(3)] for p in range(100, 130)}
VECTORS[131] = VECTORS[100]  # contributes exactly as much, so the lower id comes first


def _expected(recommended, ratings, k):
    found = []
    for user, product in set(recommended):
        own = [(p, r) for u, p, r in ratings if u == user and p in VECTORS]
        if not own or product not in VECTORS:
            continue
        y, r = np.array([VECTORS[p] for p, _ in own]), np.array([r for _, r in own])
        z = np.linalg.solve(y.T @ y + 0.01 * len(own) * np.eye(3), VECTORS[product])
        parts = {}
        for (p, _), part in zip(own, (y @ z) * r):
            parts[p] = parts.get(p, 0) + part
        best = sorted((-round(part, 9), p) for p, part in parts.items() if part > 1e-9 and p != product)[:k]
        found += [(user, product, rank, p, round(-part, 6), round(sum(parts.values()), 6)) for rank, (part, p) in enumerate(best, 1)]
    return sorted(found)


def test_reasons_equal_plain_computation(spark):
    # Made-up ratings; user 1 has rated very many products, user 9 none, and product 999 is unknown.
    choose = random.Random(2)
    products = [*VECTORS, 999]
    ratings = [(u, choose.choice(products), float(choose.randint(1, 5))) for u in range(1, 8) for _ in range(300 if u == 1 else 6)]
    ratings += [(2, 100, 3.0), (2, 131, 3.0), (2, 100, 0.0)]
    recommended = [(choose.randint(1, 9), choose.choice(products)) for _ in range(80)]
    found = explain_recommendations(
        spark.createDataFrame(recommended, "user_id int, product_id int"),
        spark.createDataFrame(ratings, "user_id int, product_id int, rating double"),
        spark.createDataFrame(list(VECTORS.items()), "id long, features array<float>"),
    ).collect()
    assert sorted((*r[:4], round(r[4], 6), round(r[5], 6)) for r in found) == _expected(recommended, ratings, 3)
    assert len(found) > 50
