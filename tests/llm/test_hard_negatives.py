"""Hard negatives against a brute-force search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from recengine.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, vector array<double>, anchor_id string"


def _brute(rows, is_anchor, positives, negatives, percent):
    rows = {(i, label, tuple(int(np.floor(256 * x)) for x in v)) for i, label, v, _ in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    found = []
    for anchor, label, vector in rows:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, other, v in rows if i != anchor and len(v) == len(vector))
            for p, positive, _ in [s for s in scored if s[2]][:positives]:
                fitting = [s for s in scored if not s[2] and percent * -p <= 100 * -s[0] <= 100 * -p][:negatives]
                found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("size, spread", [(8, 0.02), (13, 1.0)])
def test_equals_brute_force(spark, monkeypatch, size, spread):
    # Small cells and blocks, few different values for many ties, a label that holds a third of the rows, and odd rows.
    for name, value in {"ANCHORS": 9, "CANDIDATES": 70, "ANCHORS_AT_ONCE": 4, "CANDIDATES_AT_ONCE": 16}.items():
        monkeypatch.setattr(H, name, value)
    random = np.random.default_rng(5)
    rows = [(i, int(random.choice([0, 0, 1, 2, 3])), (random.normal(0.02, spread, size)).tolist(), "x") for i in range(300)]
    rows += [rows[7], rows[10], (900, None, [0.1] * size, "x"), (901, 1, None, "x"), (902, 1, [float("nan")] * size, "x")]
    rows += [(903, 1, [None] * size, "x"), (910, 1, [float("inf")] * size, "x"), (920, 2, [0.3] * 3, "x"), (None, 2, [0.1] * size, "x"), (930, 2, [], "x")]
    vectors = H.labelled_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "label", "vector")
    found = H.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), positives=3, negatives=4, percent=80)
    expected = _brute(rows, lambda i: i % 10 == 0, 3, 4, 80)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 30


def test_empty_table(spark):
    none = H.labelled_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "label", "vector")
    assert H.hard_negatives(none, none).collect() == []


def test_table_scores_are_inner_products():
    random = np.random.default_rng(6)
    anchors, candidates = random.integers(-300, 300, (5, 11)), random.integers(-300, 300, (40, 11))
    packed = H.bit_planes(candidates, candidates.min(), int(candidates.max() - candidates.min()).bit_length())
    assert (H.table_scores(H.subset_sums(anchors), packed, candidates.min()) == candidates @ anchors.T).all()
