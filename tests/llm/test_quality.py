"""The quality classifier on held-out texts, made up for the test."""

from __future__ import annotations

import random

from recengine.llm.quality import Training, score, train

SCHEMA = "doc_id long, text string, label int, score string"


def made_up(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(("an", "the", "or", "ti", "é", "sh")) for _ in range(rng.randrange(1, 5)))
    rows = []
    for doc_id in range(n):
        words = [word() for _ in range(rng.randrange(5, 200))]
        label = int(rng.random() < 0.7)
        if not label:
            spoil = rng.choice((lambda w: w.upper() + "!!", lambda w: w + rng.choice(("%%%", "***")), lambda w: f"{w} {w} {w}"))
            words = [spoil(w) for w in words]
        rows.append((doc_id, " ".join(words), label, "kept out"))
    return rows


def test_held_out_accuracy(spark):
    weights = train(spark.createDataFrame(made_up(600, 1), SCHEMA))
    tested = score(spark.createDataFrame(made_up(300, 2), SCHEMA), weights).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in tested) >= 0.97 * len(tested)


def test_odd_rows(spark):
    weights = train(spark.createDataFrame(made_up(200, 3), SCHEMA))
    rows = [(1, None, 1, ""), (2, "", 0, ""), (None, " \n ", None, None), (4, "a" * 3_000_000, 1, ""), (4, "ok " * 5, 1, ""), (4, "ok " * 5, 1, "")]
    got = score(spark.createDataFrame(rows, SCHEMA), weights)
    assert got.columns == ["doc_id", "text", "label", "score"]
    scores = [r.score for r in got.collect()]
    assert len(scores) == 6 and all(0 < s < 1 for s in scores) and scores[4] == scores[5] and scores[0] == scores[1] == scores[2]


def test_no_labels_and_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    weights = train(empty)
    assert score(empty, weights).count() == 0
    assert score(spark.createDataFrame([(1, "a b", 1, "")], SCHEMA), weights).first().score == 0.5


def test_a_tiny_share_of_many_rows_still_trains(spark):
    # Made-up rows, of which less than one in a million is taken.
    rows = spark.range(12_000_000).selectExpr("id AS doc_id", "'a good text' AS text", "1 AS label")
    assert train(rows, Training(texts=10)).any()
