"""Repeated substrings against a brute-force scan of all strings, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recengine.llm import repeated_substrings as module
from recengine.llm.suffix_arrays import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, spans string, stamp int"


def brute_force(rows, length):
    """Kept bytes by doc_id, by looking up each string in a dictionary of earlier ones."""
    seen, kept = {}, {}
    for doc_id, text in sorted((d, (t or "").encode()) for d, t in rows):
        covered = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if seen.setdefault(text[at : at + length], (doc_id, at)) != (doc_id, at):
                covered[at : at + length] = True
        kept[doc_id] = bytes(b for b, c in zip(text, covered) if not c), int(covered.sum())
    return kept


def made_up_rows(seed, n=60):
    rng = random.Random(seed)
    text = lambda size: "".join(rng.choice("abcdé \n") for _ in range(size))
    passages = [text(size) for size in (99, 100, 101, 180, 400)]
    rows = []
    for doc_id in range(n):
        parts = [text(rng.randrange(150)) for _ in range(3)]
        for _ in range(rng.randrange(4)):
            parts.insert(rng.randrange(len(parts)), rng.choice(passages))
        rows.append((doc_id, "".join(parts)))
    return rows + [(n, None), (n + 1, ""), (n + 2, "a" * 350), (n + 3, "ab" * 300), (n + 4, rows[3][1]), (n + 5, "x" * 99)]


@pytest.mark.parametrize("limits", [module.Limits(), module.Limits(700, 100_000), module.Limits(700, 900)])
def test_same_as_brute_force(spark, limits):
    rows = made_up_rows(limits.group)
    documents = spark.createDataFrame([(d, t, "x", 1) for d, t in random.Random(1).sample(rows, len(rows))], SCHEMA)
    got = {r.doc_id: (bytes(r.kept), r.n_removed) for r in module.remove_repeated_substrings(documents, 100, limits).collect()}
    assert got == brute_force(rows, 100)


def test_copies_of_a_row_and_rows_without_id_stay_whole(spark):
    text = "".join(random.Random(5).choices("abcdefgh", k=300))
    documents = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "-" + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in module.remove_repeated_substrings(documents).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 300)]


@pytest.mark.parametrize("limits", [module.Limits(700, 100_000), module.Limits(700, 900)])
def test_one_passage_shared_by_all_texts(spark, limits):
    text = "".join(random.Random(6).choices("abcdefgh", k=100))
    documents = spark.createDataFrame([(i, text) for i in range(200)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in module.remove_repeated_substrings(documents, 100, limits).collect()}
    assert got == {i: 100 * (i > 0) for i in range(200)}


def test_empty_table(spark):
    assert module.remove_repeated_substrings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text", [b"", b"a", b"aaaa" * 9, b"\0\0a\0\0", b"banana" * 7 + b"bandana", bytes(range(256)) * 2])
def test_suffix_array_and_common_prefixes(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    got = common_prefixes(data, order, np.full(len(text), len(text)))
    for slot in range(1, len(text)):
        a, b = text[order[slot - 1] :], text[order[slot] :]
        assert got[slot] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
