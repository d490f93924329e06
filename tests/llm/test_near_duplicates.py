"""Near-duplicate groups against comparing every pair of shingle sets, on made-up texts."""

from __future__ import annotations

import random
import re

from recengine.llm import near_duplicates
from recengine.llm.near_duplicates import near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id string, sketch int"


def all_pairs(rows, percent=85):
    sets = {}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {(d, len(sets[d]), group[d], group[d] == d) for d in sets}


def made_up(seed=0):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(("an", "The", "or", "ti", "É", "sh", ".")) for _ in range(rng.randrange(1, 6)))
    texts = []
    common = [word() for _ in range(12)]
    for _ in range(40):
        base = common + [word() for _ in range(rng.randrange(8, 150))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice(("\n", " ", "\t ")).join(copy))
    base = [word() for _ in range(120)]
    for _ in range(120):
        copy = list(base)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += ["a b", "A  b", "a b c", None, "", " \n", "x", "x", "é y z"]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_same_as_all_pairs(spark):
    rows = made_up()
    for percent in (85, 80):
        got = near_duplicate_groups(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), percent).collect()
        assert {tuple(r) for r in got} == all_pairs(rows, percent) and len(got) == len(rows)


def test_copies_within_a_crowd_from_one_template(spark, monkeypatch):
    # Made-up texts of 196 shingles: any two share 83% of them, and each text has one copy that shares 86%.
    monkeypatch.setattr(near_duplicates, "HEAVIEST", 10_000)
    texts = [[f"same{n}" for n in range(182)] + [f"own{text}x{n}" for n in range(18)] for text in range(150)]
    copies = [[f"new{text}x{n}" if n in (20, 70, 120) else word for n, word in enumerate(words)] for text, words in enumerate(texts)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts + copies)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 150 for i in range(300)}


def test_rows_without_or_with_the_same_id(spark):
    text = "one two three four five six"
    rows = [(None, text), (7, text), (7, text), (9, text), (9, "another text"), (12, "Another text")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (7, 7, True), (7, 7, True), (9, 7, False), (9, 7, False), (12, 7, False)]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
