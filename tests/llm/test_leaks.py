"""Benchmark items found in made-up documents, whole and with edits."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from recengine.llm import leaks
from recengine.llm.leaks import aligned, find_leaks

SCHEMA = "doc_id long, text string, item_id string, edits int"


def sentence(rng, words):
    return " ".join("".join(rng.choices(("th", "er", "on", "an", "re", "é", "ing"), k=rng.randrange(1, 4))) for _ in range(words))


def distance_inside(item, text):
    """Fewest edits that turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j - 1] + (a != b), before[j] + 1, row[-1] + 1))
    return min(row)


def test_alignment_finds_the_fewest_edits():
    rng = random.Random(1)
    for _ in range(200):
        item = rng.choices(range(4), k=40)
        copy = list(item)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = rng.choices(range(4), k=rng.randrange(2))
        before = rng.randrange(9)
        text = rng.choices(range(4), k=before) + copy + rng.choices(range(4), k=5)
        got = aligned(np.array(item), np.array(text), before - 4, 4)
        want = distance_inside(item, text)
        assert (got is None) == (want > 4) and (got is None or got[2] == want)


def test_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randrange(25, 60)).capitalize() + ".") for i in range(30)]
    rows, want = [], set()
    for doc_id in range(300):
        parts = [sentence(rng, rng.randrange(5, 80)) for _ in range(3)]
        if doc_id % 3 == 0:
            number, text = rng.choice(items)
            if doc_id % 2:
                changed = list("".join(c.upper() if c < "\x7f" else c for c in text))
                for _ in range(3):
                    changed[rng.randrange(len(changed))] = rng.choice("xyz")
                text = "".join(changed).replace(" ", "\n ", 5)
            parts[rng.randrange(3)] = text
            want.add((doc_id, number))
        rows.append((doc_id, " ".join(parts), "x", 1))
    rows += [(500, None, "", 0), (501, "", "", 0), (502, "the " * 50_000, "", 0), (503, items[0][1], "", 0), (503, items[0][1], "", 0), (None, items[1][1], "", 0)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "..."), (None, "thon"), items[3]], "item_id long, text string")
    got = find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted((r.doc_id or -1, r.item_id) for r in got if r.doc_id != 0) == sorted([*(w for w in want if w[0]), (503, 0), (503, 0), (-1, 1)])
    texts = {r[0]: r[1] for r in rows if r[1]}
    exact = next(r for r in got if r.doc_id == 503)
    assert exact.edits == 0 and texts[503].encode()[exact.start : exact.stop].decode() == items[0][1].rstrip(".")


def test_empty_tables(spark):
    documents, benchmark = spark.createDataFrame([(1, "a b c", "", 0)], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents, benchmark).count() == 0
    assert find_leaks(documents.limit(0), spark.createDataFrame([(1, "a b c d e f g h i")], "item_id long, text string")).count() == 0


def test_items_of_a_few_characters_are_found_as_they_stand(spark):
    documents = spark.createDataFrame([(1, "so: A-b 12, ab12"), (2, "xab"), (3, "12 x"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "ab 12"), (8, "AB12!"), (9, "?"), (10, "x")], "item_id long, text string")
    got = sorted(tuple(r) for r in find_leaks(documents, items).collect())
    assert got == [(1, 7, 4, 10, 0), (1, 8, 4, 10, 0), (2, 10, 0, 1, 0), (3, 10, 3, 4, 0)]


def test_items_that_share_a_phrase_take_little_memory():
    rng = random.Random(5)
    opening = "Which of the following statements about the text above is true, if any of them is: "
    rows = [(i, opening + sentence(rng, 30)) for i in range(10_000)]
    items = leaks._Items(rows, 0.06)
    texts = [opening * 6000 + rows[i][1] + opening * 6000 for i in (5, 9_999)]
    tracemalloc.start()
    found = [r for t in texts for r in leaks._search(items, pa.array([1]), pa.array([t]))]
    assert tracemalloc.get_traced_memory()[1] < 1 << 30
    tracemalloc.stop()
    assert [(item, edits) for _, item, _, _, edits in found] == [(5, 0), (9_999, 0)]


def test_common_phrases_change_no_result(monkeypatch):
    rng = random.Random(6)
    opening = sentence(rng, 12)
    rows = [(i, f"{opening} {sentence(rng, rng.randrange(3, 40))}") for i in range(60)]
    texts = []
    for _ in range(80):
        changed = list(rng.choice(rows)[1])
        for _ in range(rng.randrange(12)):
            changed[rng.randrange(len(changed))] = rng.choice(["", "x", "yz"])
        texts.append(f"{sentence(rng, 9)} {''.join(changed)} {opening}")
    ids, column = pa.array(range(len(texts))), pa.array(texts)

    def search():
        return sorted(leaks._search(leaks._Items(rows, 0.06), ids, column))

    monkeypatch.setattr(leaks, "COMMON", 10**9)
    plain = search()
    clean = [leaks.LOWER[np.frombuffer(t.encode(), np.uint8)] for t in [*texts, *(r[1] for r in rows)]]
    clean = [t[leaks.KIND[t] > 1].tolist() for t in clean]
    want = {(d, i) for d in range(2) for i in range(60) if distance_inside(clean[80 + i], clean[d]) <= int(len(clean[80 + i]) * 0.06)}
    assert want and {(d, i) for d, i, *_ in plain if d < 2} == want
    monkeypatch.setattr(leaks, "COMMON", 5)
    assert search() == plain
    monkeypatch.setattr(leaks, "MATCHES_AT_ONCE", 500)
    assert search() == plain
