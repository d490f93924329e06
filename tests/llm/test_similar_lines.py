"""Lines kept once, against comparing every pair of lines, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from recengine.llm import similar_lines
from recengine.llm.similar_lines import SHORTEST, WORD_EDITS, distinct_lines, within_edits
from recengine.llm.text import span_hashes

SCHEMA = "doc_id long, text string, line string, kept int"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
    return "".join(line)


def alike(a, b, edits):
    if min(len(a), len(b)) < SHORTEST:
        return False
    x, y = a.split(), b.split()
    allowed = max((most for length, most in WORD_EDITS.items() if min(len(x), len(y)) >= length), default=-1)
    return any(abs(len(p) - len(q)) <= most and distance(p, q) <= most for p, q, most in ((a, b, edits), (x, y, allowed)))


def all_pairs(rows, edits):
    places = sorted((d, n, line.encode()) for d, text in rows if d is not None for n, line in enumerate((text or "").split("\n")) if line.strip())
    texts = sorted({line for *_, line in places})
    group = {t: t for t in texts}
    for i, a in enumerate(texts):
        for b in texts[i + 1 :]:
            if alike(a, b, edits):
                old, new = group[b], group[a]
                group = {t: new if g == old else g for t, g in group.items()}
    seen, kept = set(), {d: [] for d, _ in rows if d is not None}
    for d, n, line in places:
        if group[line] not in seen:
            seen.add(group[line])
            kept[d].append(n)
    return {(d, len({n for e, n, _ in places if e == d}), len(k), tuple(k)) for d, k in kept.items()}


def made_up(seed):
    rng = random.Random(seed)
    lines = ["".join(rng.choice("abcde ü") for _ in range(rng.choice((3, 19, 20, 21, 40, 90)))) for _ in range(25)]
    texts = []
    for d in range(60):
        texts.append((d, "\n".join(changed(rng, rng.choice(lines), rng.choice((0, 0, 1, 2, 3))) for _ in range(rng.randrange(5)))))
    rng.shuffle(texts)
    return texts + [(100, None), (101, ""), (102, "\n \n\n"), (None, lines[3])]


def result(spark, rows, **options):
    documents = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    found = distinct_lines(documents, **options).collect()
    assert len(found) == len({r.doc_id for r in found})
    return {(r.doc_id, r.n_lines, r.n_kept, tuple(r.kept)) for r in found}


def test_distance_within_a_band():
    rng = random.Random(1)
    for _ in range(3000):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 14)))
        b = changed(rng, a, rng.randrange(5)).encode()
        for edits in range(4):
            assert within_edits(a.encode(), b, edits) == (distance(a.encode(), b) <= edits)


def test_equals_all_pairs(spark):
    for edits in (1, 2, 3):
        rows = made_up(edits)
        assert result(spark, rows, edits=edits) == all_pairs(rows, edits)


def test_heavy_groups_are_compared_in_blocks(spark, monkeypatch):
    rows = made_up(7)
    monkeypatch.setattr(similar_lines, "HEAVIEST", 1000)
    assert result(spark, rows) == all_pairs(rows, 2)


def test_lines_with_other_words_equal_all_pairs(spark):
    rng = random.Random(4)
    lines = [[rng.choice(("sun", "rain", "wind", "fog", "a", "é", "hail")) for _ in range(n)] for n in (7, 8, 9, 31, 32, 33, 47, 48, 49, 50, 80) * 3]
    rows = []
    for d in range(150):
        words = list(rng.choice(lines))
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randrange(2)] = rng.choice(([], ["2026-01-31"], ["“quoted”"]))
        rows.append((d, rng.choice((" ", "  ", "\t")).join(words)))
    want = all_pairs(rows, 2)
    assert 40 < sum(kept for _, _, kept, _ in want) < 110
    assert result(spark, rows) == want


def test_one_other_date_or_quote_makes_no_new_line(spark):
    line = "The meeting on 3 March was moved to the large hall, and everyone's chairs were moved too."
    rows = [(1, line), (2, line.replace("3 March", "3 September")), (3, line.replace("'", "’")), (4, "Nobody knew why the hall had been locked on that day.")]
    assert result(spark, rows) == {(1, 1, 1, (0,)), (2, 1, 0, ()), (3, 1, 0, ()), (4, 1, 1, (0,))}


def test_long_lines_and_repeated_rows(spark):
    line = "all work and no play " * 20_000
    rows = [(3, line), (1, line + "!"), (1, line + "!"), (2, "short\nshort")]
    assert result(spark, rows) == {(1, 1, 1, (0,)), (2, 2, 1, (0,)), (3, 1, 0, ())}


def test_no_documents(spark):
    assert result(spark, []) == set()


def test_keys_travel_in_one_row_per_bucket():
    texts = [text for _, text in made_up(5)]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    data, starts, ends, *_ = similar_lines._lines(batch.column("text"))
    lines = span_hashes(data, starts, ends).view(np.int64)
    keys, owner = similar_lines.segment_keys(data, starts, ends, 2)
    nodes = {}
    for key, line in zip(keys.tolist(), lines[owner].tolist()):
        nodes.setdefault(key, set()).add(line)

    packed = pa.Table.from_batches(similar_lines._keys(2, 8)([batch, batch])).sort_by("bucket")
    assert packed.num_rows == 16 < len(keys)
    met = {}
    for node, line, size in zip(*(column.to_pylist() for column in pa.Table.from_batches(similar_lines._met(packed.to_batches())))):
        met.setdefault(node, []).append(line)
    assert sorted(map(sorted, met.values())) == sorted(sorted(found) for found in nodes.values() if len(found) > 1)


def test_only_lines_that_met_others_are_read_again_with_their_text(spark):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["one line\nanother", "a third\none line"]})
    places = pa.Table.from_batches(similar_lines._places()([batch])).to_pylist()
    wanted = spark.createDataFrame([(places[0]["line"],)], "line long")
    found = pa.Table.from_batches(similar_lines._places(similar_lines._marks(wanted))([batch])).to_pylist()
    assert [(row["doc_id"], row["number"], row["content"]) for row in found] == [(1, 0, b"one line"), (2, 1, b"one line")]
