"""Content-defined chunks, and the passages removed by them, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from recengine.llm.repeated_chunks import MEMORY, NEIGHBOURS, chunk_borders, gear_hashes, remove_repeated_passages

SCHEMA = "doc_id long, text string, kept int, spans string"


def text(rng, words):
    return " ".join("".join(rng.choices("aeioundrstlé", k=rng.randrange(2, 9))) for _ in range(words))


def test_borders_return_after_an_insertion():
    body = text(random.Random(1), 400).encode()
    plain, shifted = (np.frombuffer(x, np.uint8) for x in (body, body[:700] + b"something else" + body[700:]))
    a, b = set(chunk_borders(plain).tolist()), set((chunk_borders(shifted) - 14).tolist())
    late = {x for x in a if x > 700 + MEMORY + NEIGHBOURS}
    assert late and late == {x for x in b if x > 700 + MEMORY + NEIGHBOURS}
    assert max(np.diff(sorted(a))) <= NEIGHBOURS + MEMORY


def test_gear_hash_depends_on_the_last_bytes_only():
    data = np.frombuffer(b"0123456789abcdefXYZ" * 2, np.uint8)
    hashes = gear_hashes(data)
    assert hashes[18] == hashes[37] and hashes[14] != hashes[33]


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(2)
    passage, line = text(rng, 60), text(rng, 10)
    rows = [(i, f"{text(rng, 80)}\n{line}\n{passage if i % 4 == 0 else ''} {text(rng, 50)}") for i in range(60)]
    rows += [(100, rows[3][1]), (101, None), (102, ""), (103, "short"), (104, "short"), (105, "ab" * 2000)]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = {r.doc_id: r for r in remove_repeated_passages(documents).collect()}
    for doc_id, whole in rows:
        row, whole = got[doc_id], (whole or "").encode()
        assert row.n_bytes == len(whole) == row.n_removed + len(row.kept)
        if doc_id < 60:
            repeats = doc_id % 4 == 0 and doc_id > 0
            assert (row.n_removed > 0) == repeats
            if repeats:
                assert len(passage.encode()) - 2 * (MEMORY + NEIGHBOURS) <= row.n_removed <= len(f" {line} {passage} ".encode())
    assert got[100].n_removed == got[100].n_bytes and got[103].n_removed == got[104].n_removed == 0
    assert got[105].n_removed > 3500


def test_copies_of_a_row_and_rows_without_id_stay_whole(spark):
    whole = text(random.Random(3), 100)
    documents = spark.createDataFrame([(1, whole), (1, whole), (None, whole), (2, whole)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(documents).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, len(whole.encode()))]
    assert remove_repeated_passages(documents.limit(0)).count() == 0
