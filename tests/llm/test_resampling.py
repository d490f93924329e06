"""Importance resampling against a plain computation with regular expressions and counters."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from recengine.llm import resampling as R


def _plain(documents, target, longest, shortest, percent, buckets):
    def cut(text):
        lower = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % buckets for run in runs]

    corpus, wanted = Counter(), Counter()
    for _, text in documents:
        corpus.update(cut(text)[1])
    for text in target:
        wanted.update(cut(text)[1])
    n_corpus, n_wanted, rows = corpus.total() + buckets, wanted.total() + buckets, []
    for doc_id, text in documents:
        n_words, found = cut(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n_corpus / ((corpus[b] + 1) * n_wanted))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    ranked = sorted((r for r in rows if r[5] >= shortest), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(ranked[: percent * len(ranked) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_computation(spark, longest):
    # Made-up texts: odd letters and marks, a null, an empty one, one long word, and many equal texts.
    texts = ["The quick\x00brown-FOX, l'été à 3 ÉCOLES, 中文 ok; x_y", None, "", "a" * 400, "--- !!", "one two three four five six seven eight " * 5]
    documents = [(i, f"{texts[i % 6]} Word{i % 7} zz" if texts[i % 6] else texts[i % 6]) for i in range(400)]
    target = ["seven Eight nine", "quick brown foxes", None]
    found = R.resample(
        spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id int, text string, weight string, score int").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=30, shortest=9, longest=longest, buckets=97,
    )
    rows = sorted(map(tuple, found.collect()))
    assert rows == _plain(documents, target, longest, 9, 30, 97)
    assert sum(r[4] is not None for r in rows) > 30


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    text = "word " * 30
    documents = spark.createDataFrame([(1, text), (1, text), (None, text)], schema)
    target = spark.createDataFrame([], schema)
    rows = R.resample(documents, target, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in rows) == [(0, 0), (1, 1), (1, 2)]
    assert R.resample(target, documents).collect() == []


def test_long_texts_are_split_between_words(monkeypatch):
    splitter = R.pre_tokenizers.Split(R.Regex(f"[^{R.BETWEEN}]+"), "removed", invert=True)
    text = "Some words, été " * 50 + "x" * 300 + " end"
    whole = R.word_buckets(text, splitter, longest=2)
    monkeypatch.setattr(R, "SPLIT_BYTES", 20)
    assert R.word_buckets(text, splitter, longest=2) == whole
