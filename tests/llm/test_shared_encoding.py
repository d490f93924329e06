"""Encoding in shared chunks gives the ids of the tokenizers library, and decoding the text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recengine.llm import shared_encoding as S


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _ids(definition, texts):
    return [e.ids for e in Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_joins_are_repaired_exactly(definition, monkeypatch):
    monkeypatch.setattr(S, "NEARBY", 8)  # very short chunks, so most of a text is near a join
    # Made-up texts from parts that words are split at, whole and broken special tokens among them.
    parts = [" ", "  ", "\n", "\t", "\r\n", "a", "b", "'s", "'", "'ll", "ll", "re", "1", "é", "中", "文，", "!", "?!", "<|endoftext|>", "<|endo", "ftext|>"]
    parts += ["the", " of", "ing", "😀", "\U0001f1e9", "\x00", "\x85", "\x1c", " ", "՘", "_"]
    choose = random.Random(3)
    texts = ["".join(choose.choices(parts, k=choose.randint(0, 300))) for _ in range(400)]
    texts += [None, "", "a" * 4000, " " * 4000, "中文" * 2000, "\n" * 3000 + "x", *texts[:20]]
    encoder = S.SharedEncoder(definition)
    found = [ids.tolist() for ids in encoder.encode_all(pa.array(texts))]
    assert found == _ids(definition, texts)
    assert [encoder.decode(ids) for ids in found] == [t or "" for t in texts]
    assert encoder.joins


def test_documents_round_trip(spark, definition):
    passage = " ".join(f"Shared passage, number {i}." for i in range(200))
    # One text is longer than what a task holds at once.
    texts = [None, "", passage, "One more. " + passage, passage * 500, passage]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id int, text string, ids string")
    encoded = S.encode_documents(documents, definition)
    rows = {r.doc_id: r for r in S.decode_documents(encoded, definition).collect()}
    assert [rows[i].ids for i in range(len(texts))] == _ids(definition, texts)
    assert [rows[i].text for i in range(len(texts))] == [t or "" for t in texts]
    assert rows[None].text == "no id"
    assert S.encode_documents(documents.where("false"), definition).collect() == []


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError, match="byte-level"):
        S.SharedEncoder(file.read())
