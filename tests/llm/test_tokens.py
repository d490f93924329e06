"""Token files read back against direct encoding, and piece counts against greedy matching."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recengine.llm.token_counts import WORD_END, build_automaton, count_pieces, count_tokens, read_vocabulary
from recengine.llm.token_files import read_documents, write_tokens

SCHEMA = "doc_id long, text string, start string, n_words int"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def made_up():
    rng = random.Random(4)
    parts = ["the", "The", "n't", "it's", "'s", "Ünï", "é", "́x", "İΣ", "中文字", "123", "a1b2", "...", " ", " y", "<|endoftext|>", "<|ENDOFTEXT|>", "\0", "👩‍👧", "ing.", '"', "Ação!!", "ßẞ", "ǅ", "×", "<", "|", "a|b", "ÀB%%%", "x-y", "İ", "ŉ", "_", "^^"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice(("", " ", "\n", "\t ", "\x0b")) for _ in range(rng.randrange(400)))) for i in range(200)]
    return rows + [(300, None), (301, ""), (302, " \n"), (303, "word " * 100_000), (5, "again"), (5, "again"), (None, "no id")]


def test_files_hold_the_ids_of_direct_encoding(spark, scratch, definition):
    rows = made_up()
    documents = spark.createDataFrame([(*r, "x", 1) for r in random.Random(1).sample(rows, len(rows))], SCHEMA)
    manifest = write_tokens(documents, definition, f"file://{scratch}/new", end_id=1, length=64)
    got = sorted(tuple(r) for r in read_documents(manifest, f"file://{scratch}/new").collect() if r.doc_id is not None)
    tokenizer, start, want = Tokenizer.from_str(definition), len(Tokenizer.from_str(definition).encode("no id").ids) + 1, []
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] or "")):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    name = manifest.orderBy("part").first().name
    first = pa.ipc.open_file(pa.memory_map(f"{scratch}/new/{name}.arrow")).get_batch(0)
    assert first.column("ids").type.list_size == first.column("mask").type.list_size == 64


def test_no_documents(spark, scratch, definition):
    empty = spark.createDataFrame([], SCHEMA)
    assert read_documents(write_tokens(empty, definition, scratch, end_id=1), scratch).count() == 0
    assert count_tokens(empty, [b"a"]).count() == 0


def greedy(word, vocabulary):
    count = 0
    while word:
        word = word[next(n for n in range(len(word), 0, -1) if n == 1 or word[:n] in vocabulary) :]
        count += 1
    return count


def test_counts_of_random_vocabularies():
    rng = random.Random(0)
    for _ in range(60):
        vocabulary = {bytes(rng.choices(b"abc", k=rng.randrange(1, 7))) for _ in range(rng.randrange(12))}
        words = [bytes(rng.choices(b"abcd", k=rng.randrange(1, 15))) for _ in range(40)]
        ends = np.cumsum([len(w) for w in words])
        got = count_pieces(build_automaton(vocabulary), np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
        assert got.tolist() == [greedy(w, vocabulary) for w in words]


def test_ending_pieces_match_only_at_word_ends():
    rng, end = random.Random(1), bytes([WORD_END])
    for _ in range(60):
        vocabulary = {bytes(rng.choices(b"abc", k=rng.randrange(1, 7))) + rng.choice((b"", end)) for _ in range(12)} | {b"a" + end}
        words = [bytes(rng.choices(b"abcd", k=rng.randrange(1, 15))) for _ in range(40)]
        ends = np.cumsum([len(w) for w in words])
        got = count_pieces(build_automaton(vocabulary), np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
        assert got.tolist() == [greedy(w + end, vocabulary) for w in words]


def test_counts_of_words_match_the_tokenizer(definition):
    words = ["thinking", "apples", "ingest", "unedited", "sing", "kings", "the", "edward"]
    tokenizer, automaton = Tokenizer.from_str(definition), build_automaton(read_vocabulary(definition))
    ends = np.cumsum([len(w) for w in words])
    got = count_pieces(automaton, np.frombuffer("".join(words).encode(), np.uint8), ends - [len(w) for w in words], ends)
    assert got.tolist() == [len(tokenizer.encode(w, add_special_tokens=False).ids) for w in words]


def test_counts_of_documents(spark, definition):
    vocabulary = read_vocabulary(definition)
    rows = [(1, "The thinking, 12 apples"), (2, None), (3, ""), (4, "x" * 5000), (None, "The"), (4, "..")]
    got = [tuple(r) for r in count_tokens(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), vocabulary).collect()]
    pieces, runs = set(vocabulary), [["the", "thinking", ",", "12", "apples"], [], [], ["x" * 5000], ["the"], [".."]]
    assert got == [(r[0], len(w), sum(greedy(x.encode() + bytes([WORD_END]), pieces) for x in w)) for r, w in zip(rows, runs)]
