"""Encode texts with a byte-level BPE tokenizer, passages that documents share only once.

Texts are cut into chunks by content: a border lies wherever a rolling hash is smaller than all others
nearby, so equal passages give equal chunks in any document. A task encodes each different chunk once
and remembers it.

Ids near a border can differ from those of the whole text. To repair a join, the end of the left chunk
is encoded again together with the first words of the right one. Splitting into words never looks back,
and at most two characters ahead (for endings like 'll), so all words but those at the very end of a
chunk are steady. Once a steady word of this window starts where one of the right chunk starts, both
agree from there on, and the ids are those of the whole text. Until then the window grows; if it never
agrees, both chunks become one.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recengine.llm.repeated_chunks import MEMORY, gear_hashes
from recengine.llm.text import byte_characters, flat, pieces, window_minima

# A border's hash is the smallest among this many on each side of it.
NEARBY = 128

# Bytes of chunks and windows that a task remembers before it starts afresh.
REMEMBERED_BYTES = 6 << 20

# Words whose ids a task keeps at hand, and the length up to which it does.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64

# How byte-level tokenizers split texts into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Latin, Cyrillic, Chinese, Japanese and Korean text with its marks. What counts as a letter elsewhere
# depends on the version of Unicode, so other text is split by the tokenizer itself.
COMMON = re.compile("[\0-\u024f\u0400-\u045f\u2010-\u2027\u3001-\u3029\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e]*")

IDS = np.dtype(np.int32)

# Characters that a task decodes before it passes them on.
DECODED_AT_ONCE = 4 << 20

# How far splitting into words looks ahead.
AHEAD = 2

# Words of the right chunk that a join's first window holds.
WINDOW_WORDS = 4


class Coded(NamedTuple):
    """A stretch of text with the length and the ids of each of its words.

    ``steady`` words come before the last steady one, which starts at byte ``tail``.
    """

    text: bytes
    sizes: tuple[int, ...]
    ids: tuple[bytes, ...]
    steady: int
    tail: int


class Words(dict):
    """The length in bytes and the ids of each word, found when first asked for; short words are remembered."""

    def __init__(self, model, characters: list[str]):
        self.model, self.spelling = model, dict(enumerate(characters))

    def spelled(self, word: str) -> tuple[int, bytes]:
        """The same for a word whose characters stand for bytes."""
        return len(word), array("i", [token.id for token in self.model.tokenize(word)]).tobytes()

    def __missing__(self, word: str) -> tuple[int, bytes]:
        coded = self.spelled(word.encode().decode("latin-1").translate(self.spelling))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = coded
        return coded


def chunk_borders(data: np.ndarray) -> list[int]:
    """Start of each chunk of a text, and its end; none lies within a character."""
    width = 2 * NEARBY + 1
    if len(data) < MEMORY + width:
        return [0, len(data)]
    minima = window_minima(gear_hashes(data)[MEMORY - 1 :], width)
    places = minima[minima == np.arange(len(minima)) + NEARBY] + MEMORY
    for _ in range(3):
        places = places + ((data[np.minimum(places, len(data) - 1)] & 0xC0) == 0x80)
    return [0, *places[places < len(data)].tolist(), len(data)]


class SharedEncoder:
    """Encodes and decodes exactly as a byte-level BPE tokenizer does, without its special tokens added."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        words = settings["pre_tokenizer"] or {}
        odd = [token["content"] for token in settings["added_tokens"] if token["single_word"] or token["lstrip"] or token["rstrip"]]
        if settings["normalizer"] or words.get("type") != "ByteLevel" or words["add_prefix_space"] or not words["use_regex"] or odd:
            raise ValueError("not a plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        characters = byte_characters()
        byte = {character: value for value, character in enumerate(characters)}
        self.bytes = {i: bytes(map(byte.__getitem__, token)) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.special = {token["content"].encode(): token["id"] for token in settings["added_tokens"]}
        self.bytes |= {i: content for content, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.parts = re.compile(b"(" + b"|".join(map(re.escape, longest_first)) + b")") if longest_first else None
        self.known: dict[bytes, Coded] = {}
        # The ids between two chunks, and the word of the right one that its own ids go on from.
        self.joins: dict[tuple[bytes, bytes], tuple[bytes, int] | None] = {}
        self.held = 0
        self.words = Words(self.tokenizer.model, characters)

    def _learn(self, texts: Iterable[bytes]) -> None:
        """Encode the texts that aren't known yet."""
        for text in texts:
            if text not in self.known:
                characters = text.decode()
                if COMMON.fullmatch(characters):
                    words = map(self.words.__getitem__, WORDS.findall(characters))
                else:
                    words = [self.words.spelled(word) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(characters)]
                sizes, ids = zip(*words)
                steady, tail = len(sizes) - 1, len(text) - sizes[-1]
                while steady and tail > len(text) - AHEAD:
                    steady -= 1
                    tail -= sizes[steady]
                self.known[text] = Coded(text, sizes, ids, steady, tail)
                self.held += len(text)

    def _windows(self, joins: list[tuple[Coded, Coded]], words: int | None) -> None:
        """Try to repair joins by windows of so many words, or of the whole right chunk."""
        windows = [left.text[left.tail :] + right.text[: sum(right.sizes[:words])] for left, right in joins]
        self._learn(windows)
        for (left, right), text in zip(joins, windows):
            window = self.known[text]
            # Places of a word in the window and of one in the right chunk, from where that chunk starts.
            i, here, j, there = 0, left.tail - len(left.text), 0, 0
            while here != there and i <= window.steady and j <= right.steady:
                if here < there:
                    here, i = here + window.sizes[i], i + 1
                else:
                    there, j = there + right.sizes[j], j + 1
            agreed = i <= window.steady and j <= right.steady
            self.joins[left.text, right.text] = (b"".join(window.ids[:i]), j) if agreed else None

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text without special tokens in it."""
        if self.held > REMEMBERED_BYTES:
            self.known, self.joins, self.held = {}, {}, 0
        rows = []
        for text in texts:
            borders = chunk_borders(np.frombuffer(text, np.uint8))
            rows.append([text[a:b] for a, b in zip(borders, borders[1:]) if a < b])
        todo = range(len(rows))
        while todo:
            self._learn(chain.from_iterable(rows[i] for i in todo))
            pairs = dict.fromkeys(pair for i in todo for pair in zip(rows[i], rows[i][1:]))
            for words in (WINDOW_WORDS, None):
                self._windows([(self.known[a], self.known[b]) for a, b in pairs if self.joins.get((a, b)) is None], words)
            # Chunks whose windows never agreed become one.
            apart = []
            for i in todo:
                runs = [[chunk] for chunk in rows[i][:1]]
                for left, right in zip(rows[i], rows[i][1:]):
                    if self.joins[left, right] is None:
                        runs[-1].append(right)
                    else:
                        runs.append([right])
                if len(runs) < len(rows[i]):
                    rows[i] = [b"".join(run) for run in runs]
                    apart.append(i)
            todo = apart
        return [self._joined(row) for row in rows]

    def _joined(self, chunks: list[bytes]) -> np.ndarray:
        found, start = [], 0
        for chunk, following in zip(chunks, chunks[1:]):
            coded = self.known[chunk]
            window, next_start = self.joins[chunk, following]
            found += coded.ids[start : coded.steady]
            found.append(window)
            start = next_start
        found += chain.from_iterable(self.known[chunk].ids[start:] for chunk in chunks[-1:])
        return np.frombuffer(b"".join(found), IDS)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; those of special tokens where their names stand in it. Nulls are empty."""
        data, borders = flat(texts)
        raw = data.tobytes()
        split = [self.parts.split(raw[a:b]) if self.parts else [raw[a:b]] for a, b in zip(borders, borders[1:])]
        plain = iter(self.encode([part for parts in split for part in parts[::2]]))
        result = []
        for parts in split:
            ids = [next(plain) if number % 2 == 0 else np.array([self.special[part]], IDS) for number, part in enumerate(parts)]
            result.append(ids[0] if len(ids) == 1 else np.concatenate(ids))
        return result

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, special tokens by their names; broken characters become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> SharedEncoder:
    """A worker process keeps its encoder, and what it remembers, from task to task."""
    return SharedEncoder(definition)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Each row of ``documents`` as doc_id and ``ids``, as the tokenizer encodes its whole text.

    ``definition`` is the content of a tokenizer's JSON file, which must be a plain byte-level BPE.
    No special tokens are added, nothing is cut off or padded. Null texts are empty and have no ids.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for piece in pieces(batches, "text"):
            ids = encoder.encode_all(piece.column("text"))
            offsets = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Rows of (doc_id, ids) with the ``text`` that the ids stand for; null ids give an empty text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            column = batch.column("ids")
            values, sizes = column.flatten(), pc.fill_null(pc.list_value_length(column), 0).to_numpy()
            ends = np.cumsum(sizes, dtype=np.int64)
            start, texts, held = 0, [], 0
            for row, (size, end) in enumerate(zip(sizes.tolist(), ends.tolist()), 1):
                texts.append(encoder.decode(values[end - size : end].to_numpy().tolist()))
                held += len(texts[-1])
                if held >= DECODED_AT_ONCE or row == batch.num_rows:
                    some = batch.slice(start, row - start)
                    yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
                    start, texts, held = row, [], 0

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
