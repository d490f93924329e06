"""Count the word pieces of texts in linear time, without building the pieces.

Words are cut greedily into the longest pieces of a vocabulary. The vocabulary is a trie. Where a
word leaves the trie, a failure link leads to the node that spells what is left after the longest
pieces are taken off, and the number of those pieces is stored with the link. So each byte of a
word is read once, and counting is adding up stored numbers.

Pieces that may only end a word have WORD_END as their last byte, and each word is read as if it
had that byte too.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recengine.llm.text import LOWER, byte_characters, flat, pieces, span_hashes, word_runs

# No UTF-8 text holds this byte.
WORD_END = 0xFF


@dataclass(frozen=True)
class Automaton:
    """The trie's edges as sorted numbers (node * 256 + byte), and per node its failure link, the
    pieces taken off on it, and the pieces that remain if the word ends there."""

    edges: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    ending: np.ndarray


def build_automaton(vocabulary: Iterable[bytes]) -> Automaton:
    """All single bytes count as pieces too, so that every word can be cut.

    If the vocabulary marks word ends, a last piece without the mark leaves it as one more piece.
    """
    vocabulary = list(vocabulary)
    marked = any(len(piece) > 1 and piece[-1] == WORD_END for piece in vocabulary)
    children: list[dict[int, int]] = [{}]
    is_piece = [False]
    for piece in [*vocabulary, *(bytes([b]) for b in range(256))]:
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                is_piece.append(False)
            node = children[node][byte]
        is_piece[node] = node > 0
    n = len(children)
    failure, popped, ending = [0] * n, [0] * n, [0] * n
    level = [0]
    while level:
        deeper = []
        for parent in level:
            for byte, node in children[parent].items():
                if is_piece[node]:
                    failure[node], popped[node] = 0, 1
                else:
                    # Only single bytes hang on the root, and they are pieces: the parent has a link.
                    at, count = failure[parent], popped[parent]
                    while byte not in children[at]:
                        at, count = failure[at], count + popped[at]
                    failure[node], popped[node] = children[at][byte], count
                if marked and WORD_END in children[node]:
                    ending[node] = 1
                else:
                    ending[node] = popped[node] + (ending[failure[node]] if failure[node] else int(marked))
                deeper.append(node)
        level = deeper
    edges = sorted((node * 256 + byte, target) for node, own in enumerate(children) for byte, target in own.items())
    return Automaton(*(np.array(x, np.int64) for x in (*zip(*edges), failure, popped, ending)))


def count_pieces(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pieces of each word ``data[start:end]``. All words are read side by side, byte by byte."""
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]
    node, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    live = len(starts)
    for step in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes[:live], -step, side="left"))
        byte = data[starts[:live] + step]
        open_ = np.arange(live)
        while len(open_):
            key = node[open_] * 256 + byte[open_]
            at = np.minimum(np.searchsorted(automaton.edges, key), len(automaton.edges) - 1)
            fits = automaton.edges[at] == key
            node[open_[fits]] = automaton.targets[at[fits]]
            open_ = open_[~fits]
            count[open_] += automaton.popped[node[open_]]
            node[open_] = automaton.failure[node[open_]]
    result = np.empty(len(starts), np.int64)
    result[order] = count + automaton.ending[node]
    return result


def read_vocabulary(definition: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer's JSON file, those that end words with WORD_END as last byte."""
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    vocabulary = ((piece.removesuffix("</w>"), piece.endswith("</w>")) for piece in json.loads(definition)["model"]["vocab"])
    return [bytes([*(byte_of[c] for c in piece), *[WORD_END] * ends]) for piece, ends in vocabulary if all(c in byte_of for c in piece)]


def count_tokens(documents: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Words and word pieces of each whole text: doc_id, n_words, n_pieces, one row per input row.

    Words are runs of letters and digits or of other visible characters, A to Z in lower case.
    Null and empty texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, borders = flat(piece.column("text"))
            data = LOWER[data]
            starts, ends = word_runs(data, borders) if len(data) else (np.zeros(0, np.int64),) * 2
            _, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            counts = np.append(0, np.cumsum(count_pieces(shared.value, data, starts[first], ends[first])[which]))
            edge = np.searchsorted(starts, borders)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(edge)), pa.array(np.diff(counts[edge]))], ["doc_id", "n_words", "n_pieces"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")
