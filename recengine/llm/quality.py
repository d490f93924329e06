"""A text quality classifier: logistic regression over hashed word n-grams.

Words are runs of letters and digits; a run of other visible characters is a word of its own. A
text is described by its words, its word pairs, and the same for the words' shapes (upper case,
capitalised, lower case, digits, or the marks themselves), where a word equal to the one before
it has a shape of its own. Shapes let the model judge words that it hasn't seen. Each n-gram is
hashed to one of a fixed number of weights, and its value is the share of words that have it.

The weights are learned one text at a time by the follow-the-regularised-leader rule, which keeps
weights of rare or useless n-grams at zero. A score is the sum over a text's n-grams alone, so
scoring needs the weights and nothing else, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recengine.llm.text import KIND, LOWER, WORD_BASE, flat, pieces, span_hashes, spread, word_runs

WEIGHT_BITS = 18

# N-grams that each word begins: the word, its pair, and the same for its shape.
_PER_WORD = 4

@dataclass(frozen=True)
class Training:
    """Settings of the follow-the-regularised-leader rule, and the most texts it learns from."""

    texts: int = 6_000
    passes: int = 3
    rate: float = 2.0
    smoothing: float = 1.0
    sparsity: float = 0.02
    ridge: float = 0.01


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The weight numbers of all n-grams, text by text, and the n + 1 borders of the texts."""
    data, borders = flat(column)
    if len(data) == 0:
        return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
    starts, ends = word_runs(data, borders)
    first = np.searchsorted(starts, borders)
    word = span_hashes(LOWER[data], starts, ends)
    opening = np.zeros(len(word), bool)
    opening[first[:-1][np.diff(first) > 0]] = True

    kind = KIND[data[starts]].astype(np.uint64)
    second = np.where(ends - starts > 1, KIND[data[np.minimum(starts + 1, len(data) - 1)]], 0)
    shape = np.where(kind == 1, spread(word), kind * np.uint64(8) + second)
    shape = np.where((word == np.roll(word, 1)) & ~opening, np.uint64(7), shape)

    grams = []
    for salt, unit in ((2, word), (4, shape)):
        before = np.where(opening, np.uint64(0), np.roll(unit, 1))
        grams += [spread(unit + np.uint64(salt)), spread(unit * np.uint64(WORD_BASE) + before + np.uint64(salt + 1))]
    numbers = (np.stack(grams, axis=1) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32)
    return numbers.reshape(-1), first * _PER_WORD


def _learn(settings: Training):
    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for piece in pieces(batches, "text"):
            numbers, borders = features(piece.column("text"))
            for a, b, label, place in zip(borders[:-1], borders[1:], piece.column("label").to_pylist(), piece.column("place").to_pylist()):
                used, counts = np.unique(numbers[a:b], return_counts=True)
                shares = np.append(counts * _PER_WORD / max(1, b - a), 1.0).astype(np.float32)
                examples.append((place, np.append(used, 2**WEIGHT_BITS).astype(np.int32), shares, float(label)))
        examples.sort(key=lambda e: e[0])
        gradient, squares = np.zeros(2**WEIGHT_BITS + 1), np.zeros(2**WEIGHT_BITS + 1)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            g = gradient[at]
            strength = (settings.smoothing + np.sqrt(squares[at])) / settings.rate + settings.ridge
            return np.where(np.abs(g) <= settings.sparsity, 0.0, (np.sign(g) * settings.sparsity - g) / strength)

        for _ in range(settings.passes):
            for _, used, values, label in examples:
                now = weights(used)
                error = 1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label
                step = error * values
                change = (np.sqrt(squares[used] + step**2) - np.sqrt(squares[used])) / settings.rate
                gradient[used] += step - change * now
                squares[used] += step**2
        final = weights(slice(None))
        used = np.flatnonzero(final)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(final[used])], ["number", "weight"])

    return learn


def train(labelled: DataFrame, settings: Training = Training()) -> np.ndarray:
    """Learn weights from rows of (doc_id, text, label), label 1 for good texts and 0 for bad ones.

    At most about ``settings.texts`` rows are used, chosen by a hash of doc_id, and one task
    learns from them. The weights, the last of which is the constant, have a fixed number. Rows
    without a label are left out. Without any rows all weights are 0 and all scores 0.5.
    """
    labelled = labelled.where("label is not null")
    place = F.xxhash64(F.lit(17), "doc_id")
    share = min(1.0, settings.texts / max(1, labelled.count()))
    sample = labelled.withColumn("place", place).where(F.col("place") <= int(share * 2**64) - 2**63 - 1)
    # Only the sample travels to that task; coalesce would make it read the whole corpus.
    learned = sample.select("text", "label", "place").repartition(1).mapInArrow(_learn(settings), "number long, weight double")
    weights = np.zeros(2**WEIGHT_BITS + 1)
    for row in learned.collect():  # no more rows than there are weights
        weights[row.number] = row.weight
    return weights


def _probability(numbers: np.ndarray, borders: np.ndarray, weights: np.ndarray) -> np.ndarray:
    sizes = np.diff(borders)
    scores = np.full(len(sizes), weights[-1])
    filled = sizes > 0
    if filled.any():
        scores[filled] += np.add.reduceat(weights[numbers], borders[:-1][filled]) * _PER_WORD / sizes[filled]
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def score(documents: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """Add to each row the probability that its whole text is good; empty and null texts are scored too.

    All columns of ``documents`` are kept; one that is named like the new column is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    kept = [name for name in documents.columns if name != column]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            numbers, borders = features(piece.column("text"))
            probability = _probability(numbers, borders, shared.value)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(probability)], [*piece.schema.names, column])

    schema = documents.select(kept).schema.add(column, "double")
    return documents.select(kept).mapInArrow(add, schema)
