"""Remove passages that repeat across the corpus, found as chunks cut by content.

A rolling gear hash gives each place in a text a value that depends on the 16 bytes before it. The
smallest value among 64 neighbouring places marks a border, so borders move along with the text:
after an insertion the same chunks follow as in the original. No chunk is longer than 64 bytes.

Each chunk is known by a digest of its bytes. All chunks whose digest occurred earlier are
repeats; where they add up to a passage of the given length, it is removed. This costs a digest
for every 30 bytes or so, far less than comparing strings at each place, but the first and last
few dozen bytes of a repeated passage can stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from recengine.llm.spans import cut_spans, stamp
from recengine.llm.text import flat, pieces, spread, window_minima

MEMORY = 16
NEIGHBOURS = 64
TASK_BYTES = 32 << 20

_GEAR = np.random.default_rng(23).integers(1, 2**63, 256).astype(np.uint64)
_CHUNKS = "high long, low long, doc_id long, stamp long, start int, stop int, known boolean"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: shift the last one left and add the byte's value, 16 bytes back."""
    values, width = _GEAR[data], 1
    while width < MEMORY:
        values[width:] = values[width:] + (values[:-width] << np.uint64(width))
        width *= 2
    return spread(values)


def chunk_borders(data: np.ndarray) -> np.ndarray:
    """Where the chunks of one text start, and its end."""
    if len(data) < MEMORY + NEIGHBOURS:
        return np.unique([0, len(data)])
    # Values of the first places would depend on where the text starts.
    places = window_minima(gear_hashes(data)[MEMORY - 1 :], NEIGHBOURS) + MEMORY
    return np.unique(np.concatenate([[0], places, [len(data)]]))


def _cut_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, seen = [], 0
    for piece in pieces(batches, "text"):
        data, borders = flat(piece.column("text"))
        raw = data.tobytes()
        for doc_id, a, b in zip(piece.column("doc_id").to_numpy(), borders[:-1].tolist(), borders[1:].tolist()):
            edges = chunk_borders(data[a:b])
            places = (edges + a).tolist()
            digests = b"".join([xxh3_128_digest(raw[i:j]) for i, j in zip(places, places[1:])])
            n = len(edges) - 1
            if n > 0:
                found.append((np.frombuffer(digests, np.int64).reshape(n, 2), np.full(n, doc_id), np.full(n, stamp(raw[a:b])), edges[:-1], edges[1:]))
        seen += len(data)
        if seen >= TASK_BYTES:
            yield _known_here(found)
            found, seen = [], 0
    if found:
        yield _known_here(found)


def _known_here(found: list[tuple]) -> pa.RecordBatch:
    """Only the earliest of equal chunks in a task has to meet those of other tasks."""
    digests, doc_id, stamps, start, stop = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((start, doc_id, digests[:, 1], digests[:, 0]))
    digests, doc_id, stamps, start, stop = digests[order], doc_id[order], stamps[order], start[order], stop[order]
    first = np.append(True, (digests[1:] != digests[:-1]).any(axis=1))
    leader = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    known = (doc_id != doc_id[leader]) | (start != start[leader])
    high = np.where(known, spread(doc_id.astype(np.uint64) ^ digests[:, 1].view(np.uint64)).view(np.int64), digests[:, 0])
    columns = (high, digests[:, 1], doc_id, stamps, start.astype(np.int32), stop.astype(np.int32), known)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["high", "low", "doc_id", "stamp", "start", "stop", "known"])


def remove_repeated_passages(documents: DataFrame, shortest: int = 100) -> DataFrame:
    """Texts without passages of at least ``shortest`` bytes whose chunks all occurred earlier.

    Earlier means in a document with a smaller doc_id, or earlier in the same one. Every row of
    ``documents`` comes back as doc_id, n_bytes, n_removed, n_spans and ``kept`` (bytes). Null
    texts are empty; rows without doc_id stay whole and don't count as earlier; rows that repeat
    a whole document under the same doc_id aren't earlier than each other.
    """
    chunks = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(_cut_chunks, _CHUNKS)
    earlier = F.rank().over(Window.partitionBy("high", "low").orderBy("doc_id", "start")) > 1
    repeats = chunks.withColumn("earlier", earlier).where("known or earlier").select("doc_id", "stamp", "start", "stop")
    return cut_spans(documents, repeats, shortest)
