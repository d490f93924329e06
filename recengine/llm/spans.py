"""Cutting byte spans out of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = "doc_id long, stamp long, start int, stop int"
_CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def stamp(text: bytes) -> int:
    """Tells apart different texts that share a doc_id, so that spans only cut the text they were found in."""
    return crc32(text)


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite spans that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    fresh = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[fresh], reach[np.append(fresh[1:], len(starts)) - 1]


def _cut(shortest: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                text, removed, count = (text.as_py() or "").encode(), 0, 0
                kept = text
                if spans.is_valid:
                    own = spans.values.field("stamp").to_numpy() == stamp(text)
                    starts, stops = (spans.values.field(c).to_numpy()[own] for c in ("start", "stop"))
                    if len(starts):
                        starts, stops = merged(starts, stops)
                        long = stops - starts >= shortest
                        starts, stops = starts[long].tolist(), stops[long].tolist()
                        kept = b"".join(text[a:b] for a, b in zip([0, *stops], [*starts, len(text)]))
                        removed, count = len(text) - len(kept), len(starts)
                rows.append((doc_id.as_py(), len(text), removed, count, kept))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, types)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return cut


def cut_spans(documents: DataFrame, spans: DataFrame, shortest: int = 1) -> DataFrame:
    """Remove ``spans`` (doc_id, stamp, start, stop in UTF-8 bytes) from the texts.

    Spans that overlap or touch are united first; united spans shorter than ``shortest`` bytes
    stay in the text. Returns every row of ``documents`` as doc_id, n_bytes, n_removed,
    n_spans and ``kept``, the remaining bytes. A null text is an empty one.
    """
    by_document = spans.groupBy("doc_id").agg(F.collect_list(F.struct("stamp", "start", "stop")).alias("spans"))
    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .join(by_document, "doc_id", "left")
        .mapInArrow(_cut(shortest), _CUT)
    )
