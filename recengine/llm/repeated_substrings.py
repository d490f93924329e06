"""Remove every byte string of a given length that occurred earlier in the corpus.

Suffixes of all texts can't be sorted together, so the work is dealt out:

1. In each text some 24-byte strings are chosen as anchors, by content alone: two equal
   100-byte strings hold the same anchor at the same place. Text around anchors that occur
   once in the corpus can't repeat and is left aside.
2. What remains is gathered in shards. Each shard gets a suffix array; neighbours in it with
   a common prefix of 100 bytes or more are repeats, and all but the earliest are removed.
3. The earliest ones of each shard travel on, keyed by their anchor, and the shards' strings
   are merged: sorted once, then each string is looked up by binary search.

Strings that a third of all texts share reach steps 1 and 3 once for each task or shard.
An anchor with more surroundings than one task should hold has these dealt out string by
string in a last step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recengine.llm.spans import cut_spans, stamp
from recengine.llm.suffix_arrays import common_prefixes, suffix_array
from recengine.llm.text import flat, pieces, runs, spread, window_hashes, window_minima

ANCHOR = 24
TASK_BYTES = 64 << 20


@dataclass(frozen=True)
class Limits:
    """Bytes of text that a task holds at a time: in one suffix array, and with one anchor."""

    shard: int = 4 << 20
    group: int = 32 << 20


_ANCHORS = "key long, doc_id long, place int, known boolean"
_FOUND = "key long, doc_id long, stamp long, start int, stop int, body binary, open boolean"
_NAMES = [field.split()[0] for field in _FOUND.split(", ")]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()]


def _inside(starts: np.ndarray, ends: np.ndarray, length: int, n: int) -> np.ndarray:
    """Whether ``length`` bytes fit between each position and the end of its stretch."""
    fits = ends - starts >= length
    change = np.zeros(n + 1, np.int8)
    change[starts[fits]] = 1
    change[ends[fits] - length + 1] = -1
    return np.cumsum(change[:n], dtype=np.int8).astype(bool)


def _scattered(*parts: np.ndarray) -> np.ndarray:
    """Keys that spread rows evenly which need not meet others."""
    key = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        key = spread(key ^ part.astype(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return key.view(np.int64)


def _choose_anchors(length: int):
    def emit(found: list[tuple]) -> pa.RecordBatch:
        key, doc_id, place = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(key, kind="stable")
        key, doc_id, place = key[order], doc_id[order], place[order]
        first = np.append(True, key[1:] != key[:-1])
        known = ~first
        known[:-1] |= ~first[1:]
        # One row of each anchor meets those of other tasks; its repeats here need no other proof.
        key = np.where(first, key.view(np.int64), _scattered(key, doc_id, place))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (key, doc_id, place, known)], ["key", "doc_id", "place", "known"])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen = [], 0
        for piece in pieces(batches, "text"):
            data, borders = flat(piece.column("text"))
            if len(data) < length:
                continue
            grams = window_hashes(data, ANCHOR)
            anchor = window_minima(grams, length - ANCHOR + 1)
            anchor = anchor[_inside(borders[:-1], borders[1:], length, len(data))[: len(anchor)]]
            anchor = anchor[np.diff(anchor, prepend=-1) != 0]
            row = np.searchsorted(borders, anchor, side="right") - 1
            ids = piece.column("doc_id").to_numpy()
            found.append((grams[anchor], ids[row], (anchor - borders[row]).astype(np.int32)))
            seen += len(data)
            if seen >= TASK_BYTES:
                yield emit(found)
                found, seen = [], 0
        if found:
            yield emit(found)

    return choose


def _stretches(piece: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """The parts of texts around their shared anchors: doc_id, stamp, start, bytes, anchors in them."""
    for doc_id, text, places in zip(*(piece.column(c) for c in ("doc_id", "text", "places"))):
        if places.is_valid:
            text = text.as_py().encode()
            places = np.unique(places.values.to_numpy())
            places = places[places + ANCHOR <= len(text)]
            starts = np.maximum(places - (length - ANCHOR), 0)
            stops = np.minimum(places + length, len(text))
            cuts = np.flatnonzero(np.append(True, starts[1:] > stops[:-1])) if len(places) else []
            for a, b in zip(cuts, np.append(cuts[1:], len(places))):
                yield doc_id.as_py(), stamp(text), int(starts[a]), text[starts[a] : stops[b - 1]], places[a:b] - starts[a]


def _search_shard(stretches: list[tuple], length: int) -> pa.RecordBatch:
    """Repeats within one shard, and the strings to compare with other shards."""
    stretches.sort(key=lambda s: s[:3])
    data = np.frombuffer(b"".join(s[3] for s in stretches), np.uint8)
    sizes = np.array([len(s[3]) for s in stretches])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    ids, stamps, offsets = (np.array([s[i] for s in stretches], np.int64) for i in range(3))
    n = len(data)
    stretch = np.repeat(np.arange(len(sizes)), sizes)
    inside = _inside(starts, ends, length, n)

    order = suffix_array(data)
    prefixes = common_prefixes(data, order, ends[stretch])
    fresh = np.flatnonzero(np.append(True, prefixes[1:] < length))
    earliest = np.minimum.reduceat(np.where(inside[order], order, n - 1), fresh)
    first = np.empty(n, np.int64)
    first[order] = np.repeat(earliest, np.diff(np.append(fresh, n)))
    a, b = stretch, stretch[first]
    place = np.arange(n) - starts[a] + offsets[a]
    # The order in the shard is that of doc_id and place; copies of one row aren't earlier than each other.
    repeats = inside & (first < np.arange(n)) & ((ids[a] != ids[b]) | (place != place[first]))

    grams = window_hashes(data, ANCHOR)
    anchor = np.full(n, -1)
    minima = window_minima(grams, length - ANCHOR + 1)
    anchor[: len(minima)] = minima
    shared = np.zeros(n + 1, bool)
    shared[np.concatenate([s[4] + at for s, at in zip(stretches, starts)])] = True
    ahead = inside & ~repeats & shared[anchor]

    from_, to = runs(repeats)  # a stretch ends with places where nothing fits, so runs stay within stretches
    cut = [from_, to + length - 1, None]
    change = np.flatnonzero(ahead & np.append(True, (anchor[1:] != anchor[:-1]) | ~ahead[:-1]))
    last = np.flatnonzero(ahead & np.append((anchor[1:] != anchor[:-1]) | ~ahead[1:], True))
    begin = np.concatenate([cut[0], change])
    end = np.concatenate([cut[1], last + length])
    raw = data.tobytes()
    bodies = [None] * len(from_) + [raw[i:j] for i, j in zip(change.tolist(), (last + length).tolist())]
    at = stretch[begin]
    key = np.concatenate([_scattered(ids[stretch[from_]], from_), grams[anchor[change]].view(np.int64)])
    shift = offsets[at] - starts[at]
    columns = (key, ids[at], stamps[at], (begin + shift).astype(np.int32), (end + shift).astype(np.int32), bodies, np.zeros(len(at), bool))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def _search_shards(length: int, limits: Limits):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in batches:
            for stretch in _stretches(batch, length):
                shard.append(stretch)
                size += len(stretch[3])
                if size >= limits.shard:
                    yield _search_shard(shard, length)
                    shard, size = [], 0
        if shard:
            yield _search_shard(shard, length)

    return search


def _merge(rows: pa.Table, length: int, alone: bool) -> pa.RecordBatch:
    """Strings of several shards that occurred earlier; ``alone``: each string, to be compared elsewhere."""
    data, borders = flat(rows.column("body").combine_chunks())
    windows = window_hashes(data, length)
    at = np.flatnonzero(_inside(borders[:-1], borders[1:], length, len(data)))
    windows = windows[at]
    row = np.searchsorted(borders, at, side="right") - 1
    ids, stamps, starts = (rows.column(c).to_numpy() for c in ("doc_id", "stamp", "start"))
    place = starts[row] + at - borders[row]
    if alone:
        begin = np.arange(len(at))
        end = begin + 1
        key = windows.view(np.int64)
    else:
        # Rows come in the order of doc_id and place, so the first of equal strings is the earliest.
        known, first = np.unique(windows, return_index=True)
        first = first[np.searchsorted(known, windows)]
        repeats = (ids[row] != ids[row[first]]) | (place != place[first])
        edge = np.append(True, (row[1:] != row[:-1]) | (repeats[1:] != repeats[:-1]))
        begin = np.flatnonzero(edge[: len(at)])
        end = np.append(begin[1:], len(at))
        begin, end = begin[repeats[begin]], end[repeats[begin]]
        key = _scattered(ids[row[begin]], place[begin])
    columns = (key, ids[row[begin]], stamps[row[begin]], place[begin].astype(np.int32), (place[end - 1] + length).astype(np.int32), [None] * len(begin), np.full(len(begin), alone))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)


def _merge_shards(length: int, limits: Limits):
    """Rows arrive sorted by key, doc_id and start. Groups of equal keys are merged whole, several at once."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, crowded = [], None
        for batch in batches:
            yield batch.filter(batch.column("body").is_null())
            batch = batch.filter(batch.column("body").is_valid())
            if batch.num_rows == 0:
                continue
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) < limits.shard:
                continue
            rows = pa.Table.from_batches(waiting)
            keys = rows.column("key").to_numpy()
            if crowded is not None:
                stop = int(np.searchsorted(keys != crowded, True))
                yield _merge(rows.slice(0, stop), length, True)
                rows, keys = rows.slice(stop), keys[stop:]
                crowded = crowded if len(keys) == 0 else None
            if len(keys):
                last = int(np.argmax(keys == keys[-1]))
                yield _merge(rows.slice(0, last), length, False)
                rows = rows.slice(last)
                if rows.nbytes >= limits.group:
                    crowded = keys[-1]
                    yield _merge(rows, length, True)
                    rows = rows.slice(0, 0)
            waiting = rows.to_batches()
        if waiting:
            rows = pa.Table.from_batches(waiting)
            stop = int(np.sum(rows.column("key").to_numpy() == crowded)) if crowded is not None else 0
            yield _merge(rows.slice(0, stop), length, True)
            yield _merge(rows.slice(stop), length, False)

    return merge


def repeated_spans(documents: DataFrame, length: int = 100, limits: Limits = Limits()) -> DataFrame:
    """Spans (doc_id, stamp, start, stop) covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or earlier in the same one. Rows without
    text or doc_id have no spans. Rows that repeat a whole document under the same doc_id are
    not earlier than each other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    anchors = texts.where("doc_id is not null").mapInArrow(_choose_anchors(length), _ANCHORS)
    shared = (
        anchors.withColumn("n", F.count("*").over(Window.partitionBy("key")))
        .where("known or n > 1")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )
    found = texts.join(shared, "doc_id", "left").mapInArrow(_search_shards(length, limits), _FOUND)
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = (
        found.repartition(partitions, "key")
        .sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(_merge_shards(length, limits), _FOUND)
    )
    earlier = F.rank().over(Window.partitionBy("key", "open").orderBy("doc_id", "start")) > 1
    return merged.withColumn("earlier", earlier).where("not open or earlier").select("doc_id", "stamp", "start", "stop")


def remove_repeated_substrings(documents: DataFrame, length: int = 100, limits: Limits = Limits()) -> DataFrame:
    """Texts without the bytes covered by a ``length``-byte string that also starts earlier.

    Every row of ``documents`` comes back as doc_id, n_bytes, n_removed, n_spans and ``kept``
    (bytes: a cut can fall inside a character). Strings are judged on the input, not on what is
    left. Null texts are empty. Other columns are ignored.
    """
    return cut_spans(documents, repeated_spans(documents, length, limits))
