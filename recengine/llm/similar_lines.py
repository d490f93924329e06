"""Keep one of all lines that differ by a few edits, across the whole corpus.

A segment-partition edit join. A line cut into ``edits`` + 1 segments keeps at least one of them
whole when it is changed by ``edits`` edits, and that segment moves by no more than the edits. So
each line is filed under its own segments and under those substrings that could be a segment of a
line as long or slightly shorter. Lines that meet under a key are compared, those that are alike are
linked, and the first line of each linked group stays.

Edits are counted twice: in bytes, for typing errors, and in words, for another name, date or number.
Longer lines may differ by more words.

Keys and places travel as hashes and numbers. Texts do so only to be compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recengine.llm.components import connected_components, grouped, spanning_links
from recengine.llm.text import SPACE, WORD_BASE, flat, pieces, span_hashes, spread, words

EDITS = 2

# Shorter lines, in bytes, are copies only if they are equal: a few edits make another line of them.
SHORTEST = 20

# How many words may differ in lines of so many words or more, the shorter line counting.
WORD_EDITS = {8: 1, 32: 2, 48: 3}

# Bytes of text that are compared in one group, each line counting as LIGHTEST at least.
HEAVIEST = 4 << 20
LIGHTEST = 256

# Keys are sorted by bucket. A task holds the keys of one bucket at a time, and each partition has so many.
BUCKETS_PER_PARTITION = 64

# Bits of the bitmap that tells most lines that met no other from those that did, a power of two.
MARKS = 1 << 26

# Bytes of text whose keys are made at once; each line has dozens of them.
KEYED_AT_ONCE = 1 << 20

_LINKS_AT_ONCE = 100_000
# A line under a key. The bucket and half of the key tell keys apart well enough: lines that meet by chance are
# compared and not linked. Sizes only serve to weigh groups, so they are rounded up to powers of two.
_FILED = np.dtype([("key", np.uint32), ("line", np.int64), ("size_log2", np.uint8)])
_LENGTHS, _ALLOWED = np.array(list(WORD_EDITS)), np.array([0, *WORD_EDITS.values()])


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, and for each line that isn't blank: start, end, row and number in its text."""
    data, borders = flat(column)
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([borders[:-1], breaks + 1])
    row = np.concatenate([np.arange(len(column)), np.searchsorted(borders, breaks, side="right") - 1])
    order = np.lexsort((starts, row))
    starts, row = starts[order], row[order]
    ends = np.append(starts[1:] - 1, len(data))
    last = np.append(row[1:] != row[:-1], True)
    ends[last] = borders[1:][row[last]]
    number = np.arange(len(row)) - np.searchsorted(row, row)
    visible = np.append(0, np.cumsum(~SPACE[data]))
    filled = visible[ends] > visible[starts]
    return data, starts[filled], ends[filled], row[filled], number[filled]


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _marks(lines: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which each of ``lines`` has its bit set, and few others do."""
    mark = F.col("line").bitwiseAND(F.lit(MARKS - 1)) + 1
    parts = lines.groupBy(F.bitmap_bucket_number(mark).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))
    marks = np.zeros((MARKS >> 15, 4096), np.uint8)
    for part, bits in parts.collect():
        marks[part - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _places(marks: np.ndarray | None = None):
    """Where each line is; given ``marks``, only of marked lines, and with their text."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            data, starts, ends, row, number = _lines(piece.column("text"))
            line = span_hashes(data, starts, ends).view(np.int64)
            if marks is not None:
                mark = line & (8 * len(marks) - 1)
                marked = (marks[mark >> 3] >> (mark & 7) & 1).astype(bool)
                starts, ends, row, number, line = (x[marked] for x in (starts, ends, row, number, line))
            columns = {"doc_id": piece.column("doc_id").to_numpy()[row], "number": number.astype(np.int32), "line": line}
            if marks is not None:
                whole = data.tobytes()
                columns["content"] = pa.array([whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
            yield _batch(**columns)

    return places


def _segments(starts: np.ndarray, ends: np.ndarray, edits: int, lengths: tuple[float, float]) -> list[np.ndarray]:
    """Start, end, salt and owner of what could be a segment of a line as long or slightly shorter.

    Only segments of lines with ``lengths[0]`` to ``lengths[1]`` units, the latter excluded.
    """
    sizes, begins, stops, salts, owners = ends - starts, [], [], [], []
    for shorter in range(edits + 1):
        # Segments of a line that is ``shorter`` units shorter; the last ones are longer by one.
        length = sizes - shorter
        own = np.flatnonzero((length >= lengths[0]) & (length < lengths[1]))
        small, rest = np.divmod(length[own], edits + 1)
        for segment in range(edits + 1):
            longer = segment - (edits + 1 - rest)
            at = starts[own] + segment * small + np.maximum(longer, 0)
            size = small + (longer >= 0)
            # Edits before the segment move it, and those after it must make up for the rest.
            after = edits - segment
            for move in range(max(-segment, shorter - after), min(segment, shorter + after) + 1):
                inside = (at + move >= starts[own]) & (at + move + size <= ends[own])
                begins.append((at + move)[inside])
                stops.append((at + move + size)[inside])
                salts.append((length[own] * (edits + 1) + segment)[inside])
                owners.append(own[inside])
    return [np.concatenate(x) for x in (begins, stops, salts, owners)]


def segment_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that lines are filed under, and the line (as an index) of each key.

    Two lines of SHORTEST bytes or more share a key if they are within ``edits`` edits of bytes, or
    within the edits of words that WORD_EDITS allows.
    """
    begin, stop, salt, owner = _segments(starts, ends, edits, (SHORTEST, np.inf))
    found = [(span_hashes(data, begin, stop), salt, owner)]
    # The same with words as units, one space between them. No word reaches over the borders of a line.
    word_starts, word_ends, _ = words(data, np.concatenate([[0], starts, ends, [len(data)]]))
    held = ~SPACE[data]
    held[word_ends[word_ends < len(data)]] = True
    place = np.append(0, np.cumsum(held))
    spaced = np.where(SPACE[data], 32, data)[held]
    long = np.flatnonzero(ends - starts >= SHORTEST)
    first, last = np.searchsorted(word_starts, starts[long]), np.searchsorted(word_starts, ends[long])
    for (shortest, allowed), longest in zip(WORD_EDITS.items(), [*list(WORD_EDITS)[1:], np.inf]):
        begin, stop, salt, owner = _segments(first, last, allowed, (shortest, longest))
        found.append((span_hashes(spaced, place[word_starts[begin]], place[word_ends[stop - 1]]), salt, long[owner]))
    hashes, salts, owners = (np.concatenate(x) for x in zip(*found))
    return spread(hashes * np.uint64(WORD_BASE) + salts.astype(np.uint64)), owners


def _keys(edits: int, buckets: int):
    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", KEYED_AT_ONCE):
            data, starts, ends, _, _ = _lines(piece.column("text"))
            lines, first = np.unique(span_hashes(data, starts, ends), return_index=True)
            starts, ends = starts[first], ends[first]
            keys, owner = segment_keys(data, starts, ends, edits)
            filed = np.empty(len(keys), _FILED)
            filed["key"], filed["line"] = keys.astype(np.uint32), lines.view(np.int64)[owner]
            filed["size_log2"] = np.ceil(np.log2(ends - starts)).astype(np.uint8)[owner]
            bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            # Small numbers are sorted much faster.
            order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(edges))
            packed = memoryview(filed[order].tobytes())
            rows = [packed[a * _FILED.itemsize : b * _FILED.itemsize] for a, b in zip(edges[full].tolist(), edges[full + 1].tolist())]
            yield _batch(bucket=full.astype(np.int32), filed=pa.array(rows, pa.binary()))

    return keys


def _met(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of keys sorted by bucket: each line of a node once, and only in nodes with several lines."""
    for group in grouped(batches, "bucket"):
        filed = np.frombuffer(b"".join(group.column("filed").to_pylist()), _FILED)
        # Most nodes have a single row, and they go first.
        key = filed["key"].copy()
        order = np.argsort(key)
        filed = filed[order[_repeated(key[order])]]
        node, line = group.column("bucket")[0].as_py() << 32 | filed["key"].astype(np.int64), filed["line"].copy()
        order = np.lexsort((line, node))
        node, line = node[order], line[order]
        fresh = np.append(True, (node[1:] != node[:-1]) | (line[1:] != line[:-1]))[: len(node)]
        node, line, order = node[fresh], line[fresh], order[fresh]
        met = _repeated(node)
        yield _batch(node=node[met], line=line[met], size=np.int32(1) << filed["size_log2"][order[met]].astype(np.int32))


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which of the sorted values occur more than once."""
    same = values[1:] == values[:-1]
    return (np.append(False, same) | np.append(same, False))[: len(values)]


def within_edits(a: bytes | tuple, b: bytes | tuple, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and substitutions of bytes, or of words, turn ``a`` into ``b``.

    Bit-parallel and banded: for each number of edits, one integer holds the diagonals reached.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    same = len(commonprefix([a, b]))
    a, b = a[same:][::-1], b[same:][::-1]
    same = len(commonprefix([a, b]))
    a, b = a[same:], b[same:]
    band = (1 << (2 * edits + 1)) - 1
    reached = [((1 << (d + 1)) - 1) << edits for d in range(edits + 1)]
    seen: dict[int, tuple[int, int]] = {}  # diagonals on which a byte of ``a`` lies, as of a step
    for step in range(-edits, len(b)):
        if step + edits < len(a):
            byte = a[step + edits]
            bits, at = seen.get(byte, (0, step))
            seen[byte] = (bits >> (step - at)) | (1 << (2 * edits)), step
        if step < 0:
            continue
        bits, at = seen.get(b[step], (0, step))
        equal = bits >> (step - at)
        fewer = now = 0
        for d, old in enumerate(reached):
            now = ((old & equal) | fewer | (fewer >> 1) | (now << 1)) & band
            reached[d], fewer = now, old
        if not now:
            return False
    return bool(reached[edits] >> (len(a) - len(b) + edits) & 1)


def _kinds(values: Iterable[np.ndarray]) -> np.ndarray:
    """How often each of 32 kinds of units occurs in each line; an edit changes two of these counts at most."""
    return np.stack([np.bincount(v & 31, minlength=32) for v in values]).astype(np.int32)


def _compare(edits: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in grouped(batches, "node"):
            lines = group.column("line").to_numpy()
            texts = group.column("content").to_pylist()
            split = [tuple(t.split()) for t in texts]
            n_words = np.array([len(s) for s in split])
            byte_kinds = _kinds(np.frombuffer(t, np.uint8) for t in texts)
            word_kinds = _kinds(np.fromiter(map(hash, s), np.int64, len(s)) for s in split)

            def similar(one: int, others: np.ndarray) -> np.ndarray:
                allowed = _ALLOWED[np.searchsorted(_LENGTHS, np.minimum(n_words[others], n_words[one]), side="right")]
                near = np.abs(byte_kinds[others] - byte_kinds[one]).sum(axis=1) <= 2 * edits
                near_words = (allowed > 0) & (np.abs(word_kinds[others] - word_kinds[one]).sum(axis=1) <= 2 * allowed)
                for at in np.flatnonzero(near | near_words):
                    other = others[at]
                    near[at] = (near_words[at] and within_edits(split[one], split[other], int(allowed[at]))) or (
                        near[at] and within_edits(texts[one], texts[other], edits)
                    )
                return near

            for one, others in spanning_links(len(lines), similar):
                a += [int(lines[one])] * len(others)
                b += lines[others].tolist()
            if len(a) >= _LINKS_AT_ONCE:
                yield _batch(a=np.array(a, np.int64), b=np.array(b, np.int64))
                a, b = [], []
        yield _batch(a=np.array(a, np.int64), b=np.array(b, np.int64))

    return compare


def _cells(met: DataFrame) -> DataFrame:
    """Groups of lines to compare: node, line. Equal groups are compared once.

    A group too heavy for one task is cut into blocks, and each two blocks are a group.
    """
    weight = F.greatest("size", F.lit(LIGHTEST)).cast("long")
    groups = met.groupBy("node").agg(
        F.count("*").alias("n"), F.min("line").alias("low"), F.max("line").alias("high"), F.bit_xor("line").alias("mix"), F.sum(weight).alias("total")
    )
    groups = groups.groupBy("n", "low", "high", "mix").agg(F.min(F.struct("node", "total")).alias("one")).select("one.*")
    rows = met.join(groups, "node").withColumn("blocks", F.ceil(F.col("total") * 2 / HEAVIEST).cast("int"))
    light = rows.where(F.col("total") <= HEAVIEST).select("node", "line")
    own = F.pmod(F.xxhash64("line", "node"), F.col("blocks")).cast("int")
    heavy = rows.where(F.col("total") > HEAVIEST).select("node", "line", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return light.union(heavy.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")), "line"))


def distinct_lines(documents: DataFrame, edits: int = EDITS) -> DataFrame:
    """The lines of each document that aren't copies of an earlier line: doc_id, n_lines, n_kept, kept.

    ``kept`` lists line numbers from 0 in ascending order. Lines are copies if they are equal, or if
    both have SHORTEST bytes or more and differ by up to ``edits`` bytes or by up to as many words as
    WORD_EDITS allows, also by way of other lines; of all copies the one with the smallest doc_id and line number stays. Blank lines don't
    count. Null and empty texts have no lines. Rows that repeat a doc_id are one document, in which
    a line number is kept if any of them keeps it; rows without a doc_id take no part.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = texts.mapInArrow(_places(), "doc_id long, number int, line long").checkpoint()
    first = places.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("place")).checkpoint()

    met = (
        texts.mapInArrow(_keys(edits, BUCKETS_PER_PARTITION * partitions), "bucket int, filed binary")
        .repartition(partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_met, "node long, line long, size int")
        .checkpoint()
    )
    wanted = first.join(met.select("line").distinct(), "line").select("line", "place.*").checkpoint()
    contents = (
        texts.mapInArrow(_places(_marks(wanted)), "doc_id long, number int, line long, content binary")
        .join(wanted, ["doc_id", "number", "line"])
        .dropDuplicates(["doc_id", "number", "line"])
        .select("line", "content")
    )
    links = (
        _cells(met)
        .join(contents, "line")
        .repartition(partitions, "node")
        .sortWithinPartitions("node")
        .mapInArrow(_compare(edits), "a long, b long")
    )
    groups = connected_components(links)
    kept = (
        first.join(groups, first.line == groups.node, "left")
        .groupBy(F.coalesce("component", "line").alias("group"))
        .agg(F.min("place").alias("place"))
        .groupBy(F.col("place.doc_id").alias("doc_id"))
        .agg(F.sort_array(F.collect_list("place.number")).alias("kept"))
    )
    sizes = places.groupBy("doc_id").agg(F.countDistinct("number").alias("n_lines"))
    return (
        texts.select("doc_id")
        .distinct()
        .join(sizes, "doc_id", "left")
        .join(kept, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            F.when(F.col("kept").isNull(), 0).otherwise(F.size("kept")).cast("long").alias("n_kept"),
            F.coalesce("kept", F.array().cast("array<int>")).alias("kept"),
        )
    )
