"""Find benchmark items in documents, also with a few characters changed.

Letters and digits count, in lower case; spaces and punctuation are skipped. An item of n
characters may differ by ``n * tolerance`` edits. By the q-gram lemma, such a copy still shares at
least n + 1 - q * (edits + 1) of the item's q-grams, and these lie on neighbouring diagonals: their
place in the document less their place in the item varies by no more than the edits. So shared
q-grams are counted in overlapping bands of diagonals, and only bands with enough of them are
aligned, within the band.

Items often share phrases. Their q-grams would lead from one place in a text to all these items, so
they are looked up last: each common q-gram left out asks for one less of the item's others, and
all are counted only where those are found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recengine.llm.text import KIND, LOWER, flat, pieces, window_hashes

GRAM = 8
TABLE_BITS = 22

# Most text of benchmark items that is sent to all tasks at once; a larger benchmark takes several passes.
ITEM_BYTES = 8 << 20

# A q-gram is common if it has more places in the items; and matches of q-grams that are held at once.
COMMON = 32
MATCHES_AT_ONCE = 4_000_000

_FOUND = "doc_id long, item_id long, start int, stop int, edits int"
_TYPES = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())


def aligned(item: np.ndarray, text: np.ndarray, shift: int, edits: int) -> tuple[int, int, int] | None:
    """The best place of ``item`` in ``text`` on diagonals from ``shift`` on: start, stop, edits.

    Banded dynamic programming over 2 * (edits + 1) diagonals, all cells of an item character at a
    time. None if every alignment needs more than ``edits`` edits.
    """
    width = 2 * (edits + 1)
    steps = np.arange(width)
    cost, start = np.zeros(width, np.int64), np.maximum(shift + steps, 0)
    big = len(item) + len(text) + width
    cost[(shift + steps < 0) | (shift + steps > len(text))] = big
    for i, character in enumerate(item):
        at = shift + steps + i
        inside = (at >= 0) & (at < len(text))
        same = inside & (text[np.clip(at, 0, len(text) - 1)] == character)
        # Take both characters, or skip the item's; then skip characters of the text from the left.
        both = np.where(inside, cost + ~same, big)
        skip = np.append(cost[1:], big) + 1
        better = skip < both
        cost, start = np.where(better, skip, both), np.where(better, np.append(start[1:], 0), start)
        reach = (cost - steps) * width + steps
        best = np.minimum.accumulate(reach) % width
        cost, start = cost[best] + steps - best, start[best]
        if cost.min() > edits:
            return None
    best = int(np.argmin(cost))
    return int(start[best]), int(min(shift + best + len(item), len(text))), int(cost[best])


class _Items:
    """The benchmark items with their q-grams in one sorted table."""

    def __init__(self, rows: list[tuple[int, str]], tolerance: float):
        texts = [LOWER[np.frombuffer(text.encode(), np.uint8)] for _, text in rows]
        self.texts = [t[KIND[t] > 1] for t in texts]
        self.ids = np.array([r[0] for r in rows], np.int64)
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (self.sizes * tolerance).astype(np.int64)
        self.needed_of_all = np.maximum(self.sizes + 1 - GRAM * (self.edits + 1), 1)
        grams = [window_hashes(t, GRAM) for t in self.texts]
        gram = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(gram, kind="stable")
        item = np.repeat(np.arange(len(rows)), [len(g) for g in grams])[order]
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order].astype(np.int64)
        left = self._rare(gram[order], item)
        self.item, self.place = item[left], place[left]
        self.needed = self.needed_of_all - np.bincount(item[~left], minlength=len(rows))
        self.gram, self.count = np.unique(gram[order][left], return_counts=True)
        self.row = np.repeat(np.arange(len(self.gram)), self.count) * len(rows) + self.item
        # Items too short for a q-gram: by size, the hash of each whole item and its numbers.
        self.short: dict[int, dict[int, list[int]]] = {}
        for number in np.flatnonzero((self.sizes > 0) & (self.sizes < GRAM)).tolist():
            size = int(self.sizes[number])
            whole = int(window_hashes(self.texts[number], size)[0])
            self.short.setdefault(size, {}).setdefault(whole, []).append(number)
        self.present = np.zeros(2**TABLE_BITS, bool)
        self.present[self.gram >> np.uint64(64 - TABLE_BITS)] = True

    def _rare(self, gram: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which q-grams to look up: all but each item's most common ones, up to three quarters of those it needs."""
        _, number, count = np.unique(gram, return_inverse=True, return_counts=True)
        count = count[number]
        order = np.lexsort((-count, item))
        rank = np.arange(len(item)) - np.searchsorted(item[order], item[order])
        left = np.ones(len(item), bool)
        left[order] = (count[order] <= COMMON) | (rank >= self.needed_of_all[item[order]] * 3 // 4)
        return left

    def shares_enough(self, number: int, grams: np.ndarray) -> bool:
        """Whether so many of the given q-grams are the item's that it can be there."""
        return np.isin(grams, window_hashes(self.texts[number], GRAM)).sum() >= self.needed_of_all[number]


def _bands(items: _Items, hit: np.ndarray, slot: np.ndarray) -> Iterator[tuple[int, int]]:
    """Items, and bands of diagonals in which they share enough q-grams; ``slot`` is the q-gram at ``hit``."""
    n, longest = len(items.sizes), int(items.sizes.max())
    times = np.bincount(slot, minlength=len(items.gram))
    matches = np.cumsum(np.bincount(items.item, np.repeat(times, items.count), n)) if items.count[slot].sum() > MATCHES_AT_ONCE else np.zeros(n)
    edges = [0, *(np.flatnonzero(np.diff(matches // MATCHES_AT_ONCE)) + 1).tolist(), n]
    for low, high in zip(edges, edges[1:]):
        first = np.searchsorted(items.row, slot * n + low)
        counts = np.searchsorted(items.row, slot * n + high) - first
        row = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item = items.item[row]
        band = (np.repeat(hit, counts) - items.place[row] + longest) // (items.edits[item] + 1)
        # Each diagonal lies in two bands, so that any edits + 1 neighbouring ones share a band.
        key, shared = np.unique(np.concatenate([(item << 40) | band, (item << 40) | np.maximum(band - 1, 0)]), return_counts=True)
        key = key[shared >= items.needed[key >> 40]]
        yield from zip((key >> 40).tolist(), (key & (2**40 - 1)).tolist())


def _search(items: _Items, ids: pa.Array, column: pa.Array) -> list[tuple]:
    data, borders = flat(column)
    places = np.flatnonzero(KIND[data] > 1)
    text, edges = LOWER[data[places]], np.searchsorted(places, borders)
    grams = window_hashes(text, GRAM)
    hit = np.flatnonzero(items.present[grams >> np.uint64(64 - TABLE_BITS)])
    slot = np.minimum(np.searchsorted(items.gram, grams[hit]), len(items.gram) - 1)
    exact = items.gram[slot] == grams[hit]
    hit, slot = hit[exact], slot[exact]
    longest = int(items.sizes.max())
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for number, band in _bands(items, hit, slot):
        edits = int(items.edits[number])
        shift = band * (edits + 1) - longest
        if items.needed[number] < items.needed_of_all[number]:
            if not items.shares_enough(number, grams[max(shift, 0) : max(shift + int(items.sizes[number]) + 2 * (edits + 1), 0)]):
                continue
        # A band can reach over a border, so the texts on both sides are tried.
        middle = np.clip([shift, shift + int(items.sizes[number]) // 2, shift + int(items.sizes[number])], 0, max(0, len(text) - 1))
        for document in set((np.searchsorted(edges, middle, side="right") - 1).tolist()):
            begin, end = edges[document], edges[document + 1]
            match = aligned(items.texts[number], text[begin:end], shift - int(begin), edits) if end > begin else None
            if match:
                start, stop, used = match
                known = found.get((document, number))
                if stop > start and (known is None or (used, start) < (known[2], known[0])):
                    found[document, number] = (start, stop, used)
    for size, items_of in items.short.items():
        hashes = np.array(sorted(items_of), np.uint64)
        here = window_hashes(text, size)
        at = np.flatnonzero(np.isin(here, hashes))
        document = np.searchsorted(edges, at, side="right") - 1
        inside = at + size <= edges[document + 1]
        at, document = at[inside], document[inside]
        _, first = np.unique(document * len(hashes) + np.searchsorted(hashes, here[at]), return_index=True)
        for place, owner in zip(at[first].tolist(), document[first].tolist()):
            start = place - int(edges[owner])
            found.update({(owner, number): (start, start + size, 0) for number in items_of[int(here[place])]})
    rows = []
    for (document, number), (start, stop, used) in found.items():
        begin = edges[document]
        own = places[begin + start] - borders[document], places[begin + stop - 1] + 1 - borders[document]
        rows.append((ids[document].as_py(), int(items.ids[number]), int(own[0]), int(own[1]), used))
    return rows


def find_leaks(documents: DataFrame, benchmark: DataFrame, tolerance: float = 0.06) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, start, stop, edits.

    One row for each document and item, with the best place (in UTF-8 bytes of the text) and the
    characters that differ. Items without letters or digits, and rows without item_id, are never
    found; items of a few characters are found as they stand only. Null texts hold nothing.
    Repeated documents are each reported, repeated items once.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    passes = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES) + 1
    found = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        shared = documents.sparkSession.sparkContext.broadcast(_Items([tuple(r) for r in rows], tolerance))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text"):
                rows = _search(shared.value, piece.column("doc_id"), piece.column("text")) if len(shared.value.sizes) else []
                columns = zip(*rows) if rows else [[]] * len(_TYPES)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], ["doc_id", "item_id", "start", "stop", "edits"])

        part = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _FOUND)
        found = part if found is None else found.union(part)
    return found
