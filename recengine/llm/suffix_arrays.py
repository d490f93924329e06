"""Suffix arrays and common prefixes of one shard of text, in NumPy."""

from __future__ import annotations

import numpy as np


def _first_keys(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    keys = np.zeros(len(data), np.uint64)
    for step in range(8):
        keys = (keys << np.uint64(8)) | padded[step : step + len(data)]
    return keys


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of ``data`` in the order of the suffixes that start there.

    Larsson-Sadakane refinement: suffixes are sorted by their first eight bytes, then the
    groups that still tie are sorted by the rank of what follows, which doubles the compared
    length each time. Suffixes that stand alone in their group are never touched again.
    """
    n = len(data)
    keys = _first_keys(data)
    order = np.argsort(keys)
    slots, keys, width = np.arange(n), keys[order], 8
    rank = np.empty(n, np.int64)
    while len(slots):
        fresh = np.ones(len(slots), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        groups = np.flatnonzero(fresh)
        sizes = np.diff(np.append(groups, len(slots)))
        rank[order[slots]] = np.repeat(slots[groups], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        tied = order[slots]
        after = tied + width
        # What ends within the compared length sorts before what goes on, the shorter first.
        second = np.where(after < n, rank[np.minimum(after, n - 1)] + width + 1, n - tied)
        keys = (rank[tied] << 32) | second
        sort = np.argsort(keys)
        order[slots], keys = tied[sort], keys[sort]
        width *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with its predecessor in ``order``, not counted past ``ends``.

    ``ends`` gives for each position where its stretch of text ends. This is Kasai's rule on
    whole arrays: walking through the text, the prefix shrinks by one at each step unless the
    bytes before the two suffixes differ, so bytes are compared at those positions only.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] <= 0) | (data[:-1] != data[before[1:] - 1]) | (ends[1:] != ends[:-1])
    start = np.flatnonzero(fresh)
    length = np.zeros(len(start), np.int64)
    keys = _first_keys(data)
    live = np.flatnonzero(before[start] >= 0)
    while len(live):
        here, there = start[live] + length[live], before[start[live]] + length[live]
        room = np.minimum(ends[start[live]] - here, n - there)
        within = room > 0
        live, here, there, room = live[within], here[within], there[within], room[within]
        differ = keys[here] ^ keys[there]
        same = np.full(len(live), 8)
        for byte in range(8):
            same[(differ >> np.uint64(8 * byte)) != 0] = 7 - byte
        length[live] += np.minimum(same, room)
        live = live[(same == 8) & (room > 8)]
    sizes = np.diff(np.append(start, n))
    reach = np.repeat(start + length, sizes)
    return np.maximum(reach - np.arange(n), 0)[order]
