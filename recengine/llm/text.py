"""Whole texts as flat byte arrays, with the hashing that several operators share.

Tasks receive Arrow batches. ``pieces`` cuts them so that NumPy's temporaries
stay small however long the texts are; a text longer than the limit is a piece
of its own. Nothing here looks at more than one piece at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

# Odd multipliers of polynomial hashes modulo 2**64, and one to spread bits before comparing them.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
SPREAD = np.uint64(0xFF51AFD7ED558CCD)

_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Kinds of bytes: 0 white space, 1 marks, 2 digits, 3 upper case, 4 lower case and all non-ASCII.
KIND = np.full(256, 1, np.uint8)
KIND[SPACE] = 0
KIND[ord("0") : ord("9") + 1] = 2
KIND[ord("A") : ord("Z") + 1] = 3
KIND[ord("a") : ord("z") + 1] = 4
KIND[128:] = 4

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column one after another, and its n + 1 row borders; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def spread(values: np.ndarray) -> np.ndarray:
    """Mix hash values so that their order says nothing about the hashed bytes."""
    values = (values ^ (values >> np.uint64(33))) * SPREAD
    return values ^ (values >> np.uint64(29))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each position on, for all positions where they fit."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    power, done, width, result = _BYTE_VALUES[data], 0, 1, None
    while True:
        if size & width:
            if result is None:
                result = power
            else:
                n = len(data) - done - width + 1
                result = result[:n] * np.uint64(pow(BYTE_BASE, width, 2**64)) + power[done : done + n]
            done += width
        if done == size:
            return spread(result)
        power = power[:-width] * np.uint64(pow(BYTE_BASE, width, 2**64)) + power[width:]
        width *= 2


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the smallest of each ``size`` neighbouring values, the first one if several tie.

    A choice by content: wherever the same values stand, the same one is chosen.
    """
    packed = (values >> np.uint64(31) << np.uint64(31)) | np.arange(len(values), dtype=np.uint64)
    width = 1
    while width * 2 <= size:
        packed = np.minimum(packed[:-width], packed[width:])
        width *= 2
    if width < size:
        packed = np.minimum(packed[: width - size], packed[size - width :])
    return (packed & np.uint64(2**31 - 1)).astype(np.int64)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BYTE_BASE, -1, 2**64)
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.full(2**bits, base, np.uint64)]).cumprod(dtype=np.uint64)
        for base in (BYTE_BASE, inverse)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each stretch ``data[start:end]``; equal bytes give equal hashes anywhere."""
    powers, inverses = _powers(max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return spread((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without white space, none crossing texts, and each text's first word."""
    blank = SPACE[data]
    starts_here = ~blank
    starts_here[1:] &= blank[:-1]
    ends_here = ~blank
    ends_here[:-1] &= blank[1:]
    inner = borders[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts_here[inner] = ~blank[inner]
    ends_here[inner - 1] = ~blank[inner - 1]
    starts = np.flatnonzero(starts_here)
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, borders)


def word_runs(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words and runs of marks, none crossing texts."""
    kind = KIND[data]
    part = np.minimum(kind, 2)  # digits and letters stay together
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = part[1:] != part[:-1]
    change[borders] = True
    edges = np.flatnonzero(change)
    visible = part[edges[:-1]] > 0
    return edges[:-1][visible], edges[1:][visible]


def byte_characters() -> list[str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte) if byte in plain else chr(next(others)) for byte in range(256)]
