"""Word positions and hashes of many texts at once.

A word is a run of bytes other than the space and the control characters
0x09-0x0D.  All functions work on the UTF-8 bytes of an Arrow string column,
so their cost is a few array operations per byte and no Python object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1024 * 1024
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its ``n + 1`` row offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def row_slices(column, most_bytes: int = SLICE_BYTES):
    """Yields ``(first, end)`` row ranges of about ``most_bytes`` of text.

    A text longer than that makes a range of its own.
    """
    _, at = text_bytes(column)
    first, rows = 0, len(at) - 1
    while first < rows:
        end = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, side="right")) - 1)
        yield first, end
        first = end


def find_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and each row's first word (``n + 1`` entries)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(SEPARATOR[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, at)


_POWERS: list[np.ndarray] = []
_KEPT_POWERS = 8 * 1024 * 1024


def powers(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    if not _POWERS or len(_POWERS[0]) < size:
        size = (size // 1_000_000 + 1) * 1_000_000
        made = []
        for step in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, step & _MASK, dtype=np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p, out=p))
        if size > _KEPT_POWERS:
            return made
        _POWERS[:] = made
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash modulo 2**64 of ``values[start:end]`` for each range."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * down[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * up[starts]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    return mix(rolling(data.astype(np.uint64) + np.uint64(1), starts, ends))
