"""Array views of text columns.

Text operators that need every word or byte of a corpus work on Arrow batches.
This module turns a batch into slices of about a megabyte, each one byte array
with the offsets of its texts, and finds and hashes words without a Python
loop.  A text longer than a megabyte forms a slice of its own, so whole texts
are always seen and the temporary arrays stay near fifty times the slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: The six characters that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` 64-bit constants that depend on the seed alone, alike on every machine."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) * np.uint64(_ODD))


_BYTE_VALUE = random_words(256, 1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD6E8FEB86659FD93
    up = np.full(n, base, np.uint64)
    up[0] = 1
    down = np.full(n, pow(base, -1, 1 << 64), np.uint64)
    down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class RollingHash:
    """Hashes any span of an array of bytes, or of 64-bit hashes, in constant time, from one prefix sum."""

    def __init__(self, data: np.ndarray):
        size = max(SLICE_BYTES * 2, 1 << int(len(data) + 1).bit_length())
        self.up, self.down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE_VALUE[data] if data.dtype == np.uint8 else data
        np.cumsum(values * self.up[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


class Texts:
    """A slice of texts: ``data`` holds their bytes, ``offsets`` where each begins and the last ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, row: int):
        self.data, self.offsets, self.row = data, offsets, row

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the number of words before each text."""
        word = ~SPACE[self.data]
        cut = np.zeros(len(word) + 1, bool)
        cut[self.offsets] = True
        edge = cut[1:-1] if len(word) else cut[:0]
        begin, end = word.copy(), word.copy()
        begin[1:] &= ~word[:-1] | edge
        end[:-1] &= ~word[1:] | edge
        starts = np.flatnonzero(begin)
        return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, self.offsets)


def slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 14) -> Iterator[Texts]:
    """Cut a string or binary column without nulls into slices of about ``limit`` bytes and at most ``rows`` texts."""
    if not len(column):
        return
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        stop = min(stop, row + rows, len(column))
        yield Texts(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row)
        row = stop


def word_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every window of ``size`` words that lies within one text.

    Returns the hashes, the index of each window's first word and its text.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for j in range(1, size):
        out *= np.uint64(_ODD)
        out += hashes[j : j + n]
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(out[at]), at, text[at]


def repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark keys found twice or more in their text, and of those all but the first."""
    own = mix(keys + text.astype(np.uint64) * np.uint64(_ODD))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    found = later.copy()
    found[order[:-1]] |= same
    return found, later
