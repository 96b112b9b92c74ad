"""Vectorized hashing of text held in Arrow columns: bytes, substrings and words.

A substring's hash is a polynomial over random 64-bit byte codes, so it depends
only on the bytes and is read from prefix sums in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
RADIX = 0x9E3779B97F4A7C15
PIECE = 1 << 18  # bytes hashed at a time: working arrays stay small and in cache

_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(RADIX))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True


def _radix_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse modulo 2**64, for n positions at least."""
    if len(_powers.get("up", ())) < n:
        size = max(n, PIECE + 4096)
        for name, base in (("up", RADIX), ("down", pow(RADIX, -1, 1 << 64))):
            steps = np.full(size, base, dtype=U64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Substrings:
    """Hashes of any substrings of one piece of text."""

    def __init__(self, data: np.ndarray):
        up, self._down = _radix_powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(BYTE_CODES[data] * up[:len(data)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(U64))

    def hash_all(self, length: int) -> np.ndarray:
        """Hash of the substring of this length at every position that has one."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets in them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def row_groups(offsets: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Consecutive rows of about ``size`` bytes together; a longer row stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (maximal run without ASCII white space, A-Z lower-cased if asked) and
    each row's offsets in them. Words end with their row."""
    blank = SPACE[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    edge = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edge] = ~blank[edge]
    ends = ~blank
    ends[:-1] &= blank[1:]
    ends[edge[edge > 0] - 1] = ~blank[edge[edge > 0] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Substrings(LOWER[data] if lower else data).hash(start, end), np.searchsorted(start, offsets)


def hashed_words(column: pa.Array | pa.ChunkedArray, lower: bool = True) -> Iterator[np.ndarray]:
    """The word hashes of each row, in order. Long rows are cut at white space and
    read piece by piece, so working arrays stay small whatever a text's length."""
    data, offsets = text_buffer(column)
    for first, last in row_groups(offsets):
        lo, hi = offsets[first], offsets[last]
        if hi - lo <= 2 * PIECE:
            words, ends = word_hashes(data[lo:hi], offsets[first:last + 1] - lo, lower)
            for i in range(last - first):
                yield words[ends[i]:ends[i + 1]]
            continue
        parts = []
        while lo < hi:
            cut = min(lo + PIECE, hi)
            while cut < hi and not SPACE[data[cut]]:
                blank = np.flatnonzero(SPACE[data[cut:cut + PIECE]])
                cut = min(hi, cut + (int(blank[0]) if len(blank) else PIECE))
            parts.append(word_hashes(data[lo:cut], np.array([0, cut - lo]), lower)[0])
            lo = cut
        yield np.concatenate(parts)


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and each row's number of them."""
    ends = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))
