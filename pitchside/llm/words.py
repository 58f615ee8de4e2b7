"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Two word rules are offered: runs of bytes that are not ASCII white space, and
runs of letters and digits (every non-ASCII character counts as a letter).
Words are named by a 64-bit hash of their bytes; equal words get equal names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 18


def _byte_values(is_word, lower: bool) -> np.ndarray:
    """A random odd value per byte, 0 for separators; capitals share theirs if ``lower``."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
    if lower:
        values[65:91] = values[97:123]
    return np.where(np.array([is_word(b) for b in range(256)]), values, _U64(0))


_SPACES = {0x20, *range(0x09, 0x0E)}
SPACED = _byte_values(lambda b: b not in _SPACES, lower=False)
SPACED_LOWER = _byte_values(lambda b: b not in _SPACES, lower=True)
ALNUM_LOWER = _byte_values(lambda b: b >= 128 or chr(b).isalnum(), lower=True)


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``first[i]:first[i + 1]``.

    ``begin`` and ``end`` point into ``data``, where text ``i`` starts at
    ``offsets[i]``; ``row`` is the row of the first text in its column.
    """

    names: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    row: int

    def __len__(self) -> int:
        return len(self.first) - 1

    def text(self, start: int, stop: int) -> bytes:
        """The bytes from word ``start`` to word ``stop - 1``, separators included."""
        return self.data[self.begin[start]:self.end[stop - 1]].tobytes()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed one-to-one scramble)."""
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return values ^ (values >> _U64(32))


def split_words(column: pa.Array | pa.ChunkedArray, rule: np.ndarray) -> Iterator[Words]:
    """Words of every text, a slice of whole texts (about a quarter of a megabyte) at a time; null has none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)
        yield _slice_words(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], rule, row)
        row = stop


def _slice_words(data: np.ndarray, offsets: np.ndarray, rule: np.ndarray, row: int) -> Words:
    values = rule[data]
    inside = values != 0
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(begin):
        return Words(np.zeros(0, np.uint64), begin, end, np.zeros(len(offsets), np.int64), data, offsets, row)
    length = end - begin
    at = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(at, length)
    powers = np.multiply.accumulate(np.full(int(length.max()), _BASE))
    names = mix(np.add.reduceat(values[inside] * powers[place], at))
    return Words(names, begin, end, np.searchsorted(begin, offsets), data, offsets, row)


def shingles(names: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for every run of ``size`` words, by its first word."""
    count = len(names) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * _BASE + names[k:k + count]
    return mix(out)
