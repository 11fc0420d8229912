"""Whole Arrow columns of text as flat UTF-8 byte arrays, with words and substring hashes.

The operators that look at every word or byte of a corpus work on these arrays instead of
Python strings: a block of documents is one `uint8` array, words are (start, end) pairs in it,
and the hash of any substring comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_RNG = np.random.default_rng(20)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit; one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return of(_BASE), of(_BASE_INVERSE)


class SubstringHash:
    """64-bit hashes of arbitrary substrings of one byte array, from prefix sums."""

    def __init__(self, data: np.ndarray):
        size = max(BLOCK_BYTES, 1 << max(0, int(len(data)).bit_length())) + 1
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


@dataclass
class Block:
    """Some whole documents: row numbers in the Arrow column, and their bytes end to end."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        return Block(self.first_row, LOWER[self.data], self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every run of non-space bytes."""
        solid = ~IS_SPACE[self.data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        inner = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[inner] = solid[inner]
        finishes = solid.copy()
        finishes[:-1] &= ~solid[1:]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        finishes[last] = solid[last]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(finishes) + 1, self.row_of(starts)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Document (within the block) that holds each of these ascending positions."""
        return np.repeat(np.arange(self.rows), np.diff(np.searchsorted(positions, self.offsets)))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in blocks of whole documents of about `size` bytes; null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_utf8())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def sum_by_row(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sum of the values of each document."""
    return np.bincount(rows, weights=values, minlength=count)
