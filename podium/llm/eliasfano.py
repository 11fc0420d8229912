"""Sorted numbers in compressed, memory-mapped form, found again by successor search.

The low bits of each number are packed side by side. The high bits are a bit vector in which the
i-th one stands `high` zeros in, so that the numbers with a given high part are those between two
zeros; a directory of counts per 64-bit word leads to them. That takes about two bits a number
besides the low bits. Where the high part names a context and the low part what follows it, the
zeros are the context's pointers to its successors, and a search stays between them.

A level is one such sequence, or several for consecutive ranges, each with a value for every number.
Levels are counted and written by Spark, one task for each range.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from podium.session import fresh_dir

_U = np.uint64
HELD_NUMBERS = 1 << 20


def _zeros_in(word: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Place of the rank-th zero (from one) in each 64-bit word."""
    rest, place, rank = ~word, np.zeros(len(word), np.int64), rank.copy()
    for width in (32, 16, 8, 4, 2, 1):
        here = np.bitwise_count(rest & _U((1 << width) - 1)).astype(np.int64)
        beyond = rank > here
        rank -= np.where(beyond, here, 0)
        place += np.where(beyond, width, 0)
        rest = np.where(beyond, rest >> _U(width), rest)
    return place


class EliasFano:
    """Ascending distinct 64-bit numbers."""

    def __init__(self, first: int, count: int, bits: int, low: np.ndarray, high: np.ndarray,
                 ones: np.ndarray):
        self.first, self.count, self.bits = first, count, bits
        self.low, self.high = low, high
        self._zeros = np.arange(len(ones), dtype=np.int64) * 64 - ones

    @classmethod
    def of(cls, numbers: np.ndarray, bits: int | None = None) -> EliasFano:
        """The numbers with so many low bits; by default what takes the least room."""
        if bits is None:
            bits = max(0, int((numbers[-1] - numbers[0]) // _U(len(numbers))).bit_length())
        base = numbers[0] >> _U(bits) << _U(bits)
        rest = numbers - base
        at = np.arange(len(rest), dtype=np.uint64)
        low = np.zeros(len(rest) * bits // 64 + 2, np.uint64)
        value, place = rest & _U((1 << bits) - 1), at * _U(bits)
        word, shift = (place >> _U(6)).astype(np.int64), place & _U(63)
        np.bitwise_or.at(low, word, value << shift)
        np.bitwise_or.at(low, word + 1, (value >> _U(1)) >> (_U(63) - shift))
        ones = (rest >> _U(bits)) + at
        high = np.zeros(int(ones[-1]) // 64 + 2, np.uint64)
        np.bitwise_or.at(high, (ones >> _U(6)).astype(np.int64), _U(1) << (ones & _U(63)))
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        return cls(int(base), len(rest), bits, low, high, before)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part."""
        word = np.clip(np.searchsorted(self._zeros, high, side="left") - 1, 0, len(self.high) - 1)
        place = 64 * word + _zeros_in(self.high[word], high - self._zeros[word])
        return np.where(high > 0, np.minimum(place - high + 1, self.count), 0)

    def below(self, wanted: np.ndarray) -> np.ndarray:
        """How many numbers are less than each wanted one, whose low bits are zero."""
        high = np.where(wanted < _U(self.first), _U(0), wanted - _U(self.first)) >> _U(self.bits)
        high = np.minimum(high, _U(self._zeros[-1])).astype(np.int64)
        return self._below(high)

    def _low(self, index: np.ndarray) -> np.ndarray:
        place = index.astype(np.uint64) * _U(self.bits)
        word, shift = (place >> _U(6)).astype(np.int64), place & _U(63)
        value = (self.low[word] >> shift) | ((self.low[word + 1] << _U(1)) << (_U(63) - shift))
        return value & _U((1 << self.bits) - 1)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Each wanted number's index, or -1."""
        return self.search(wanted)[0]

    def search(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each wanted number's index, or -1, and how many numbers share its high part."""
        out, alike = np.full(len(wanted), -1, np.int64), np.zeros(len(wanted), np.int64)
        rest = wanted - _U(self.first)
        top = (rest >> _U(self.bits)).astype(np.int64)
        live = np.flatnonzero((wanted >= _U(self.first)) & (top >= 0)
                              & (top <= self._zeros[-1]))
        start, end = self._below(top[live]), self._below(top[live] + 1)
        alike[live] = end - start
        low = rest[live] & _U((1 << self.bits) - 1)
        stop, search = end.copy(), np.arange(len(live))
        while len(search):
            search = search[start[search] < stop[search]]
            middle = (start[search] + stop[search]) >> 1
            below = self._low(middle) < low[search]
            start[search[below]] = middle[below] + 1
            stop[search[~below]] = middle[~below]
        hit = np.flatnonzero(start < end)
        hit = hit[self._low(start[hit]) == low[hit]]
        out[live[hit]] = start[hit]
        return out, alike


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a place in the shared folder; local ones are memory-mapped."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(path)


@dataclass
class Level:
    """Numbers with values, in files for consecutive ranges. Files are opened when first used."""

    parts: list[tuple[int, int, str]]
    value_type: str
    _open_parts: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self._firsts = np.array([p[0] for p in self.parts], np.uint64)
        self._offsets = np.concatenate([[0], np.cumsum([p[1] for p in self.parts])]).astype(np.int64)

    @property
    def count(self) -> int:
        return int(self._offsets[-1])

    def __getstate__(self):
        return self.__dict__ | {"_open_parts": {}}

    def _part(self, k: int) -> tuple[EliasFano, np.ndarray]:
        if k not in self._open_parts:
            system, path = _open(self.parts[k][2])
            with system.open_input_file(path) as file:
                data = file.read_buffer()
            head = np.frombuffer(data, np.int64, 6)
            arrays, at = [], 48
            for size, kind in zip(head[3:], (np.uint64, np.uint64, np.int64)):
                arrays.append(np.frombuffer(data, kind, size, at))
                at += 8 * int(size)
            values = np.frombuffer(data, self.value_type, int(head[1]), at)
            first = int(head[:1].view(np.uint64)[0])
            self._open_parts[k] = (
                EliasFano(first, int(head[1]), int(head[2]), *arrays), values)
        return self._open_parts[k]

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the level (-1: absent) and value (0: absent) of each wanted number."""
        return self.search(wanted)[:2]

    def search(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As `find`, and how many numbers of the range that may hold it share its high part."""
        place = np.full(len(wanted), -1, np.int64)
        value, alike = np.zeros(len(wanted), self.value_type), np.zeros(len(wanted), np.int64)
        part = np.searchsorted(self._firsts, wanted, side="right") - 1
        for k in np.unique(part[part >= 0]):
            own = np.flatnonzero(part == k)
            numbers, values = self._part(int(k))
            index, alike[own] = numbers.search(wanted[own])
            hit = index >= 0
            place[own[hit]] = index[hit] + self._offsets[k]
            value[own[hit]] = values[index[hit]]
        return place, value, alike

    def cut_contexts(self, bits: int) -> np.ndarray:
        """High parts whose numbers may lie in two ranges or more."""
        return np.unique(self._firsts >> _U(bits))

    def below(self, wanted: np.ndarray) -> np.ndarray:
        """How many numbers of the level are less than each wanted one (see EliasFano.below)."""
        out = np.zeros(len(wanted), np.int64)
        part = np.searchsorted(self._firsts, wanted, side="left") - 1
        for k in np.unique(part[part >= 0]):
            own = np.flatnonzero(part == k)
            out[own] = self._part(int(k))[0].below(wanted[own]) + self._offsets[k]
        return out


def _packed(numbers: np.ndarray) -> bytes:
    """Ascending numbers by their steps, all first bytes first, which compresses well."""
    steps = np.diff(numbers, prepend=_U(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64)[:, 0], dtype=np.uint64)


def _summed(numbers: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers, ascending, with the sums of their counts."""
    number, count = np.concatenate(numbers), np.concatenate(counts)
    order = np.argsort(number, kind="stable")
    number, count = number[order], count[order]
    first = np.flatnonzero(np.diff(number, prepend=~number[:1]) != 0)
    return number[first], np.add.reduceat(count, first)


def count_level(texts: DataFrame, numbers: Callable[[pa.Array], Iterator[np.ndarray]],
                values: Callable[[np.ndarray, np.ndarray], np.ndarray], value_type: str, name: str,
                bounds: list[int], bits: int | None = None) -> tuple[Level, dict[int, int], int]:
    """Count what `numbers` makes of the texts and write it as a level; `values` turns the ascending
    numbers and counts of a range into its values. `bounds` are the numbers at which ranges begin.
    Also returns the counts that make up a quarter of their range or more, by place, and the sum of
    all counts.

    A task sends each range its own distinct numbers with their counts, so that a very common number
    travels once for each batch. Files get new names, so a task that runs again does no harm."""
    folder, edges = fresh_dir(texts.sparkSession, name), np.array(bounds, np.uint64)

    def sent(held: list[np.ndarray]) -> pa.RecordBatch:
        number, count = _summed(held[::2], held[1::2])
        cuts = np.concatenate([[0], np.searchsorted(number, edges), [len(number)]])
        full = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()),
             pa.array([_packed(number[cuts[k]:cuts[k + 1]]) for k in full], pa.binary()),
             pa.array([count[cuts[k]:cuts[k + 1]].astype(np.uint32).tobytes() for k in full],
                      pa.binary())], ["part", "numbers", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for found in numbers(batch.column(0)):
                if len(found):
                    held.extend(np.unique(found, return_counts=True))
                if sum(map(len, held[::2])) >= HELD_NUMBERS:
                    yield sent(held)
                    held = []
        if held:
            yield sent(held)

    def write(table: pa.Table) -> pa.Table:
        number, counts = _summed([_unpacked(x.as_py()) for x in table["numbers"]],
                                 [np.frombuffer(x.as_py(), np.uint32).astype(np.int64)
                                  for x in table["counts"]])
        level = EliasFano.of(number, bits)
        ones = np.arange(len(level._zeros), dtype=np.int64) * 64 - level._zeros
        head = np.array([0, len(number), level.bits, len(level.low), len(level.high), len(ones)])
        head[:1].view(np.uint64)[0] = level.first
        system, path = _open(f"{folder}/{uuid.uuid4().hex}")
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(path) as file:
            for array in (head, level.low, level.high, ones,
                          values(number, counts).astype(value_type)):
                file.write(array.tobytes())
        common = np.flatnonzero(4 * counts >= counts.sum())
        return pa.table([pa.array(number[:1].view(np.int64)), pa.array([len(number)]),
                         pa.array([f"{folder}/{path.rsplit('/', 1)[1]}"]),
                         pa.array([common], pa.list_(pa.int64())),
                         pa.array([counts[common]], pa.list_(pa.int64())),
                         pa.array([counts.sum()])],
                        ["first", "n", "path", "places", "counts", "total"])

    rows = (texts.select("text").mapInArrow(count, "part int, numbers binary, counts binary")
            .groupBy("part").applyInArrow(
                write, "first long, n long, path string, places array<long>, counts array<long>, "
                       "total long"))
    found = sorted(rows.collect(), key=lambda r: r["first"] % (1 << 64))  # one row for each range
    level = Level([(r["first"] % (1 << 64), r["n"], r["path"]) for r in found], value_type)
    return level, {int(start) + place: count for start, r in zip(level._offsets, found)
                   for place, count in zip(r["places"], r["counts"])}, sum(r["total"] for r in found)
