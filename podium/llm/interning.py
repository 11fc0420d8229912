"""Interning of words and word sequences in an open-addressed NumPy table.

Every occurrence gets the slot of its byte string: the XXH64 of the bytes names the first slot to
try, the bytes themselves decide whether the slot's owner is the same string, and other strings go
on to the next slot. All occurrences of a batch move together, one array operation a step.
"""

from __future__ import annotations

import numpy as np
import xxhash

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5))
_SHORT = 32  # XXH64 works through strings from this length on in stripes; these go one by one


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Strings:
    """Byte strings given as (start, end) places in one byte array."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends = data, starts, ends
        self.sizes = ends - starts
        padded = np.concatenate([data, np.zeros(_SHORT, np.uint8)])
        self._eights = np.lib.stride_tricks.sliding_window_view(padded, 8)

    def eight(self, at: np.ndarray) -> np.ndarray:
        """The eight bytes from each place on, as little-endian numbers."""
        return self._eights[at].view("<u8")[:, 0]

    def __getitem__(self, k: int) -> bytes:
        return self.data[self.starts[k]:self.ends[k]].tobytes()

    def xxh64(self) -> np.ndarray:
        """XXH64 with seed 0 of every string."""
        at, left = self.starts.copy(), self.sizes.copy()
        out = _P5 + left.astype(np.uint64)
        short = left < _SHORT
        for _ in range(_SHORT // 8 - 1):
            k = np.flatnonzero(short & (left >= 8))
            out[k] ^= _rotated(self.eight(at[k]) * _P2, 31) * _P1
            out[k] = _rotated(out[k], 27) * _P1 + _P4
            at[k] += 8
            left[k] -= 8
        k = np.flatnonzero(short & (left >= 4))
        out[k] ^= (self.eight(at[k]) & np.uint64(0xFFFFFFFF)) * _P1
        out[k] = _rotated(out[k], 23) * _P2 + _P3
        at[k] += 4
        left[k] -= 4
        for _ in range(3):
            k = np.flatnonzero(short & (left > 0))
            out[k] = _rotated(out[k] ^ (self.data[at[k]].astype(np.uint64) * _P5), 11) * _P1
            at[k] += 1
            left[k] -= 1
        out = (out ^ (out >> np.uint64(33))) * _P2
        out = (out ^ (out >> np.uint64(29))) * _P3
        out ^= out >> np.uint64(32)
        for k in np.flatnonzero(~short):
            out[k] = xxhash.xxh64_intdigest(self[k])
        return out

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether strings `a` and `b`, pair by pair, have the same bytes."""
        same = self.sizes[a] == self.sizes[b]
        for done in range(0, _SHORT, 8):
            k = np.flatnonzero(same & (self.sizes[a] > done) & (self.sizes[a] < _SHORT))
            unused = np.uint64(8) * np.maximum(0, done + 8 - self.sizes[a[k]]).astype(np.uint64)
            differ = self.eight(self.starts[a[k]] + done) ^ self.eight(self.starts[b[k]] + done)
            same[k] = differ << unused == 0
        for k in np.flatnonzero(same & (self.sizes[a] >= _SHORT) & (a != b)):
            same[k] = self[a[k]] == self[b[k]]
        return same


def intern(strings: Strings) -> tuple[np.ndarray, np.ndarray]:
    """(slots, owners): each occurrence's slot, and for each slot an occurrence of its string, or
    -1 if the slot is free."""
    count = len(strings.starts)
    keys = strings.xxh64()
    mask = (1 << (2 * count + 1).bit_length()) - 1
    owners = np.full(mask + 1, -1, np.int64)
    slots = (keys & np.uint64(mask)).astype(np.int64)
    waiting = np.arange(count)
    while len(waiting):
        free = waiting[owners[slots[waiting]] < 0]
        owners[slots[free]] = free
        holder = owners[slots[waiting]]
        found = keys[holder] == keys[waiting]
        found[found] = strings.equal(waiting[found], holder[found])
        waiting = waiting[~found]
        slots[waiting] = (slots[waiting] + 1) & mask
    return slots, owners
