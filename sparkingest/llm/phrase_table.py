"""An open-addressed table of byte strings, filled for a whole batch at a time with numpy.

The strings are ranges of one byte array.  Their 64-bit xxHash says where a search begins; equal
strings are told from colliding ones by their bytes, and colliding ones move on to the next slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from xxhash import xxh64_intdigest

_P1, _P2, _P3, _P4, _P5 = (  # the primes of the 64-bit xxHash
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
#: Shorter strings are worked on by numpy, all of one length at once; longer ones one by one.
SHORT = 32
#: Zero bytes that must follow the last string in its array.
PADDING = SHORT + 8


def at(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]``, faster: places are known to exist."""
    return values.take(places, mode="clip")


def eight_bytes_at(data: np.ndarray) -> np.ndarray:
    """The little-endian integer of the eight bytes that begin at each position of ``data``."""
    x = data.astype(np.uint64)
    for n in (1, 2, 4):
        x = x[:-n] | (x[n:] << np.uint64(8 * n))
    return x


def by_length(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each length and the strings that have it; all that aren't short come together at last, under ``SHORT``."""
    short = np.minimum(lengths, SHORT).astype(np.uint8)
    order = np.argsort(short, kind="stable")
    ends = np.cumsum(np.bincount(short, minlength=SHORT + 1))
    for length, (a, b) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
        if b > a:
            yield length, order[a:b]


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _hash_short(eight: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The 64-bit xxHash (seed 0) of the short strings of ``length`` bytes at ``starts``."""
    out = np.full(len(starts), _P5 + np.uint64(length))
    for k in range(0, length - 7, 8):
        out = _turn(out ^ (_turn(at(eight, starts + k) * _P2, 31) * _P1), 27) * _P1 + _P4
    if length % 8:
        rest = at(eight, starts + length // 8 * 8)
        if length % 8 >= 4:
            out = _turn(out ^ ((rest & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
            rest = rest >> np.uint64(32)
        for k in range(length % 4):
            out = _turn(out ^ (((rest >> np.uint64(8 * k)) & np.uint64(255)) * _P5), 11) * _P1
    out = (out ^ (out >> np.uint64(33))) * _P2
    out = (out ^ (out >> np.uint64(29))) * _P3
    return out ^ (out >> np.uint64(32))


class PhraseTable:
    """A slot for each distinct one among the ranges of ``data``, which must end with ``PADDING`` zero bytes.

    ``slots`` has each range's slot, ``used`` all filled slots, ``first`` a range in each of these.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.lengths = data, starts, ends - starts
        self._eight = eight_bytes_at(data)
        keys = np.empty(len(starts), dtype=np.uint64)
        for length, which in by_length(self.lengths):
            if length < SHORT:
                keys[which] = _hash_short(self._eight, at(starts, which), length)
            else:
                keys[which] = [xxh64_intdigest(data[a:b]) for a, b in zip(starts[which], ends[which], strict=True)]
        self.size = 1 << (2 * len(starts) + 1).bit_length()
        self.slots = (keys & np.uint64(self.size - 1)).astype(np.int64)
        owner = np.full(self.size, -1, dtype=np.int64)
        todo = np.arange(len(starts))
        while len(todo):
            slot = at(self.slots, todo)
            free = np.flatnonzero(at(owner, slot) < 0)
            owner[at(slot, free)] = at(todo, free)
            held = at(owner, slot)
            other = np.flatnonzero(held != todo)
            held, todo = at(held, other), at(todo, other)
            same = at(keys, held) == at(keys, todo)
            same &= self._equal(held, todo)
            todo = todo[~same]
            self.slots[todo] = (self.slots[todo] + 1) & (self.size - 1)
        self.used = np.flatnonzero(owner >= 0)
        self.first = owner[self.used]

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the bytes of ranges ``a`` and ``b`` are the same."""
        x, y, left = at(self.starts, a), at(self.starts, b), at(self.lengths, a)
        same = left == at(self.lengths, b)
        for i in np.flatnonzero(same & (left >= SHORT)):
            same[i] = self.data[x[i] : x[i] + left[i]].tobytes() == self.data[y[i] : y[i] + left[i]].tobytes()
        for k in range(0, SHORT, 8):
            here = np.flatnonzero((left > k) & (left < SHORT))
            if not len(here):
                break
            unlike = at(self._eight, x[here] + k) ^ at(self._eight, y[here] + k)
            beyond = (8 * np.maximum(0, 8 + k - left[here])).astype(np.uint64)
            same[here[(unlike << beyond) != 0]] = False
        return same

    def counts(self) -> np.ndarray:
        """The number of ranges in each slot of ``used``."""
        return np.bincount(self.slots, minlength=self.size)[self.used]

    def to_ranges(self, values: np.ndarray) -> np.ndarray:
        """For each range, the value of its string; ``values`` follow ``used``."""
        slots = np.zeros(self.size, dtype=values.dtype)
        slots[self.used] = values
        return at(slots, self.slots)

    def values(self, value_of: Callable[[bytes], int]) -> np.ndarray:
        """``value_of`` the string in each slot of ``used``."""
        starts = self.starts[self.first]
        ends = starts + self.lengths[self.first]
        return np.array([value_of(self.data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)], dtype=np.int64)
