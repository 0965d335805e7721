"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Hashes depend on the word's bytes
alone, so they agree between tasks and runs.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, factor in (("up", _BASE), ("down", inverse)):
            table = np.full(n, factor, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """A hash of ``values[start:end]``, looked up in ``table`` if given, for each range; starts and ends must ascend.

    Works on slices of bounded length: sums of value times power, from which the
    ranges' polynomials follow by subtraction.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        low = int(starts[a])
        b = max(a + 1, int(np.searchsorted(starts, low + _STEP)))
        high = int(ends[b - 1])
        up, down = _power(max(_STEP, high - low) + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        part = values[low:high] if table is None else table[values[low:high]]
        np.cumsum(part * up[: high - low], out=sums[1:])
        first = starts[a:b] - low
        out[a:b] = mix((sums[ends[a:b] - low] - sums[first]) * down[first])
        a = b
    return out


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and for each value its place among them; with little memory besides."""
    order = np.argsort(values)
    ordered = values[order]
    head = np.ones(len(values), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=head[1:])
    where = np.empty(len(values), dtype=np.int32)
    where[order] = np.cumsum(head, dtype=np.int32) - 1
    return ordered[head], where


@dataclass
class Words:
    """``hashes`` of all words in order; document d has those from ``bounds[d]`` to ``bounds[d + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start positions and hashes of all runs of ``n`` words that lie within one document."""
        room = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.hashes))
        starts = np.flatnonzero(room >= n)
        return starts, range_hashes(self.hashes, starts, starts + n)


def text_words(column: pa.Array | pa.ChunkedArray, lower: bool = True, bare: bool = False) -> Words:
    """The words of every text of a string column; a null counts as an empty text.

    ``lower`` makes A-Z small; ``bare`` makes all letters small and also parts words at ASCII
    punctuation and other marks.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    if bare:
        column = pc.utf8_lower(column)
    if not len(column):
        return Words(np.empty(0, np.uint64), np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if high == low:
        return Words(np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[low:high]
    offsets = offsets - low
    blank = (_MARK if bare else _BREAK)[data]
    before = np.concatenate([[True], blank[:-1]])
    before[offsets[offsets < len(data)]] = True
    after = np.concatenate([blank[1:], [True]])
    after[offsets[offsets > 0] - 1] = True
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    hashes = range_hashes(data, starts, ends, _BYTE[_LOWER] if lower else _BYTE)
    return Words(hashes, np.searchsorted(starts, offsets))


def release_memory() -> None:
    """Hand freed memory back to the system; an idle worker would keep it through all later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def text_slices(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges that cover all of ``texts``, each of about ``size`` bytes, or of one text that is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size)))
        yield start, stop
        start = stop
    release_memory()
