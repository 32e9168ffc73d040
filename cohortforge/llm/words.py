"""Words and rolling hashes of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def byte_set(values: Iterable[int]) -> np.ndarray:
    """A table that says of each byte whether it is one of ``values``."""
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


WHITE_SPACE = byte_set(b" \t\n\v\f\r")
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240131)).integers(1, 2**63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = tuple(both)
    return _powers[0][:n], _powers[1][:n]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of a code sequence, from which any span hashes in O(1)."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each span [start, end) of the summed codes."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def window_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """The hash of codes[i : i + k] for every i; empty if there are fewer than k codes."""
    n = len(codes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(codes)
    return mix((sums[k:] - sums[:n]) * powers(n)[1])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


class Texts:
    """The bytes of some texts, each followed by one space, with where each text lies.

    ``data[offset[i] : offset[i + 1] - 1]`` are the bytes of text i (none if it is null).
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        column = column.cast(pa.large_binary())
        spaced = pc.binary_join_element_wise(
            column, pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()), null_handling="replace", null_replacement=b""
        )
        if isinstance(spaced, pa.ChunkedArray):
            spaced = spaced.combine_chunks()
        n = len(spaced)
        if n:
            offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + n + 1]
            self.data = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            self.offset = offsets - offsets[0]
        else:
            self.data, self.offset = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.offset) - 1


class Words(Texts):
    """The words of some texts: byte spans ``start`` to ``end``, their hashes, and
    ``first[i] : first[i + 1]`` as the words of text i. Words lie between bytes of
    ``separator``, which has to include the space; ``lower`` maps A-Z to a-z."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, separator: np.ndarray = WHITE_SPACE, lower: bool = False):
        super().__init__(column)
        if lower:
            self.data = _LOWER[self.data]
        inside = ~separator[self.data]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside)).astype(np.int8)))
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.offset)
        self.count = np.diff(self.first)

    @cached_property
    def hash(self) -> np.ndarray:
        return span_hashes(prefix_sums(byte_codes(self.data)), self.start, self.end)

    def strings(self) -> pa.Array:
        """The words themselves."""
        ends = np.concatenate(([0], np.cumsum(self.end - self.start)))
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[self.start] += 1
        inside[self.end] -= 1
        letters = self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        return pa.LargeStringArray.from_buffers(len(self.start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))

    def text_of_word(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self)), self.count)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every k consecutive words of one text."""
        hashes = window_hashes(self.hash, k)
        last = np.repeat(self.first[1:], self.count)[: len(hashes)]
        at = np.flatnonzero(np.arange(len(hashes)) + k <= last)
        return at, hashes[at]


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def members(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the known ones (sorted and distinct)."""
    if not len(known) or not len(values):
        return np.zeros(len(values), dtype=bool)
    bits = max(8, min(24, int(len(known)).bit_length() + 4))
    shift = np.uint64(64 - bits)
    may = np.zeros(1 << bits, dtype=bool)
    may[known >> shift] = True
    found = may[values >> shift]
    at = np.flatnonzero(found)
    place = np.minimum(np.searchsorted(known, values[at]), len(known) - 1)
    found[at] = known[place] == values[at]
    return found


def twice(values: np.ndarray) -> np.ndarray:
    """Which values occur at least twice."""
    ordered = np.sort(values)
    return members(values, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))


def again(values: np.ndarray) -> np.ndarray:
    """Which values occur earlier in the array."""
    chosen = np.flatnonzero(twice(values))
    order = np.argsort(values[chosen], kind="stable")
    ordered = values[chosen][order]
    found = np.zeros(len(values), dtype=bool)
    found[chosen[order[1:][ordered[1:] == ordered[:-1]]]] = True
    return found


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in [start, start + length) of any of the distinct starts."""
    steps = np.zeros(size + length + 1, dtype=np.int32)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps)[:size] > 0
