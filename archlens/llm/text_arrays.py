"""Whole columns of texts as numpy arrays: UTF-8 bytes, word bounds and rolling hashes.

An Arrow string column already holds its texts as one run of bytes with offsets, so the
functions here work on all texts of a slice at once, without a Python object per word.
Slices are kept near one megabyte, which bounds the memory of a task; a longer text forms a
slice of its own.  Hashes are sums of scaled powers modulo 2**64: the sum over any stretch is
the difference of two prefix sums, so the hash of a word, or of a run of words, costs the same
whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SECOND_BASE = 0xC2B2AE3D27D4EB4F


@dataclass
class TextSlice:
    """Some consecutive texts of a column: rows ``first .. first + n``, their bytes, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of an Arrow string column in slices of about ``limit`` bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield TextSlice(first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that similar inputs give unrelated outputs."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        known = both[0], both[1]
        if size <= 2 * SLICE_BYTES:  # those of a rare huge text are not kept
            _powers[base] = known
    return known[0][:n], known[1][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """A 64-bit hash of each stretch ``values[start:end]``; equal stretches have equal hashes anywhere."""
    up, down = powers(len(values) + 1, base)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Word bounds in a slice's bytes, and the index of each text's first word (one more entry than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def words(piece: TextSlice, separators: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``separators`` (256 booleans) is false; none crosses two texts."""
    inside = ~separators[piece.data]
    n = len(inside)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(piece.offsets), np.int64))
    bounds = piece.offsets
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    opening, closing = bounds[:-1][bounds[:-1] < n], bounds[1:][bounds[1:] > 0] - 1
    begin[opening] = inside[opening]
    end[closing] = inside[closing]
    starts = np.flatnonzero(begin)
    return Words(starts, np.flatnonzero(end) + 1, np.searchsorted(starts, bounds))


def word_hashes(piece: TextSlice, found: Words) -> np.ndarray:
    return run_hashes(BYTE_VALUES[piece.data], found.starts, found.ends)


def byte_table(*members: int) -> np.ndarray:
    """256 booleans, true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = byte_table(0x20, *range(0x09, 0x0E))
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALNUM = byte_table(*(b for b in range(128) if not chr(b).isalnum()))


def within(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. count - 1 for each count, one after another."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - counts, counts)
