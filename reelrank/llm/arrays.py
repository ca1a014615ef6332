"""NumPy helpers that treat an Arrow column of texts as one run of bytes.

A task receives texts in Arrow batches.  The functions here look at the bytes of
many texts at once, in slices of a few megabytes, so that hashing and word
splitting cost a few nanoseconds per byte and memory stays bounded by the slice
(or by the longest single text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def power_table(name: str, base: np.uint64, length: int) -> np.ndarray:
    """base**0 .. base**(length-1) modulo 2**64, kept per worker."""
    have = _powers.get(name)
    if have is None or len(have) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:length]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and the offsets of its rows (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``limit`` bytes, or one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more at the end).

    Words are runs of bytes other than those marked in ``between``: by default space, tab, line feed,
    vertical tab, form feed and carriage return.
    """
    solid = ~between[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of values; equal stretches give equal hashes wherever they lie."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power_table("base", _BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * power_table("inverse", _INVERSE, len(values) + 1)[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    return stretch_hashes(_BYTE_VALUES[data], starts, ends)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive values."""
    first = np.arange(max(0, len(values) - length + 1))
    return stretch_hashes(values, first, first + length)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte, as input of ``run_hashes``."""
    return _BYTE_VALUES[data]


def window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` values, in linear time."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def merge_spans(owners: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and touching spans of the same owner."""
    if not len(owners):
        return owners, starts, ends
    order = np.lexsort((starts, owners))
    owners, starts, ends = owners[order], starts[order], ends[order]
    # Shift owners apart, so that one running maximum serves them all.
    gap = int(ends.max()) + 2
    rank = np.concatenate([[0], np.cumsum(owners[1:] != owners[:-1])]) * gap
    reach = np.maximum.accumulate(ends + rank)
    new = np.concatenate([[True], starts[1:] + rank[1:] > reach[:-1]])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(new)]]) - 1
    return owners[first], starts[first], reach[last] - rank[first]
