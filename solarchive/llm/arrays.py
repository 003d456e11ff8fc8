"""Numpy views of Arrow text columns: byte slices, word spans and 64-bit names of byte strings.

Everything here works on one bounded slice of a batch inside a task. A name is a
64-bit hash; two different strings share one with probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporaries take some sixty times as much memory at worst.
SLICE_BYTES = 500_000

BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


class Slice(NamedTuple):
    """Some rows of a text column: the first row's number, their bytes and where each row begins (one more at the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def _bytes_and_offsets(column: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The buffer that holds the rows' bytes, and where each row begins in it (one more at the end)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    known = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return known, np.frombuffer(offsets, np.int64, column.offset + len(column) + 1)[column.offset :]


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's rows in slices of about `limit` bytes; one longer row makes a slice of its own. Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    ends = _bytes_and_offsets(column)[1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        # Only the slice is copied where it holds nulls, not the whole batch.
        data, offsets = _bytes_and_offsets(column.slice(first, last - first).fill_null(""))
        yield Slice(first, data[offsets[0] : offsets[-1]], offsets - offsets[0])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, modulo 2**64."""
    up, down = np.full(n, BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The name of each data[start:end]; equal bytes have equal names."""
    size = max(1 << 19, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space, and the number of runs of each row."""
    word = ~WHITE[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(starts, offsets))


def gather_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans' elements one after the other, and the offsets of each span in them."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets
