"""Vectorised text helpers that run inside Spark tasks, on the UTF-8 bytes of many documents at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[list(SPACES)] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums over bytes, from which span_hash takes any span's hash."""
    return running_sums(_BYTE_VALUES[data])


def running_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, max(1, len(values)))[: len(values)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal contents give equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start])


class Words(NamedTuple):
    start: np.ndarray  # byte where each word starts
    end: np.ndarray
    first: np.ndarray  # of each document, its first word; one more entry closes the last


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Maximal runs of word bytes; a run never crosses from one document into the next."""
    inside = word_bytes[data]
    filled = offsets[1:] > offsets[:-1]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][filled]] = False
    start = np.flatnonzero(inside & ~before)
    before[:-1] = inside[1:]
    before[offsets[1:][filled] - 1] = False
    end = np.flatnonzero(inside & ~before) + 1
    return Words(start, end, np.searchsorted(start, offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return span_hash(byte_sums(data), words.start, words.end)


def of_documents(first: np.ndarray) -> np.ndarray:
    """For each word, or other item, the index of its document."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null counts as an empty text."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Cut rows into runs of at most limit bytes; a longer row stands alone."""
    out, at, n = [], 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        out.append((at, min(to, n)))
        at = to
    return out


def text_slices(column: pa.Array, limit: int = 4 << 20):
    """(first row, last row, bytes, offsets) of runs of rows, so that arrays over their bytes stay small."""
    data, offsets = text_bytes(column)
    for at, to in slices(offsets, limit):
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]


def union_length(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Mask of n items that any window [start, start + width) covers."""
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(starts + width, n), minlength=n + 1)
    return np.cumsum(edge[:-1]) > 0


def rolling_hash(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all spans of one width, by start."""
    if len(sums) <= width:
        return np.empty(0, np.uint64)
    return mix((sums[width:] - sums[:-width]) * _power(_INVERSE, len(sums))[: len(sums) - width])


def ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges [start, stop), and which range each comes from."""
    size = np.maximum(stop - start, 0)
    of = np.repeat(np.arange(len(start)), size)
    return np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + start[of], of
