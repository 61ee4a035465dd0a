"""Vectorised word and shingle hashes of whole Arrow text columns.

A word is a run of bytes other than space and the controls 9 to 13, so word
borders never fall inside a UTF-8 character and every step below works on the
column's raw bytes.  All hashes are 64-bit and depend on the text only, so they
agree between tasks, executors and runs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i < n, modulo 2**64; kept per worker by rounded size."""
    size = 1 << max(16, int(n).bit_length())
    return _powers(size, int(BASE)), _powers(size, pow(int(BASE), -1, 1 << 64))


def column_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of each text (with an end entry)."""
    ink = np.zeros(len(raw) + 1, bool)
    np.logical_not(BLANK[raw], out=ink[:-1])
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = ink[:-1]
    before[offsets] = False
    starts = np.flatnonzero(ink & ~before)
    after = np.zeros(len(raw) + 1, bool)
    after[:-1] = ink[1:]
    after[offsets[offsets > 0] - 1] = False
    ends = np.flatnonzero(ink & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Hash of raw[start:end] for each span, from one running polynomial sum over the column."""
    up, down = powers(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((LOWER_VALUES if lower else BYTE_VALUES)[raw] * up[:len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, first: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each text, and the first run of each text.

    A text with fewer words has one run: the whole of it.  A text without words has none.
    """
    count = np.diff(first)
    runs = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.zeros(len(count) + 1, np.int64)
    np.cumsum(runs, out=begin[1:])
    if not len(words):
        return np.zeros(0, np.uint64), begin
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    length = np.repeat(np.minimum(count, width), runs)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = k < length
        total = np.where(inside, (total + words[np.minimum(at + k, len(words) - 1)]) * BASE + np.uint64(k + 1), total)
    return mix(total), begin


def text_shingles(column, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased word shingles of a string column, as hashes with the first index of each text."""
    raw, offsets = column_bytes(column)
    starts, ends, first = word_spans(raw, offsets)
    return shingles(span_hashes(raw, starts, ends), first, width)


def distinct_sets(hashes: np.ndarray, begin: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text."""
    return [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
