"""Vectorised word splitting and hashing over Arrow string columns.

Words are runs of bytes other than space and the control characters 9 to 13.
Every function works on the UTF-8 buffer of a whole Arrow batch, in pieces of
about a megabyte, so a very long text costs a few numbers per word and never
several numbers per byte at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20210630).integers(1, 2**64, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {}


class Words(NamedTuple):
    """Words of a column, in order: row number, byte range and 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, PIECE_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 2 * PIECE_BYTES:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each row; a null row is empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that numbers per word stay few."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows].reset_index(drop=True)
    pa.default_memory_pool().release_unused()  # the worker lives on after its task


def split_words(column: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Words of every text; with ``lower``, A-Z count as a-z.  ``gaps`` tells of
    every byte whether it separates words."""
    data, offsets = text_bytes(column)
    found, at = [], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data):  # a piece ends after a space, so no word is cut
            gap = np.flatnonzero(gaps[data[end : end + PIECE_BYTES]])
            end = end + int(gap[0]) + 1 if len(gap) else min(end + PIECE_BYTES, len(data))
            if len(gap):
                break
        found.append(_piece_words(data[at:end], at, offsets, lower, gaps))
        at = end
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    return Words(*(np.concatenate(part) for part in zip(*found)))


def _piece_words(piece: np.ndarray, at: int, offsets: np.ndarray, lower: bool, gaps: np.ndarray) -> Words:
    word = ~gaps[piece]
    first = np.zeros(len(piece) + 1, dtype=bool)  # where a text begins
    lo, hi = np.searchsorted(offsets, (at, at + len(piece)))
    first[offsets[lo : hi + 1][offsets[lo : hi + 1] <= at + len(piece)] - at] = True
    first[0] = first[-1] = True
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    start = np.flatnonzero(word & (~before | first[:-1]))
    end = np.flatnonzero(word & (~after | first[1:])) + 1
    codes = _BYTE_CODES[_LOWER[piece] if lower else piece]
    codes *= _power_table(_BASE, len(piece))
    sums = np.zeros(len(piece) + 1, dtype=np.uint64)
    np.cumsum(codes, out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power_table(_INVERSE, len(piece))[start])
    start, end = start + at, end + at
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, hashes)


def row_bounds(row: np.ndarray, n_rows: int) -> np.ndarray:
    """For sorted row numbers, where each row's items begin and end."""
    return np.searchsorted(row, np.arange(n_rows + 1))


def shingles(column: pa.Array, size: int, lower: bool = True) -> list[np.ndarray]:
    """The distinct hashes of every text's word sequences of the given size.

    A text with fewer words gives its whole sequence as one shingle, a text
    without words none.
    """
    words = split_words(column, lower)
    bounds = row_bounds(words.row, len(column))
    factors = _power_table(0xD1342543DE82EF95, size + 1)[1:]
    n = len(words.hash) - size + 1
    runs = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(size if n > 0 else 0):
        runs += words.hash[k : k + n] * factors[k]
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            out.append(mix((words.hash[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else runs[:0])
    return out
