"""Hashes of the words of an Arrow text column, computed for whole blocks of text at once.

A word is a run of bytes other than ASCII white space. Blocks bound the memory that a batch takes,
however long its texts are; only a single word longer than a block makes its block longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1) modulo 2 ** 64; the longest array is kept for later blocks."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES + 4096), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:count]


def mixed(value: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    value = (value ^ (value >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    value = (value ^ (value >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return value ^ (value >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset at which each begins, with the end; null counts as empty."""
    column = pc.fill_null(column, "")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class WordBlock:
    """Words of a stretch of texts: the row of each, where it starts and ends, and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    previous: np.ndarray
    sums: np.ndarray
    data: np.ndarray

    def head(self, length: int) -> np.ndarray:
        """Hash of the first `length` bytes of each word that is longer; the word's own hash otherwise."""
        return hashed(self.sums, self.start, np.minimum(self.start + length, self.end))


def hashed(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * powers(BASE_INVERSE, len(sums))[start])


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any stretch of `data` follows in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums


def word_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """All words of all texts in order. `previous` is the hash of the word before it in the same text, or 0."""
    data, offsets = text_bytes(column)
    begin, last_row, last_word = 0, -1, np.uint64(0)
    while begin < len(data):
        end = min(begin + block_bytes, len(data))
        while end < len(data) and not IS_SPACE[data[end]]:
            step = np.flatnonzero(IS_SPACE[data[end : end + block_bytes]])
            end = end + int(step[0]) if len(step) else min(end + block_bytes, len(data))
        part = data[begin:end]
        inside = ~IS_SPACE[part]
        opens = np.zeros(len(part) + 1, bool)
        opens[[0, -1]] = True
        low, high = np.searchsorted(offsets, [begin, end])
        opens[offsets[low:high] - begin] = True
        joined = inside[1:] & inside[:-1] & ~opens[1:-1]
        start = np.flatnonzero(inside & ~np.concatenate([[False], joined]))
        stop = np.flatnonzero(inside & ~np.concatenate([joined, [False]])) + 1
        if len(start):
            sums = prefix_sums(part)
            word = hashed(sums, start, stop)
            row = np.searchsorted(offsets, start + begin, side="right") - 1
            previous = np.concatenate([[last_word], word[:-1]])
            previous[row != np.concatenate([[last_row], row[:-1]])] = 0
            yield WordBlock(row, start, stop, word, previous, sums, part)
            last_row, last_word = row[-1], word[-1]
        begin = end
