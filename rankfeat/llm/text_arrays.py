"""Vectorised hashing of words, word shingles and byte ranges over Arrow text columns.

Texts are read as one UTF-8 byte buffer per block.  A 64-bit polynomial hash over running
sums gives the hash of any byte range in constant time, so words, shingles and windows are
hashed without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)

# Bytes that separate words: space and the control characters from tab to carriage return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    up, down = _powers["up"], _powers["down"]
    if n > 4 * BLOCK_BYTES:  # one very long text: do not keep tables of its size
        _powers["up"], _powers["down"] = up[:BLOCK_BYTES + 1].copy(), down[:BLOCK_BYTES + 1].copy()
    return up, down


class RangeHasher:
    """Hashes of byte ranges ``[start, end)`` of one buffer."""

    def __init__(self, data: np.ndarray):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=self._sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` bytes, in order."""
        n = len(self._sums) - width
        return mixed((self._sums[width:] - self._sums[:n]) * self._down[:n])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed(self.raw(start, end) + (end - start).astype(np.uint64))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column as (first row, byte buffer, row offsets).

    A block ends once it holds ``block_bytes``; one longer text makes a block of its own.
    Null texts read as empty.
    """
    column = texts.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def folded(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One digest per group of consecutive ``values``; ``firsts`` has each group's first
    position and the end."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    start, end = firsts[:-1], firsts[1:]
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; a word never spans two rows."""
    n = len(data)
    inside = ~_IS_SPACE[data]
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | breaks[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | breaks[1:n]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _word_bounds(data, offsets)[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, with A-Z lower-cased, and the first word number of each row
    (one more entry than rows)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    start, end = _word_bounds(data, offsets)
    return RangeHasher(_LOWER[data])(start, end), np.searchsorted(start, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, and the first shingle number of each row.

    A row of fewer words has its whole sequence as its one shingle; a row without words has
    none.
    """
    words, firsts = word_hashes(data, offsets)
    counts = np.diff(firsts)
    row_end = np.repeat(firsts[1:], counts)
    position = np.arange(len(words))
    begins = (position + width <= row_end) | (position == np.repeat(firsts[:-1], counts))
    at, limit = position[begins], row_end[begins]
    total = np.minimum(limit - at, width).astype(np.uint64)
    for k in range(width):
        inside = at + k < limit
        total = total + np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(0)) * _WORD_MULTIPLIERS[k]
    return mixed(total), np.searchsorted(at, firsts)
