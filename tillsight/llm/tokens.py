"""Vectorised word splitting and hashing of Arrow text columns.

Words are runs of bytes outside ``[\\x20\\x09-\\x0D]``, so non-ASCII white space
belongs to a word. A word's hash is a polynomial over its bytes modulo 2**64, cut out of one running sum
over the whole slice, followed by an avalanche step: no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # text hashed at a time; a longer document makes a slice of its own

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_powers = _Powers()


@dataclass
class Words:
    """The words of several texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are
    byte positions in ``data``, the slice's text; ``text_start`` is where each text begins.
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    _sums: np.ndarray

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``start:end``."""
        raw = (self._sums[end] - self._sums[start]) * _powers.down[start]
        return mix(raw + (end - start).astype(np.uint64))

    def hashes(self) -> np.ndarray:
        return self.hash(self.start, self.end)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its ``n + 1`` offsets; null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), at
    return np.frombuffer(data, np.uint8), at


def slices(column: pa.Array, lower: bool = True) -> Iterator[tuple[int, int, Words]]:
    """Cut a text column into runs of whole texts and split each into words.

    Yields ``(from_row, to_row, words)``.
    """
    data, at = text_bytes(column)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        yield row, to, split_words(data[at[row]:at[to]], at[row:to + 1] - at[row], lower)
        row = to


def split_words(data: np.ndarray, text_at: np.ndarray, lower: bool = True) -> Words:
    """Split texts laid end to end in ``data`` at the offsets ``text_at``."""
    _powers.reach(len(data) + 1)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = text_at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers.up[:len(data)], out=sums[1:])
    return Words(data, text_at[:-1], start, end, np.searchsorted(start, text_at), sums)

