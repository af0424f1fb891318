"""Passages that repeat themselves: maximal runs of words with a period, found while the words are appended.

For every power of two m, a catcher stands on each completed block of m words. When a word is appended, the m words that
end there are compared with the block that began between m and 2m words before. A match is a catch: the text repeats at
that distance. Catches that continue each other merge into one stretch, which grows as long as appended words keep its
period. A stretch of three periods contains a whole block of its level together with the copy one period later, so none
is missed. Comparisons use codes of the last 1, 2, 4, ... words, each mixed from two codes of half the length; all words
appended in one call are compared at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillsight.llm.tokens import Words, mix, slices

SMALLEST_RUN = 24  # words
PERIODS = 3  # a run holds its period at least so many times
_FIRST = 3  # the shortest blocks hold 2**3 words; they also catch all shorter periods
_SPACE, _LEFT = 0x20, np.uint64(0xD6E8FEB86659FD93)
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


class SquareCatcher:
    """Finds the runs of a growing sequence of word codes, with periods up to ``longest_period``."""

    def __init__(self, longest_period: int):
        self.longest_period = longest_period
        self.levels = max(_FIRST, int(longest_period).bit_length() - 1)
        self.n = 0
        self._suffix = [np.zeros(0, np.uint64) for _ in range(self.levels + 1)]  # codes of the last 2**level words
        self._open = np.zeros((3, 0), np.int64)  # start, end, period of stretches that reach the last word
        self._closed = [np.zeros((3, 0), np.int64)]

    def append(self, codes: np.ndarray) -> None:
        """Take further words; any split of a sequence into calls finds the same runs."""
        before, self.n = self.n, self.n + len(codes)
        self._grow(before, codes)
        start, end, period = self._open
        end = end + self._equal_after(end, period)
        reach = np.zeros(self.longest_period + 1, np.int64)  # at most one stretch of each period is open
        reach[period] = end
        found = [np.stack([start, end, period])]
        for level in range(_FIRST, self.levels + 1):
            block, distance = self._catches(level, before)
            width = 1 << level
            new = (distance <= self.longest_period)
            new[new] = block[new] + distance[new] + width > reach[distance[new]]
            found.append(self._stretches(block[new], distance[new], width))
        stretches = np.concatenate(found, axis=1)
        is_open = stretches[1] == self.n
        self._open = stretches[:, is_open]
        self._closed.append(stretches[:, ~is_open & _is_run(stretches)])

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and smallest period of every run so far, by start, then period."""
        start, end, period = np.concatenate([*self._closed, self._open[:, _is_run(self._open)]], axis=1)
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        first = np.ones(len(start), bool)  # multiples of a period span the same words
        first[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
        start, end, period = start[first], end[first], period[first]
        order = np.lexsort((period, start))
        return start[order], end[order], period[order]

    def _grow(self, before: int, codes: np.ndarray) -> None:
        for level, known in enumerate(self._suffix):
            if self.n > len(known):
                known = np.concatenate([known[:before], np.zeros(max(len(codes), before), np.uint64)])
                self._suffix[level] = known
            if level == 0:
                known[before:self.n] = codes
                continue
            half, shorter = 1 << (level - 1), self._suffix[level - 1]
            first = max(before, 2 * half - 1)
            if first < self.n:
                known[first:self.n] = mix(shorter[first - half:self.n - half] * _LEFT + shorter[first:self.n])

    def _catches(self, level: int, before: int) -> tuple[np.ndarray, np.ndarray]:
        """Blocks met again by words ending at ``before`` or later, and the distances."""
        width, codes = 1 << level, self._suffix[level]
        start = np.arange(max(0, before - width + 1), self.n - width + 1)
        own = start >> level << level
        blocks, distances = [], []
        for block in (own, own - width) if level == _FIRST else (own - width,):
            possible = int(np.searchsorted(block, 0)) if len(block) else 0
            block, at = block[possible:], start[possible:]
            hit = np.flatnonzero((codes[at + width - 1] == codes[block + width - 1]) & (at != block))
            blocks.append(block[hit])
            distances.append(at[hit] - block[hit])
        return np.concatenate(blocks), np.concatenate(distances)

    def _stretches(self, block: np.ndarray, distance: np.ndarray, width: int) -> np.ndarray:
        """Catches of neighbouring blocks at one distance merged, then extended word by word on both sides."""
        if not len(block):
            return np.zeros((3, 0), np.int64)
        order = np.lexsort((block, distance))
        block, distance = block[order], distance[order]
        begins = np.ones(len(block), bool)
        begins[1:] = (np.diff(distance) != 0) | (np.diff(block) != width)
        ends = np.append(begins[1:], True)
        period, first = distance[begins], block[begins]
        end = block[ends] + width + period
        return np.stack([first - self._equal_before(first, period), end + self._equal_after(end, period), period])

    def _equal_after(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """How many words from ``at`` on equal those one period before."""
        return self._count(lambda done, width: at + done + width - 1, -period, len(at))

    def _equal_before(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """How many words just before ``at`` equal those one period later."""
        return self._count(lambda done, width: at - done - 1, period, len(at))

    def _count(self, last, shift: np.ndarray, n: int) -> np.ndarray:
        done, level = np.zeros(n, np.int64), self.levels
        while level >= 0 and n:
            width, codes = 1 << level, self._suffix[level]
            end = last(done, width)
            equal = (np.minimum(end, end + shift) >= width - 1) & (np.maximum(end, end + shift) < self.n)
            equal[equal] = codes[end[equal]] == codes[(end + shift)[equal]]
            done[equal] += width
            if level < self.levels or not equal.any():
                level -= 1
        return done


def _is_run(stretches: np.ndarray) -> np.ndarray:
    start, end, period = stretches
    return end - start >= np.maximum(SMALLEST_RUN, PERIODS * period)


def _runs_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and period of the runs in several texts laid end to end."""
    lengths = np.diff(words.first)
    catcher = SquareCatcher(max(1, int(lengths.max(initial=0)) // PERIODS))
    # a code of its own after every text keeps runs apart
    codes = mix(np.arange(1, len(words.start) + len(lengths) + 1, dtype=np.uint64) * _LEFT)
    codes[np.arange(len(words.start)) + words.text_of_word()] = words.hashes()
    catcher.append(codes)
    start, end, period = catcher.runs()
    text_at = words.first[:-1] + np.arange(len(lengths))
    text = np.searchsorted(text_at, start, "right") - 1
    return text, start - text_at[text], end - start, period


def _collapsed(words: Words, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts made of the words not dropped, joined by one space."""
    text = words.text_of_word()[~dropped]
    start, end = words.start[~dropped], words.end[~dropped]
    inner = np.ones(len(text), bool)  # not the last word of its text, so a space follows
    inner[:-1] = text[1:] == text[:-1]
    inner[-1:] = False
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[start] += 1
    np.subtract.at(edge, end, 1)
    keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    keep[end[inner]] = True
    data[end[inner]] = _SPACE
    sizes = np.bincount(text, weights=end - start + inner, minlength=len(words.first) - 1).astype(np.int64)
    return data[keep], np.concatenate([[0], np.cumsum(sizes)])


def _collapse(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and the texts with each run cut down to its first period."""
    runs, texts = [], []
    for _, _, words in slices(column, lower=False):
        text, start, length, period = _runs_of(words)
        edges = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(edges, words.first[text] + start + period, 1)
        np.add.at(edges, words.first[text] + start + length, -1)
        data, at = _collapsed(words, np.cumsum(edges[:-1]) > 0)
        n = len(words.first) - 1
        texts.append(pa.LargeStringArray.from_buffers(n, pa.py_buffer(at), pa.py_buffer(data)).cast(pa.string()))
        fields = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], RUN.names)
        offsets = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
        runs.append(pa.ListArray.from_arrays(pa.array(offsets), fields))
    if not runs:
        return pa.array([], pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))), pa.array([], pa.string())
    return pa.concat_arrays(runs), pa.concat_arrays(texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` cut down and ``runs``, an array of ``start, length, period`` in words.

    A run is a stretch of at least 24 words and three periods that no neighbouring word extends; its period is the
    smallest one. Only the first period of a run stays in the text, and the words that stay are joined by one space.
    Words are compared as they are, case included. A null text stays null and has no runs, like an empty one. Repeated
    rows each get their result; other columns stay, except that an input column ``runs`` is replaced.
    """
    docs = docs.drop("runs")
    names = docs.columns
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            runs, collapsed = _collapse(texts)
            columns = list(batch.columns)
            columns[at] = pc.if_else(pc.is_valid(texts), collapsed, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, runs], names=[*names, "runs"])

    fields = [StructField("text", StringType()) if f.name == "text" else f for f in docs.schema.fields]
    return docs.mapInArrow(run, StructType([*fields, StructField("runs", ArrayType(RUN))]))
