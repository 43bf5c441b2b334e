"""Words that repeat with a fixed period: looping output of generators, broken templates, counters.

A run is a stretch of words in which words q apart are equal, at least three times q and 24
words long, and as long as it can be. Runs are found by internal pattern matching. A run of a
period between 2^k and 2^(k+1) words holds a block of 2^k words that starts at a multiple of
2^k, and the same block once more one period later. So each such block asks where it occurs
next in the window beside it, which is a range successor query: the occurrences of a block are
an interval of the suffix array, and a wavelet tree over that array finds the smallest position
in the interval from a given one on. Occurrences in so short a window form an arithmetic
progression, which leaves two periods at most to compare with the text.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widgetlens.llm import words

SHORTEST = 24  # words
TIMES = 3  # periods
BASE = 8  # words of the smallest block; SHORTEST holds three

RUNS = "array<struct<start: long, length: long, period: long>>"


class WaveletTree:
    """Smallest values in ranges of an array, for many queries at a time."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []
        for bit in range(int(limit).bit_length() - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~one)])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    def below(self, left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many values in each range are smaller than ``least``."""
        count = np.zeros(len(left), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[left], zeros[right]
            one = (least >> bit & 1).astype(bool)
            count += np.where(one, b - a, 0)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        return count

    def smallest(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in each range."""
        value = np.zeros(len(left), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[left], zeros[right]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            value |= one.astype(np.int64) << bit
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        return value


def _blocks(ids: np.ndarray, ends: np.ndarray, longest: int):
    """Sort suffixes, by twice as many words each time, and note the interval of each repeated block.

    ``ends`` holds for each word where its text ends. Returns the positions in the order of
    their suffixes, of those whose first BASE words occur again in the text, and for each
    block size the blocks' positions with the bounds of their intervals. Order beyond the
    largest block does not matter.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    rank, count = np.empty(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    slots, key = np.arange(n), ids[order]
    size, found, repeated = 1, [], slots
    while True:
        heads = np.flatnonzero(np.diff(key, prepend=key[0] - 1)) if len(key) else np.zeros(0, dtype=np.int64)
        group = np.diff(np.append(heads, len(slots)))
        rank[order[slots]] = np.repeat(slots[heads], group)
        count[slots[heads]] = group
        slots = slots[np.repeat(group > 1, group)]
        if size == BASE:
            repeated = slots
        if size >= BASE:
            block = np.arange(0, n, size)
            block = block[block + 2 * size <= ends[block]] if size > BASE else block[block + size < ends[block]]
            block = block[count[rank[block]] > 1]
            left = np.searchsorted(repeated, rank[block])
            found.append((size, block, left, left + count[rank[block]]))
        if size >= BASE and (not len(slots) or 2 * TIMES * size > longest):
            return order[repeated], found
        at = order[slots]
        beyond = at + size < ends[at]
        key = rank[at] * (n + 1) + np.where(beyond, rank[np.where(beyond, at + size, 0)] + 1, 0)
        again = np.argsort(key, kind="stable")
        order[slots], key = at[again], key[again]
        size *= 2


class _Stretches:
    """Longest stretches with a given period; each is measured once."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.known = ids, {}

    def at(self, i: int, period: int, begin: int, end: int) -> tuple[int, int]:
        """The stretch around word i within a text from begin to end; i equals the word one period on."""
        known = self.known.setdefault(period, [])
        k = bisect.bisect_right(known, (i, len(self.ids))) - 1
        if k >= 0 and i < known[k][1] - period:
            return known[k]
        right = i + self._equal(self.ids[i : end - period], self.ids[i + period : end])
        left = i - self._equal(self.ids[begin:i][::-1], self.ids[begin + period : i + period][::-1])
        bisect.insort(known, (left, right + period))
        return left, right + period

    @staticmethod
    def _equal(a: np.ndarray, b: np.ndarray) -> int:
        """How many words two arrays share at their beginning."""
        done, step = 0, 64
        while done < len(a):
            other = a[done : done + step] != b[done : done + step]
            if other.any():
                return done + int(other.argmax())
            done, step = done + step, 4 * step
        return len(a)


def find_runs(ids: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of each run in texts of numbered words, in order of start and period.

    Text i has the words from first[i] to first[i + 1]. Equal words of different texts must
    have different numbers.
    """
    lengths = np.diff(first)
    begins, ends = np.repeat(first[:-1], lengths), np.repeat(first[1:], lengths)
    places, levels = _blocks(ids, ends, int(lengths.max(initial=0)))
    tree, stretches, runs = WaveletTree(places, len(ids)), _Stretches(ids), {}

    def judge(i: int, period: int) -> None:
        if period <= 0 or i + period >= ends[i] or ids[i] != ids[i + period]:
            return
        start, end = stretches.at(i, period, int(begins[i]), int(ends[i]))
        if end - start >= max(SHORTEST, TIMES * period):
            runs[start, end] = min(period, runs.get((start, end), period))

    for size, block, left, right in levels:
        windows = [(size, 2 * size)] if size > BASE else [(1, size), (size, 2 * size)]
        for low, high in windows:
            before = tree.below(left, right, np.minimum(block + low, len(ids)))
            near = []
            for k in range(3):
                there = before + k < right - left
                place = tree.smallest(left, right, np.where(there, before + k, 0))
                near.append(np.where(there & (place < block + high), place - block, 0))
            for at in np.flatnonzero(near[0]).tolist():
                i, (a, b, c) = int(block[at]), (int(d[at]) for d in near)
                if low == 1 or not c:
                    judge(i, a)
                    if low > 1:
                        judge(i, b)
                    continue
                # The block repeats within itself every b - a words. A longer period moves the bounds of that stretch.
                one = stretches.at(i, b - a, int(begins[i]), int(ends[i]))
                other = stretches.at(i + a, b - a, int(begins[i]), int(ends[i]))
                judge(i, other[0] - one[0])
                judge(i, other[1] - one[1])
    return iter(sorted((start, end, period) for (start, end), period in runs.items()))


def _scan(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and the texts without their repeats."""
    data, offsets = words.buffers(texts)
    inside = words.SOLID[data]
    fresh = np.ones(len(data), dtype=bool)  # whether a word cannot go on from the byte before
    fresh[1:] = ~inside[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(inside & fresh)
    number = np.cumsum(inside & fresh) - 1  # by byte: the word it is in, or the last one before
    length = np.bincount(number[inside], minlength=len(start))
    first = np.searchsorted(start, offsets)

    solid = pa.py_buffer(data[inside])
    flat = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.cumsum([0, *length])), solid])
    ids = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    ids += np.repeat(np.arange(len(texts)), np.diff(first)) * (int(ids.max(initial=0)) + 1)

    text_of, found = [], []
    repeats = np.zeros(len(start) + 1, dtype=np.int64)
    for a, b, period in find_runs(ids, first):
        text = int(np.searchsorted(first, a, side="right")) - 1
        text_of.append(text)
        found.append((a - first[text], b - a, period))
        repeats[a + period] += 1
        repeats[b] -= 1
    values = np.array(found, dtype=np.int64).reshape(-1, 3)
    runs = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(3)], ["start", "length", "period"]))

    kept = np.cumsum(repeats[:-1]) == 0
    last = np.zeros(len(start), dtype=bool)  # the last word kept of each text has no space after it
    at = np.flatnonzero(kept)
    bound = np.searchsorted(at, first)
    last[at[bound[1:][np.diff(bound) > 0] - 1]] = True
    stays = np.zeros(len(data), dtype=bool)
    stays[inside] = kept[number[inside]]
    space = (start + length)[kept & ~last]
    stays[space] = True
    joined = data.copy()
    joined[space] = 32
    sizes = np.concatenate([[0], np.cumsum(stays)])[offsets]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(sizes), pa.py_buffer(joined[stays])])
    return runs, collapsed.cast(pa.string())


def repeated_words(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each text: doc_id, runs (start, length, period), collapsed.

    Words are what lies between ASCII white space, numbered from 0. Each run has its smallest
    period. ``collapsed`` is the text with only the first period of each run, its words joined
    by single spaces. Returns one row for each input row; null and empty texts have no runs
    and collapse to an empty text. Other columns are not read.
    """

    def scan(batches):
        for block in words.blocks(batches, "text"):
            runs, collapsed = _scan(block.column("text"))
            yield pa.record_batch({"doc_id": block.column("doc_id"), "runs": runs, "collapsed": collapsed})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, runs {RUNS}, collapsed string")
