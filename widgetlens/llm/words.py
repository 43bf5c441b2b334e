"""Words of whole texts as 64-bit hashes, computed column-wise over Arrow buffers.

Both word rules split only at ASCII characters. Every other character is a run of
UTF-8 bytes of 0x80 and more, so splitting bytes gives the same words as splitting
characters. A-Z count as a-z.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# A word is a run of letters, digits and non-ASCII characters.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

# A word is a run of anything but white space.
SOLID = np.ones(256, dtype=bool)
SOLID[[32, *range(9, 14)]] = False

LONG_WORD = 64  # bytes; longer words are hashed one at a time
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUE = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]


class Words(NamedTuple):
    """Words of a block of texts, in text order."""

    data: np.ndarray  # the texts' bytes
    offsets: np.ndarray  # where each text begins in data, and the end
    start: np.ndarray  # first byte of each word in data
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # uint64
    first: np.ndarray  # index of the first word of each text, and the number of words
    prefixes: dict[int, np.ndarray]  # hashes of the first n bytes (the whole word where it is shorter)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into row blocks of about ``size`` bytes of text, so temporary arrays stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def split(texts: pa.Array, keep: np.ndarray, prefixes: tuple[int, ...] = ()) -> Words:
    """Find and hash the words of each text; ``keep`` says which bytes belong to words."""
    data, offsets = buffers(texts)
    inside = keep[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begin = offsets[:-1][offsets[:-1] < len(data)]
    starts[begin] = inside[begin]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes, heads = _hash(data, start, end, prefixes)
    return Words(data, offsets, start, end, hashes, np.searchsorted(start, offsets), heads)


def _hash(data, start, end, prefixes):
    length = end - start
    order = np.argsort(np.minimum(length, 65535).astype(np.uint16), kind="stable")[::-1]
    at = start[order]
    counts = np.searchsorted(-length[order], -np.arange(min(LONG_WORD, int(length.max(initial=0)))), side="left")
    h = np.full(len(start), np.uint64(0x2545F4914F6CDD1D))
    heads = {}

    def placed(values):
        out = np.empty_like(values)
        out[order] = mix(values)
        return out

    for i, n in enumerate(counts):  # the n longest words have a byte at i
        if i in prefixes:
            heads[i] = placed(h)
        h[:n] = h[:n] * _MULTIPLIER + _BYTE_VALUE[data[at[:n] + i]]
    hashes = placed(h)
    for j in np.flatnonzero(length > LONG_WORD):
        word = LOWER[data[start[j] : end[j]]].tobytes()
        hashes[j] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes, {n: heads.get(n, hashes) for n in prefixes}


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words within a text, and the bounds of each text's runs.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(words.first)
    n = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.first[:-1], n)
    stop = np.repeat(words.first[1:], n)
    h = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        there = at + i < stop
        h = np.where(there, mix(h * _MULTIPLIER + words.hash[np.minimum(at + i, len(words.hash) - 1)]), h) if len(at) else h
    return h, bounds


def char_positions(data: np.ndarray) -> np.ndarray:
    """For each byte offset, and the end, how many characters begin before it."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
