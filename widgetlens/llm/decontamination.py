"""Passages of benchmark items in training documents, found through a positional inverted index.

The index is built once and stored. It is cut into segments of some thousand
documents; each holds, for every word, the ordered positions where it stands. A
benchmark passage is looked up from its rarest word: the positions of that word give
the places where the passage could begin, and each further word's positions, moved by
its offset in the passage, keep only the places where that word follows too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widgetlens.llm import words
from widgetlens.session import checkpointed

WINDOW = 10  # words of an item that make a match
REACH = 15  # words within which all words of a window must stand to be near it
BLOCK_CHARS = 4 << 20  # benchmark text that is sent to all tasks at a time

SEGMENT = "segment long, doc_id array<long>, first array<long>, words binary, lists binary, positions binary"
FOUND = ("segment long, row int, doc_id long, n_words long, items array<string>, near_items array<string>, "
         "hits array<struct<start: long, end: long>>")


def build_index(docs: DataFrame) -> DataFrame:
    """Store the word positions of every document; reads doc_id and text."""

    def index(batches):
        segment = TaskContext.get().partitionId() << 32
        for block in words.blocks(batches, "text"):
            found = words.split(block.column("text"), words.ALNUM)
            order = np.argsort(found.hash, kind="stable")
            ranked = found.hash[order]
            begin = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else order
            yield pa.record_batch({
                "segment": pa.array([segment], pa.int64()),
                "doc_id": pa.array([block.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "first": pa.array([found.first], pa.list_(pa.int64())),
                "words": _packed(ranked[begin]), "lists": _packed(np.append(begin, len(order)).astype(np.int32)),
                "positions": _packed(np.diff(order, prepend=0).astype(np.int32))})
            segment += 1

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return checkpointed(rows.mapInArrow(index, SEGMENT))


def _packed(values: np.ndarray) -> pa.Array:
    """One binary cell: byte count and compressed bytes."""
    raw = values.tobytes()
    return pa.array([len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)], pa.binary())


def _unpacked(cell: pa.Scalar, dtype) -> np.ndarray:
    raw = cell.as_py()
    return np.frombuffer(pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd", asbytes=True), dtype)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, reach: int = REACH) -> DataFrame:
    """Where benchmark items (item_id, text) occur in documents (doc_id, text).

    A window is any ``window`` consecutive words of an item, or all words of a shorter
    item. Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z.
    Returns a row for each input document: doc_id, n_words, items (ids, as text, of items
    with a window that occurs), near_items (items with a window whose words all stand
    within ``reach`` words of its rarest one, in any order), n_hit (words inside
    occurrences) and hits (occurrences as word ranges, end exclusive).

    Null and empty texts have no words and no matches. Items without id or words match
    nothing; items that share an id count as one. Repeated documents each get a row.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    index = build_index(docs)
    # Any number of items is searched, but only a bounded part of them is in memory at once.
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow()
        matches = _search(index, part, window, reach)
        found = matches if found is None else found.union(matches)
    merged = found.groupBy("segment", "row", "doc_id", "n_words").agg(*[
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items", "hits")])
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, hit: F.struct(F.greatest(acc["end"], hit["end"]).alias("end"),
                                  (acc["n"] + F.greatest(hit["end"] - F.greatest(acc["end"], hit["start"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])
    return merged.select("doc_id", "n_words", "items", "near_items", covered.alias("n_hit"), "hits")


def _search(index: DataFrame, items: pa.Table, window: int, reach: int) -> DataFrame:
    text = words.split(items["text"], words.ALNUM)
    counts = np.diff(text.first)
    n = np.where(counts >= window, counts - window + 1, (counts > 0).astype(np.int64))
    item = np.repeat(np.arange(len(counts)), n)
    at = text.first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
    size = np.minimum(counts, window)[item]
    offsets = np.arange(window)
    grid = text.hash[np.minimum(at[:, None] + offsets, max(len(text.hash) - 1, 0))] if len(item) else np.zeros((0, window), np.uint64)
    query = index.sparkSession.sparkContext.broadcast((items["item_id"].to_pylist(), item, size, grid))

    def search(batches):
        ids, item, size, grid = query.value
        for batch in batches:
            for row in batch.to_batches() if isinstance(batch, pa.Table) else [batch]:
                for i in range(row.num_rows):
                    yield _matches(row.slice(i, 1), ids, item, size, grid, reach)

    return index.mapInArrow(search, FOUND)


def _matches(segment: pa.RecordBatch, ids, item, size, grid, reach) -> pa.RecordBatch:
    terms = _unpacked(segment.column("words")[0], np.uint64)
    lists = _unpacked(segment.column("lists")[0], np.int32).astype(np.int64)
    order = np.cumsum(_unpacked(segment.column("positions")[0], np.int32), dtype=np.int64)
    first = segment.column("first").flatten().to_numpy()
    doc_ids = segment.column("doc_id").flatten()
    rows = len(first) - 1
    exact = near = (np.zeros(0, np.int64),) * 2
    if len(terms) and len(item):
        term = np.minimum(np.searchsorted(terms, grid), len(terms) - 1)
        used = np.arange(grid.shape[1]) < size[:, None]
        alive = np.flatnonzero(((terms[term] == grid) | ~used).all(axis=1))
        term, used = term[alive], used[alive]
        held = np.where(used, lists[term + 1] - lists[term], np.iinfo(np.int64).max)
        rare_first = np.argsort(held, axis=1, kind="stable")
        keys = (np.repeat(np.arange(len(terms)), np.diff(lists)) << 32) + order
        rarest = rare_first[:, 0]
        take = held[np.arange(len(alive)), rarest] if len(alive) else np.zeros(0, np.int64)
        window = np.repeat(np.arange(len(alive)), take)
        begin = lists[term[np.arange(len(alive)), rarest]]
        anchor = order[np.repeat(begin - (np.cumsum(take) - take), take) + np.arange(take.sum())]
        row = np.searchsorted(first, anchor, side="right") - 1
        exact = _intersect(keys, term, used, rare_first, window, anchor, row, first, size[alive], 0)
        near = _intersect(keys, term, used, rare_first, window, anchor, row, first, size[alive], reach)
        exact, near = ((alive[w], place) for w, place in (exact, near))

    hits = [[] for _ in range(rows)]
    found, close = [set() for _ in range(rows)], [set() for _ in range(rows)]
    row = np.searchsorted(first, exact[1], side="right") - 1
    for w, place, r in sorted(zip(exact[0].tolist(), exact[1].tolist(), row.tolist()), key=lambda x: x[1]):
        start, end = place - int(first[r]), place - int(first[r]) + int(size[w])
        found[r].add(ids[item[w]])
        if hits[r] and start <= hits[r][-1]["end"]:
            hits[r][-1]["end"] = max(end, hits[r][-1]["end"])
        else:
            hits[r].append({"start": start, "end": end})
    for w, r in zip(near[0].tolist(), (np.searchsorted(first, near[1], side="right") - 1).tolist()):
        close[r].add(ids[item[w]])
    texts = pa.list_(pa.string())
    return pa.record_batch({
        "segment": pa.array([segment.column("segment")[0].as_py()] * rows, pa.int64()), "row": pa.array(range(rows), pa.int32()),
        "doc_id": doc_ids, "n_words": np.diff(first), "items": pa.array([sorted(x) for x in found], texts),
        "near_items": pa.array([sorted(x) for x in close], texts),
        "hits": pa.array(hits, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))})


def _intersect(keys, term, used, rare_first, window, anchor, row, first, size, reach):
    """Narrow the places of each window's rarest word by its other words, rarest first.

    ``keys`` holds all (word, position) pairs in order. With a reach of 0 a word must
    stand at its own offset, else anywhere within reach, inside the same document.
    Returns the windows that remain and their first word (with a reach: the rarest).
    """
    offset = rare_first[window, 0]
    low, high = first[row], first[row + 1]
    if not reach:
        inside = (anchor - offset >= low) & (anchor - offset + size[window] <= high)
        window, anchor, low, high, offset = (x[inside] for x in (window, anchor, low, high, offset))
    for i in range(1, rare_first.shape[1]):
        if not len(window):
            break
        column = rare_first[window, i]
        lowest = np.maximum(anchor - reach, low) if reach else anchor - offset + column
        highest = np.minimum(anchor + reach, high - 1) if reach else lowest
        list_key = term[window, column] << 32
        at = np.minimum(np.searchsorted(keys, list_key + lowest), len(keys) - 1)
        there = ((keys[at] >= list_key + lowest) & (keys[at] <= list_key + highest)) | ~used[window, column]
        window, anchor, low, high, offset = (x[there] for x in (window, anchor, low, high, offset))
    return window, anchor if reach else anchor - offset
