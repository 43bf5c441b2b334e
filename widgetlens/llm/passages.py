"""Passages that documents share, word for word or nearly so.

Seeds are runs of K words, taken at every place of every text. Where two documents hold a
seed, and most words before or after it agree too, they match. Matches of two documents are
chained in the order of both texts, and along the best chains the words themselves are
aligned, which gives a passage its exact ends.

A seed that few places hold is matched with all earlier ones. One that many hold is matched
with the first of them, with places where the words around it are the same, and with the
first that begins the same whole passage. So no unchanged passage is missed, however many
documents hold parts of it. For edited ones, a common seed is matched once more together
with the last such seed within the length of a passage: documents that hold both share most
of a passage, not just a phrase or a short quotation. So the work stays in proportion to the
input: a passage in a million documents gives a few million pairs, not all.
"""

from __future__ import annotations

import functools
import itertools
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.llm import words
from widgetlens.session import checkpointed, work_dir

K = 4  # words of a seed: what is left between changes of every fifth word
RATE = 5  # within long equal parts, one match in so many words says enough
FEWEST = 5  # seeds that a passage shares; 50 words with every fifth one changed have ten
FEW = 4  # places of a seed that are matched with each other
NEAR = 4  # words on either side of a seed that are compared
GAP_COST = 0.05  # of a word between two matches, in either text
LONGEST_GAP = 40  # words
MARGIN = 64  # words beyond a chain that alignment sees at each end; cut points are multiples of it
DROP = 12  # alignment ends where its score has fallen this much: a word adds 1, a different one takes 2

PART_BITS = 11  # seeds are dealt into so many parts, as a power of two

MATCH = "doc_id long, other_id long, at int, other_at int, sure boolean"
SEED = "doc_id long, seed long, at int"
CHAIN = "doc_id long, other_id long, at array<int>, other_at array<int>, inner boolean"
PASSAGE = ("doc_id long, start int, end int, other_id long, other_start int, other_end int, n_same int")


def shared_passages(docs: DataFrame, min_words: int = 50, min_same: float = 0.8) -> DataFrame:
    """Passages of ``min_words`` or more words that a document shares with an earlier one.

    ``docs`` needs doc_id and text. Words are runs of letters, digits and non-ASCII
    characters, with A-Z as a-z. Returns a row for each passage of a document: doc_id,
    start and end (word numbers, end exclusive), the document with a smaller doc_id that it
    was matched with, the place there, and n_same, the words that are equal in both. At
    least ``min_same`` of a passage's words are. A passage is listed if at least half of
    ``min_words`` words of it lie outside those listed before it.

    Documents without shared passages are in neither column. Null, empty and short texts
    share nothing. Rows that repeat a doc_id are one document, with the smallest text. Rows
    without doc_id are left out.
    """
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chains = checkpointed(_chains(_matches(docs, min_words), min_words))
    codes = _codes(docs)
    outer = checkpointed(_passages(codes, chains.where("not inner"), min_words, min_same))
    # Most chains lie within larger ones of other documents, and matter only where those gave no passage.
    listed = outer.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("listed"))
    slack = min_words // 4
    lies_in = lambda at: F.exists("listed", lambda p: (at >= p["start"] - slack) & (at + K <= p["end"] + slack))
    inner = chains.where("inner").join(listed, "doc_id", "left").where(
        F.col("listed").isNull() | F.exists("at", lambda at: ~lies_in(at))).drop("listed")
    found = outer.union(_passages(codes, inner, min_words, min_same))
    # Parts of one passage can have different first holders; the holder of the longest stands for them.
    longer = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "other_id", "other_start").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("reached", F.max("end").over(longer))
    added = F.col("end") - F.greatest("start", "reached")
    return found.where(F.col("reached").isNull() | (added * 2 >= min_words)).drop("reached")


def _passages(codes: DataFrame, chains: DataFrame, min_words: int, min_same: float) -> DataFrame:
    """The passages around chains, from an alignment of the words of both texts."""
    low = lambda c: F.greatest(F.floor((F.array_min(c) - MARGIN) / MARGIN) * MARGIN, F.lit(0)).cast("int")
    high = lambda c: (F.ceil((F.array_max(c) + K + MARGIN) / MARGIN) * MARGIN).cast("int")
    chains = chains.select("doc_id", "other_id", "at", "other_at", low("at").alias("low"), high("at").alias("high"),
                           low("other_at").alias("other_low"), high("other_at").alias("other_high"))
    # Chains of many documents with one passage need the same few cuts of its first holder.
    cuts = chains.select("doc_id", "low", "high").union(chains.select("other_id", "other_low", "other_high")).distinct()
    held = checkpointed(cuts.join(codes, "doc_id").select(
        "doc_id", "low", "high", F.expr("substring(words, 2 * low + 1, 2 * (high - low))").alias("words")))
    both = (chains.join(held, ["doc_id", "low", "high"])
            .join(held.toDF("other_id", "other_low", "other_high", "other_words"), ["other_id", "other_low", "other_high"]))
    return _aligned(both, min_words, min_same)


def _places(docs: DataFrame, min_words: int) -> DataFrame:
    """The seeds at all places of all texts, as a row of arrays for each block of texts and part of the seeds.

    Two bits of each of the words around a seed go with it, and a hash of the ``min_words`` words that begin there.
    """

    def pick(batches):
        for block in words.blocks(batches, "text", 4 << 20):
            # Arrays of fewer words stay in the processor's cache.
            found = [_seeds(small, min_words) for small in words.blocks([block], "text", 256 << 10)]
            runs, near, window, doc, at = (np.concatenate(c) for c in zip(*found))
            part = (runs >> np.uint64(64 - PART_BITS)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            columns = runs.astype(np.uint32)[order], near[order], window[order], doc[order], at[order]
            part = part[order].astype(np.int32)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            yield pa.record_batch([pa.array(part[cuts]), *_packed(columns, cuts)], names=["part", "seed", "near", "window", "doc_id", "at"])

    return docs.mapInArrow(pick, "part int, seed binary, near binary, window binary, doc_id binary, at binary")


def _seeds(block: pa.RecordBatch, min_words: int) -> tuple[np.ndarray, ...]:
    """For each seed of some texts: its hash, the words around it, the passage that begins there, document and place."""
    found = words.split(block.column("text"), words.ALNUM)
    runs, bounds = words.shingles(found, K)
    row = np.repeat(np.arange(block.num_rows), np.diff(bounds))
    at = np.arange(len(runs)) - bounds[row]
    first, end = found.first[row], found.first[row + 1]
    window = np.where(first + at + min_words <= end, _longer_runs(runs, min_words) >> np.uint64(48), 0).astype(np.uint16)
    columns = runs, _around(found)[first + at], window, block.column("doc_id").to_numpy()[row], at.astype(np.int32)
    whole = end - first >= K
    return tuple(c[whole] for c in columns)


def _around(found: words.Words) -> np.ndarray:
    """Two bits of each of the NEAR words before the seed at each word, and of those after it; 0 beyond the text."""
    size = np.diff(found.first)
    behind = np.arange(len(found.hash)) - np.repeat(found.first[:-1], size)
    ahead = np.repeat(size, size) - behind
    pad = np.zeros(K + NEAR, np.uint16)
    bits = np.concatenate([pad, (found.hash >> np.uint64(62)).astype(np.uint16), pad])
    near = np.zeros(len(behind), np.uint16)
    for step in [*range(-NEAR, 0), *range(K, K + NEAR)]:
        there = behind >= -step if step < 0 else ahead > step
        near = (near << np.uint16(2)) | bits[len(pad) + step :][: len(near)] * there
    return near


def _longer_runs(runs: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` words from those of K words; runs beyond the end of a text have no meaning."""
    now = K
    while now < size:
        step = min(now, size - now)
        runs = words.mix(words.mix(runs) + np.concatenate([runs[step:], runs[:step]]))
        now += step
    return runs


def _packed(columns: tuple[np.ndarray, ...], cuts: np.ndarray) -> list[pa.Array]:
    """Numbers between cuts with their first bytes together, then their second ones and so on, which compresses well."""
    bounds = np.append(cuts, len(columns[0]))
    size = np.repeat(np.diff(bounds), np.diff(bounds))
    begin = np.repeat(cuts, np.diff(bounds))
    out = []
    for column in columns:
        raw = np.ascontiguousarray(column).view(np.uint8).reshape(len(column), column.itemsize)
        place = np.arange(len(column)) + begin * (column.itemsize - 1)
        data = np.empty(raw.size, np.uint8)
        for i in range(column.itemsize):
            data[place] = raw[:, i]
            place += size
        offsets = (bounds * column.itemsize).astype(np.int32)
        out.append(pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
    return out


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(v, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for v in column.to_pylist()])


def _matches(docs: DataFrame, min_words: int) -> DataFrame:
    """Places of two documents that share a seed and most words on one side of it."""
    # Written as columns, which take a fraction of the room of checkpointed rows.
    path = os.path.join(work_dir(docs.sparkSession, "passages"), f"matches-{uuid.uuid4().hex}")
    _places(docs, min_words).groupBy("part").applyInArrow(_matched, f"{MATCH}, seed long").write.parquet(path)
    found = docs.sparkSession.read.schema(f"{MATCH}, seed long").parquet(path)
    few_spans, many_spans = _by_frequency(_spans(found.where("other_id is null").select("doc_id", "seed", "at"), min_words * 4 // 5))
    found = found.where("other_id is not null").drop("seed")
    return functools.reduce(DataFrame.union, [found, _with_earlier(few_spans), _with_first(many_spans)])


def _matched(part: pa.Table) -> pa.Table:
    """Matches at all places of some seeds, and the places of common seeds that are to be joined to others.

    A seed that more than FEW places hold is also matched together with the words around it,
    and with the whole passage that begins with it. So an unchanged passage
    meets its first holder, however many documents hold parts of it.
    """
    kinds = {"seed": np.uint32, "near": np.uint16, "window": np.uint16, "doc_id": np.int64, "at": np.int32}
    seed, near, window, doc, at = (_unpacked(part.column(name), kind) for name, kind in kinds.items())
    order = np.argsort(seed, kind="stable")
    same = np.diff(seed[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((at[order], doc[order], seed[order]))]
    seed, near, window, doc, at = (c[order] for c in (seed, near, window, doc, at))
    key = seed.astype(np.uint64) << np.uint64(32)
    _, number, places = np.unique(seed, return_inverse=True, return_counts=True)
    common = np.flatnonzero(places[number] > FEW)
    pairs = [_partners(key)]
    for context in (near, (near & np.uint32(0xFF)) << np.uint32(16) | window):
        pairs.append(common[_partners(key[common] | context[common])])
    one, other = np.concatenate(pairs, axis=1)
    kept = (doc[other] < doc[one]) & _agree(near[one], near[other])
    one, other = np.divmod(np.unique(one[kept] * len(doc) + other[kept]), max(len(doc), 1))
    # Where a whole passage is the same in both texts, its beginning and every few words of the rest are enough.
    sure = (window[one] == window[other]) & (window[one] > 0)
    within = sure & (near[one] >> 8 == near[other] >> 8) & (at[other] >= NEAR)
    kept = ~within | (at[one] % RATE == 0)
    joined = np.setdiff1d(common, one[sure])
    one, other, sure = one[kept], other[kept], sure[kept]
    whole = (np.int64(part.column("part")[0].as_py()) << 32) + seed[joined].astype(np.int64)
    matches = pa.table({"doc_id": doc[one], "other_id": doc[other], "at": at[one], "other_at": at[other], "sure": sure})
    places = pa.table({"doc_id": doc[joined], "at": at[joined], "seed": whole})
    return pa.concat_tables([matches, places], promote_options="default")


def _partners(key: np.ndarray) -> np.ndarray:
    """Pairs of each place with all earlier ones of its key, or with the first where more than FEW have it."""
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order][:1]))
    size = np.diff(first, append=len(key))
    start, size = np.repeat(first, size), np.repeat(size, size)
    back = np.arange(len(key)) - start
    pairs = [np.stack([order[i], order[start[i]]]) for i in [np.flatnonzero((size > FEW) & (back > 0))]]
    for step in range(1, FEW):
        i = np.flatnonzero((size <= FEW) & (back >= step))
        pairs.append(np.stack([order[i], order[i - step]]))
    return np.concatenate(pairs, axis=1)


def _agree(near: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether all words but one agree before a seed or after it."""
    differ = near ^ other
    differ |= differ >> 1  # the lower of a word's two bits becomes 1 if either is
    return (np.bitwise_count(differ & 0x5500) <= 1) | (np.bitwise_count(differ & 0x55) <= 1)


def _by_frequency(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seeds that FEW places or less hold, and those that more do; seeds of one place are left out."""
    places = seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1")
    repeated = checkpointed(seeds.join(places, "seed").select("doc_id", "seed", "at", (F.col("n") <= FEW).alias("few")))
    return repeated.where("few").drop("few"), repeated.where("not few").drop("few")


def _spans(seeds: DataFrame, reach: int) -> DataFrame:
    """Each seed joined to the last one up to ``reach`` words behind it, as a seed of its own."""

    def join(batches):
        for group in _groups(batches):
            doc, seed, at = (group.column(i).to_numpy() for i in range(3))
            place = (np.cumsum(np.diff(doc, prepend=doc[:1]) != 0) << 32) + at
            last = np.searchsorted(place, place + reach, side="right") - 1
            wide = np.flatnonzero(place[last] - place >= reach // 2)
            both = words.mix(words.mix(seed[wide].view(np.uint64)) + seed[last[wide]].view(np.uint64))
            yield pa.record_batch({"doc_id": doc[wide], "seed": both.view(np.int64), "at": at[wide]})

    return seeds.repartition("doc_id").sortWithinPartitions("doc_id", "at").mapInArrow(join, SEED)


def _with_earlier(seeds: DataFrame) -> DataFrame:
    """Each place of a seed with all its places in earlier documents."""
    return _as_matches(seeds.join(seeds.toDF("other_id", "seed", "other_at"), "seed"))


def _with_first(seeds: DataFrame) -> DataFrame:
    """Each place of a seed with its first place in the first document that holds it."""
    first = seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    return _as_matches(seeds.join(first.select("seed", F.col("first.doc_id").alias("other_id"), F.col("first.at").alias("other_at")), "seed"))


def _as_matches(pairs: DataFrame) -> DataFrame:
    return pairs.where("other_id < doc_id").select("doc_id", "other_id", "at", "other_at", F.lit(False).alias("sure"))


def _chains(matches: DataFrame, min_words: int) -> DataFrame:
    """Chains of each document with each other one; ``inner`` marks those that a passage around a larger one may cover."""

    def chain(batches):
        for group in _groups(batches):
            doc, other, at, other_at = _thinned(*(group.column(i).to_numpy() for i in range(5)), min_words)
            cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(other) != 0)) + 1
            rows = []
            for a, b in zip([0, *cuts], [*cuts, len(doc)] if len(doc) else []):
                for x, y in best_chains(at[a:b].tolist(), other_at[a:b].tolist()):
                    rows.append((int(doc[a]), int(other[a]), x, y))
            within = [i for _, own in itertools.groupby(rows, lambda row: row[0]) for i in _within_larger([row[2] for row in own], min_words)]
            columns = [*(list(zip(*rows)) or [[]] * 4), within]
            kinds = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.bool_()
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "other_id", "at", "other_at", "inner"])

    return matches.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(chain, CHAIN)


def _thinned(doc: np.ndarray, other: np.ndarray, at: np.ndarray, other_at: np.ndarray, sure: np.ndarray, reach: int) -> list[np.ndarray]:
    """Matches in order, without those that have too few others within ``reach`` words, and without most within a run of equal words.

    The ends of a run and one place in RATE stay.
    """
    order = np.lexsort((~sure, at, at - other_at, other, doc))
    columns = [c[order] for c in (doc, other, at, other_at)]
    step = [np.diff(c, prepend=c[:1] - 1) for c in columns]
    new = (step[0] != 0) | (step[1] != 0) | (step[2] != 0) | (step[3] != 0)
    doc, other, at, other_at, sure = (c[new] for c in (*columns, sure[order]))
    pair = np.cumsum((np.diff(doc, prepend=doc[:1]) != 0) | (np.diff(other, prepend=other[:1]) != 0))
    place = (pair << 32) + at
    order = np.argsort(place)
    number = np.append(0, np.cumsum(np.where(sure, FEWEST, 1)[order]))
    upto = lambda end, side: number[np.searchsorted(place[order], end, side=side)]
    enough = upto(place + reach, "right") - upto(place - reach, "left") >= FEWEST
    next_to = (np.diff(pair) == 0) & (np.diff(at) == 1) & (np.diff(other_at) == 1)
    inside = np.append(next_to, False)[: len(pair)] & np.append(False, next_to)[: len(pair)]
    kept = np.flatnonzero(enough & (~inside | (at % RATE == 0)))
    kept = kept[np.lexsort((other_at[kept], at[kept], pair[kept]))]
    return [c[kept] for c in (doc, other, at, other_at)]


def _within_larger(chains: list[list[int]], min_words: int) -> list[bool]:
    """Marks chains of one document that lie within ``min_words`` of chains with more matches, but for a few words."""
    covered = np.zeros(max(at[-1] for at in chains) + K + min_words, bool)
    out = [False] * len(chains)
    for i in sorted(range(len(chains)), key=lambda i: -len(chains[i])):
        start, end = chains[i][0], chains[i][-1] + K
        shared = int(np.count_nonzero(covered[start:end]))
        out[i] = shared > 0 and end - start - shared <= min_words // 4
        if not out[i]:
            covered[max(start - min_words, 0) : end + min_words] = True
    return out


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of a sorted partition, cut only between documents."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        same = rows.column(0).to_numpy() == rows.column(0)[-1].as_py() if rows.num_rows else np.ones(0, bool)
        last = len(same) - int(same.sum())
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held is not None and held.num_rows:
        yield held


def best_chains(at: list[int], other_at: list[int]) -> list[tuple[list[int], list[int]]]:
    """Chains of matches that follow each other in both texts, best first, without common matches.

    A chain scores K for each match less GAP_COST for each word between matches in either
    text. The cost is a difference of a term for each match, so the best predecessor is the
    largest sum among matches before it in the other text, which a Fenwick tree keeps.
    ``at`` must be ascending.
    """
    ranks = {y: i + 1 for i, y in enumerate(sorted(set(other_at)))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    score, before, waiting = [], [], []
    for i, (x, y) in enumerate(zip(at, other_at)):
        while waiting and at[waiting[0]] < x:  # matches at the same place cannot follow each other
            j = waiting.pop(0)
            entry, r = (score[j] + GAP_COST * (at[j] + other_at[j]), j), ranks[other_at[j]]
            while r < len(tree):
                if entry > tree[r]:
                    tree[r] = entry
                r += r & -r
        best, r = (float("-inf"), -1), ranks[y] - 1
        while r:
            if tree[r] > best:
                best = tree[r]
            r -= r & -r
        gain = best[0] - GAP_COST * (x + y)
        score.append(K + max(gain, 0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(i)
    used, out = [False] * len(at), []
    for i in sorted(range(len(at)), key=lambda i: -score[i]):
        steps = []
        while i >= 0 and not used[i]:
            used[i] = True
            if steps and max(at[steps[-1]] - at[i], other_at[steps[-1]] - other_at[i]) > LONGEST_GAP + K:
                out.append(([at[j] for j in steps[::-1]], [other_at[j] for j in steps[::-1]]))
                steps = []
            steps.append(i)
            i = before[i]
        if steps:
            out.append(([at[j] for j in steps[::-1]], [other_at[j] for j in steps[::-1]]))
    return out


def _codes(docs: DataFrame) -> DataFrame:
    """The words of each document as 16 bits each, which tell words at one place apart and take less room than texts."""

    def encode(batches):
        for block in words.blocks(batches, "text", 512 << 10):
            found = words.split(block.column("text"), words.ALNUM)
            own = (found.hash >> np.uint64(48)).astype(np.uint16)
            texts = [own[a:b].tobytes() for a, b in itertools.pairwise(found.first)]
            yield pa.record_batch({"doc_id": block.column("doc_id"), "words": pa.array(texts, pa.binary())})

    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.groupBy("doc_id").agg(F.min("text").alias("text"))
    return docs.mapInArrow(encode, "doc_id long, words binary")


def _aligned(chains: DataFrame, min_words: int, min_same: float) -> DataFrame:
    def align(batches):
        for block in words.blocks(batches, "words"):
            start, end, other_start, other_end, same = align_chains(block)
            kept = (end - start >= min_words) & (other_end - other_start >= min_words) & (same >= min_same * (end - start))
            doc, other = (block.column(name).to_numpy() for name in ("doc_id", "other_id"))
            columns = {"doc_id": doc, "start": start, "end": end, "other_id": other, "other_start": other_start, "other_end": other_end, "n_same": same}
            yield pa.record_batch({name: c[kept] if name in ("doc_id", "other_id") else c[kept].astype(np.int32) for name, c in columns.items()})

    return chains.mapInArrow(align, PASSAGE)


def align_chains(chains: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Extents of the passages around chains in both texts, and how many of their words are equal.

    Between two matches the words are paired from the left up to where most agree, and from
    the right from there on. Beyond the ends, words are paired as long as enough agree. All
    chains are aligned together, as a call for each gap of each chain takes far longer. A
    chain that reaches beyond its words has no extent.
    """
    size = pc.list_value_length(chains.column("at")).to_numpy()
    last = np.cumsum(size) - 1
    first = last - size + 1
    a, at, low, high, shift = _placed(chains, "", size)
    b, other_at, other_low, other_high, other_shift = _placed(chains, "other_", size)
    whole = (at[last] + K <= high) & (other_at[last] + K <= other_high)
    follows = np.repeat(whole, size)
    follows[first] = False
    follows = np.flatnonzero(follows)
    x, y, next_x, next_y = at[follows - 1] + K, other_at[follows - 1] + K, at[follows], other_at[follows]
    gap = np.minimum(next_x - x, next_y - y)  # below 0 if the matches overlap
    added = np.zeros(len(at), np.int64)
    added[first] = K
    added[follows] = K + np.minimum(gap, 0)
    wide = np.flatnonzero(gap > 0)
    x, y, next_x, next_y, gap = (c[wide] for c in (x, y, next_x, next_y, gap))
    added[follows[wide]] += _most_equal(a, b, x, y, next_x - gap, next_y - gap, gap)
    same = np.add.reduceat(added, first) if len(first) else added
    x, y = at[last] + K, other_at[last] + K
    more, equal = _extents(a, b, x, y, np.where(whole, np.minimum(high - x, other_high - y), 0), 1)
    x, y = at[first], other_at[first]
    less, before = _extents(a, b, x - 1, y - 1, np.where(whole, np.minimum(x - low, y - other_low), 0), -1)
    start, other_start = x - less - shift, y - less - other_shift
    end, other_end = at[last] + K + more - shift, other_at[last] + K + more - other_shift
    return start, np.where(whole, end, start), other_start, np.where(whole, other_end, other_start), same + equal + before


def _placed(chains: pa.RecordBatch, side: str, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One side's words in one array; there, the places of matches, the bounds of each chain's words, and what to take off for places in the text."""
    held = chains.column(f"{side}words")
    high = np.cumsum(pc.binary_length(held).to_numpy().astype(np.int64) // 2)
    low = np.append(0, high)[:-1]
    shift = low - chains.column(f"{side}low").to_numpy()
    at = chains.column(f"{side}at").flatten().to_numpy() + np.repeat(shift, size)
    return np.frombuffer(b"".join(held.to_pylist()), np.uint16), at, low, high, shift


def _most_equal(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, right_x: np.ndarray, right_y: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Equal words of each gap, paired from its left up to the best place and from its right after it."""
    begin = np.cumsum(size) - size
    step = np.arange(size.sum()) - np.repeat(begin, size)
    left, right = (a[np.repeat(i, size) + step] == b[np.repeat(j, size) + step] for i, j in ((x, y), (right_x, right_y)))
    if not len(step):
        return begin
    gain = np.cumsum(left.astype(np.int64) - right)
    before = np.append(0, gain)[begin]
    return np.add.reduceat(right.astype(np.int64), begin) + np.maximum(np.maximum.reduceat(gain, begin) - before, 0)


def _extents(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, size: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """How far two texts agree from places x and y on, within ``size`` words: lengths and equal words."""
    ahead = np.arange(size.max(initial=0))
    if not len(ahead):
        return np.zeros_like(size), np.zeros_like(size)
    equal = a.take(x[:, None] + step * ahead, mode="clip") == b.take(y[:, None] + step * ahead, mode="clip")
    equal &= ahead < size[:, None]
    score = np.cumsum(np.where(equal, np.int32(1), np.int32(-2)), axis=1, dtype=np.int32)
    fallen = np.maximum(np.maximum.accumulate(score, axis=1), 0) - score >= DROP
    score[np.logical_or.accumulate(fallen, axis=1)] = 0
    best = score.max(axis=1).astype(np.int64)
    length = np.where(best > 0, score.argmax(axis=1) + 1, 0)
    return length, (best + 2 * length) // 3
