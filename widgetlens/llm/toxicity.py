"""Toxic words of texts, tagged by a linear-chain conditional random field.

The field has two states, clean and toxic. A word's weight is the sum of learned
weights of its first letters and of the whole word; further weights say how likely one
state follows another. Forward and backward sums give each word's probability of being
toxic, given all words of its chain. A document scores as high as its most toxic word.

Only documents are labelled, so words are labelled from them first: a word of a toxic
document is toxic if it, or how it begins, occurs in more toxic documents than chance
explains and hardly in clean ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widgetlens.llm import words

PREFIXES = (3, 4, 5, 6)  # bytes
SLOTS = 1 << 18  # features; words and beginnings share them by hash
TRAINING_ROWS = (3000, 1000)  # clean and toxic documents to learn from, at most
CHAIN = 64  # words that are worked through one by one, for all texts at a time
STEPS = 40  # of gradient descent
BLOCK = 200_000  # words whose gradients are computed at a time


class Model(NamedTuple):
    weights: np.ndarray  # per feature slot
    bias: float
    moves: np.ndarray  # factor of state j after state i


def _features(found: words.Words) -> np.ndarray:
    """Feature slots of all words: a row for each length of beginning and one for the whole word."""
    columns = [found.prefixes[n] ^ np.uint64(n) for n in PREFIXES] + [found.hash]
    return np.stack([(c % np.uint64(SLOTS)).astype(np.int32) for c in columns])


def _weigh(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The sum of each word's weights, taken row by row to need little memory."""
    total = np.zeros(features.shape[1])
    for row in features:
        total += weights[row]
    return total


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into chains; returns their starts and lengths."""
    counts = np.diff(first)
    n = -(-counts // CHAIN)
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = np.repeat(first[:-1], n) + step * CHAIN
    return start, np.minimum(CHAIN, np.repeat(first[1:], n) - start)


def tag_words(score: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for each word, given all words of its text.

    Each text is one chain, cut into parts that are worked through side by side. What a part
    passes on to its neighbours is put in and the sums are taken again, until nothing changes.
    As words far away hardly count, that is soon.
    """
    (a00, a01), (a10, a11) = moves
    start, length = _chains(first)
    lift = np.exp(np.clip(score, -30, 30))
    joined = np.flatnonzero(~np.isin(start, first))  # parts that go on from the one before
    head, tail = start[joined], start[joined] - 1
    entry, leave = np.ones((2, len(score)))
    while True:
        before, after = _sums(lift, start, length, moves, entry, leave)
        left, right = before[tail], lift[head] * after[head]
        new = (a01 + left * a11) / (a00 + left * a10), (a10 + right * a11) / (a00 + right * a01)
        if all(np.allclose(a, b, rtol=1e-12, atol=0) for a, b in zip(new, (entry[head], leave[tail]))):
            odds = before * after
            return odds / (1 + odds)
        entry[head], leave[tail] = new


def _sums(lift, start, length, moves, entry, leave):
    """Odds of toxic to clean from the words up to each word, and from those after it.

    ``entry`` and ``leave`` hold what comes from outside a chain at its first and last word.
    """
    (a00, a01), (a10, a11) = moves
    before, after = lift * entry, leave.copy()
    longest = int(length.max(initial=0))
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    live = np.searchsorted(-length, -np.arange(longest + 1), side="left")  # chains longer than i
    for i in range(1, longest):
        at = start[: live[i]] + i
        odds = before[at - 1]
        before[at] = lift[at] * (a01 + odds * a11) / (a00 + odds * a10)
    for i in range(longest - 1, 0, -1):
        at = start[: live[i]] + i
        odds = lift[at] * after[at]
        after[at - 1] = (a10 + odds * a11) / (a00 + odds * a01)
    return before, after


def _marginals(score: np.ndarray, start: np.ndarray, length: np.ndarray, moves: np.ndarray):
    """Probability of the toxic state for each word of separate chains, and expected moves between states.

    The forward and backward sums of two states are kept as odds of toxic to clean, so
    no sum can overflow however long a chain is.
    """
    (a00, a01), (a10, a11) = moves
    lift = np.exp(np.clip(score, -30, 30))
    before, after = _sums(lift, start, length, moves, np.ones_like(lift), np.ones_like(lift))
    odds = before * after
    toxic = odds / (1 + odds)
    follows = np.ones(len(score), dtype=bool)
    follows[start] = False
    at = np.flatnonzero(follows)
    left, right = before[at - 1], lift[at] * after[at]
    joint = np.stack([np.full(len(at), a00), a01 * right, a10 * left, a11 * left * right])
    return toxic, (joint / joint.sum(axis=0), at)


def learn(docs: DataFrame, training_rows: tuple[int, int] = TRAINING_ROWS) -> Model:
    """Fit the field on rows with doc_id, text and toxic (0 or 1).

    Uses whole texts, at most as many of each label as ``training_rows`` says: those
    whose doc_id has the smallest hash. Without examples of both labels nothing is toxic.
    """
    docs = docs.where("toxic in (0, 1) and text is not null and doc_id is not null")
    order = F.xxhash64("doc_id")
    last = _smallest(docs.select("toxic", order.alias("order")), training_rows).groupBy("toxic").agg(F.max("order").alias("last")).collect()
    weights = np.zeros(SLOTS, dtype=np.float32)
    if len(last) < 2:
        return Model(weights, -12.0, np.ones((2, 2)))
    chosen = F.lit(False)
    for row in last:
        chosen = chosen | ((F.col("toxic") == row["toxic"]) & (order <= row["last"]))
    sample = docs.where(chosen).select("text", F.col("toxic").cast("int").alias("toxic"), order.alias("order")).toArrow().sort_by("order")
    sample = sample.take(np.flatnonzero(_first_copies(words.split(sample["text"], words.ALNUM))))
    found = words.split(sample["text"], words.ALNUM, PREFIXES)
    features, label = _features(found), sample["toxic"].to_numpy()
    doc = np.repeat(np.arange(len(label)), np.diff(found.first))
    tags = _word_labels(features, doc, label, found.first)
    start, length = _chains(found.first)
    del found, sample, doc

    grown = np.zeros(SLOTS)  # squared gradients so far: often-seen features take smaller steps
    bias, moves, moved = -4.0, np.zeros((2, 2)), np.full((2, 2), 1e-6)
    weights = np.zeros(SLOTS)
    cuts = np.unique(np.append(np.searchsorted(start, np.arange(0, len(tags), BLOCK)), len(start)))
    for _ in range(STEPS):
        slope, turns = -0.01 * weights, -0.01 * moves
        for a, b in zip(cuts, cuts[1:]):
            part = slice(start[a], start[b - 1] + length[b - 1])
            own, tag = features[:, part], tags[part]
            toxic, (joint, at) = _marginals(_weigh(weights, own) + bias, start[a:b] - start[a], length[a:b], np.exp(moves))
            for row in own:
                slope += np.bincount(row, tag - toxic, SLOTS)
            turns += (np.bincount(2 * tag[at - 1] + tag[at], minlength=4) - joint.sum(axis=1)).reshape(2, 2)
        grown += slope**2
        weights += 0.5 * slope / np.sqrt(grown + 1e-6)
        moved += turns**2
        moves += 0.2 * turns / np.sqrt(moved)
    return Model(weights.astype(np.float32), bias, np.exp(moves))


def _smallest(rows: DataFrame, counts: tuple[int, int]) -> DataFrame:
    """The rows of each label with the smallest order; each partition passes on no more than are wanted."""
    clean, toxic = (rows.where(F.col("toxic") == label).orderBy("order").limit(n) for label, n in enumerate(counts))
    return clean.union(toxic)


def _first_copies(found: words.Words, tries: int = 16) -> np.ndarray:
    """Marks texts unlike all before them; copies would make each of their words look typical.

    Texts count as alike if any of ``tries`` random choices of a four-word run is the same in both.
    """
    runs, bounds = words.shingles(found, 4)
    some = np.flatnonzero(np.diff(bounds))
    keep = np.zeros(len(bounds) - 1, dtype=bool)
    keep[some] = True
    for i in range(tries if len(some) else 0):
        least = np.minimum.reduceat(words.mix(runs + np.uint64(i)), bounds[:-1][some])
        again = np.ones(len(some), dtype=bool)
        again[np.unique(least, return_index=True)[1]] = False
        keep[some[again]] = False
    return keep


def _word_labels(features: np.ndarray, doc: np.ndarray, label: np.ndarray, first: np.ndarray, block: int = 200) -> np.ndarray:
    """1 for each word of a toxic document with a feature that marks toxic documents.

    Such a feature is at least 20 times as common in them, and in so many that among all
    features none would be by chance.
    """
    inside, outside = np.zeros((2, SLOTS), dtype=np.int64)
    for at in range(0, len(label), block):  # each document counts a feature once
        part = slice(first[at], first[min(at + block, len(label))])
        seen = np.unique(doc[part].astype(np.int64) * SLOTS + features[:, part])
        toxic = label[seen // SLOTS] == 1
        inside += np.bincount(seen[toxic] % SLOTS, minlength=SLOTS)
        outside += np.bincount(seen[~toxic] % SLOTS, minlength=SLOTS)
    share = label.mean()
    marks = inside >= np.log(SLOTS) / -np.log(share)
    marks &= inside * (1 - share) >= 20 * outside * share
    return (marks[features].any(axis=0) & (label[doc] == 1)).astype(np.int64)


def score(docs: DataFrame, model: Model, tagged_from: float = 0.5, carry: tuple[str, ...] = ()) -> DataFrame:
    """Toxicity of each text: doc_id, score (0 to 1) and the spans of its toxic words.

    Spans are character ranges, end exclusive, of words with a probability of
    ``tagged_from`` or more; neighbours are one span. Null texts and texts without words
    score 0. Returns a row for each input row, with the columns named in ``carry``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct({"start": pa.int64(), "end": pa.int64()})

    def tag(batches):
        weights, bias, moves = shared.value
        for block in words.blocks(batches, "text"):
            found = words.split(block.column("text"), words.ALNUM, PREFIXES)
            each = _weigh(weights, _features(found)) + bias
            toxic = tag_words(each, found.first, moves)
            most = np.zeros(block.num_rows)
            some = np.diff(found.first) > 0
            if some.any():
                most[some] = np.maximum.reduceat(toxic, found.first[:-1][some])
            spans = [[] for _ in range(block.num_rows)]
            marked = np.flatnonzero(toxic >= tagged_from)
            chars = words.char_positions(found.data) if len(marked) else None
            previous = None
            for i, row in zip(marked.tolist(), (np.searchsorted(found.first, marked, side="right") - 1).tolist()):
                zero = chars[found.offsets[row]]
                if previous == (row, i - 1):
                    spans[row][-1]["end"] = int(chars[found.end[i]] - zero)
                else:
                    spans[row].append({"start": int(chars[found.start[i]] - zero), "end": int(chars[found.end[i]] - zero)})
                previous = (row, i)
            yield pa.record_batch({"doc_id": block.column("doc_id"), "score": most, "spans": pa.array(spans, pa.list_(span)),
                                   **{c: block.column(c) for c in carry}})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       *[c for c in carry if c != "text"])
    result = StructType.fromDDL("doc_id long, score double, spans array<struct<start: long, end: long>>")
    return rows.mapInArrow(tag, StructType([*result, *[rows.schema[c] for c in carry]]))
