"""Near-duplicate embeddings through an inverted file with product quantisation.

Vectors are sorted into the lists of coarse centroids. What remains of a vector beyond
its centroid is cut into subspaces, each coded by its nearest codeword. A vector is
compared with the codes of its own list and of lists whose border is near, by summing
distances from small tables. Only where the sum leaves room for a near duplicate is
the cosine computed from the vectors themselves.

A code's own error is stored with it. A sum that exceeds the radius of near duplicates
by more than this error rules a pair out for certain, so the codes lose no pair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widgetlens.llm.links import components
from widgetlens.session import checkpointed

SAMPLE = 20_000  # vectors that centroids and codewords are fitted on, at most
LIST_SIZE = 2_000  # vectors for each coarse centroid; their number is limited to a tenth of the sample
SUBSPACES, CODEWORDS = 8, 64
BLOCK = 1_000  # vectors that a task compares with as many others at a time

# Lists are probed whose border is at most this part of the near-duplicate radius away. A near
# duplicate in another list lies beyond the border, so with the whole radius none is missed.
PROBE = 1.0


class Quantiser(NamedTuple):
    centroids: np.ndarray  # list x dimension
    codewords: np.ndarray  # subspace x codeword x part of the dimensions


def _clusters(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)
        counts = np.bincount(own, minlength=k)
        for d in range(points.shape[1]):
            sums = np.bincount(own, points[:, d], k)
            centres[:, d] = np.where(counts > 0, sums / np.maximum(counts, 1), centres[:, d])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _parts(vectors: np.ndarray) -> np.ndarray:
    """Vectors cut into subspaces: subspace x vector x part."""
    return vectors.reshape(len(vectors), SUBSPACES, -1).transpose(1, 0, 2)


def _unit(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one, in double precision, filled up with zeros to a common width."""
    offsets, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < offsets[:, None]] = values
    largest = abs(out).max(axis=1, keepdims=True)  # so that squares can neither overflow nor vanish
    out /= np.where(largest > 0, largest, 1)
    return out / np.maximum(np.sqrt((out**2).sum(axis=1, keepdims=True)), 1e-300)


def fit(items: DataFrame, width: int, count: int) -> Quantiser:
    """Fit centroids and codewords on at most SAMPLE vectors, those with the smallest hash of their id."""
    sample = items.select("item", "embedding").orderBy(F.xxhash64("item")).limit(SAMPLE).toArrow()
    points = _unit(sample["embedding"].combine_chunks(), width)
    centroids = _clusters(points, int(min(max(count // LIST_SIZE, 1), max(len(points) // 10, 1))))
    rest = _parts(points - centroids[_nearest(points, centroids)])
    return Quantiser(centroids, np.stack([_clusters(part, CODEWORDS) for part in rest]))


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.98, probe: float = PROBE) -> DataFrame:
    """Link vectors of equal label whose cosine is ``min_cosine`` or more.

    ``vectors`` needs vec_id, embedding and label. Returns a row for each vec_id: n_links
    (other vectors linked directly), component_id (the smallest vec_id that links reach,
    its own included) and kept (whether that is its own).

    Vectors with a null label, without components, with only zeros, or with null or
    non-finite components link with nothing, nor do vectors of different length. Of rows
    that repeat a vec_id the smallest by label and vector counts. Rows without vec_id are
    left out.
    """
    vectors = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    vectors = vectors.select("vec_id", "v.label", F.col("v.embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    vectors = checkpointed(vectors.withColumn("usable", F.coalesce(usable, F.lit(False))))
    same = ["label", "hash_a", "hash_b"]
    hashed = vectors.where("usable").withColumns({"hash_a": F.xxhash64("embedding"), "hash_b": F.xxhash64(F.lit(1), "embedding")})
    # Equal vectors are compared once.
    items = checkpointed(hashed.groupBy(*same).agg(
        F.min("vec_id").alias("item"), F.count("vec_id").alias("copies"), F.first("embedding").alias("embedding")))
    count, width = items.agg(F.count("item"), F.max(F.size("embedding"))).first()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not count:
        return alone.withColumn("kept", F.lit(True))
    width = -(-width // SUBSPACES) * SUBSPACES
    found = checkpointed(_compared(items, fit(items, width, count), width, min_cosine, probe))
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("item").alias("a"), F.col("root").alias("b")))
    members = (hashed.select("vec_id", *same).join(items.select(*same, "item", "copies"), same)
               .join(links, "item", "left").join(groups.withColumnRenamed("node", "item"), "item", "left")
               .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "item").alias("c")))
    return alone.join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n", "n_links").alias("n_links"), F.coalesce("c", "component_id").alias("component_id"),
        (F.coalesce("c", "component_id") == F.col("vec_id")).alias("kept"))


def _compared(items: DataFrame, quantiser: Quantiser, width: int, min_cosine: float, probe: float) -> DataFrame:
    """Links of each item within pairs of blocks: item, links (copies included) and root.

    Items of a pair of blocks have the same root if links inside the pair connect them.
    """
    shared = items.sparkSession.sparkContext.broadcast(quantiser)
    radius = np.sqrt(2 - 2 * min_cosine) + 1e-9

    def place(batches):
        """Each item in its own list, and as a visitor in later lists whose border is near."""
        centroids, codewords = shared.value
        apart = np.sqrt(np.maximum(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2), 1e-18))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                points = _unit(block.column("embedding"), width)
                far = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
                own = far.argmin(axis=1)
                border = (far - far[np.arange(len(own)), own][:, None]) / (2 * apart[own])
                near = (border <= probe * radius) & (np.arange(len(centroids)) > own[:, None])
                row, there = np.nonzero(near)
                rest = _parts(points - centroids[own])
                codes = np.stack([_nearest(part, words) for part, words in zip(rest, codewords)])
                error = np.sqrt(sum(((part - words[code]) ** 2).sum(axis=1) for part, words, code in zip(rest, codewords, codes)))
                take = np.concatenate([np.arange(len(own)), row])
                packed = [c.tobytes() for c in codes.T.astype(np.uint8)]
                yield pa.record_batch({
                    "label": block.column("label").take(take), "size": block.column("size").take(take),
                    "list": pa.array(np.concatenate([own, there]), pa.int32()), "visits": np.arange(len(take)) >= len(own),
                    "item": block.column("item").take(take), "copies": block.column("copies").take(take),
                    "code": pa.array(packed, pa.binary()).take(take), "error": error[take],
                    "embedding": block.column("embedding").take(take)})

    label = items.schema["label"].dataType.simpleString()
    placed = checkpointed(items.select("label", F.size("embedding").alias("size"), "item", "copies", "embedding").mapInArrow(
        place, f"label {label}, size int, list int, visits boolean, item long, copies long, code binary, error double, embedding array<double>"))
    lists = ["label", "size", "list"]
    # Long lists are cut into blocks, so that no task holds a whole list.
    sizes = placed.groupBy(*lists, "visits").agg(F.ceil(F.count("item") / BLOCK).alias("blocks"))
    blocks = (placed.join(sizes, [*lists, "visits"])
              .groupBy(*lists, "visits", F.pmod(F.xxhash64("item"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct("item", "copies", "code", "error", "embedding")).alias("held")))
    blocks = checkpointed(blocks)
    others = blocks.where("not visits").select(*lists, F.col("block").alias("other_block"), F.col("held").alias("other"))
    pairs = blocks.join(others, lists).where(F.col("visits") | (F.col("block") <= F.col("other_block")))
    pairs = pairs.select("list", (~F.col("visits") & (F.col("block") == F.col("other_block"))).alias("same"), "held", "other")

    def compare(batches):
        centroids, codewords = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                left, right = (batch.column(c).slice(i, 1).flatten() for c in ("held", "other"))
                yield _linked(left, right, centroids[batch.column("list")[i].as_py()], codewords, width, radius,
                              min_cosine, batch.column("same")[i].as_py())

    return pairs.repartition("list", F.xxhash64("held.item")).mapInArrow(compare, "item long, links long, root long")


def _linked(left, right, centroid, codewords, width, radius, min_cosine, same) -> pa.RecordBatch:
    column = lambda side, name: side.field(side.type.get_field_index(name))
    x, y = (_unit(column(side, "embedding"), width) for side in (left, right))
    codes = np.frombuffer(b"".join(column(right, "code").to_pylist()), np.uint8).reshape(len(right), SUBSPACES)
    distance = np.zeros((len(left), len(right)))
    for part, words, code in zip(_parts(x - centroid), codewords, codes.T):
        table = (part**2).sum(axis=1)[:, None] + (words**2).sum(axis=1) - 2 * part @ words.T
        distance += table[:, code]
    reach = radius + column(right, "error").to_numpy()
    i, j = np.nonzero(distance <= reach**2 + 1e-9)
    linked = np.empty(len(i), dtype=bool)
    for at in range(0, len(i), 50_000):
        part = slice(at, at + 50_000)
        linked[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= min_cosine
    a, b = column(left, "item").to_numpy(), column(right, "item").to_numpy()
    linked &= a[i] != b[j]
    i, j = i[linked], j[linked]
    links = [np.bincount(i, column(right, "copies").to_numpy()[j], len(a)), np.bincount(j, column(left, "copies").to_numpy()[i], len(b))]
    root_a, root_b = a.copy(), b.copy()
    while True:  # the smallest item that links inside this pair of blocks reach
        before = root_a.copy(), root_b.copy()
        np.minimum.at(root_a, i, root_b[j])
        np.minimum.at(root_b, j, root_a[i])
        if (before[0] == root_a).all() and (before[1] == root_b).all():
            break
    sides = [(a, links[0], root_a)] + ([] if same else [(b, links[1], root_b)])
    item, count, root = (np.concatenate(c) for c in zip(*sides))
    some = count > 0
    return pa.record_batch({"item": item[some], "links": count[some].astype(np.int64), "root": root[some]})
