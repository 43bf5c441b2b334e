"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

An exact similarity join. Every document's n-grams are put in one global order,
rarest first. Two documents that are similar enough must then share an n-gram among
the first few of both (the prefix), so only documents that meet in a prefix n-gram
are compared, and length, position and suffix bounds discard most of these. What is
left is verified on the whole n-gram sets, once per pair.

Groups of copies are not compared pair by pair. Documents with equal sets are one
item. Of the items that meet in a prefix n-gram, all are first compared with the most
typical one. Afterwards only items that are not yet connected need comparing, which
finds every link that could still join two groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widgetlens.llm import words
from widgetlens.llm.links import components
from widgetlens.session import checkpointed

FREQUENCY_SLOTS = 1 << 18  # counters of n-gram frequency; n-grams share them by hash
PARITY_BITS = 1024  # bits that bound how far two sets differ; larger sets have a bit for each n-gram at least
BROADCAST_IDS = 1_000_000  # document ids, 8 bytes each, that may be sent to every executor


def similar_documents(docs: DataFrame, n: int = 4, percent: int = 85, frequency_slots: int = FREQUENCY_SLOTS) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id and text; other columns are ignored. Words are runs of
    characters that are not white space, with A-Z as a-z. Returns a row for each input
    row: doc_id, n_shingles (size of its set), component_id (the smallest doc_id that
    links reach, its own included).

    A text of fewer than n words has one n-gram, all its words. Null, empty and blank
    texts have no n-grams and link with nothing. Rows that repeat a doc_id are one
    document, linked by any of its texts. Rows without doc_id link with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = checkpointed(_signatures(docs, n, percent, _frequencies(docs, n, frequency_slots)))
    items = (signed.where("doc_id is not null and n_shingles > 0").groupBy("set_a", "set_b")
             .agg(F.min("doc_id").alias("item"), F.first("n_shingles").alias("size"),
                  F.first("prefix").alias("prefix"), F.first("parity").alias("parity")))
    items = checkpointed(items)
    links = _links(docs, items, n, percent)
    # Rows of one document are connected through its id, equal sets through their item.
    same = (signed.where("doc_id is not null and n_shingles > 0").select("doc_id", "set_a", "set_b")
            .join(items.select("set_a", "set_b", "item"), ["set_a", "set_b"])
            .where("doc_id != item").select(F.col("doc_id").alias("a"), F.col("item").alias("b")))
    found = components(links.union(same)).withColumnRenamed("node", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _frequencies(docs: DataFrame, n: int, slots: int) -> np.ndarray:
    """How often the n-grams of each slot occur in all documents; its size is fixed."""

    def count(batches):
        table = np.zeros(slots, dtype=np.int64)
        for block in words.blocks(batches, "text"):
            grams, _ = words.shingles(words.split(block.column("text"), words.SOLID), n)
            table += np.bincount((grams % np.uint64(slots)).astype(np.int64), minlength=slots)
        used = np.flatnonzero(table)
        for i in range(0, len(used), 1 << 17):
            part = used[i : i + (1 << 17)]
            yield pa.record_batch({"slot": part.astype(np.int32), "n": table[part]})

    counted = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    out = np.zeros(slots, dtype=np.int64)
    out[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return out


def _signatures(docs: DataFrame, n: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, prefix (rarest first) and parity bits."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def sign(batches):
        often = shared.value
        slots = np.uint64(len(often))
        for block in words.blocks(batches, "text"):
            grams, bounds = words.shingles(words.split(block.column("text"), words.SOLID), n)
            sizes, prefixes, parities = [], [], []
            sums = np.zeros((2, block.num_rows), dtype=np.uint64)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                own = np.unique(grams[a:b])
                size = len(own)
                prefix = size - -(-percent * size // 100) + 1 if size else 0
                rank = often[(own % slots).astype(np.int64)]
                if prefix < size:
                    near = np.flatnonzero(rank <= np.partition(rank, prefix - 1)[prefix - 1])
                    own_first = near[np.lexsort((own[near], rank[near]))][:prefix]
                else:
                    own_first = np.lexsort((own, rank))
                sizes.append(size)
                prefixes.append(own[own_first].view(np.int64))
                width = max(PARITY_BITS, 1 << (size - 1).bit_length()) if size else PARITY_BITS
                bits = np.bincount((own >> np.uint64(40)).astype(np.int64) % width, minlength=width) & 1
                parities.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                sums[:, i] = own.sum(dtype=np.uint64), words.mix(own).sum(dtype=np.uint64)
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
                "prefix": _lists(prefixes), "parity": _lists(parities)})

    return docs.mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, prefix array<long>, parity array<long>")


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays) if arrays else np.zeros(0, np.int64))


def _links(docs: DataFrame, items: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the same items as all pairs of similar ones would."""
    entries = items.select("item", "size", F.size("prefix").alias("prefix_size"), F.posexplode("prefix").alias("at", "gram"))
    met = entries.groupBy("gram").agg(F.count("gram").alias("holders")).where("holders > 1")
    entries = checkpointed(entries.join(met.select("gram"), "gram"))

    # The typical item of an n-gram shares the largest part of its prefix with others.
    typical = entries.groupBy("item").agg((F.count("gram") / F.first("prefix_size")).alias("common"))
    entries = entries.join(typical, "item").withColumn("rank", F.struct("common", "item", "size", "at"))
    centre = entries.groupBy("gram").agg(F.max("rank").alias("centre"))
    entries = checkpointed(entries.join(centre, "gram").select(
        "gram", "item", "size", "at", F.col("centre.item").alias("other"),
        F.col("centre.size").alias("other_size"), F.col("centre.at").alias("other_at")))
    pairs = entries.where((F.col("item") != F.col("other")) & _may_match(
        F.col("size"), F.col("at"), F.col("other_size"), F.col("other_at"), percent))
    first = checkpointed(_verified(pairs.select(F.col("item").alias("a"), F.col("other").alias("b")), items, docs, n, percent))

    # Items outside the typical one's group still need comparing with all other groups there.
    group = components(first)
    own, centres = group.toDF("item", "group"), group.toDF("other", "other_group")
    entries = (entries.join(own, "item", "left").join(centres, "other", "left")
               .select("gram", "item", "size", "at", F.coalesce("group", "item").alias("group"),
                       (F.coalesce("group", "item") != F.coalesce("other_group", "other")).alias("outside")))
    split = entries.groupBy("gram").agg(F.max("outside").alias("any")).where("any").select("gram")
    entries = checkpointed(entries.join(split, "gram"))
    left = entries.where("outside").select(*[F.col(c).alias(f"{c}_l") for c in entries.columns])
    rest = left.join(entries, (F.col("gram") == F.col("gram_l")) & (F.col("group") != F.col("group_l"))
                     & (~F.col("outside") | (F.col("item_l") < F.col("item")))
                     & _may_match(F.col("size_l"), F.col("at_l"), F.col("size"), F.col("at"), percent))
    return first.union(_verified(rest.select(F.col("item_l").alias("a"), F.col("item").alias("b")), items, docs, n, percent))


def _least_overlap(size_a: Column, size_b: Column, percent: int) -> Column:
    """Smallest intersection of two similar sets: 100 i >= percent (a + b - i)."""
    return F.ceil((size_a + size_b) * percent / (100 + percent) - 1e-9)


def _may_match(size_a: Column, at_a: Column, size_b: Column, at_b: Column, percent: int) -> Column:
    """Length and position filters, at the first n-gram that two sets share."""
    after = F.least(size_a - at_a, size_b - at_b)
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent) & (
        after >= _least_overlap(size_a, size_b, percent))


def _least_difference(a: Column, b: Column) -> Column:
    """Suffix filter: each parity bit that differs stands for an n-gram that only one set has.

    Widths are powers of two. Similar sets have the same width or twice the other's, which is
    then folded.
    """
    width = F.least(F.size(a), F.size(b))
    at = lambda bits, i: F.when(F.size(bits) > width, F.get(bits, i).bitwiseXOR(F.get(bits, i + width))).otherwise(F.get(bits, i))
    return F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), lambda n, i: n + F.bit_count(at(a, i).bitwiseXOR(at(b, i))))


def _sets(docs: DataFrame, n: int) -> DataFrame:
    def gather(batches):
        for block in words.blocks(batches, "text"):
            grams, bounds = words.shingles(words.split(block.column("text"), words.SOLID), n)
            own = [np.unique(grams[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch({"doc_id": block.column("doc_id"), "grams": _lists(own)})

    return docs.select("doc_id", "text").mapInArrow(gather, "doc_id long, grams array<long>")


def _verified(pairs: DataFrame, items: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs whose whole sets are similar enough, each computed once; only their documents are read for it."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(items.select(F.col("item").alias(side), F.col("size").alias(f"size_{side}"), F.col("parity").alias(f"parity_{side}")), side)
    most = F.col("size_a") + F.col("size_b") - 2 * _least_overlap(F.col("size_a"), F.col("size_b"), percent)
    pairs = checkpointed(pairs.where(_least_difference(F.col("parity_a"), F.col("parity_b")) <= most).select("a", "b").distinct())
    held = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if pairs.count() * 2 <= BROADCAST_IDS:  # else the texts are shuffled to find them
        held = F.broadcast(held)
    sets = checkpointed(_sets(docs.join(held, "doc_id", "semi"), n))
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b")), "b"))
    shared = both.select("a", "b", (F.size("grams_a") + F.size("grams_b")).alias("total"),
                         F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
    return shared.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b").distinct()
