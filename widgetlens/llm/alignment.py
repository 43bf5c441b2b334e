"""Which tokens of two tokenizers stand for the same bytes, and how firmly their ids belong together.

Moving embeddings or training signals from one tokenizer to another needs to know which
tokens cover each other. Both cut the same bytes, so their tokens are intervals. All of them
are sorted by start, and a running maximum is kept of their ends: where a start reaches it,
no token of either kind lies across, and a new group begins. Within a group each token of one
kind is linked with each of the other.

The strength of a pair of ids is the number of documents that link them. It is counted over
all documents, and each then looks up its own pairs. Documents do so in blocks of some
megabytes: the commonest pair is asked for once in a block, not once in a document.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.llm import words
from widgetlens.session import work_dir
from widgetlens.sources.sinks import run_folder

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

# How the byte-level vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster encoder fails on longer white space.
WIDE = re.compile(r"\s{10000}")

BLOCK = 2 << 20  # bytes of text whose documents look up their pairs together
SMALL = 64  # links of a group, beyond which equal tokens are counted before they are linked

LINKS = """block string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
           pairs array<long>, times array<long>"""
STRENGTHS = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long,
               groups_sha256 string"""


class Files(NamedTuple):
    """Contents of the two tokenizers' files."""

    byte_level: str
    pieces: bytes


def load_files(folder: str | None = None) -> Files:
    """Read both tokenizers from a folder, by default $TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_FILE), "rb") as b:
        return Files(a.read(), b.read())


class ByteLevel:
    """Byte-level pairs; all texts are plain text, also those of special tokens."""

    def __init__(self, source: str):
        import tiktoken

        # Printable characters stand for their own byte, and those from 256 on for the others.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        content = json.loads(source)
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.source, self.slow = source, None
        self.fast = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.texts = dict(zip(ranks.values(), ranks))

    def encode(self, text: str) -> list[int]:
        if not WIDE.search(text):
            return self.fast.encode_ordinary(text)
        if self.slow is None:
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_str(self.source)
            self.slow.encode_special_tokens = True
        return self.slow.encode(text, add_special_tokens=False).ids


class Pieces:
    """SentencePiece pieces with byte fallback; the model puts a space before each text."""

    def __init__(self, source: bytes):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=source)
        piece = lambda i: model.id_to_piece(i)
        self.texts = {i: bytes([int(piece(i)[3:5], 16)]) if model.is_byte(i) else piece(i).replace("▁", " ").encode()
                      for i in range(model.get_piece_size())}

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Aligned(NamedTuple):
    """Tokens of a block of texts, and the group of each, numbered through the block."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    first: np.ndarray  # by text, and the end: first token of a, of b, and first group


def groups(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each interval: those that overlap, directly or through others, share one."""
    order = np.lexsort((start,))
    reach = np.maximum.accumulate(end[order])
    fresh = np.ones(len(start), dtype=bool)
    fresh[1:] = start[order][1:] >= reach[:-1]
    found = np.empty(len(start), dtype=np.int64)
    found[order] = np.cumsum(fresh) - 1
    return found


def align(texts: list[str | None], first: ByteLevel, second: Pieces) -> Aligned:
    """Encode texts both ways and group the tokens.

    A text that either tokenizer does not give back whole, with one space before it, has no
    tokens, like null and empty texts.
    """
    sides, lengths, counts = ([], []), ([], []), []
    for text in texts:
        ids = [], []
        if text:
            whole = f" {text}".encode()
            found = first.encode(" " + text), second.encode(text)
            parts = [[t.texts[i] for i in f] for t, f in zip((first, second), found)]
            if all(b"".join(p) == whole for p in parts):
                ids = found
                for side, part in zip(lengths, parts):
                    side.extend(map(len, part))
        for side, found in zip(sides, ids):
            side.extend(found)
        counts.append((len(ids[0]), len(ids[1])))
    a, b = (np.array(side, dtype=np.int64) for side in sides)
    sizes = [np.array(side, dtype=np.int64) for side in lengths]
    ends = [np.cumsum(s) for s in sizes]
    group = groups(np.concatenate([e - s for e, s in zip(ends, sizes)]), np.concatenate(ends))
    group_a, group_b = group[: len(a)], group[len(a) :]
    bounds = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(np.array(counts, np.int64).reshape(-1, 2), axis=0)])
    begin = np.append(group_a, group_a[-1] + 1 if len(a) else 0)[bounds[:, 0]]
    return Aligned(a, b, group_a, group_b, np.column_stack([bounds, begin]))


def _counted(group: np.ndarray, ids: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens in order of group with how often they occur; equal ones of large groups are one."""
    many = large[group]
    key, times = np.unique(group[many] << 32 | ids[many], return_counts=True)
    group = np.concatenate([group[~many], key >> 32])
    order = np.argsort(group, kind="stable")
    return (group[order], np.concatenate([ids[~many], key & 0xFFFFFFFF])[order],
            np.concatenate([np.ones(int((~many).sum()), np.int64), times])[order])


def link(found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair (id of a times 2^16, plus id of b) and number of links, once for each text and pair."""
    n = int(found.first[-1, 2])
    large = np.bincount(found.group_a, minlength=n) * np.bincount(found.group_b, minlength=n) > SMALL
    group_a, a, times_a = _counted(found.group_a, found.a, large)
    group_b, b, times_b = _counted(found.group_b, found.b, large)
    beside = np.bincount(group_b, minlength=n)
    partners = beside[group_a]
    at = np.repeat((np.cumsum(beside) - beside)[group_a] - (np.cumsum(partners) - partners), partners) + np.arange(partners.sum())
    text = np.searchsorted(found.first[:, 2], group_a, side="right") - 1
    key = np.repeat(text << 32 | a << 16, partners) | b[at]
    times = np.repeat(times_a, partners) * times_b[at]
    more = times > 1
    keys, count = np.unique(key, return_counts=True)
    np.add.at(count, np.searchsorted(keys, key[more]), times[more] - 1)
    return keys >> 32, keys & 0xFFFFFFFF, count


@functools.cache
def _marked(mark: str) -> np.ndarray:
    """All ids with a comma after them, then all with ``mark``."""
    return np.array([f"{i}{m}" for m in (",", mark) for i in range(1 << 16)], dtype=object)


def _written(found: Aligned) -> np.ndarray:
    """Ids in order of group, those of a first, each with the mark that follows it."""
    out = np.empty(len(found.a) + len(found.b), dtype=object)
    n = int(found.first[-1, 2])
    before_a, before_b = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=n))]) for g in (found.group_a, found.group_b))
    for ids, group, others, mark in ((found.a, found.group_a, before_b[:-1], "|"), (found.b, found.group_b, before_a[1:], ";")):
        last = np.diff(group, append=-1) != 0
        out[np.arange(len(ids)) + others[group]] = _marked(mark)[ids + (last << 16)]
    return out


def token_groups(docs: DataFrame, files: Files) -> DataFrame:
    """Tokens of both kinds that cover the same bytes: doc_id and groups, each with the ids a and b.

    One row for each input row; see ``align`` for texts without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def write(batches):
        first, second = ByteLevel(shared.value.byte_level), Pieces(shared.value.pieces)
        for block in words.blocks(batches, "text", BLOCK):
            found = align(block.column("text").to_pylist(), first, second)
            n = int(found.first[-1, 2])
            lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(g, np.arange(n + 1)), pa.int32()), pa.array(ids, pa.int32()))
                     for g, ids in ((found.group_a, found.a), (found.group_b, found.b))]
            both = pa.StructArray.from_arrays(lists, ["a", "b"])
            yield pa.record_batch({"doc_id": block.column("doc_id"),
                                   "groups": pa.ListArray.from_arrays(pa.array(found.first[:, 2], pa.int32()), both)})

    return _texts(docs).mapInArrow(write, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _links(docs: DataFrame, files: Files) -> DataFrame:
    """Each document's pairs of linked ids with their number, and the block that it belongs to."""
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def write(batches):
        first, second = ByteLevel(shared.value.byte_level), Pieces(shared.value.pieces)
        for number, block in enumerate(words.blocks(batches, "text", BLOCK)):
            found = align(block.column("text").to_pylist(), first, second)
            text, pair, times = link(found)
            bounds = np.searchsorted(text, np.arange(block.num_rows + 1))
            sums = np.concatenate([[0], np.cumsum(times)])[bounds]
            marks, at = _written(found), found.first[:, 0] + found.first[:, 1]
            digests = [hashlib.sha256("".join(marks[i:j].tolist())[:-1].encode()).hexdigest() if j > i else ""
                       for i, j in zip(at[:-1], at[1:])]
            n_a, n_b, n_groups = np.diff(found.first, axis=0).T
            offsets = pa.array(bounds, pa.int32())
            yield pa.record_batch({
                "block": pa.array([f"{TaskContext.get().partitionId()}-{number}"] * block.num_rows, pa.string()),
                "doc_id": block.column("doc_id"), "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
                "n_links": pa.array(np.diff(sums)), "groups_sha256": pa.array(digests, pa.string()),
                "pairs": pa.ListArray.from_arrays(offsets, pa.array(pair)),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times))})

    return _texts(docs).mapInArrow(write, LINKS)


def _look_up(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Add up the counts of the pairs of one block's documents."""
    docs, known = docs.combine_chunks(), known.sort_by("pair")
    lists = docs.column("pairs").combine_chunks()
    pair, times = (pc.list_flatten(docs.column(c)).to_numpy() for c in ("pairs", "times"))
    at = np.searchsorted(known.column("pair").to_numpy(), pair)
    count, best = (known.column(c).to_numpy()[at] for c in ("n_docs", "best"))
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    total = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]), pa.int64())
    out = docs.append_column("n_best", total(times * (count == best))).append_column("count_sum", total(times * count))
    return out.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def link_strengths(docs: DataFrame, files: Files) -> DataFrame:
    """How well each document's links agree with those of the whole corpus.

    Returns for each input row doc_id, the numbers of tokens (n_a, n_b), groups and links,
    n_best (links whose pair is the one that most documents have for the id of a, ties
    included), count_sum (the number of documents with the pair, summed over links) and
    groups_sha256, a digest of the groups, written ``a1,a2|b1;a3|b2,b3`` and empty without
    tokens. Repeated rows count as documents of their own. Texts without tokens (see
    ``align``) have zeros. Other columns are not read.

    Links are written once, as encoding takes most of the time, and read again to count them
    and to look the counts up.
    """
    spark = docs.sparkSession
    path = run_folder(work_dir(spark, "token-links"))
    _links(docs, files).write.parquet(path)
    links = spark.read.parquet(path)

    wanted = links.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    same_first = Window.partitionBy(F.shiftright("pair", 16))
    counts = wanted.groupBy("pair").agg(F.sum("n").alias("n_docs")).withColumn("best", F.max("n_docs").over(same_first))
    known = wanted.select(F.col("block").alias("asked_by"), "pair").join(counts, "pair")
    return links.groupBy("block").cogroup(known.groupBy("asked_by")).applyInArrow(_look_up, STRENGTHS)
