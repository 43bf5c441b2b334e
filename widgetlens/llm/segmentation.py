"""Random segmentations of texts into SentencePiece pieces, drawn without replacement.

A model that sees a word cut in several ways learns more from it than from one cut. All
ways to cut a text form a lattice: its nodes lie between bytes, its edges are pieces. A
text's segmentation is drawn by walking back through the lattice, each edge with its share
of all ways that lead to its end.

Several segmentations of a text are drawn by Gumbel top-k. Each has its log probability
plus Gumbel noise, and those with the highest sums are a sample without replacement. They
are found best first, as A* search finds paths: after a segmentation is taken, all
others are parted by the first edge at which they leave it, each part has the highest sum
in it drawn, and the best part is searched next.

Pieces have no probabilities in a byte-pair model, only ranks. They are taken to follow
Zipf's law: the piece of rank r has a probability in proportion to 1 / (r + 2).
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widgetlens.llm import words

SHORT = 40  # bytes; beyond this far into a word, sums are rescaled at each node, so that none can vanish
MODEL_FILE = "piece_bpe_32k.model"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = words.mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


class Pieces(NamedTuple):
    """A vocabulary as arrays; all texts are bytes, with spaces for the model's word marks."""

    hashes: np.ndarray  # by id
    held: np.ndarray  # by the first 20 bits of a hash: a piece that has them, or -1
    after: np.ndarray  # by id: the next piece with the same bits, or -1
    begun: np.ndarray  # by the first 20 bits: whether a longer piece begins so
    probability: np.ndarray  # by id, smoothed; only ratios between segmentations count
    byte_ids: np.ndarray  # the piece that stands for each single byte
    data: np.ndarray  # bytes of all pieces, by id
    offsets: np.ndarray


def load_pieces(path: str | None = None, smoothing: float = 0.3) -> Pieces:
    """Read a SentencePiece model with byte pieces; by default the one in $TOKENIZER_DIR.

    Probabilities are raised to the power ``smoothing``: 1 keeps nearly every word in its
    likeliest pieces, and smaller values spread the draws.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts, byte_ids, begun = [], np.zeros(256, np.int32), np.zeros(1 << 20, dtype=bool)
    hashes, after, held = np.zeros(model.get_piece_size(), np.uint64), np.full(model.get_piece_size(), -1, np.int32), np.full(1 << 20, -1, np.int32)
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            text = bytes([int(piece[3:5], 16)])
            byte_ids[text[0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            text = b""
        else:
            text = piece.replace("▁", " ").encode()
            *begins, whole = _hashes(text)
            begun[[h >> 44 for h in begins]] = True
            hashes[i], after[i], held[whole >> 44] = whole, held[whole >> 44], i
        texts.append(text)
    ranks = np.arange(len(texts), dtype=np.float64)
    ranks[byte_ids] = len(texts)  # a byte is the last resort
    weight = np.where([len(t) > 0 for t in texts], 1 / (ranks + 2), 0)
    return Pieces(hashes, held, after, begun, (weight / weight.sum()) ** smoothing, byte_ids, np.frombuffer(b"".join(texts), np.uint8),
                  np.cumsum([0, *map(len, texts)]))


def _hashes(text: bytes) -> list[int]:
    """Hashes of a piece's beginnings, the whole piece last."""
    h, out = 0, []
    for b in text:
        h = ((h + int(_BYTE[b])) * int(_STEP)) & (2**64 - 1)
        out.append(h)
    return out


class Lattice(NamedTuple):
    """Edges of the lattices of all distinct words, ordered by the node where they end."""

    first: np.ndarray  # by node: its first incoming edge
    begins: np.ndarray  # by node: whether a word begins here
    source: np.ndarray  # node where an edge begins
    target: np.ndarray  # node where it ends
    piece: np.ndarray
    share: np.ndarray  # of all ways to its end, those that use the edge
    upto: np.ndarray  # sum of shares at a node up to the edge; 1 for its last


_ONE = 1 << 40  # shares are summed as whole numbers, so that a word's sums don't depend on its neighbours


def build_lattice(data: np.ndarray, start: np.ndarray, length: np.ndarray, pieces: Pieces) -> Lattice:
    """Lattices of the words at ``start`` in ``data``; word i has length[i] + 1 nodes in a row."""
    node = np.cumsum(length + 1) - (length + 1)
    at = (np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())).astype(np.int32)
    begin = (np.repeat(node - (np.cumsum(length) - length), length) + np.arange(length.sum())).astype(np.int32)
    left = (np.repeat(start + length, length) - at).astype(np.int32)  # bytes to the end of the word
    sources, ends, ids = [begin], [begin + 1], [pieces.byte_ids[data[at]]]
    h = np.zeros(len(at), dtype=np.uint64)
    n = 0
    while len(at):
        n += 1
        h = (h + _BYTE[data[at + (n - 1)]]) * _STEP
        bits = h >> np.uint64(44)
        piece = pieces.held[bits]
        may = np.flatnonzero(piece >= 0)
        piece, wanted = piece[may], h[may]
        other = np.flatnonzero(pieces.hashes[piece] != wanted)
        while len(other):
            piece[other] = pieces.after[piece[other]]
            other = other[(piece[other] >= 0) & (pieces.hashes[piece[other]] != wanted[other])]
        hit = piece >= 0
        sources.append(begin[may[hit]])
        ends.append(sources[-1] + n)
        ids.append(piece[hit])
        go = np.flatnonzero(pieces.begun[bits] & (left > n))
        at, begin, left, h = at[go], begin[go], left[go], h[go]
    nodes = int((length + 1).sum())
    first = np.zeros(nodes + 1, dtype=np.int64)
    np.cumsum(np.bincount(np.concatenate(ends), minlength=nodes), out=first[1:])
    source, end, piece = np.empty((3, first[-1]), dtype=np.int32)
    # Long pieces first: they are the likeliest, so most draws end at a node's first edge.
    free = first[:-1].copy()
    for a, b, c in zip(sources[::-1], ends[::-1], ids[::-1]):  # no two pieces of one length end together
        slot = free[b]
        source[slot], end[slot], piece[slot] = a, b, c
        free[b] = slot + 1

    # Sum the probabilities of all ways to each node, from left to right.
    ways = np.zeros(nodes)
    ways[node] = 1.0
    count = np.diff(first)
    place = np.arange(nodes) - np.repeat(node, length + 1)
    depth = np.repeat(np.minimum(place, SHORT + 1).astype(np.uint8), count)
    by_depth = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(1, SHORT + 2))
    weight = pieces.probability[piece]
    for a, b in zip(bounds, bounds[1:]):
        edges = by_depth[a:b]
        if len(edges):
            part = ways[source[edges]] * weight[edges]
            new = np.flatnonzero(np.concatenate([[True], np.diff(end[edges]) > 0]))
            ways[end[edges][new]] = np.add.reduceat(part, new)
    deep = by_depth[bounds[-1] :]
    scale = _rescaled(ways, deep, place[end[deep]], source, end, weight) if len(deep) else None
    share = ways[source] * weight / np.repeat(ways, count)
    if len(deep):
        share[deep] *= np.exp(scale[source[deep]] - scale[end[deep]])
    share = np.minimum(share, 1.0)
    has = count > 0
    total = np.cumsum((share * _ONE).astype(np.int64))
    upto = (total - np.repeat(np.concatenate([[0], total])[first[:-1]], count)) / _ONE
    upto[first[1:][has] - 1] = 1.0
    begins = np.zeros(nodes, dtype=bool)
    begins[node] = True
    return Lattice(first, begins, source, end, piece, share, upto)


def _rescaled(ways, edges, place, source, end, weight) -> np.ndarray:
    """Go on with the sums along ``edges``, which end at ``place`` in their words.

    Each node they reach gets 1 in ``ways``; returns the logarithm of each node's factor.
    """
    scale = np.zeros(len(ways))
    order = np.argsort(place, kind="stable")
    edges, place = edges[order], place[order]
    cuts = np.flatnonzero(np.diff(place)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(edges)]):
        now = edges[a:b]
        ends, begins = end[now], source[now]
        part = ways[begins] * np.exp(scale[begins] - scale[ends - 1]) * weight[now]
        new = np.flatnonzero(np.concatenate([[True], np.diff(ends) > 0]))
        reached = ends[new]
        scale[reached] = scale[reached - 1] + np.log(np.add.reduceat(part, new))
        ways[reached] = 1.0
    return scale


def _choose(lattice: Lattice, node: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The incoming edge of each node whose range of shares holds u."""
    edge = lattice.first[node]
    more = np.flatnonzero(u >= lattice.upto[edge])
    while len(more):
        edge[more] += 1
        more = more[u[more] >= lattice.upto[edge[more]]]
    return edge


def _random(key: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1) that depend on a row's key and a step only."""
    return ((words.mix(key + (step.astype(np.uint64) + np.uint64(1)) * _STEP) >> np.uint64(11)) + 0.5) / 2**53


def _walk(lattice: Lattice, node: np.ndarray, origin: np.ndarray, key: np.ndarray, place: np.ndarray):
    """Walk every word of a block back from its end; returns edges by word, last piece first.

    ``place`` is where a word begins in its text: a word has no more steps than bytes, so no two steps of a text draw alike.
    """
    at, live, steps, count = node.copy(), np.arange(len(node)), [], np.zeros(len(node), dtype=np.int64)
    while len(live):
        edge = _choose(lattice, at[live], _random(key[live], place[live] + len(steps)))
        steps.append((live, edge))
        count[live] += 1
        at[live] = lattice.source[edge]
        live = live[at[live] > origin[live]]
    bounds = np.concatenate([[0], np.cumsum(count)])
    edges = np.empty(bounds[-1], dtype=np.int64)
    for step, (owner, edge) in enumerate(steps):
        edges[bounds[owner] + step] = edge
    return edges, bounds


def _top(lattice: Lattice, draws, first_word: int, end_word: int, key: int, k: int):
    """The k segmentations of one text with the highest perturbed log probability, best first.

    ``draws`` holds k independent walks. A later segmentation keeps a taken one's edges up to
    where it leaves it, finishes that word anew and goes on with a fresh walk. Returns (edges,
    log probability) of each and the highest sum among those not taken.
    """
    random = np.random.Generator(np.random.PCG64(key))
    taken, parts = [], []  # a part: edges, highest sums by step where left, log probability before each step, edges used up
    bound = -np.log(random.exponential())
    for r in range(k):
        edges, bounds = draws[r]
        leave = -1
        path = edges[bounds[first_word] : bounds[end_word]]
        if r:
            best = max(range(len(parts)), key=lambda i: parts[i][1].max())
            old, sums, before, used = parts[best]
            leave = int(sums.argmax())
            bound = sums[leave]
            if np.isneginf(bound):
                break  # there are no others
            node = lattice.target[old[leave]]
            lowest = lattice.first[node]
            gone = used.setdefault(leave, [old[leave]])
            weight = lattice.share[lowest : lattice.first[node + 1]].copy()
            weight[np.array(gone) - lowest] = 0
            upto = np.cumsum(weight)
            chosen = int(np.searchsorted(upto, random.random() * upto[-1], side="right"))
            edge = lowest + chosen
            gone.append(edge)
            weight[chosen] = 0
            rest = weight.sum()
            sums[leave] = _highest(before[leave] + np.log(rest), bound, random.exponential()) if rest > 0 else -np.inf
            anew = [edge]
            while not lattice.begins[lattice.source[anew[-1]]]:
                anew.append(_choose(lattice, lattice.source[anew[-1:]], random.random(1))[0])
            word = first_word + int(lattice.begins[lattice.source[old[:leave]]].sum())
            path = np.concatenate([old[:leave], anew, edges[bounds[word + 1] : bounds[end_word]]])
        share = lattice.share[path]
        logs = np.log(share)
        before = np.cumsum(logs) - logs
        taken.append((path, float(logs.sum())))
        with np.errstate(divide="ignore"):  # an edge with a share of 1 has no others beside it
            sums = _highest(before + np.log1p(-share), bound, random.exponential(size=len(path)))
        sums[: leave + 1] = -np.inf  # these parts belong to the segmentation that it left
        parts.append((path, sums, before, {}))
    return taken, max(float(p[1].max()) for p in parts)


def _highest(location, bound, noise):
    """Highest perturbed log probability among segmentations with this joint one, below a bound."""
    return -np.logaddexp(-bound, np.log(noise) - location)


def decode_bytes(ids: np.ndarray, pieces: Pieces) -> np.ndarray:
    """The bytes that piece ids stand for."""
    length = np.diff(pieces.offsets)[ids]
    return pieces.data[np.repeat(pieces.offsets[ids] - (np.cumsum(length) - length), length) + np.arange(length.sum())]


def sample_segmentations(docs: DataFrame, pieces: Pieces, k: int = 2) -> DataFrame:
    """Draw up to k different segmentations of each text: doc_id and samples.

    A sample has the piece ids, its log probability, and log_inclusion, the log of the
    chance that it is among the k drawn, given the best one that was not. Samples come in
    the order drawn; a text with fewer segmentations gets them all. Draws depend on doc_id
    and text only.

    A space is put before each text, as the model expects; ``decode`` takes it off again.
    Null texts have null samples, and an empty text is one space. One row for each input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    sample = pa.struct({"ids": pa.list_(pa.int32()), "log_probability": pa.float64(), "log_inclusion": pa.float64()})

    def draw(batches):
        for block in words.blocks(batches, "text", 1 << 20):
            texts = block.column("text")
            spaced = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ")
            keys = block.column("key").to_numpy().view(np.uint64)
            samples = _samples(spaced, keys, shared.value, k)
            flat = pa.StructArray.from_arrays(samples[1:], fields=list(sample))
            lists = pa.ListArray.from_arrays(pa.array(samples[0], pa.int32()), flat, mask=texts.is_null())
            yield pa.record_batch({"doc_id": block.column("doc_id"), "samples": lists})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.withColumn("key", F.xxhash64("doc_id", "text")).mapInArrow(
        draw, "doc_id long, samples array<struct<ids: array<int>, log_probability: double, log_inclusion: double>>")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, each with the spaces before it, and the first word of each text."""
    starts = data == 32
    starts[1:] &= data[:-1] != 32
    starts[offsets[:-1]] = True
    start = np.flatnonzero(starts)
    return start, np.searchsorted(start, offsets)


def _distinct(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct word, and the number of each word among them."""
    h, live = length.astype(np.uint64), np.arange(len(start))
    for i in range(int(length.max(initial=0))):
        live = live[length[live] > i]
        h[live] = words.mix(h[live] + _BYTE[data[start[live] + i]])
    return np.unique(h, return_index=True, return_inverse=True)[1:]


def _in_order(lattice: Lattice, path: np.ndarray) -> np.ndarray:
    """Piece ids of paths from left to right; each word's edges come last piece first."""
    last = np.flatnonzero(lattice.begins[lattice.source[path]])
    count = np.diff(last, prepend=-1)
    return lattice.piece[path[np.repeat(2 * last - count + 1, count) - np.arange(len(path))]]


def _samples(texts: pa.Array, keys: np.ndarray, pieces: Pieces, k: int):
    data, offsets = words.buffers(texts)
    start, first = _words(data, offsets)
    length = np.diff(np.append(start, len(data)))
    unit, origin_of = _distinct(data, start, length)
    lattice = build_lattice(data, start[unit], length[unit], pieces)
    begin = np.cumsum(length[unit] + 1) - (length[unit] + 1)
    origin, end = begin[origin_of], (begin + length[unit])[origin_of]
    counts = np.diff(first)
    place = start - np.repeat(offsets[:-1], counts)
    key = np.repeat(keys, counts)
    draws = [_walk(lattice, end, origin, words.mix(key + np.uint64(r)), place) for r in range(k)]
    lists, ids, logs, inclusion = [0], [], [], []
    for i in range(len(keys)):
        taken, rest = _top(lattice, draws, int(first[i]), int(first[i + 1]), int(keys[i]), k)
        for path, log in taken:
            ids.append(path)
            logs.append(log)
            # log(1 - exp(-exp(x))), which is x where exp(x) is small
            x = log - rest
            inclusion.append(x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 700.0))))))
        lists.append(len(ids))
    bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    flat = pa.ListArray.from_arrays(bounds, _in_order(lattice, np.concatenate(ids)) if ids else np.zeros(0, np.int32))
    return lists, flat, pa.array(logs, pa.float64()), pa.array(inclusion, pa.float64())


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Texts from doc_id and ids: the reverse of each sample. Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def join(batches):
        for batch in batches:
            texts = [None if ids is None else decode_bytes(np.array(ids, dtype=np.int64), shared.value).tobytes()[1:].decode()
                     for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(join, "doc_id long, text string")
