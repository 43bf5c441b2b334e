"""Links between two tokenizers, against plain loops over the tokens of each text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from widgetlens.llm import alignment


@pytest.fixture(scope="module")
def files():
    return alignment.load_files()


def _plain(text, first, second):
    """Groups of ids between the byte offsets at which both kinds of tokens end."""
    a, b = first.encode(" " + text), second.encode(text)
    ends = [np.cumsum([len(t.texts[i]) for i in ids]).tolist() for t, ids in ((first, a), (second, b))]
    found, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
        found.append((a[i:p], b[j:q]))
        i, j = p, q
    return found


def _texts(rng):
    letters = ["the ", "ing", "é", "中文", " ", "\n", "x1", "-", "😀", "don't ", "aaaa", "<0x41>", "</s>", "<|endoftext|>"]
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 40))) for _ in range(150)]


def test_counts_over_all_documents(spark, files):
    texts = [*_texts(random.Random(3)), "same text", "same text", "▁ is not given back", "", None, "é" + "a" * 3000]
    first, second = alignment.ByteLevel(files.byte_level), alignment.Pieces(files.pieces)
    whole = [_plain(t, first, second) if t and "▁" not in t else [] for t in texts]
    linked = [Counter((i, j) for a, b in groups for i in a for j in b) for groups in whole]
    count = Counter(pair for pairs in linked for pair in pairs)
    best = {}
    for (i, _), n in count.items():
        best[i] = max(n, best.get(i, 0))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.link_strengths(docs, files).collect()}
    assert len(got) == len(texts)
    for i, (groups, pairs) in enumerate(zip(whole, linked)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert got[i] == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), pairs.total(),
                          sum(n for p, n in pairs.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in pairs.items()),
                          hashlib.sha256(written.encode()).hexdigest() if groups else ""), texts[i]
    listed = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in alignment.token_groups(docs, files).collect()}
    assert listed == dict(enumerate(whole))


def test_intervals_that_overlap_share_a_group():
    rng = random.Random(7)
    for _ in range(300):
        start = np.array([rng.randrange(60) for _ in range(rng.randrange(1, 15))])
        end = start + [rng.randrange(1, 9) for _ in start]
        found = alignment.groups(start, end)
        covered = {i for a, b in zip(start, end) for i in range(2 * a + 1, 2 * b)}  # inner points, by halves
        for i in range(len(start)):
            for j in range(len(start)):
                between = range(2 * min(start[i], start[j]) + 1, 2 * max(start[i], start[j]) + 1)
                assert (found[i] == found[j]) == all(p in covered for p in between)


def test_white_space_beyond_the_fast_encoder(files):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(files.byte_level)
    plain.encode_special_tokens = True
    first = alignment.ByteLevel(files.byte_level)
    for text in (" " * 1_000_000 + "end", "\n\n  don't  stop\t1²³ é中😀 <|endoftext|>", *_texts(random.Random(4))):
        assert first.encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_a_group_of_many_tokens_is_counted_without_listing_its_links():
    n = 100_000  # links: n * n
    tokens = np.tile([5, 6], n // 2)
    zeros = np.zeros(n, dtype=np.int64)
    text, pair, times = alignment.link(alignment.Aligned(tokens, tokens, zeros, zeros, np.array([[0, 0, 0], [n, n, 1]])))
    assert text.tolist() == [0] * 4 and times.tolist() == [n * n // 4] * 4
    assert pair.tolist() == [a << 16 | b for a in (5, 6) for b in (5, 6)]


def test_empty_table(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_strengths(empty, files).count() == 0
    assert alignment.token_groups(empty, files).count() == 0
