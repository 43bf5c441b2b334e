"""Shared passages against planted ones; near-duplicate vectors against all cosines."""

from __future__ import annotations

import random
import sys

import numpy as np
import pyarrow as pa

from widgetlens.llm.passages import DROP, GAP_COST, K, align_chains, best_chains, shared_passages
from widgetlens.llm.vectors import LIST_SIZE, near_duplicates


def _text(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_best_chain_scores_as_high_as_a_search_of_all_predecessors():
    rng = random.Random(6)
    for _ in range(50):
        matches = sorted((rng.randrange(60), rng.randrange(60)) for _ in range(25))
        score: list[float] = []
        for i, (x, y) in enumerate(matches):
            before = [score[j] - GAP_COST * (x - a + y - b) for j, (a, b) in enumerate(matches[:i]) if a < x and b < y]
            score.append(K + max([0, *before]))
        at, other = best_chains([x for x, _ in matches], [y for _, y in matches])[0]
        steps = list(zip(at, other))
        assert all(a < x and b < y for (a, b), (x, y) in zip(steps, steps[1:]))
        found = K * len(steps) - GAP_COST * (at[-1] - at[0] + other[-1] - other[0])
        assert abs(found - max(score)) < 1e-9


def test_planted_passages_are_found_with_their_ends(spark):
    rng = random.Random(7)
    common, short = _text(rng, 90), _text(rng, 40)
    edited = list(common)
    edited[30:32] = ["changed"]
    edited[60] = "other"
    docs = {1: _text(rng, 50) + common + _text(rng, 80), 2: _text(rng, 10) + common, 3: common + _text(rng, 9), 4: _text(rng, 30) + edited + _text(rng, 30),
            5: _text(rng, 20) + short, 6: short + _text(rng, 20), 7: _text(rng, 20_000) + common}
    rows = [(i, " ".join(t).upper() if i == 2 else " ".join(t), 0) for i, t in docs.items()]
    rows += [(8, None, 0), (9, "", 0), (None, rows[0][1], 0), (3, rows[2][1], 0)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string, seed int")).collect()
    got = {r.doc_id: (r.start, r.end, r.other_id, r.other_start) for r in found}
    assert {k: got[k] for k in (2, 3, 7)} == {2: (10, 100, 1, 50), 3: (0, 90, 1, 50), 7: (20_000, 20_090, 1, 50)}
    assert got[4][:2] == (30, 119) and set(got) == {2, 3, 4, 7} and len(found) == 4
    assert shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_partners_are_found_behind_documents_that_hold_parts_of_a_passage(spark):
    rng = random.Random(8)
    docs, groups = [], 100
    for g in range(groups):
        common = _text(rng, 60)
        parts = [common[:40], common[20:]] * (1 if g % 2 else 6) + [common, common]
        docs += [(g * 20 + i, " ".join(_text(rng, 30) + part + _text(rng, 30))) for i, part in enumerate(parts)]
        last = g * 20 + len(parts) - 1
        docs.append((last + 1, None))
    found = {(r.doc_id, r.other_id) for r in shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    expected = {(i - 1, i - 2) for i, text in docs if text is None}
    assert len(expected & found) >= 0.95 * groups and found <= expected


def test_passages_with_many_changed_words_are_found(spark):
    rng = random.Random(9)
    docs, expected = [(0, " ".join(_text(rng, 500)))], set()
    for g in range(1, 301):
        common = _text(rng, 200 if g % 3 == 0 else 60)
        changed = range(4, len(common), 5) if g % 3 == 0 else rng.sample(range(len(common)), 6 * (g % 3))
        edited = [f"x{rng.randrange(5000)}" if i in set(changed) else w for i, w in enumerate(common)]
        docs += [(2 * g, " ".join(_text(rng, 50) + common)), (2 * g + 1, " ".join(edited + _text(rng, 50)))]
        expected.add((2 * g + 1, 2 * g))
    found = {(r.doc_id, r.other_id) for r in shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert {(2 * g + 1, 2 * g) for g in range(3, 301, 3)} <= found
    assert len(found & expected) >= 0.9 * len(expected) and found <= expected


def test_whole_passages_are_found_behind_many_quotations_of_nearly_all_of_them(spark):
    rng = random.Random(10)
    docs, expected = [], set()
    for g in range(60):
        common = _text(rng, 50 + g % 3)
        parts = [common[:49], common[-49:]] * 6 + [common, common]
        docs += [(g * 20 + i, " ".join([f"a{g}x{i}"] * 3 + part + [f"b{g}x{i}"] * 3)) for i, part in enumerate(parts)]
        expected.add((g * 20 + 13, g * 20 + 12))
    found = shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == expected


def test_every_short_passage_with_each_fifth_word_changed_is_found(spark):
    rng = random.Random(11)
    docs = []
    for g in range(200):
        common = _text(rng, 64)
        edited = [f"x{rng.randrange(5000)}" if i % 5 == 4 else w for i, w in enumerate(common)]
        docs += [(2 * g, " ".join(_text(rng, 50) + common)), (2 * g + 1, " ".join(edited + _text(rng, 50)))]
    found = shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(2 * g + 1, 2 * g) for g in range(200)}


def _agreement(a: list[int], b: list[int]) -> tuple[int, int]:
    """Length and equal words of the best common beginning, word by word."""
    score = top = equal = 0
    best = (0, 0)
    for i, (x, y) in enumerate(zip(a, b)):
        equal += x == y
        score += 1 if x == y else -2
        if top - score >= DROP:
            break
        if score > top:
            top, best = score, (i + 1, equal)
    return best


def _one_alignment(c: dict) -> tuple[int, ...]:
    a, b = (np.frombuffer(c[side], np.uint16).tolist() for side in ("words", "other_words"))
    at, other = [i - c["low"] for i in c["at"]], [i - c["other_low"] for i in c["other_at"]]
    same = K
    for x, y, next_x, next_y in zip(at, other, at[1:], other[1:]):
        n = min(next_x - x, next_y - y) - K
        left = [a[x + K + i] == b[y + K + i] for i in range(n)]
        right = [a[next_x - n + i] == b[next_y - n + i] for i in range(n)]
        same += K + min(n, 0) + max(sum(left[:i]) + sum(right[i:]) for i in range(max(n, 0) + 1))
    more, equal = _agreement(a[at[-1] + K :], b[other[-1] + K :])
    less, before = _agreement(a[: at[0]][::-1], b[: other[0]][::-1])
    return c["at"][0] - less, c["at"][-1] + K + more, c["other_at"][0] - less, c["other_at"][-1] + K + more, same + equal + before


def test_chains_are_aligned_together_as_one_by_one_in_far_less_time():
    rng = random.Random(12)
    rows = []
    for _ in range(2000):
        a = [rng.randrange(4) for _ in range(rng.randrange(60, 300))]
        b = [rng.randrange(4) if rng.random() < 0.2 else w for w in a if rng.random() < 0.97]
        places = sorted(rng.sample(range(len(b) - K), rng.randrange(1, 12)))
        at = sorted(rng.sample(range(len(a) - K), len(places)))
        low, other_low = rng.randrange(100), rng.randrange(100)
        rows.append({"low": low, "at": [low + i for i in at], "words": np.array(a, np.uint16).tobytes(),
                     "other_low": other_low, "other_at": [other_low + i for i in places], "other_words": np.array(b, np.uint16).tobytes()})
    kinds = {"low": pa.int32(), "at": pa.list_(pa.int32()), "words": pa.binary()}
    batch = pa.RecordBatch.from_pylist(rows, pa.schema([(side + name, kind) for side in ("", "other_") for name, kind in kinds.items()]))
    expected = [_one_alignment(c) for c in rows]
    assert list(zip(*(c.tolist() for c in align_chains(batch)))) == expected
    assert list(zip(*(c.tolist() for c in align_chains(batch.slice(700, 300))))) == expected[700:1000]
    # The time went into calls for each gap; now their number is the same for any number of chains.
    assert _calls(batch) == _calls(batch.slice(700, 300))


def _calls(chains: pa.RecordBatch) -> int:
    events = []
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        align_chains(chains)
    finally:
        sys.setprofile(None)
    return sum(event in ("call", "c_call") for event in events)


def _cosines(rows: list[tuple], least: float) -> dict[int, tuple[int, int, bool]]:
    usable = {}
    for i, v, label in rows:
        v = None if v is None or any(x is None for x in v) else np.array(v, dtype=np.float64)
        if v is not None and label is not None and len(v) and np.isfinite(v).all() and v.any():
            usable[i] = (v / np.linalg.norm(v), label)
    linked = {i: [j for j in usable if j != i and i in usable and usable[i][1] == usable[j][1] and len(usable[i][0]) == len(usable[j][0])
                  and usable[i][0] @ usable[j][0] >= least] for i, _, _ in rows}
    out = {}
    for i in linked:
        reached, more = {i}, [i]
        while more:
            new = [j for j in linked[more.pop()] if j not in reached]
            reached |= set(new)
            more += new
        out[i] = (len(linked[i]), min(reached), min(reached) == i)
    return out


def test_links_equal_all_cosines(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(300, 24))
    vectors = np.concatenate([centres, *[centres[:100] + rng.normal(size=(100, 24)) * s for s in (0.02, 0.12, 0.19)], np.repeat(centres[:1], 30, axis=0)])
    rows = [(i, v.astype(np.float32).tolist(), int(i % 100 % 3)) for i, v in enumerate(vectors)]
    one = rows[0][1]
    rows += [(900, None, 0), (901, [0.0] * 24, 0), (902, [None, *one[1:]], 0), (903, [float("nan"), *one[1:]], 0), (904, [float("inf"), *one[1:]], 0),
             (905, one, None), (906, [2 * x for x in one], 0), (907, [], 0), (908, one[:5], 0)]
    found = near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, item int")).collect()
    expected = _cosines(rows, 0.98)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert len(found) == len(rows)
    total = sum(n for n, _, _ in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in expected)
    assert sum(n for n, _, _ in got.values()) >= 0.99 * total > 0
    assert sum(got[i] == expected[i] for i in expected) >= 0.99 * len(expected)


def test_links_between_lists_are_all_found(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(3 * LIST_SIZE, 4)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert expected.sum() > 1000
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(expected.tolist()))


def test_repeated_and_missing_ids_of_vectors(spark):
    rows = [(2, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (1, [2.0, 0.0], 0), (None, [1.0, 0.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(tuple(r) for r in near_duplicates(frame).collect()) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert near_duplicates(frame.limit(0)).count() == 0
