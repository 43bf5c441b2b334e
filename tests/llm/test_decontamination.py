"""Benchmark matches against a search of every window in every document."""

from __future__ import annotations

import random
import re

from widgetlens.llm.decontamination import benchmark_matches


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def _search(text: str | None, items: list[tuple], window: int = 10) -> tuple[int, int, list[str]]:
    held, hit, found = _words(text), set(), set()
    for item, passage in items:
        wanted = _words(passage)
        if item is None or not wanted:
            continue
        size = min(window, len(wanted))
        for i in range(len(wanted) - size + 1):
            for at in range(len(held) - size + 1):
                if held[at : at + size] == wanted[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(held), len(hit), sorted(found)


def test_matches_equal_a_search_of_every_window(spark):
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["the", "of", "été", "x1", "Red", "blue", "zoo"]) for _ in range(n))
    items = [(i, some(rng.randrange(11, 20))) for i in range(12)]
    items += [(20, "Just, three. words"), (21, None), (22, "..."), (None, some(12)), (20, "another item of this id")]
    docs = [(i, some(40)) for i in range(20)]
    docs += [(30 + i, f"{some(9)} {items[i][1].upper() if i % 2 else items[i][1]}! {some(5)}") for i in range(12)]
    docs += [(50, "just three words just three words"), (51, None), (52, ""), (53, "--"), (50, "just three words"), (None, items[0][1])]
    docs.append((54, f"{some(30_000)} {items[3][1]}"))
    found = benchmark_matches(spark.createDataFrame([(*d, "en") for d in docs], "doc_id long, text string, items string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    got = sorted((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in found)
    assert got == sorted((d or -1, *_search(t, items)) for d, t in docs)
    assert all(set(r["items"]) <= set(r.near_items) for r in found)


def test_words_near_each_other_in_another_order(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    docs = [(1, " ".join(words[::-1])), (2, " ".join(w + " and so on it went" for w in words))]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, r.near_items) for r in found} == {1: (0, ["7"]), 2: (0, [])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.doc_id, r.n_words, r.n_hit) for r in benchmark_matches(docs, none).collect()] == [(1, 2, 0)]
    assert benchmark_matches(docs.limit(0), none).count() == 0
