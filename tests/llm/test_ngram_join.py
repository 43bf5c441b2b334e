"""Near-duplicate documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from widgetlens.llm.links import components
from widgetlens.llm.ngram_join import similar_documents


def _shingles(text: str | None, n: int) -> set[tuple[str, ...]]:
    found = re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(found[i : i + n]) for i in range(max(len(found) - n + 1, 1))} if found else set()


def _smallest(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    least = {i: i for i in ids}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def _all_pairs(rows: list[tuple], n: int, percent: int) -> dict[int, int]:
    sets = [(row[0], _shingles(row[1], n)) for row in rows]
    links = [(a, b) for i, (a, x) in enumerate(sets) for b, y in sets[:i] if x and y and 100 * len(x & y) >= percent * len(x | y)]
    return _smallest([a for a, _ in sets], links)


def _edited(text: list[str], changes: int, rng: random.Random) -> str:
    out = list(text)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"new{rng.randrange(50)}"
    return " ".join(out)


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, n, percent):
    rng = random.Random(n)
    vocabulary = [f"w{i}" for i in range(60)]
    originals = [[rng.choice(vocabulary) for _ in range(rng.randrange(3, 200))] for _ in range(25)]
    originals.append([rng.choice(vocabulary) for _ in range(6000)])
    texts = [" ".join(t) for t in originals] + [_edited(t, rng.randrange(0, 5), rng) for t in originals for _ in range(6)]
    texts += [None, "", " \t\n", "Two words", "two WORDS", "ÉTÉ chaud ici demain", "été chaud ici demain"]
    rows = [(i, t, "a column of the same name as one inside") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string, item string"), n, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == _all_pairs(rows, n, percent)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(_shingles(t, n)) for i, t, _ in rows}


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text), (5, text), (3, text), (None, text), (9, "something else entirely here")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in found) == [(-1, -1), (3, 3), (5, 3), (5, 3), (9, 9)]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_rings_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(i, (i + 1) % 20) for i in range(20)] + [(200, 200 + i) for i in range(1, 40)]
    links = [tuple(rng.sample(pair, 2)) for pair in links] + [(300, 300), (301, None)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = _smallest(sorted({x for pair in links[:-2] for x in pair}), links[:-2])
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
