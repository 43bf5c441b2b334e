"""Runs of repeated words, against a search of every period at every word."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from widgetlens.llm import runs


def _plain(text: str) -> tuple[list[tuple[int, int, int]], str]:
    """Every period from the smallest: its stretches, less those that a smaller one explains."""
    found, tokens = {}, re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(tokens)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and tokens[j] == tokens[j + q]:
                j += 1
            if j > i and j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    spans = sorted((a, b - a, q) for (a, b), q in found.items())
    drop = {i for a, n, q in spans for i in range(a + q, a + n)}
    return spans, " ".join(t for i, t in enumerate(tokens) if i not in drop)


def _check(texts: list[str]) -> int:
    found, collapsed = runs._scan(pa.array(texts, pa.string()))
    total = 0
    for text, got, short in zip(texts, found.to_pylist(), collapsed.to_pylist()):
        spans, rest = _plain(text)
        assert ([(r["start"], r["length"], r["period"]) for r in got], short) == (spans, rest), text
        total += len(spans)
    return total


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefghij"])
def test_every_run_is_found(letters):
    rng, texts = random.Random(len(letters)), []
    for _ in range(300):
        tokens = []
        while len(tokens) < rng.choice([30, 120, 400]):
            piece = [rng.choice(letters) for _ in range(rng.randrange(1, 60))]
            tokens += (piece * 8)[: rng.randrange(1, 7 * len(piece))]
            if rng.random() < 0.3:  # a run within the period of a longer one
                inner = ["a", "b"] * rng.randrange(2, 14) + piece
                tokens += inner * rng.randrange(1, 5)
        texts.append("".join(t + rng.choice([" ", "\n", " \t "]) for t in tokens))
    assert _check(texts) > 300


def test_limits_of_a_run():
    ten = "a b c d e f g h i j"
    texts = ["x " * 23, "x " * 24, f"{ten} {ten} {ten[:-2]}", f"{ten} {ten} {ten}", f"A {ten} {ten} {ten} a", "", " \n "]
    assert _check(texts) == 3
    assert runs._scan(pa.array(["é " * 24 + "É"]))[1].to_pylist() == ["é É"]


def test_rows_and_columns(spark):
    rows = [(1, None, 1), (2, "", 1), (3, "la " * 400_000 + "end", 1), (4, "one two", 1), (4, "one two", 1), (None, "go " * 30, 1)]
    found = runs.repeated_words(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found)
    assert got == [(0, [(0, 30, 1)], "go"), (1, [], ""), (2, [], ""), (3, [(0, 400_000, 1)], "la end"),
                   (4, [], "one two"), (4, [], "one two")]
    assert runs.repeated_words(spark.createDataFrame([], "doc_id long, text string")).count() == 0
