"""Secrets in texts. All credentials here are made up for these tests."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

from widgetlens.llm.secrets import find_secrets, random_spans, secret_spans


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


def test_known_forms_and_their_limits():
    kinds = lambda text: [(s["kind"], text[s["start"] : s["end"]]) for s in secret_spans(text)]
    assert kinds('été "Password": "hunter22" ok') == [("assign", 'Password": "hunter22')]
    assert kinds("token = abc12") == []  # one character short
    assert kinds("api_key=abcdef apikey:ghijkl") == [("assign", "api_key=abcdef"), ("assign", "apikey:ghijkl")]
    assert kinds("AKIA" + "Q" * 16) == [("access", "AKIA" + "Q" * 16)]
    assert kinds("AKIA" + "Q" * 15) == []
    assert kinds("0" * 24) == [("hex", "0" * 24)]
    assert kinds("secret=" + "0a" * 12) == [("assign", "secret=" + "0a" * 12), ("hex", "0a" * 12)]


def test_incremental_entropy_equals_entropy_of_each_window():
    rng = random.Random(5)
    for _ in range(200):
        run = "".join(rng.choice("abCD01+/xyzUVW789") for _ in range(rng.randrange(20, 60)))
        text = f"see {run} here"
        covered = set()
        for i in range(4, 4 + len(run) - 19):
            if _entropy(text[i : i + 20]) >= 3.8 - 1e-12:
                covered |= set(range(i, i + 20))
        found = set()
        for start, end in random_spans(text):
            found |= set(range(start, end))
        # Hexadecimal stretches have a lower threshold of their own, but random letters rarely hold 20 such characters.
        assert covered <= found


def test_allow_list():
    for text in ("123e4567-e89b-12d3-a456-426614174000", "a-long-name-of-plain-words-only", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123"):
        assert random_spans(text) == []
    assert random_spans("zX9qLw3Rt7Yp1Ks5Vb8N") == [(0, 20)]


def test_strings_that_are_almost_allowed_take_no_longer():
    address = "-".join(["plain", "words", "only", "here"] * 50)
    for text in ("a" + "-" * 10_000 + "1", address + "-2024", "A" + "-B" * 5_000 + "1", "1" + "-2" * 5_000 + "a"):
        begun = time.perf_counter()
        secret_spans(text)
        assert time.perf_counter() - begun < 1
    assert secret_spans(address) == []


def test_every_row_has_a_result(spark):
    long = "plain words " * 50_000 + "passwd: correcthorse"
    rows = [(1, None, "x"), (2, "", "x"), (3, "é token=abcdef", "x"), (3, "é token=abcdef", "x"), (4, long, "x"), (None, "secret=abcdef", "x")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    got = sorted((r.doc_id or -1, [(s.kind, s.start, s.end) for s in r.spans]) for r in found)
    assert got == [(-1, [("assign", 0, 13)]), (1, []), (2, []), (3, [("assign", 2, 14)]), (3, [("assign", 2, 14)]),
                   (4, [("assign", 600_000, 600_020)])]
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
