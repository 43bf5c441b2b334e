"""Verdicts on web addresses, against a search for each term by itself."""

from __future__ import annotations

import random
import re

from widgetlens.llm import urls
from widgetlens.llm.urls import Rule


def test_terms_are_found_as_by_one_pattern_each():
    rng, terms = random.Random(11), urls.automaton()
    parts = [t.strip("*") for t in urls.STRICT + urls.SOFT] + ["x", "-", "/", ".", "7", "é", "_", "s", "?q="]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 9)))
        expected = []
        for weight, group in ((2, urls.STRICT), (1, urls.SOFT)):
            for term in group:
                word = term.strip("*")
                before = "" if term.startswith("*") else r"(?<![^\W\d_])"
                after = "" if term.endswith("*") else r"(?![^\W\d_])"
                expected += [(word, weight)] * len(re.findall(f"(?={before}{word}{after})", text))
        assert sorted(urls.hits(text, terms)) == sorted(expected), text


def test_verdicts(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/es/old/"),
             Rule("allow", "shop.example.org", "/es/")]
    cases = [
        ("http://WWW.Example.org/es/1?x#y", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
        ("https://a.shop.example.org/es/", "a.shop.example.org", "/es/", "shop.example.org/es/", "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        ("https://casino.org/", "casino.org", "/", "org/", "allow"),
        ("https://casino-1.com?x", "casino-1.com", "", None, "block"),
        ("https://free.com/free", "free.com", "/free", None, "allow"),
        ("https://free.com/%62ets", "free.com", "/%62ets", None, "block"),
        ("https://essex.com/freedom/bets", "essex.com", "/freedom/bets", None, "allow"),
        ("x://a://b/c", "a:", "//b/c", None, "allow"),
        ("casino.com/free", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    rows = [(i, url, "x") for i, (url, *_) in enumerate(cases)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, host string")
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in urls.judge_urls(pages, rules).collect())
    expected = [(i, host, path, rule or "", verdict) for i, (_, host, path, rule, verdict) in enumerate(cases)]
    assert got == sorted([*expected, expected[0]])
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
