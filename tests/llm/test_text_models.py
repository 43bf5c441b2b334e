"""Toxicity and language models: sums against enumeration, accuracy on texts not learned from."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from widgetlens.llm import language, toxicity

# Invented syllables for invented languages, and invented words that stand for toxic ones.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "er"], "cc": ["ção", "ré", "os", "que"], "dd": ["th", "ing", "wh", "ed"]}
TOXIC = ["vurgost", "vurgosten", "zblak"]


def _text(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(2)
    score, moves = rng.normal(size=7), np.exp(rng.normal(size=(2, 2)))
    start, length = np.array([0, 4]), np.array([4, 3])
    found, (joint, at) = toxicity._marginals(score, start, length, moves)
    for a, n in zip(start, length):
        weights = {}
        for tags in itertools.product((0, 1), repeat=int(n)):
            weights[tags] = np.exp(sum(s for s, t in zip(score[a:], tags) if t)) * np.prod([moves[x][y] for x, y in zip(tags, tags[1:])])
        total = sum(weights.values())
        for i in range(n):
            assert found[a + i] == pytest.approx(sum(w for t, w in weights.items() if t[i]) / total)
        for i in range(1, n):
            expected = [sum(w for t, w in weights.items() if (t[i - 1], t[i]) == pair) / total for pair in itertools.product((0, 1), repeat=2)]
            shares = joint[:, at == a + i][:, 0]
            assert shares / shares.sum() == pytest.approx(expected)


def test_long_texts_are_tagged_as_one_chain():
    rng = np.random.default_rng(3)
    length = np.array([1000, 0, 64, 65, 1, 0, 128])
    first = np.concatenate([[0], np.cumsum(length)])
    for spread in (1, 6):  # strong moves carry further
        score, moves = rng.normal(size=first[-1]) * spread, np.exp(rng.normal(size=(2, 2)) * spread)
        some = length > 0
        expected, _ = toxicity._marginals(score, first[:-1][some], length[some], moves)
        assert toxicity.tag_words(score, first, moves) == pytest.approx(expected, abs=1e-9)


def _labelled(seed: int, n: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = _text(rng, "aa", 30).split()
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(TOXIC)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_toxicity_of_texts_not_learned_from(spark):
    model = toxicity.learn(spark.createDataFrame(_labelled(1, 600), "doc_id long, text string, toxic int"))
    rows = _labelled(2, 200)
    found = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()}
    right = sum((found[i].score >= 0.5) == bool(label) for i, _, label in rows)
    assert right >= 196
    for i, text, label in rows:
        if label and found[i].score >= 0.5:
            assert any(text[s.start : s.end] in TOXIC for s in found[i].spans)


def test_training_rows_are_chosen_within_partitions_first(spark):
    rows = spark.range(1000).selectExpr("cast(id % 4 = 0 as int) toxic", "(id * 37) % 1000 order")
    chosen = toxicity._smallest(rows, (30, 10))
    every = sorted((r.toxic, r.order) for r in rows.collect())
    assert sorted((r.toxic, r.order) for r in chosen.collect()) == [r for r in every if r[0] == 0][:30] + [r for r in every if r[0] == 1][:10]
    assert chosen._jdf.queryExecution().executedPlan().toString().count("TakeOrderedAndProject") >= 2


def test_toxicity_of_odd_rows(spark):
    model = toxicity.learn(spark.createDataFrame(_labelled(1, 600), "doc_id long, text string, toxic int"))
    long = "kalomi " * 20_000 + "VURGOST"
    rows = [(1, None), (2, ""), (3, "..."), (4, long), (4, long), (None, "zblak")]
    found = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id or -1, r.score >= 0.5) for r in found) == [(-1, True), (1, False), (2, False), (3, False), (4, True), (4, True)]
    one_label = spark.createDataFrame([(1, "a", 0), (2, None, 1), (3, "b", None)], "doc_id long, text string, toxic int")
    assert toxicity.score(one_label, toxicity.learn(one_label)).where("score >= 0.5").count() == 0
    assert toxicity.score(one_label.limit(0), model).count() == 0


def test_codewords_lie_far_apart():
    for n in (2, 3, 4, 5, 12):
        code = language.codewords(n)
        differing = [(a != b).sum() for a, b in itertools.combinations(code, 2)]
        assert min(differing) >= (1 if n == 2 else 2 if n == 3 else 4)


def test_language_of_texts_not_learned_from(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, lang, rng.randrange(3, 60)), lang) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    model = language.learn(spark.createDataFrame(rows[:160], "doc_id long, text string, lang string"))
    found = language.identify(spark.createDataFrame(rows[160:], "doc_id long, text string, score string"), model).collect()
    truth = {i: lang for i, _, lang in rows}
    assert sum(truth[r.doc_id] == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 and r.ambiguous == (r.score < 0.9) for r in found)


def test_language_of_odd_rows(spark):
    learned = spark.createDataFrame([(1, "kalomitu", "aa"), (2, "scheinung", "bb"), (3, None, "cc"), (4, "x", None)], "doc_id long, text string, lang string")
    rows = [(1, None), (2, ""), (3, "12 + 3!"), (4, "ein " * 300_000), (5, "kalo"), (5, "kalo"), (None, "é")]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), language.learn(learned)).collect()
    got = sorted((r.doc_id or -1, r.lang_pred) for r in found)
    assert got[1:] == [(1, "und"), (2, "und"), (3, "und"), (4, "bb"), (5, "aa"), (5, "aa")] and got[0][1] != "und"
    nothing = language.learn(learned.limit(0))
    assert {r.lang_pred for r in language.identify(learned, nothing).collect()} == {"und"}
