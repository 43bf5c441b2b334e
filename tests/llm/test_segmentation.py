"""Sampled segmentations: round trips, distinct draws and their shares."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from widgetlens.llm import segmentation


@pytest.fixture(scope="module")
def pieces():
    return segmentation.load_pieces()


def test_every_sample_decodes_to_its_text(spark, pieces):
    texts = ["Hello world", " two  spaces ", "été ß 漢字 🙂\n\ttabs", "", None, "x" * 5000, "word " * 20_000, "Hello world"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, samples int")
    drawn = segmentation.sample_segmentations(docs, pieces, k=3).cache()
    one = drawn.select("doc_id", F.explode("samples").alias("s")).select("doc_id", "s.ids")
    back = segmentation.decode(one, pieces).collect()
    # An empty text is one space, which is a piece and a byte.
    assert Counter(r.doc_id for r in back) == {i: 2 if t == "" else 3 for i, t in enumerate(texts) if t is not None}
    assert all(r.text == texts[r.doc_id] for r in back)
    held = {r.doc_id: r.samples for r in drawn.collect()}
    assert held[4] is None
    for samples in held.values():
        assert len({tuple(s.ids) for s in samples or []}) == len(samples or [])
        assert all(s.log_inclusion <= 0 for s in samples or [])
    assert segmentation.sample_segmentations(docs.limit(0), pieces).count() == 0


def test_pieces_are_drawn_anywhere_in_a_long_word(spark, pieces):
    texts = ["information" * 15, "a" + "的是" * 400]
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, texts[0]).otherwise(texts[1]).alias("text"))
    size = np.diff(pieces.offsets)
    crossed = Counter()
    for row in segmentation.sample_segmentations(docs, pieces).collect():
        for s in row.samples:
            assert math.isfinite(s.log_probability)
            ends = set(np.cumsum(size[s.ids]).tolist())
            crossed.update((row.doc_id % 2, at) for at in (40, 120) if at not in ends)
    assert all(crossed[text, at] for text in (0, 1) for at in (40, 120))


def test_shares_of_long_words_add_up(pieces):
    data = np.frombuffer((" " + "unbelievable" * 300).encode(), np.uint8)
    lattice = segmentation.build_lattice(data, np.array([0]), np.array([len(data)]), pieces)
    sums = np.add.reduceat(lattice.share, lattice.first[1:-1])
    assert len(sums) == len(data) and np.allclose(sums, 1)


def test_draws_depend_on_the_row_only(spark, pieces):
    rows = [(i, f"some sentence number {i} to cut") for i in range(40)]
    one = segmentation.sample_segmentations(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), pieces)
    many = segmentation.sample_segmentations(spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(7), pieces)
    assert sorted(one.collect()) == sorted(many.collect())


def test_first_draws_and_inclusion_follow_the_probabilities(spark, pieces):
    n = 6000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("cat").alias("text"))
    rows = segmentation.sample_segmentations(docs, pieces, k=2).collect()
    probability = {tuple(s.ids): math.exp(s.log_probability) for r in rows for s in r.samples}
    assert sum(probability.values()) == pytest.approx(1, abs=0.01)
    first = Counter(tuple(r.samples[0].ids) for r in rows)
    second = Counter(tuple(r.samples[1].ids) for r in rows)
    for ids, p in probability.items():
        noise = 5 * math.sqrt(p / n) + 0.001
        assert first[ids] / n == pytest.approx(p, abs=noise)
        again = sum(q * p / (1 - q) for other, q in probability.items() if other != ids)
        assert second[ids] / n == pytest.approx(again, abs=5 * math.sqrt(again / n) + 0.001)
    # Weighting each draw by its chance of being drawn estimates a total without bias: here, the number of segmentations' mass.
    mass = sum(math.exp(s.log_probability - s.log_inclusion) for r in rows for s in r.samples) / n
    assert mass == pytest.approx(1, abs=0.05)
