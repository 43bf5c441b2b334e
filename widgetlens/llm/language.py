"""Language of texts by error-correcting output codes over character n-grams.

Every language has a codeword of bits. For each bit, a binary classifier over hashed
byte trigrams tells the languages with a 1 there from those with a 0. A text gets the
language whose codeword costs least, each bit weighted by how surely it was decided.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.llm import words

SLOTS = 1 << 15  # trigram features; trigrams share them by hash
ROWS_PER_LANGUAGE = 400  # training texts taken from each language
NONE = "und"  # no letters, or nothing learned

_LETTER = np.full(256, 32, dtype=np.uint32)  # anything but letters counts as a space
_LETTER[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  # language x bit, 1 or -1
    weights: np.ndarray  # trigram slot x bit


def codewords(n: int) -> np.ndarray:
    """A codeword of 1 and -1 for each of n languages, far apart from each other.

    Up to five languages get every way to part them in two. More get the best of a
    fixed series of random codes of 15 bits and 5 for each doubling of n.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 5:
        bits = np.arange(1, 2 ** (n - 1))
        return np.where((bits[None] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    random = np.random.default_rng(n)
    codes = [random.choice([-1.0, 1.0], (n, 15 + 5 * int(np.ceil(np.log2(n))))) for _ in range(200)]
    return min((c for c in codes if (abs(c.sum(axis=0)) < n).all()), key=lambda c: (c @ c.T - 2 * np.diag([c.shape[1]] * n)).max())


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram slot at each byte, and the offsets of the texts. The last two of a text end in spaces."""
    data, offsets = words.buffers(pc.utf8_lower(texts))
    letters = np.append(_LETTER[data], [32, 32]).astype(np.uint32)
    a, b, c = letters[:-2], letters[1:-1].copy(), letters[2:].copy()
    last = offsets[1:][np.diff(offsets) > 0] - 1
    b[last] = c[last] = 32
    c[last[last > 0] - 1] = 32
    return (((a * 65536 + b * 256 + c) * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64), offsets


def learn(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> Model:
    """Fit the bit classifiers on rows with lang and text.

    Uses at most ``rows_per_language`` whole texts of each language, those whose doc_id
    has the smallest hash; rows without lang, text or doc_id are left out.
    """
    docs = docs.where("lang is not null and text is not null and doc_id is not null")
    order = F.xxhash64("doc_id")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    last = (docs.select("lang", order.alias("order")).withColumn("n", number).where(F.col("n") <= rows_per_language)
            .groupBy("lang").agg(F.max("order").alias("last")).orderBy("lang").collect())
    if not last:
        return Model([], np.ones((0, 1)), np.zeros((SLOTS, 1), np.float32))
    chosen = F.lit(False)
    for row in last:
        chosen = chosen | ((F.col("lang") == row["lang"]) & (order <= row["last"]))
    sample = docs.where(chosen).select("lang", "text").toArrow()
    languages = [row["lang"] for row in last]
    shares = np.empty((len(languages), SLOTS))
    for i, lang in enumerate(languages):
        slots, _ = _trigrams(sample.filter(pc.equal(sample["lang"], lang))["text"].combine_chunks())
        counts = np.bincount(slots, minlength=SLOTS) + 0.5
        shares[i] = counts / counts.sum()
    code = codewords(len(languages))
    ones, zeros = np.maximum(code, 0), np.maximum(-code, 0)
    mean = lambda part: np.maximum((part / np.maximum(part.sum(axis=0), 1)).T @ shares, 1e-12)
    return Model(languages, code, np.log(mean(ones) / mean(zeros)).T.astype(np.float32))


def identify(docs: DataFrame, model: Model, ambiguous_below: float = 0.9) -> DataFrame:
    """Predict the language of each text: doc_id, lang_pred, score and ambiguous.

    ``score`` is the share of the chosen language among all, by the losses of their
    codewords; ``ambiguous`` marks scores under ``ambiguous_below``. Null texts and
    texts without a letter get "und" and a score of 0. One row for each input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        languages, code, weights = shared.value
        for block in words.blocks(batches, "text", 1 << 20):
            texts = pc.fill_null(block.column("text"), "")
            slots, offsets = _trigrams(texts)
            n = np.diff(offsets)
            margins = np.zeros((block.num_rows, weights.shape[1]))
            if len(slots):
                # In double precision, so a text's score does not depend on its neighbours.
                margins[n > 0] = np.add.reduceat(weights[slots], offsets[:-1][n > 0], axis=0, dtype=np.float64)
            margins /= np.sqrt(np.maximum(n, 1))[:, None]
            loss = np.logaddexp(0, -margins[:, None, :] * code[None]) * abs(margins)[:, None, :]
            loss = loss.sum(axis=2) / np.maximum(abs(margins).sum(axis=1), 1e-9)[:, None]
            known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & (len(languages) > 0)
            share = np.exp(loss.min(axis=1, initial=np.inf)[:, None] - loss)
            best = share.argmax(axis=1) if languages else np.zeros(block.num_rows, int)
            score = np.where(known, 1 / np.maximum(share.sum(axis=1), 1), 0.0)
            yield pa.record_batch({
                "doc_id": block.column("doc_id"),
                "lang_pred": pa.array([languages[i] if k else NONE for i, k in zip(best, known)], pa.string()),
                "score": score, "ambiguous": score < ambiguous_below})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
