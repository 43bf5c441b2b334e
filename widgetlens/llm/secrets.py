"""Passwords, access keys and other secrets in texts, by known forms and by entropy."""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widgetlens.llm import words

# Assigned values, cloud access keys and hexadecimal digests, with the shortest that counts.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*FORMS, "entropy"]

WINDOW = 20  # characters over which entropy is measured
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character classes and the bits a character from which a window of them looks random.
CLASSES = ((re.compile(r"[0-9a-fA-F]{20,}"), 3.0), (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.8))
# Strings that look random but are public: identifiers, documentation keys, counting and alphabet runs, plain words.
# Repeats give nothing back ("++"), so that a string that almost fits takes no longer than one that does.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|.*EXAMPLE.*|.*(0123456789|abcdefghij|ABCDEFGHIJ).*"
    r"|[A-Z]?[a-z]++([-_/=+]++[A-Za-z]?[a-z]*+)*+|[A-Z]++([-_/=+]++[A-Z]*+)*+|[0-9]++([-_/=+]++[0-9]*+)*+", re.DOTALL)
# A text in which none of the forms can occur, nor a candidate, is not scanned further.
ANY = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[A-Za-z0-9+/_=-]{20}"

SPANS = "array<struct<kind: string, start: int, end: int>>"


def random_spans(text: str, window: int = WINDOW) -> list[tuple[int, int]]:
    """Spans of candidate strings where a sliding window's entropy reaches its class's threshold.

    The window keeps the count of each character and the sum of n log n over them, so
    a step costs two updates. Windows that touch are one span.
    """
    found = []
    for candidate in CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(candidate[0]):
            continue
        for members, least in CLASSES:
            for run in members.finditer(text, *candidate.span()):
                counts: dict[str, int] = {}
                total = 0.0  # sum of n log2 n
                term = lambda n: n * math.log2(n) if n > 1 else 0.0
                chars = run[0]
                for i, c in enumerate(chars):
                    n = counts.get(c, 0)
                    counts[c] = n + 1
                    total += term(n + 1) - term(n)
                    if i >= window:
                        old = chars[i - window]
                        n = counts[old]
                        counts[old] = n - 1
                        total += term(n - 1) - term(n)
                    if i >= window - 1 and math.log2(window) - total / window >= least:
                        start, end = run.start() + i - window + 1, run.start() + i + 1
                        if found and start <= found[-1][1] and end >= found[-1][0]:
                            found[-1] = (min(start, found[-1][0]), max(end, found[-1][1]))
                        else:
                            found.append((start, end))
    return found


def secret_spans(text: str) -> list[dict]:
    """All secrets of a text, by start and kind; random strings only outside those of a known form."""
    spans = []
    for kind, (form, group, least) in FORMS.items():
        spans += [(m.start(), KINDS.index(kind), m.end()) for m in form.finditer(text) if len(m[group]) >= least]
    known = list(spans)
    spans += [(a, len(FORMS), b) for a, b in random_spans(text) if not any(s < b and a < e for s, _, e in known)]
    return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each text: doc_id and spans (kind, start, end in characters, end exclusive).

    Known forms are assigned values ("assign"), cloud access keys ("access") and long
    hexadecimal strings ("hex"); "entropy" marks other strings that look random and
    are not on the allow-list. Returns a row for each input row; null and empty texts
    have no spans.
    """

    def scan(batches):
        for block in words.blocks(batches, "text"):
            texts = block.column("text")
            spans: list[list[dict]] = [[]] * block.num_rows
            hits = pc.fill_null(pc.match_substring_regex(texts, ANY), False)
            for i in pc.indices_nonzero(hits).to_pylist():
                spans[i] = secret_spans(texts[i].as_py())
            kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
            yield pa.record_batch({"doc_id": block.column("doc_id"), "spans": pa.array(spans, pa.list_(kind))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, spans {SPANS}")
