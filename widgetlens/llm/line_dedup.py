"""Boilerplate lines that many sites share, found by HyperLogLog sketches and removed.

How many sites a line is on is estimated by a sketch for each line, merged by
aggregation. Only lines whose estimate lies so close to the threshold that its error
could decide get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widgetlens.session import checkpointed

MIN_SITES = 15
SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6 percent
ERROR = 0.08  # five standard errors
UNEVEN = "[ \t\r\f\v\u00a0]{2,}|[\t\r\f\v\u00a0]"  # white space within a line that is not a single space


def _keys(text: str) -> Column:
    """A hash of each line, ignoring case and the amount and kind of white space; null for a blank line."""
    lines = F.split(F.regexp_replace(F.lower(text), UNEVEN, " "), "\n")
    return F.transform(F.transform(lines, lambda line: F.trim(line)), lambda line: F.when(line != "", F.xxhash64(line)))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source", carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove lines that stand on ``min_sites`` or more sites, from every document.

    ``docs`` needs doc_id, text and the site column. Returns a row for each input row:
    doc_id, text (the lines that remain), n_lines (not blank, before), n_removed and the
    columns named in ``carry``.

    Such a line must also stand in as many different texts, so that a text copied to many sites
    does not make its own lines boilerplate. Texts with equal lines count as one. A document with
    nothing but boilerplate is left without lines. Null texts stay null. Rows without a site do not count
    towards the spread of their lines, but lose boilerplate too.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64(site).alias("site"), F.col(site).isNotNull().alias("known"),
                       F.struct(F.lit(0).alias("none"), *carry).alias("carried"))
    held = docs.select("doc_id", F.when(F.col("known"), F.col("site")).alias("site"), F.array_compact(_keys("text")).alias("keys"))
    held = checkpointed(held.select("doc_id", "site", F.xxhash64("keys").alias("page"), F.explode(F.array_distinct("keys")).alias("line")))
    # A line on one site or in one text only needs no sketch.
    placed = held.where("site is not null")
    spread = placed.groupBy("line").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("site", "page") for f in (F.min, F.max)])
    spread = spread.where("min_site != max_site and min_page != max_page").select("line")
    lines = placed.join(spread, "line").select("line", "site", "page")

    sketch = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)).alias(c)
    # The rarer of the two decides.
    counts = checkpointed(lines.groupBy("line").agg(sketch("site"), sketch("page")).select("line", F.least("site", "page").alias("n")))
    close = F.abs(F.col("n") - min_sites) <= F.greatest(F.lit(1.0), F.lit(ERROR * min_sites))
    exact = lines.join(counts.where(close).select("line"), "line", "semi").groupBy("line").agg(
        F.least(F.count_distinct("site"), F.count_distinct("page")).alias("n"))
    frequent = counts.where(~close).union(exact).where(F.col("n") >= min_sites).select("line")

    found = held.where("doc_id is not null").join(frequent, "line").groupBy("doc_id").agg(F.collect_set("line").alias("frequent"))
    marked = docs.join(found, "doc_id", "left").withColumn("keys", F.coalesce(_keys("text"), F.array()))
    marked = marked.select("doc_id", "text", "carried", "frequent", "keys", F.size(F.array_compact("keys")).alias("n_lines"),
                           F.when(F.col("frequent").isNull(), 0).otherwise(F.size(F.filter("keys", lambda k: F.array_contains("frequent", k)))).alias("n_removed"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.coalesce(F.array_contains("frequent", F.get("keys", i)), F.lit(False)))
    return marked.select("doc_id", F.when(F.col("n_removed") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
                         "n_lines", "n_removed", *[F.col("carried")[c].alias(c) for c in carry])
