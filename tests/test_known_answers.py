"""Small hand-made inputs with known results, thresholds and edge cases."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from widgetlens.functions import beta
from widgetlens.functions.exprs import load_type, revenue_text
from widgetlens.operators import funnel, monitoring, prepare
from widgetlens.operators.audit import previous_row, resolve_redirects
from widgetlens.operators.common import ordered_row_number, top_k_per_group

KNOWN_PAIRS = [(2079, 0), (14534, 19), (7998, 4), (3002, 1), (867, 0)]
KNOWN_SCORES = [0.6862407938, 0.9461945958, 0.8349031289, 0.6870835491, 0.5749196136]


def test_moving_average_is_over_rows(spark):
    ev = spark.createDataFrame(
        [(f"e{d}{i}", f"s{d}-{i}", "widget_display", "pub", None, dt.datetime(2024, 1, d, 12))
         for d, n in ((1, 412), (2, 413), (4, 558), (5, 555)) for i in range(n)],
        "event_id string, session_id string, event_name string, publisher_name string, widget_type string, "
        "event_created_at timestamp_ntz")
    spend = spark.createDataFrame([], "order_id string, event_id string, conversion_type string, widget_type string, "
                                      "billable_amount decimal(18,2), event_created_at timestamp_ntz")
    got = funnel.daily_rpl_report(ev, spend).orderBy("day").collect()
    assert [r.loads_7d for r in got] == [412, 412.5, 461, 484.5]
    assert all(r.widget_type == "FEED" for r in got)
    assert all(r.orders == 0 and r.spend == Decimal("0.00") and r.cpa is None for r in got)


def test_change_band_known_values(spark):
    import statistics

    vals = [6035.28, 4444.65, 5000.0, 5100.0]
    df = spark.createDataFrame([("m", i, v) for i, v in enumerate(vals)], "k string, d int, value double")
    r = monitoring.change_band(df, ["k"], "d").orderBy("d").collect()
    changes = [vals[i] / vals[i - 1] - 1 for i in range(1, len(vals))]
    band = statistics.stdev(changes)
    assert r[0].change is None and r[0].excess is None
    assert r[1].change == -0.2636
    assert r[1].band == pytest.approx(round(band, 4))
    assert r[1].excess == pytest.approx(round(max(0.0, abs(changes[0]) - band), 4))


def test_unit_economics_known_values(spark):
    df = spark.createDataFrame([(678599, 1715, Decimal("23701.01"))], "loads bigint, orders bigint, spend decimal(18,2)")
    r = funnel.unit_economics(df).first()
    assert (r.cvr, r.cpa, r.rpl) == (0.0025, 13.82, 0.035)


def test_revenue_text_rules(spark):
    df = spark.createDataFrame([("$1,200.50",), ("Rs.50",), (".50",), ("USD 12.00",), ("",), (None,)], "t string")
    assert [r.v for r in df.select(revenue_text("t").alias("v")).collect()] == [1200.5, 50.0, 50.0, 12.0, 0.0, 0.0]


def test_load_type_first_match(spark):
    rows = [("FEED", "ranker"), (None, "ranker"), ("FEED", "waterfall_v1"), ("LEAD_GEN", "ranker"),
            ("LEAD_GEN", "contextual"), ("FEED", "contextual"), ("FEED", None), ("LEAD_GEN", None)]
    df = spark.createDataFrame(rows, "widget_type string, ml_model string")
    assert [r.t for r in df.select(load_type().alias("t")).collect()] == [
        "classic", "classic", "waterfall", "nurture", "nurture", "contextual", "other", "nurture"]


def test_previous_row_crosses_partitions(spark):
    df = spark.range(0, 500).select(F.col("id").alias("ticket"), (F.col("id") % 7).alias("member"))
    out = previous_row(df, "ticket", ["member"], partitions=16).orderBy("ticket").collect()
    assert out[0].prev_member is None
    assert all(out[i].prev_member == out[i - 1].member for i in range(1, len(out)))


def test_ordered_row_number_matches_a_full_sort(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 37) % 101).alias("v"), F.col("id").alias("name"))
    got = ordered_row_number(df, [F.col("v").desc(), F.col("name")], partitions=7).collect()
    want = sorted(((r.v, r.name) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    by_rank = sorted(got, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 1001))
    assert [(r.v, r.name) for r in by_rank] == want


def test_top_k_without_groups_keeps_the_best_k(spark):
    df = spark.range(0, 300).select(((F.col("id") * 13) % 50).alias("v"), F.col("id").alias("name"))
    got = top_k_per_group(df.repartition(9), [], [F.col("v").desc(), F.col("name")], 5).collect()
    want = sorted(((r.v, r.name) for r in df.collect()), key=lambda t: (-t[0], t[1]))[:5]
    assert [(r.v, r.name) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5]


def test_redirects_follow_chains_and_keep_one_row_per_ticket(spark):
    tickets = spark.createDataFrame(
        [(1, "http://a"), (2, " http://b "), (3, "http://z"), (4, None)], "ticket long, order_url string")
    # Made-up redirect table: a -> b -> c, a repeated and conflicting entry for b, and a self loop for z.
    redirects = spark.createDataFrame(
        [("http://a", "http://b"), ("http://a", "http://b"), ("http://b", "http://c"), ("http://b", "http://d"),
         ("http://z", "http://z")], "original_url string, redirected_url string")
    got = {r.ticket: r.final_url for r in resolve_redirects(tickets, redirects).collect()}
    # z leads to itself: nothing redirects there, so it is its own final address.
    assert got == {1: "http://c", 2: "http://c", 3: "http://z", 4: None}


def _grid_pdf(alpha, beta):
    """Beta density on the fixed grid g / 9999, evaluated directly in NumPy."""
    x = np.arange(10000) / 9999.0
    lnb = math.lgamma(alpha) + math.lgamma(beta) - math.lgamma(alpha + beta)
    with np.errstate(divide="ignore", invalid="ignore"):
        logp = (alpha - 1) * np.log(x) + (beta - 1) * np.log1p(-x) - lnb
    pdf = np.exp(logp)
    pdf[0] = beta if alpha == 1 else 0.0
    pdf[-1] = alpha if beta == 1 else 0.0
    return np.nan_to_num(pdf, nan=0.0)


def test_beta_quantiles_and_shares():
    a, b = (np.array(v, dtype=float) for v in ([1, 1, 2, 16, 5], [1, 868, 1, 3e7, 9]))
    for p in (0.01, 0.5, 0.99):
        found = beta.quantile(p, a, b)
        assert found[:3] == pytest.approx([p, 1 - (1 - p) ** (1 / 868), math.sqrt(p)], abs=1e-10, rel=1e-8)
        # A whole a gives the distribution function as a binomial sum.
        x = found[4]
        assert sum(math.comb(13, k) * x**k * (1 - x) ** (13 - k) for k in range(5, 14)) == pytest.approx(p, abs=1e-10)
        # A Beta distribution with so large a b is a Gamma distribution.
        rate = found[3] * 3e7
        poisson = sum(math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) for k in range(16))
        assert 1 - poisson == pytest.approx(p, abs=1e-6)
    # Densities 1 and 2x cross at one half.
    one, two = np.array([1.0]), np.array([2.0])
    assert beta.share_above(one, one, two, one, np.array([math.log(2)]))[0] == pytest.approx(0.5, abs=1e-9)
    assert beta.share_above(two, one, one, one, np.array([-math.log(2)]))[0] == pytest.approx(0.75, abs=1e-9)


def test_an_alias_listed_twice_does_not_repeat_rows(spark):
    daily = spark.createDataFrame(
        [("acme inc.", 1), ("Akme", 2), ("Other", 3)], "merchant string, widget_loads long").withColumns(
        {c: F.lit(None).cast("long") for c in ("date", "widget_displays", "email_displays", "collective_displays", "gmv", "order_count")})
    brands = spark.createDataFrame([("Acme",)], "name string")
    aliases = spark.createDataFrame([("Akme", "Acme"), ("Akme", "Acme"), ("Akme", "Zeta")], "spelling string, canonical string")
    found = prepare.canonicalize_names(daily, brands, aliases).collect()
    assert sorted((r.merchant, r.widget_loads) for r in found) == [("Acme", 1), ("Acme", 2), ("Other", 3)]
