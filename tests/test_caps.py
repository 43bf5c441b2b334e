"""The budget-cap study against plain loops over made-up events, in a year of their own."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from widgetlens.plans import budget_reports as B
from widgetlens.plans.funnel_reports import seasonality_index
from widgetlens.sources.tables import SCHEMAS

CAPS = {"Cap A": dt.datetime(2025, 3, 12, 8), "Cap B": dt.datetime(2025, 3, 20)}
BRANDS = [*CAPS, "One", "Two", "Three", "Four", "Five"]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Sessions of one publisher's widget from February to early April, and spend that flags two brands in March."""
    folder, rng, events, spend = str(tmp_path_factory.mktemp("caps")), random.Random(6), [], []
    for i in range(900):
        at = dt.datetime(2025, 2, 10) + dt.timedelta(hours=1.4 * i)
        events.append({"event_id": f"{i}", "session_id": f"s{i}", "event_name": "widget_display", "publisher_name": "Shop",
                       "device_ts": at, "event_created_at": at})
        for j, brand in enumerate(rng.sample(BRANDS, 4)):
            if brand in CAPS and at >= CAPS[brand] and at.month == 3:
                continue
            events.append({"event_id": f"{i}-{j}", "session_id": f"s{i}", "event_name": "widget_brand_display", "publisher_name": "Shop",
                           "brand_name": brand, "vertical_display_position": j, "device_ts": at + dt.timedelta(seconds=j),
                           "event_created_at": at + dt.timedelta(seconds=j)})
    for brand, cap in CAPS.items():
        for n, at in enumerate([dt.datetime(2025, 2, 20), cap, cap + dt.timedelta(days=1)]):
            spend.append({"order_id": f"{brand}{n}", "event_id": "0-0", "event_brand_name": "Shop", "order_brand_name": brand,
                          "conversion_type": "cross-sell", "billable_amount": Decimal(5), "max_budget": Decimal(100 + n),
                          "is_near_monthly_max_budget": True, "event_created_at": at, "order_created_at": at})
    for name, rows in (("ad_events", events), ("ad_spend", spend)):
        table = spark.createDataFrame([[r.get(f.name) for f in SCHEMAS[name]] for r in rows], SCHEMAS[name])
        table.union(table.limit(30)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    spark.createDataFrame([], SCHEMAS["brands"]).write.parquet(os.path.join(folder, "brands.parquet"))
    return folder, events


def _sessions(events):
    found = defaultdict(list)
    for e in events:
        if "brand_name" not in e:
            continue
        found[e["session_id"]].append((e["device_ts"], e["brand_name"], e["vertical_display_position"]))
    return found


def test_the_newest_complete_month_counts(spark, made_up):
    folder, _ = made_up
    assert {r.brand_name: (r.cap_time, r.max_budget) for r in B.budget_cap_times(spark, folder).collect()} == {
        brand: (cap, Decimal(102)) for brand, cap in CAPS.items()}
    assert {r.cap_time for r in B.budget_cap_times(spark, folder, "2025-02").collect()} == {dt.datetime(2025, 2, 20)}
    assert {r.day.year for r in seasonality_index(spark, folder).collect()} == {2025}


def test_pairs_and_replacements(spark, made_up):
    folder, events = made_up
    slates, pairs, replaced = {}, defaultdict(Counter), defaultdict(lambda: defaultdict(set))
    for capped, cap in CAPS.items():
        for session, rows in _sessions(events).items():
            if any(b == capped and dt.datetime(2025, 3, 1) <= at < cap for at, b, _ in rows):
                top = [b for _, b, position in sorted(rows) if position <= 2]
                if len(top) == 3:
                    slates[capped, session] = top
                    if capped in top:
                        pairs[capped][tuple(sorted(set(top) - {capped}))] += 1
        best = sorted(pairs[capped].items(), key=lambda p: (-p[1], p[0]))[:5]
        pairs[capped] = dict(best)
        for session, rows in _sessions(events).items():
            top = {b for at, b, position in rows if position <= 2 and cap <= at < dt.datetime(2025, 4, 1)}
            for a, b in pairs[capped]:
                if {a, b} <= top and top - {a, b} and min(top - {a, b}) not in CAPS:
                    replaced[capped][a, b, min(top - {a, b})].add(session)
    assert {(r.capped_brand, r.session_id): r.slate for r in B.cap_session_slates(spark, folder).collect()} == slates
    assert {(r.capped_brand, r.brand_a, r.brand_b): r.sessions for r in B.cap_companion_pairs(spark, folder).collect()} == {
        (capped, *pair): n for capped, found in pairs.items() for pair, n in found.items()}
    got = B.cap_replacement_brands(spark, folder).collect()
    assert replaced and {(r.capped_brand, r.brand_a, r.brand_b, r.replacement): r.sessions for r in got} == {
        (capped, *key): len(sessions) for capped, found in replaced.items() for key, sessions in found.items()}
    overall = defaultdict(set)
    for capped, found in replaced.items():
        for (*_, brand), sessions in found.items():
            overall[capped, brand] |= sessions
    got = {(r.capped_brand, r.replacement): r.sessions for r in B.cap_replacement_overall(spark, folder).collect()}
    assert got == {key: len(sessions) for key, sessions in overall.items()}


def test_publishers_before_and_after(spark, made_up):
    folder, events = made_up
    expected = {}
    for capped, cap in CAPS.items():
        for brand in set(BRANDS) - set(CAPS):
            at = [e["event_created_at"] for e in events if e.get("brand_name") == brand and e["event_created_at"].month == 3]
            sides = [t for t in at if t <= cap], [t for t in at if t > cap]
            expected[capped, brand] = tuple(math.floor(10 * len(side) / len({t.date() for t in side}) + 0.5) / 10 for side in sides)
    found = B.cap_emergent_brands(spark, folder, min_sessions=1, min_post=1, min_lift=-1).collect()
    assert {(r.capped_brand, r.brand_name): (r.pre_per_day, r.post_per_day) for r in found} == expected
    loads = {(r.capped_brand, r.period): r.loads for r in B.cap_publisher_pre_post(spark, folder, min_sessions=1).collect()}
    march = [e["event_created_at"] for e in events if e["event_name"] == "widget_display" and e["event_created_at"].month == 3]
    assert loads == {(capped, period): sum((at <= cap) == (period == "pre") for at in march)
                     for capped, cap in CAPS.items() for period in ("pre", "post")}
    rows = B.cap_co_brand_pre_post(spark, folder).collect()
    cap = CAPS["Cap A"]
    shown = {e["session_id"] for e in events if e.get("brand_name") == "One" and cap < e["event_created_at"] < dt.datetime(2025, 4, 1)}
    assert [r.impressions for r in rows if (r.capped_brand, r.co_brand, r.period) == ("Cap A", "One", "post")] == [len(shown)]


def test_all_names_of_the_study_are_listed(spark, made_up, scratch):
    folder, _ = made_up
    B.category_similarity_summary(spark, folder, output=scratch)
    names = {r[0] for r in spark.read.option("header", True).option("recursiveFileLookup", True).csv(scratch).collect()}
    assert names == set(BRANDS)
