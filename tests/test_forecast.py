"""Forecast jobs: features over odd rows, one published prediction per immature day and model."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from widgetlens.functions.exprs import LOAD_TYPES
from widgetlens.operators import merchant_forecast
from widgetlens.sources.tables import SCHEMAS

AS_OF = dt.date(2024, 5, 1)  # the day after the tables' last rollup


WIDGETS = {"classic": ("FEED", "ranker"), "waterfall": ("FEED", "waterfall_v1"), "nurture": ("LEAD_GEN", "ranker"),
           "contextual": ("FEED", "contextual"), "other": (None, None)}


def _tables(spark, folder, days, late=None, multiple=3):
    """Made-up events and spend of some days; each order of the day itself is followed by later ones of its event."""
    rng, events, spend = random.Random(8), [], []
    for i in range(days):
        at = dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=i)
        for j in range(rng.randrange(4, 12)):
            # Contextual loads earn nothing before the last days.
            widget, model = WIDGETS[rng.choice(LOAD_TYPES if i > days - 8 else [t for t in LOAD_TYPES if t != "contextual"])]
            names = ["widget_display"] + ["widget_brand_display"] * rng.randrange(3) + ["widget_brand_click"]
            for k, name in enumerate(names):
                events.append({"event_id": f"{i}-{j}-{k}", "event_name": name, "publisher_name": "Shop", "widget_type": widget,
                               "brand_name": None if k == 0 else "Brand", "ml_model": model, "device_ts": at, "event_created_at": at})
            amount = rng.randrange(1, 40)
            for n in range(multiple):
                ordered = at + dt.timedelta(days=n * 4)
                spend.append({"order_id": f"{i}-{j}-{n}", "event_id": f"{i}-{j}-{len(names) - 1}", "conversion_type": "cross-sell",
                              "event_brand_name": "Shop", "order_brand_name": "Brand", "is_near_monthly_max_budget": False,
                              "billable_amount": Decimal(amount), "days_to_attribution": n * 4, "event_created_at": at,
                              "order_created_at": ordered})
    if late:
        spend = [s for s in spend if s["order_created_at"].date() < late] + [
            s | {"billable_amount": Decimal(999)} for s in spend if s["order_created_at"].date() >= late]
    for name, rows in (("ad_events", events), ("ad_spend", spend)):
        table = spark.createDataFrame([[r.get(f.name) for f in SCHEMAS[name]] for r in rows], SCHEMAS[name])
        table.union(table.limit(20)).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _merchants(spark, orders, days=70):
    """Made-up rollup rows of merchants; ``orders`` gives a merchant's count on a day, or None for no row."""
    start, names = dt.date(2024, 1, 1), ["A", "B", "C"]
    rows = [(m, start + dt.timedelta(days=i), 10, 5 if i % 2 else None, orders(k, i)) for k, m in enumerate(names) for i in range(days)]
    schema = "merchant string, date date, widget_loads long, widget_displays long, order_count long"
    daily = spark.createDataFrame([r for r in rows if r[4] is not None], schema)
    return daily.union(daily.limit(9)), start + dt.timedelta(days=days - 14)


def test_least_squares_over_weekdays_and_trend(spark):
    rng = np.random.default_rng(4)
    daily, as_of = _merchants(spark, lambda k, i: int(rng.poisson(30 + 5 * k + 9 * (i % 7 > 4) + i / 3)) if (i + k) % 5 else None)
    known = daily.where(F.col("date") < F.lit(as_of)).distinct().toPandas()
    got = merchant_forecast.order_forecast(daily, as_of).collect()
    assert len(got) == 42
    for name, rows in known.groupby("merchant"):
        t = np.array([(d - as_of).days for d in rows.date])
        y, w = rows.order_count.to_numpy(float), np.exp(t / merchant_forecast.MEMORY)
        x = np.column_stack([*(t % 7 == d for d in range(7)), t]).astype(float)
        fit = np.linalg.lstsq(x * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0]
        spread = w @ (t - np.array([np.average(t[t % 7 == d], weights=w[t % 7 == d]) for d in t % 7])) ** 2
        noise = w @ (y - x @ fit) ** 2 / (len(t) - 8)
        trend = fit[7] * fit[7] ** 2 / (fit[7] ** 2 + noise / spread)
        for r in (r for r in got if r.merchant == name):
            ahead = (r.day - as_of).days
            same = t % 7 == ahead % 7
            expected = np.average(y[same], weights=w[same]) + trend * (ahead - np.average(t[same], weights=w[same]))
            assert abs(r.predicted_orders - expected) < 1e-6
            assert r.baseline_orders == y[same][t[same].argmax()]
            assert r.volume == 10 * len(t) + 5 * rows.widget_displays.notna().sum()


def test_merchants_with_few_rows(spark):
    daily, as_of = _merchants(spark, lambda k, i: [None, 7 if i == 50 else None, 0][k], 70)
    got = merchant_forecast.order_forecast(daily, as_of).collect()
    assert {(r.merchant, r.predicted_orders) for r in got} == {("B", 7.0), ("C", 0.0)}
    assert sum(r.baseline_orders is not None for r in got) == 2 + 14
