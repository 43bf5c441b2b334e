"""Answers worked out by hand over a few rows that each test makes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from widgetlens.operators import audit, cohorts, common, funnel
from widgetlens.sources.tables import SCHEMAS


def rows(spark, table: str, *given: dict):
    """Rows of a table; columns that are not given are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(g.get(c) for c in schema.names) for g in given], schema)


def test_numbers_and_previous_rows_are_exact_over_many_partitions(spark, scratch):
    n = 200_000
    spark.range(n).select(F.col("id").alias("ticket"), (F.col("id") * 7).cast("string").alias("member"), F.hash("id").alias("mixed")).orderBy(
        "mixed").write.parquet(f"{scratch}/rows")
    given = spark.read.parquet(f"{scratch}/rows")
    before = audit.previous_row(given, "ticket", ["member"])
    assert before.where(~F.col("prev_member").eqNullSafe(F.when(F.col("ticket") > 0, ((F.col("ticket") - 1) * 7).cast("string")))).count() == 0
    numbered = common.ordered_row_number(given, [F.col("ticket")], partitions=50)
    assert numbered.where(F.col("rank") != F.col("ticket") + 1).count() == 0 and numbered.count() == n


def test_redirects_over_long_chains_circles_and_gaps(spark):
    hops = [(f"u{i}", f"u{i + 1}") for i in range(70)] + [("u70", "u70"), ("a", "b"), ("b", "c"), ("c", "a"), ("x", "y"), ("y", None), ("p", "unlisted"), ("p", "unlisted")]
    tickets = rows(spark, "tickets", *[{"ticket": i, "order_url": u} for i, u in enumerate([" u0", "u69", "u70", "a", "x", "y", "p", "never seen", None])])
    found = audit.resolve_redirects(tickets, rows(spark, "redirects", *[{"original_url": a, "redirected_url": b} for a, b in hops])).collect()
    assert {r.ticket: r.final_url for r in found} == {0: "u70", 1: "u70", 2: "u70", 3: None, 4: None, 5: None, 6: "unlisted", 7: None, 8: None}


def test_prefixes_may_end_inside_the_host(spark):
    orders = rows(spark, "shop_orders", {"order_id": "1", "order_status_url": "https://shop.com.au/orders/1"}, {"order_id": "2", "order_status_url": "HTTPS://SHOP.COM/orders/2"},
                  {"order_id": "2", "order_status_url": "HTTPS://SHOP.COM/orders/2"}, {"order_id": "3"})
    prefixes = spark.createDataFrame([("https://shop.com",), (" https://Shop.com/orders/2 ",), ("https://shop.com/orders/22",), ("",), (None,)], "prefix string")
    found = audit.orders_by_url_prefix(orders, prefixes).select("order_id", "prefix").collect()
    assert sorted(map(tuple, found)) == [("1", "https://shop.com"), ("2", "https://Shop.com/orders/2"), ("2", "https://shop.com")]


def test_ranges_are_open_where_no_date_is_given(spark):
    days = [dt.datetime(2023, 6, 1), dt.datetime(2024, 2, 1), dt.datetime(2026, 1, 1)]
    conversions = rows(spark, "conversions", *[{"order_id": str(i), "email": f"{i}@x.org", "order_brand_name": "b", "version": "v3", "order_created_at": d} for i, d in enumerate(days)])
    orders = rows(spark, "shop_orders", *[{"order_id": str(i), "email": f" {i}@X.org", "publisher": "B ", "created_at_gmt": d} for i, d in enumerate(days)])
    assert cohorts.acquired_cohort(conversions, orders, None, None).count() == 3
    assert cohorts.acquired_cohort(conversions, orders, "2024-01-01", None).count() == 2
    assert cohorts.acquired_cohort(conversions, orders, None, "2024-02-01").count() == 2


def test_rollup_ratios_are_null_where_a_side_is_zero(spark):
    day = dt.date(2024, 1, 5)
    loads = rows(spark, "merchant_daily", {"merchant": "m", "date": day, "widget_loads": 10})
    spend = rows(spark, "ad_spend", {"order_id": "1", "event_id": "e", "conversion_type": "cross-sell", "billable_amount": Decimal(0), "event_created_at": dt.datetime(2024, 1, 5)})
    (found,) = funnel.daily_funnel_from_rollup(loads, spend).collect()
    assert (found.cvr, found.cpa, found.rpl) == (0.1, None, None)


def test_conversions_at_coordinates(spark):
    conversions = rows(spark, "conversions", *[{"order_id": str(i), "publisher_name": "p", "version": "v3", "shipping_zip": z} for i, z in enumerate(["01234", "01235", "9", None])])
    points = rows(spark, "zip_points", {"zip": "01234", "latitude": 1.5, "longitude": 2.5}, {"zip": "01235", "latitude": 1.5, "longitude": 2.5}, {"zip": "9", "latitude": 1.0})
    assert [tuple(r) for r in funnel.geo_counts(conversions, points).collect()] == [(1.5, 2.5, "p", 2)]


def test_slots_count_each_display_session_and_order_once(spark):
    def display(event, session, position, **more):
        return {"event_id": event, "session_id": session, "event_name": "widget_brand_display", "publisher_name": "p", "brand_name": "b",
                "vertical_display_position": position} | more

    def billed(order, event, kind="cross-sell"):
        return {"order_id": order, "event_id": event, "conversion_type": kind, "billable_amount": Decimal("1.50")}

    events = rows(spark, "ad_events", display("1", "s", 0), display("1", "s", 0), display("2", "s", 0), display("3", None, 0),
                  display("4", "s", 3), display("5", "s", 4), display("6", "t", 4), display("7", "t", -1), display("8", "t", None),
                  display("9", "s", 0, ml_model="m"), display("10", "s", 1, widget_type="w"), display("11", "s", 0, brand_name="p"), display(None, "u", 2))
    spend = rows(spark, "ad_spend", billed("a", "1"), billed("a", "1"), billed("b", "1"), billed(None, "2"), billed("c", "4"), billed("d", "6"),
                 billed("e", "7"), billed("f", "9", "upsell"), billed("g", "none"), billed("h", None))
    found = funnel.slot_performance(events, spend)
    assert {tuple(r) for r in found.collect()} == {
        ("p", "b", None, "1", 4, 2, 2, Decimal("4.50")), ("p", "b", None, "below fold", 3, 3, 2, Decimal("3.00")),
        ("p", "b", "w", "2", 1, 1, 0, Decimal("0.00")), ("p", "b", None, "3", 0, 1, 0, Decimal("0.00"))}
    # No display is copied for each value that is counted.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
