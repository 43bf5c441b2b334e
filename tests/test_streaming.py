"""Stream ingest and incremental tables: restart safety and agreement with the batch jobs."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from widgetlens.operators import funnel
from widgetlens.plans import stream_jobs
from widgetlens.sources.tables import SCHEMAS, read_table
from widgetlens.streaming import history, incremental, ingest


def _split(spark, df, folder, parts):
    """Write a table as several files so a stream sees it in several batches."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_ingest_survives_restart(spark, sf001, scratch):
    events = read_table(spark, sf001, "ad_events")
    staged = os.path.join(scratch, "staged")
    _split(spark, events, staged, 4)
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    state = os.path.join(scratch, "state")
    # First run sees half the files, the restart sees the rest plus a re-delivered copy of one file.
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    ingest.ingest_events(spark, src, state, max_files_per_trigger=1).awaitTermination()
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    os.link(os.path.join(staged, files[0]), os.path.join(src, "again-" + files[0]))
    ingest.ingest_events(spark, src, state, max_files_per_trigger=1).awaitTermination()
    out = ingest.read_ingested(spark, state)
    valid = events.where(ingest.valid_event())
    assert out.count() == valid.select("event_id").distinct().count()
    assert out.groupBy("event_id").count().where("count > 1").count() == 0
    late = out.where(F.col("event_date") != F.to_date("event_created_at")).count()
    assert late == 0


def test_incremental_rpl_equals_batch_report(spark, sf001, scratch):
    ev_dir, sp_dir = os.path.join(scratch, "ev"), os.path.join(scratch, "sp")
    events, spend = read_table(spark, sf001, "ad_events"), read_table(spark, sf001, "ad_spend")
    _split(spark, events, ev_dir, 3)
    _split(spark, spend, sp_dir, 3)
    state = os.path.join(scratch, "state")
    incremental.run_incremental_rpl(spark, ev_dir, sp_dir, state, max_files_per_trigger=1)
    got = incremental.read_daily_rpl(spark, state)
    want = funnel.daily_rpl_report(events, spend).select(*incremental.RESULT_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    # A rerun over the same input changes nothing.
    incremental.run_incremental_rpl(spark, ev_dir, sp_dir, state, max_files_per_trigger=1)
    assert incremental.read_daily_rpl(spark, state).exceptAll(want).count() == 0


def test_late_conversions_keep_the_counted_loads(spark, scratch, monkeypatch):
    def event(i, session, widget, day, name="widget_display"):
        return [f"e{i}", session, None, None, name, "Shop", None, widget] + [None] * 4 + [dt.datetime(2025, 1, day)] * 2

    def billed(order, widget, day, kind="cross-sell"):
        at = dt.datetime(2025, 1, day)
        return [order, "e1", "Shop", "Brand", kind, widget, decimal.Decimal("2.50"), None, 0, None, False, at, at]

    def arrive(name, *given):
        spark.createDataFrame([*given], SCHEMAS[name]).write.mode("append").parquet(f"{scratch}/{name}")

    counted, count = [], funnel.daily_loads_by_widget
    monkeypatch.setattr(funnel, "daily_loads_by_widget", lambda events: counted.append(1) or count(events))
    sources = f"{scratch}/ad_events", f"{scratch}/ad_spend"
    arrive("ad_events", event(1, "s1", None, 1), event(1, "s1", None, 1), event(2, "s1", None, 1), event(3, None, "LEAD_GEN", 1),
           event(4, "s2", "LEAD_GEN", 2), event(5, "s3", "LEAD_GEN", 3, "widget_brand_click"))
    # Later files bring a row again, a null order, and days and widget types without loads.
    for rows in ([billed("o1", None, 1)],
                 [billed("o1", None, 1), billed("o2", None, 1), billed(None, None, 1), billed("o3", None, 1, "upsell")],
                 [billed("o4", "LEAD_GEN", 1), billed("o5", "LEAD_GEN", 2), billed("o6", "LEAD_GEN", 3), billed("o7", None, 9)]):
        arrive("ad_spend", *rows)
        incremental.run_incremental_rpl(spark, *sources, f"{scratch}/state")
    assert len(counted) == 1
    got = incremental.read_daily_rpl(spark, f"{scratch}/state")
    assert sorted(map(tuple, got.select("day", "widget_type", "loads", "orders", "spend").collect())) == [
        (dt.date(2025, 1, 1), "FEED", 1, 2, decimal.Decimal("7.50")), (dt.date(2025, 1, 2), "LEAD_GEN", 1, 1, decimal.Decimal("2.50"))]
    want = funnel.daily_rpl_report(*map(spark.read.parquet, sources))
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_days_that_are_new_are_not_read_back(spark, scratch, monkeypatch):
    def arrive(name, *given):
        same = {"event_name": "widget_display", "conversion_type": "cross-sell"}
        rows = [tuple((same | values | {"event_created_at": dt.datetime(2025, 1, day)}).get(c) for c in SCHEMAS[name].names) for day, values in given]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    read_back, count = [], funnel.daily_loads_by_widget
    monkeypatch.setattr(funnel, "daily_loads_by_widget", lambda events: read_back.append(len(events.inputFiles())) or count(events))
    sources = f"{scratch}/ad_events", f"{scratch}/ad_spend"
    event = lambda i, session: {"event_id": i, "session_id": session}
    billed = lambda i: {"order_id": i, "event_id": "1", "billable_amount": decimal.Decimal(2)}
    arrive("ad_events", (1, event("1", "s")), (2, event("2", "s")), (2, event("3", "t")), (2, event(None, "u")))
    arrive("ad_spend", (1, billed("a")), (2, billed("b")))
    incremental.run_incremental_rpl(spark, *sources, f"{scratch}/state")
    assert read_back == [0]
    # The next files bring one day again, with a repeated row, and a new day.
    arrive("ad_events", (2, event("3", "t")), (2, event("4", "v")), (3, event("5", "s")))
    arrive("ad_spend", (2, billed("b")), (2, billed("c")), (3, billed("d")))
    incremental.run_incremental_rpl(spark, *sources, f"{scratch}/state")
    got = incremental.read_daily_rpl(spark, f"{scratch}/state").select("day", "loads", "orders", "spend")
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2025, 1, 1), 1, 1, 2), (dt.date(2025, 1, 2), 4, 2, 4), (dt.date(2025, 1, 3), 1, 1, 2)]


def test_history_upsert_is_idempotent(spark, sf001, scratch):
    conv = read_table(spark, sf001, "conversions")
    table = os.path.join(scratch, "history")
    first = history.upsert_history(spark, conv, table, "2024-03-01")
    n = first.count()
    assert first.groupBy("order_id").count().where("count > 1").count() == 0
    late_v3 = first.where((F.col("source_version") == "v3") & (F.to_date("order_created_at") < F.lit("2024-03-01")))
    assert late_v3.count() == 0
    again = history.upsert_history(spark, conv, table, "2024-03-01")
    assert again.count() == n and again.exceptAll(first).count() == 0


def test_declared_schema_reads_every_table(spark, sf001):
    for name in SCHEMAS:
        assert read_table(spark, sf001, name).schema == SCHEMAS[name]


def test_a_replaced_file_is_read_afresh(spark, scratch):
    row = lambda i: [f"e{i}", "s", None, None, "widget_display", "Shop"] + [None] * 6 + [dt.datetime(2025, 1, 1 + i % 20)] * 2
    schema = SCHEMAS["ad_events"]
    for n in (5, 40):
        spark.createDataFrame([row(i) for i in range(n)], schema).coalesce(1).write.parquet(f"{scratch}/{n}")
        part = next(f for f in os.listdir(f"{scratch}/{n}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/tables", exist_ok=True)
        os.replace(f"{scratch}/{n}/{part}", f"{scratch}/tables/ad_events.parquet")
        for _ in range(2):  # a rerun on the same file adds nothing
            assert stream_jobs.ad_event_ingest(spark, f"{scratch}/tables").count() == n


def test_a_merge_writes_only_the_months_it_touches(spark, scratch):
    def batch(*rows):
        values = [[f"o{i}", None, "e", "B", "S", "upsell", None, n, at, at, "v3"] for i, n, at in rows]
        return spark.createDataFrame(values, """order_id string, remote_order_id string, event_id string, order_brand_name string,
            publisher_name string, conversion_type string, customer_type string, days_to_attribution int,
            event_created_at timestamp_ntz, order_created_at timestamp_ntz, source_version string""")

    days = [dt.datetime(2024, month, 28) for month in (1, 2, 3, 4)]
    history.merge_batch(spark, scratch, batch(*((i, 0, day) for i, day in enumerate(days))))
    # Order 1 moves from February to March, which leaves February empty.
    assert history.merge_batch(spark, scratch, batch((1, 7, days[2]))) == ["order_month=202402", "order_month=202403"]
    assert sorted((r.order_id, r.days_to_attribution, r.order_created_at) for r in history.read_history(spark, scratch).collect()) == [
        ("o0", 0, days[0]), ("o1", 7, days[2]), ("o2", 0, days[2]), ("o3", 0, days[3])]
