"""Incrementally maintained daily revenue-per-load table.

Events and billed conversions arrive as two streams; conversions come up to
about 35 days after their event. Each micro-batch first merges its rows into a
de-duplicated fact table (events by event_id, spend by order_id), then
recomputes the daily rows of only the days the batch touched, from the facts,
and replaces those days in the result. Conversions change no loads, so a batch of
them takes the loads from the result. Distinct counts are exact however rows
are split into batches, and a replayed batch gives the same values again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widgetlens.operators import funnel
from widgetlens.sources.stored import _names, read_partitions, replace_partitions
from widgetlens.sources.tables import SCHEMAS
from widgetlens.streaming.ingest import _exists, file_stream

RESULT_COLUMNS = ["day", "widget_type", "loads", "orders", "spend", "cvr", "cpa", "rpl"]


def _merge_facts(spark: SparkSession, batch: DataFrame, path: str, key: str, refresh: Callable[[list, DataFrame], None]) -> None:
    """Append rows with a new key to a day-partitioned fact table, then refresh the days touched from all their facts.

    A day that is new to the table has no facts but those of the batch, so they are not read back.
    """
    rows = batch.dropDuplicates([key]).withColumn("fact_day", F.to_date("event_created_at"))
    rows = rows.where(F.col("fact_day").isNotNull()).persist()
    try:
        days = [r[0] for r in rows.select("fact_day").distinct().collect()]
        if not days:
            return
        held = set(_names(spark, path))
        held_days = [day for day in days if f"fact_day={day}" in held]
        new = rows
        if held_days:
            # A re-delivered spend row is an exact copy, so it sits in the same day partition.
            present = spark.read.parquet(path).where(F.col("fact_day").isin(held_days)).select("fact_day", key)
            new = rows.join(present, ["fact_day", key], "left_anti")
        new.write.mode("append").partitionBy("fact_day").parquet(path)
        stored = spark.read.parquet(path).where(F.col("fact_day").isin(held_days))
        refresh(days, stored.unionByName(rows.where(~F.col("fact_day").isin(held_days))))
    finally:
        rows.unpersist()


def _recount_days(spark: SparkSession, state_dir: str, days: list, events: DataFrame) -> None:
    """Compute the rows of some days from all facts of these days."""
    spend_path = os.path.join(state_dir, "spend")
    if _exists(spark, spend_path):
        sp = spark.read.parquet(spend_path).where(F.col("fact_day").isin(days))
    else:
        sp = spark.createDataFrame([], SCHEMAS["ad_spend"])
    _replace_days(funnel.daily_funnel(events, sp), state_dir)


def _rebill_days(spark: SparkSession, state_dir: str, days: list, spend: DataFrame) -> None:
    """Give the rows of some days their current orders and spend, and keep their loads."""
    stored = read_partitions(spark, os.path.join(state_dir, "daily_rpl"), {f"day={day}" for day in days})
    if stored is not None:
        _replace_days(funnel.with_daily_spend(stored.select("day", "widget_type", "loads"), spend), state_dir)


def _replace_days(daily: DataFrame, state_dir: str) -> None:
    replace_partitions(funnel.unit_economics(daily).select(*RESULT_COLUMNS), os.path.join(state_dir, "daily_rpl"), "day")


def run_incremental_rpl(spark: SparkSession, events_source: str, spend_source: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Consume both streams to the end of their input (resuming from the checkpoints)."""
    def stream(source, name):
        return file_stream(spark, source, name, max_files_per_trigger)

    def on_events(df, _id):
        _merge_facts(spark, df, os.path.join(state_dir, "events"), "event_id", partial(_recount_days, spark, state_dir))

    def on_spend(df, _id):
        _merge_facts(spark, df, os.path.join(state_dir, "spend"), "order_id", partial(_rebill_days, spark, state_dir))

    for name, source, fn in (("ad_events", events_source, on_events), ("ad_spend", spend_source, on_spend)):
        q = (stream(source, name).writeStream.foreachBatch(fn)
             .option("checkpointLocation", os.path.join(state_dir, f"checkpoint_{name}"))
             .trigger(availableNow=True).start())
        q.awaitTermination()


def read_daily_rpl(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current daily table, each day as last computed."""
    return read_partitions(spark, os.path.join(state_dir, "daily_rpl")).select(*RESULT_COLUMNS)
