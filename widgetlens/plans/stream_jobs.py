"""Streaming and incremental jobs over the event, spend and conversion tables."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession

from widgetlens.plans.defaults import VERSION_CUTOFF
from widgetlens.session import work_dir
from widgetlens.sources.tables import read_table, table_path
from widgetlens.streaming import history, incremental, ingest


def _state(spark: SparkSession, job: str, *sources: str) -> str:
    """The state folder of a job on some sources.

    A folder of files may get more of them while its state goes on. A single file that was
    replaced is another source, and is read afresh.
    """
    return work_dir(spark, job, "|".join(map(functools.partial(ingest.source_version, spark), sources)))


def ad_event_ingest(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Stream the raw events into the clean day-partitioned table and return the table."""
    events = table_path(folder, "ad_events")
    state = state_dir or _state(spark, "ad_event_ingest", events)
    ingest.ingest_events(spark, events, state).awaitTermination()
    return ingest.read_ingested(spark, state)


def incremental_daily_rpl(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Keep the daily RPL table current from the event and spend streams and return it."""
    sources = table_path(folder, "ad_events"), table_path(folder, "ad_spend")
    state = state_dir or _state(spark, "incremental_daily_rpl", *sources)
    incremental.run_incremental_rpl(spark, *sources, state)
    return incremental.read_daily_rpl(spark, state)


def conversion_history_upsert(spark: SparkSession, folder: str, cutoff=VERSION_CUTOFF,
                              table: str | None = None) -> DataFrame:
    """Stitch the two conversion computations at the cutoff and merge them by order into one history."""
    target = table or os.path.join(work_dir(spark, "conversion_history", folder), str(cutoff))
    return history.upsert_history(spark, read_table(spark, folder, "conversions"), target, cutoff)
