"""Stream ingest of raw widget events into a clean, day-partitioned event table.

The stream reads files with the declared schema. Each micro-batch validates rows
(bad ones go to a quarantine table), drops re-delivered events, and appends only
events whose id is not yet in the table. The check against the table reads just
the day partitions the batch touches (re-deliveries are exact copies, so they
share their day). Files are committed per batch and the source offsets live in
the checkpoint, so a stopped or failed job restarts where it left off without
losing or doubling an event: a batch that is replayed after a crash finds its
events already present and adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widgetlens.sources.tables import SCHEMAS

EVENT_COLUMNS = [f.name for f in SCHEMAS["ad_events"].fields]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def source_version(spark: SparkSession, source: str) -> str:
    """A source's path, and for a single file also its size and time of change."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path) or files.getFileStatus(path).isDirectory():
        return source.rstrip("/")
    status = files.getFileStatus(path)
    return f"{source}:{status.getLen()}:{status.getModificationTime()}"


def file_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table folder, or over one table file inside a shared folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(source)


def valid_event() -> F.Column:
    return (F.col("event_id").isNotNull() & F.col("event_name").isNotNull() & F.col("publisher_name").isNotNull()
            & F.col("event_created_at").isNotNull())


def merge_event_batch(batch: DataFrame, table: str, quarantine: str) -> None:
    """Append a batch's new, valid events to the table; invalid rows to quarantine."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        bad = batch.where(~valid_event())
        bad.write.mode("append").parquet(quarantine)
        good = (
            batch.where(valid_event()).dropDuplicates(["event_id"])
            .withColumn("event_date", F.to_date("event_created_at"))
        )
        if _exists(spark, table):
            days = [r[0] for r in good.select("event_date").distinct().collect()]
            if days:
                present = spark.read.parquet(table).where(F.col("event_date").isin(days)).select(
                    "event_date", "event_id")
                good = good.join(present, ["event_date", "event_id"], "left_anti")
        good.select(*EVENT_COLUMNS, "event_date").write.mode("append").partitionBy("event_date").parquet(table)
    finally:
        batch.unpersist()


def ingest_events(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start (or resume) the ingest stream from a folder of event files; returns the query handle."""
    table = os.path.join(state_dir, "events")
    quarantine = os.path.join(state_dir, "quarantine")
    stream = file_stream(spark, source, "ad_events", max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, _id: merge_event_batch(df, table, quarantine))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state_dir, "events"))
