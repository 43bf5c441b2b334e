"""One current conversion history, kept by merging batches by order id.

Older orders come from the older conversion computation and newer ones from the
current computation, split at a cutoff date. The table is kept by order month. A merge
replaces stored rows with the same order id, writes only the months that it
touches, and then lists them as current, so readers never see a half-written
state and a rerun of the same batch produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widgetlens.operators.common import as_date
from widgetlens.session import checkpointed
from widgetlens.sources.stored import read_partitions, replace_partitions

HISTORY_COLUMNS = ["order_id", "remote_order_id", "event_id", "order_brand_name", "publisher_name", "conversion_type",
                   "customer_type", "days_to_attribution", "event_created_at", "order_created_at", "source_version"]


def stitch_versions(conversions: DataFrame, cutoff, old: str = "v2", new: str = "v3") -> DataFrame:
    """Rows of the old version before the cutoff and of the new version from it, repeated rows once."""
    c = F.lit(as_date(cutoff))
    day = F.to_date("order_created_at")
    rows = conversions.where(((F.col("version") == old) & (day < c)) | ((F.col("version") == new) & (day >= c)))
    return rows.dropDuplicates(["order_id", "version"]).withColumn("source_version", F.col("version"))


def read_history(spark: SparkSession, table: str) -> DataFrame | None:
    rows = read_partitions(spark, table)
    return rows and rows.select(*HISTORY_COLUMNS)


def merge_batch(spark: SparkSession, table: str, batch: DataFrame) -> list[str]:
    """Upsert a batch by order_id; returns the order months that were written again.

    These are the months of the batch's rows and those in which the table holds the same orders.
    All other months stay as they are. A reader keeps the files that it began with.
    """
    # Within one batch an order keeps one row; the date rule already chose its version.
    # Months are numbers like 202403, as partition values are read back.
    month = F.date_format("order_created_at", "yyyyMM").cast("int")
    rows = batch.select(*HISTORY_COLUMNS).dropDuplicates(["order_id"]).withColumn("order_month", month)
    stored = read_partitions(spark, table)
    also = []
    if stored is not None:
        held = stored.select("order_id", "order_month").join(rows.select("order_id"), "order_id", "left_semi")
        also = [r[0] for r in held.select("order_month").union(rows.select("order_month")).distinct().collect()]
        kept = read_partitions(spark, table, {f"order_month={month}" for month in also})
        if kept is not None:
            rows = kept.select(rows.columns).join(rows.select("order_id"), "order_id", "left_anti").unionByName(rows)
    return replace_partitions(rows, table, "order_month", also)


def upsert_history(spark: SparkSession, conversions: DataFrame, table: str, cutoff) -> DataFrame:
    """Merge the stitched history into the table, then return the table."""
    merge_batch(spark, table, checkpointed(stitch_versions(conversions, cutoff)))
    return read_history(spark, table)
