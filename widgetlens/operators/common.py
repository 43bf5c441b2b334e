"""Small relational helpers used across the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.functions.exprs import CROSS_SELL
from widgetlens.session import checkpointed


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Validate an inclusive date range; a reversed range is an error."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"reversed date range: start {s} is after end {e}")
    return s, e


def in_range(day: Column, start=None, end=None) -> Column:
    """Whether a date lies in an inclusive range; an end that is left out does not bound it."""
    if start is not None and end is not None:
        check_range(start, end)
    inside = F.lit(True)
    if start is not None:
        inside = inside & (day >= F.lit(as_date(start)))
    return inside if end is None else inside & (day <= F.lit(as_date(end)))


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """'2024-01' -> (2024-01-01 00:00, 2024-02-01 00:00)."""
    y, m = (int(p) for p in month.split("-"))
    start = dt.datetime(y, m, 1)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    return start, end


def once(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Drop re-delivered copies: rows equal in the key are exact copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def cross_sell_spend(spend: DataFrame) -> DataFrame:
    """Billed cross-sell conversions, repeated rows once."""
    # Copies are equal in all columns, so filtering first gives the same rows and reaches the scan.
    return once(spend.where(F.col("conversion_type") == CROSS_SELL), "order_id")


def day_of(c: str) -> Column:
    return F.to_date(F.col(c))


def rolling_mean(c: str, partition: list[str], order: str, rows: int = 7) -> Column:
    """Mean over the current and the previous rows-1 rows (rows, not calendar days)."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(-(rows - 1), 0)
    return F.avg(F.col(c).cast("double")).over(w)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows of each group under a total order, numbered 1..k.

    Without groups this is a distributed top-k (each task keeps its own k best,
    then k rows per task are merged), so the whole input never sits in one task.
    """
    if not group:
        best = df.orderBy(*order).limit(k)
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ordered_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n under a total order without moving them into one task.

    Rows are range-partitioned on the order and numbered inside their partition;
    each partition is then shifted by the row counts of the partitions before it,
    a table of one row per partition. The partitioned rows are written once: range
    bounds come from samples, so computing them twice could deal rows differently.
    """
    parts = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    r = checkpointed(df.repartitionByRange(int(parts), *order).withColumn("__pid", F.spark_partition_id()))
    r = r.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    sizes = r.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__pid", F.coalesce(
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("__offset"))
    # One row per partition, so broadcasting the offsets is bounded by the partition count.
    return (
        r.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop("__pid", "__local", "__offset")
    )


SMALL_SIDE_ROWS = 1_000_000  # largest row count a join side may have to be broadcast


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = SMALL_SIDE_ROWS) -> DataFrame:
    """Join a large row set to a side that is usually small, choosing the strategy by a measured size.

    The small side is counted first. Under ``max_rows`` it is broadcast, so the
    large side keeps its partitioning and its work stays spread over all tasks.
    Above it both sides are shuffled on the key (a sort-merge join, where adaptive
    execution splits skewed keys); the hint also stops the planner from
    broadcasting the large side on a wrong size estimate.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small.hint("merge"), on, how)


def zero_money() -> Column:
    return F.lit(0).cast("decimal(18,2)")
