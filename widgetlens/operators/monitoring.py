"""Monitoring: day-over-day change bands, top-n series and seasonal anomaly flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.functions.exprs import ratio
from widgetlens.operators.common import as_date, in_range, once, top_k_per_group


def change_band(df: DataFrame, keys: list[str], order: str, value: str = "value", dp: int = 4) -> DataFrame:
    """Change from the previous row, its sample-std band and the excess beyond the band.

    change = value / previous - 1 (null on the first row of a key, on a null value,
    or when the previous value is 0 or null); band = sample std of the key's
    non-null changes; excess = max(0, |change| - band), null when either is null.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag(value).over(w)
    raw = ratio(F.col(value), prev) - F.lit(1.0)
    df = df.withColumn("__change", raw)
    band = F.stddev_samp("__change").over(Window.partitionBy(*keys))
    df = df.withColumn("__band", band)
    excess = F.when(F.col("__change").isNull() | F.col("__band").isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(0.0), F.abs("__change") - F.col("__band")))
    return df.withColumns({
        "change": F.round("__change", dp),
        "band": F.round("__band", dp),
        "excess": F.round(excess, dp),
    }).drop("__change", "__band")


def daily_status_digest(spend: DataFrame, shop_orders: DataFrame, as_of, window_days: int = 50,
                        show_days: int = 10) -> DataFrame:
    """Recent daily spend and shop orders with their change, band and excess (last days only)."""
    end = as_date(as_of)
    lo, hi = F.date_sub(F.lit(end), window_days), F.lit(end)
    days = (
        spend.sparkSession.range(1)
        .select(F.explode(F.sequence(lo, F.date_sub(hi, 1))).alias("day"))
    )
    s = (
        once(spend, "order_id").withColumn("day", F.to_date("order_created_at"))
        .where((F.col("day") >= lo) & (F.col("day") < hi))
        .groupBy("day").agg(F.sum("billable_amount").cast("double").alias("spend"))
    )
    o = (
        shop_orders.withColumn("day", F.to_date("created_at_gmt"))
        .where((F.col("day") >= lo) & (F.col("day") < hi) & (F.col("order_cost") < 100000)
               & ~F.coalesce(F.col("order_source_name").contains("shopify_draft_order"), F.lit(False)))
        .groupBy("day").agg(F.countDistinct("order_id").cast("double").alias("orders"))
    )
    wide = days.join(s, "day", "left").join(o, "day", "left")
    long = wide.select("day", F.inline(F.array(
        F.struct(F.lit("spend").alias("metric"), F.col("spend").alias("value")),
        F.struct(F.lit("orders").alias("metric"), F.col("orders").alias("value")),
    )))
    banded = change_band(long, ["metric"], "day")
    return banded.where(F.col("day") >= F.date_sub(hi, show_days)).select(
        "metric", "day", "value", "change", "band", "excess")


def merchant_change_bands(merchant_daily: DataFrame, as_of, days: int = 30,
                          metrics: tuple[str, ...] = ("widget_loads", "gmv")) -> DataFrame:
    """Per merchant and metric: change from the previous row against the merchant's own band."""
    end = as_date(as_of)
    d = once(merchant_daily, ["date", "merchant"]).where(
        (F.col("date") >= F.date_sub(F.lit(end), days)) & (F.col("date") < F.lit(end)))
    long = d.select("merchant", "date", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))
    return change_band(long, ["merchant", "metric"], "date").select(
        "merchant", "metric", "date", "value", "change", "band", "excess")


def top_n_plus_other(merchant_daily: DataFrame, metric: str, start, end, n: int = 5) -> DataFrame:
    """Daily series of the n largest merchants by the metric's total, the rest folded into Other."""
    d = once(merchant_daily.where(in_range(F.col("date"), start, end)), ["date", "merchant"])
    totals = d.groupBy("merchant").agg(F.sum(metric).alias("total"))
    top = (
        top_k_per_group(totals, [], [F.col("total").desc_nulls_last(), F.col("merchant")], n, "r")
        .select("merchant", F.lit(True).alias("is_top"))
    )
    # The top list has at most n rows, so broadcasting it is safe.
    grouped = d.join(F.broadcast(top), "merchant", "left").withColumn(
        "merchant_group", F.when(F.col("is_top"), F.col("merchant")).otherwise(F.lit("Other")))
    return grouped.groupBy("date", "merchant_group").agg(F.sum(F.col(metric).cast("double")).alias("value"))


def _month_label(c: Column) -> Column:
    return F.date_format(c, "yyyy/MM")


def monthly_anomaly_scan(merchant_daily: DataFrame, floors: dict[str, float] | None = None,
                         threshold: float = 0.5, skip_months: tuple[int, ...] = (11, 12)) -> DataFrame:
    """Flag sharp monthly moves of GMV or order count that last year's same move does not explain."""
    floors = floors or {"gmv": 100.0, "order_count": 10.0}
    d = once(merchant_daily, ["date", "merchant"]).withColumn("month", F.trunc("date", "month"))
    monthly = d.groupBy("merchant", "month").agg(*[F.sum(m).cast("double").alias(m) for m in floors])
    span = monthly.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    key = "__k"
    merchants = monthly.select("merchant").distinct().withColumn(key, F.lit(1))
    grid = (
        merchants.join(F.broadcast(span.withColumn(key, F.lit(1))), key)
        .select("merchant", "first_month", "last_month",
                F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    dense = grid.join(monthly, ["merchant", "month"], "left")
    long = dense.select("merchant", "month", "first_month", "last_month", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.lit(float(f)).alias("floor"))
        for m, f in floors.items()])))
    w = Window.partitionBy("merchant", "metric").orderBy("month")
    first_year = F.year("month") == F.year("first_month")
    cmp_now = F.when(first_year, F.lead("value", 12).over(w)).otherwise(F.lag("value", 12).over(w))
    cmp_prev = F.when(first_year, F.lead("value", 11).over(w)).otherwise(F.lag("value", 13).over(w))
    long = long.withColumns({
        "previous_value": F.lag("value", 1).over(w),
        "cmp_now": cmp_now,
        "cmp_prev": cmp_prev,
        "mean_monthly": F.round(F.avg("value").over(Window.partitionBy("merchant", "metric")), 0),
    })
    change = ratio(F.col("value"), F.col("previous_value")) - F.lit(1.0)
    cmp_change = ratio(F.col("cmp_now"), F.col("cmp_prev")) - F.lit(1.0)
    both_cmp = F.col("cmp_now").isNotNull() & F.col("cmp_prev").isNotNull()
    cmp_under = both_cmp & ((F.col("cmp_now") < F.col("floor")) | (F.col("cmp_prev") < F.col("floor")))
    cmp_missing = ~both_cmp | cmp_change.isNull()
    sharp = (
        F.col("previous_value").isNotNull() & F.col("value").isNotNull()
        & (F.col("value") >= F.col("floor")) & (F.col("previous_value") >= F.col("floor"))
        & (F.abs(change) > threshold)
        & ~cmp_under
        & (cmp_missing | (F.abs(change - cmp_change) > threshold))
    )
    to_missing = F.col("previous_value").isNotNull() & F.col("value").isNull()
    keep = (
        (sharp | to_missing)
        & ~F.month("month").isin(*skip_months)
        & (F.col("month") < F.col("last_month"))
    )
    return long.where(keep).select(
        "merchant", F.when(F.col("metric") == "order_count", F.lit("orders")).otherwise(F.col("metric")).alias("metric"),
        _month_label(F.col("month")).alias("month"), "previous_value", "value",
        F.round(change, 2).alias("change"), "mean_monthly")
