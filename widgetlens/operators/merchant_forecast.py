"""Daily orders of every merchant two weeks ahead, by least squares over all merchants at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.operators.common import once

DAYS = 14
MEMORY = 60.0  # days after which a row counts about a third as much


def order_forecast(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Per merchant and day from ``as_of`` on: volume so far, actual, baseline and predicted orders.

    Orders are fitted as a level for each weekday plus one trend, newer days counting more. Sums
    per merchant and weekday are all that takes, so a single aggregate fits every merchant. An
    uncertain trend is drawn towards none. A weekday that a merchant has no rows for gets its
    mean. The baseline is the newest known value of the same weekday.
    """
    rows = once(daily.where(F.col("merchant").isNotNull()), ["merchant", "date"])
    day = F.datediff("date", F.lit(as_of))
    known = rows.where(F.col("date") < F.lit(as_of)).select(
        "merchant", "date", "order_count", F.pmod(day, F.lit(7)).alias("weekday"), day.cast("double").alias("t"),
        F.col("order_count").cast("double").alias("y"), F.when(F.col("order_count").isNotNull(), F.exp(day / MEMORY)).alias("w"),
        (F.coalesce("widget_loads", F.lit(0)) + F.coalesce("widget_displays", F.lit(0))).alias("shown"))
    total = lambda *factors: F.coalesce(F.sum(F.expr(" * ".join(factors))), F.lit(0.0))
    sums = known.groupBy("merchant", "weekday").agg(
        F.count("y").alias("n"), F.sum("shown").alias("shown"), F.max_by("order_count", "date").alias("newest"),
        *[total(*product).alias("".join(product)) for product in ("w", "wt", "wy", "wtt", "wty", "wyy")])

    # Within weekdays, so that the trend is that of least squares with a level for each of them.
    within = lambda a, b: F.col(f"w{a}{b}") - F.coalesce(F.try_divide(F.col(f"w{a}") * F.col(f"w{b}"), "w"), F.lit(0.0))
    all_days = Window.partitionBy("merchant")
    sums = sums.withColumns({f"s{a}{b}": F.sum(within(a, b)).over(all_days) for a, b in ("tt", "ty", "yy")})
    merchants = sums.groupBy("merchant").agg(
        F.sum("shown").alias("volume"), F.sum("n").alias("n"), F.try_divide(F.sum("wy"), F.sum("w")).alias("mean"),
        F.try_divide(F.sum("wt"), F.sum("w")).alias("mean_t"), *[F.first(c).alias(c) for c in ("stt", "sty", "syy")],
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct(
            "newest", F.try_divide("wy", "w").alias("level"), F.try_divide("wt", "w").alias("t"))))).alias("weekdays"))
    slope = F.when(F.col("stt") > 1e-6, F.col("sty") / F.col("stt")).otherwise(0.0)
    noise = F.greatest(F.col("syy") - F.col("slope") * F.col("sty"), F.lit(0.0)) / F.greatest(F.col("n") - 8, F.lit(1))
    trust = F.coalesce(F.try_divide(F.pow("slope", F.lit(2)), F.pow("slope", F.lit(2)) + F.try_divide(noise, "stt")), F.lit(0.0))
    fitted = merchants.withColumn("slope", slope).withColumn("trend", F.col("slope") * trust)

    ahead = fitted.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1)))).withColumn(
        "same", F.col("weekdays")[F.col("ahead") % 7])
    level, since = F.coalesce("same.level", "mean", F.lit(0.0)), F.col("ahead") - F.coalesce("same.t", "mean_t", F.lit(0.0))
    actual = rows.select("merchant", F.col("date").alias("day"), F.col("order_count").alias("actual_orders"))
    return ahead.select(
        "merchant", F.date_add(F.lit(as_of), F.col("ahead")).alias("day"), F.col("volume").cast("bigint").alias("volume"),
        F.col("same.newest").cast("bigint").alias("baseline_orders"),
        F.greatest(level + F.col("trend") * since, F.lit(0.0)).alias("predicted_orders"),
    ).join(actual, ["merchant", "day"], "left").select(
        "merchant", "day", "volume", F.col("actual_orders").cast("bigint").alias("actual_orders"), "baseline_orders", "predicted_orders")
