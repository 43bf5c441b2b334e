"""Attribution: matching methods, late matches, conversion versions and zero-day signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widgetlens.functions.exprs import ATTRIBUTION_METHODS, CROSS_SELL, LOAD, pearson, ratio, rratio
from widgetlens.operators.common import as_date, cross_sell_spend, day_of, once, top_k_per_group, zero_money
from widgetlens.operators.funnel import late_device_orders

MONEY = "decimal(18,2)"


def attribution_method_mix(candidates: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per order day: in-window cross-sell candidate rows of each method over distinct orders."""
    known = conversions.select("order_id").distinct()
    c = (
        candidates.join(known, "order_id", "left_semi")
        .where((F.col("conversion_type") == CROSS_SELL) & (F.col("is_within_conversion_window") == F.lit(True)))
    )
    aggs = [F.countDistinct("order_id").alias("orders")]
    aggs += [F.count_if(F.col("attribution_method") == m).alias(m) for m in ATTRIBUTION_METHODS]
    out = c.groupBy(day_of("order_created_at").alias("day")).agg(*aggs)
    return out.select("day", "orders", *ATTRIBUTION_METHODS,
                      *[rratio(m, "orders", 4).alias(f"{m}_share") for m in ATTRIBUTION_METHODS])


def drop_late_matches(conversions: DataFrame, candidates: DataFrame, method: str = "device_identifier_hash",
                      hours: int = 6) -> DataFrame:
    """All conversion rows whose order never had a late match of ``method``."""
    late = late_device_orders(candidates, method, hours)
    return conversions.join(late, "order_id", "left_anti").select(
        "order_id", "event_id", "order_brand_name", "publisher_name", "conversion_type", "version",
        "order_created_at")


def _version_orders(conversions: DataFrame, version: str) -> DataFrame:
    return (
        conversions.where((F.col("version") == version) & (F.col("conversion_type") == CROSS_SELL))
        .select("order_id", "order_brand_name", day_of("order_created_at").alias("day"))
        .distinct()
    )


def _spend_by_order(spend: DataFrame) -> DataFrame:
    return once(spend, "order_id").groupBy("order_id").agg(F.sum("billable_amount").alias("amount"))


def conversion_version_comparison(conversions: DataFrame, spend: DataFrame, as_of, base: str = "v3",
                                  other: str = "v2", mature_days: int = 14) -> DataFrame:
    """Daily cross-sell orders and spend of two conversion versions side by side."""
    last = F.date_sub(F.lit(as_date(as_of)), mature_days)
    amounts = _spend_by_order(spend)

    def per_day(v: str) -> DataFrame:
        o = _version_orders(conversions, v).select("order_id", "day").distinct().where(F.col("day") <= last)
        return (
            o.join(amounts, "order_id", "left")
            .groupBy("day")
            .agg(F.countDistinct("order_id").alias(f"orders_{v}"),
                 F.coalesce(F.sum("amount"), zero_money()).cast(MONEY).alias(f"spend_{v}"))
        )

    b, o = per_day(base), per_day(other)
    out = b.join(o, "day", "left").withColumns({
        f"orders_{other}": F.coalesce(f"orders_{other}", F.lit(0)).cast("bigint"),
        f"spend_{other}": F.coalesce(f"spend_{other}", zero_money()),
    })
    return out.select(
        "day", f"orders_{base}", f"spend_{base}", f"orders_{other}", f"spend_{other}",
        (F.col(f"orders_{other}") - F.col(f"orders_{base}")).alias("delta_orders"),
        (F.col(f"spend_{other}") - F.col(f"spend_{base}")).cast(MONEY).alias("delta_spend"),
    )


def version_delta_by_brand(conversions: DataFrame, spend: DataFrame, old: str = "v2", new: str = "v3") -> DataFrame:
    """Change in cross-sell orders and spend per day and brand between two versions."""
    amounts = _spend_by_order(spend)

    def per(v: str) -> DataFrame:
        return (
            _version_orders(conversions, v).join(amounts, "order_id", "left")
            .groupBy("day", F.col("order_brand_name").alias("brand_name"))
            .agg(F.countDistinct("order_id").alias(f"orders_{v}"),
                 F.coalesce(F.sum("amount"), zero_money()).alias(f"spend_{v}"))
        )

    last_old = (
        conversions.where(F.col("version") == old)
        .agg(F.max(day_of("order_created_at")).alias("last_day"))
    )
    joined = per(old).join(per(new), ["day", "brand_name"], "full")
    key = "__k"
    joined = (
        joined.withColumn(key, F.lit(1))
        .join(F.broadcast(last_old.withColumn(key, F.lit(1))), key)
        .where(F.col("day") <= F.col("last_day"))
    )
    z = zero_money()
    return joined.select(
        "day", "brand_name",
        F.coalesce(f"orders_{old}", F.lit(0)).cast("bigint").alias(f"orders_{old}"),
        F.coalesce(f"orders_{new}", F.lit(0)).cast("bigint").alias(f"orders_{new}"),
        (F.coalesce(f"orders_{new}", F.lit(0)) - F.coalesce(f"orders_{old}", F.lit(0))).cast("bigint")
        .alias("delta_orders"),
        F.coalesce(f"spend_{old}", z).cast(MONEY).alias(f"spend_{old}"),
        F.coalesce(f"spend_{new}", z).cast(MONEY).alias(f"spend_{new}"),
        (F.coalesce(f"spend_{new}", z) - F.coalesce(f"spend_{old}", z)).cast(MONEY).alias("delta_spend"),
    )


def zero_day_indicator(events: DataFrame, spend: DataFrame, conversions: DataFrame, as_of,
                       mature_days: int = 14) -> DataFrame:
    """Per mature day: loads, zero-day, zero-day-new and final cross-sell orders and spend."""
    last = F.date_sub(F.lit(as_date(as_of)), mature_days)
    loads = (
        events.where(F.col("event_name") == LOAD)
        .groupBy(day_of("event_created_at").alias("day"))
        .agg(F.countDistinct("event_id").alias("loads"))
        .where(F.col("day") <= last)
    )
    new_orders = (
        conversions.where((F.col("version") == "v3") & (F.col("customer_type") == "new"))
        .select("order_id").distinct().withColumn("is_new", F.lit(True))
    )
    s = cross_sell_spend(spend).join(new_orders, "order_id", "left")
    zd = F.col("days_to_attribution") == 0
    zdn = zd & F.coalesce(F.col("is_new"), F.lit(False))
    facts = s.groupBy(day_of("event_created_at").alias("day")).agg(
        F.countDistinct(F.when(zd, F.col("order_id"))).alias("zero_day_orders"),
        F.countDistinct(F.when(zdn, F.col("order_id"))).alias("zero_day_new_orders"),
        F.countDistinct("order_id").alias("final_orders"),
        F.sum(F.when(zd, F.col("billable_amount"))).alias("zero_day_spend"),
        F.sum(F.when(zdn, F.col("billable_amount"))).alias("zero_day_new_spend"),
        F.sum("billable_amount").alias("final_spend"),
    )
    z = zero_money()
    out = loads.join(facts, "day", "left").select(
        "day", "loads",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("zero_day_orders", "zero_day_new_orders", "final_orders")],
        *[F.coalesce(c, z).cast(MONEY).alias(c) for c in ("zero_day_spend", "zero_day_new_spend", "final_spend")],
    )
    return out.withColumns({
        "new_share": rratio("zero_day_new_orders", "zero_day_orders", 2),
        "rpl_zero_day": rratio("zero_day_spend", "loads", 3),
        "rpl_zero_day_new": rratio("zero_day_new_spend", "loads", 3),
        "rpl_final": rratio("final_spend", "loads", 3),
    })


# (zero-day metric, final metric) pairs whose correlation tells how early the signal is.
SIGNAL_PAIRS = (
    ("zero_day_orders", "final_orders"),
    ("zero_day_spend", "final_spend"),
    ("zero_day_cvr", "final_cvr"),
    ("rpl_zero_day", "rpl_final"),
    ("zero_day_new_orders", "final_orders"),
)


def early_signal_correlations(daily: DataFrame) -> DataFrame:
    """Correlation of each zero-day metric with its final counterpart across days (2 dp)."""
    d = daily.withColumns({
        "zero_day_cvr": rratio("zero_day_orders", "loads", 5),
        "final_cvr": rratio("final_orders", "loads", 4),
    })
    aggs = []
    for i, (x, y) in enumerate(SIGNAL_PAIRS):
        aggs += [F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull()).alias(f"n{i}"),
                 F.round(pearson(x, y), 2).alias(f"r{i}")]
    wide = d.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(x).alias("zero_day_metric"), F.lit(y).alias("final_metric"),
                 F.col(f"n{i}").cast("bigint").alias("days"), F.col(f"r{i}").alias("correlation"))
        for i, (x, y) in enumerate(SIGNAL_PAIRS)
    ])
    return wide.select(F.inline(rows))


def new_customer_shift(conversions: DataFrame, spend: DataFrame, cutoff, max_rank: int = 50) -> DataFrame:
    """Per brand: new-customer share of orders and spend before and from the cutoff."""
    cut = F.lit(as_date(cutoff))
    conv = (
        conversions.where((F.col("version") == "v3") & (F.col("conversion_type") == CROSS_SELL))
        .dropDuplicates(["order_id"])
        .select("order_id", F.col("order_brand_name").alias("brand_name"), "customer_type",
                day_of("order_created_at").alias("day"))
    )
    rows = conv.join(once(spend, "order_id").select("order_id", "billable_amount"), "order_id")
    totals = rows.groupBy("brand_name").agg(F.sum("billable_amount").alias("total"))
    ranked = top_k_per_group(totals, [], [F.col("total").desc(), F.col("brand_name")], max_rank).withColumn(
        "rank", F.col("rank").cast("int"))
    is_new = F.col("customer_type") == "new"
    aggs = []
    for side, cond in (("before", F.col("day") < cut), ("after", F.col("day") >= cut)):
        has_new = F.count_if(cond & is_new) > 0
        aggs += [
            F.when(has_new, F.round(ratio(F.countDistinct(F.when(cond & is_new, F.col("order_id"))),
                                          F.countDistinct(F.when(cond, F.col("order_id")))), 4))
            .alias(f"new_share_orders_{side}"),
            F.when(has_new, F.round(ratio(F.sum(F.when(cond & is_new, F.col("billable_amount"))),
                                          F.sum(F.when(cond, F.col("billable_amount")))), 4))
            .alias(f"new_share_spend_{side}"),
        ]
    aggs.append(F.count_if(is_new).alias("new_rows"))
    per = rows.join(ranked.select("brand_name", "rank"), "brand_name").groupBy("brand_name", "rank").agg(*aggs)
    return per.where(F.col("new_rows") > 0).select(
        "brand_name", "rank", "new_share_orders_before", "new_share_orders_after",
        "new_share_spend_before", "new_share_spend_after",
        (F.col("new_share_orders_after") - F.col("new_share_orders_before")).alias("delta_orders"),
        (F.col("new_share_spend_after") - F.col("new_share_spend_before")).alias("delta_spend"),
    )
