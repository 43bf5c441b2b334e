"""Revenue and funnel metrics: loads, displays, orders, spend and their ratios.

Ratios are always ratios of sums (never means of ratios) and are null where the
denominator is zero. Facts are aggregated to the report grain before they are
joined, so a join never multiplies a sum.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.functions.exprs import (
    BRAND_DISPLAY,
    CLICKS,
    CROSS_SELL,
    LOAD,
    LOAD_TYPES,
    PRODUCT_DISPLAY,
    fold_name,
    is_cross_sell_event,
    json_value,
    load_type,
    pearson,
    ratio,
    rratio,
    revenue_text,
)
from widgetlens.operators.common import (
    as_date,
    cross_sell_spend,
    day_of,
    in_range,
    once,
    rolling_mean,
    top_k_per_group,
    zero_money,
)

MONEY = "decimal(18,2)"


def unit_economics(df: DataFrame, loads: str = "loads", orders: str = "orders", spend: str = "spend") -> DataFrame:
    """Add cvr (4 dp), cpa (2 dp) and rpl (3 dp) from summed columns."""
    return df.withColumns({
        "cvr": rratio(orders, loads, 4),
        "cpa": rratio(spend, orders, 2),
        "rpl": rratio(spend, loads, 3),
    })


def widget_type_or_feed(c: str = "widget_type") -> Column:
    return F.coalesce(F.col(c), F.lit("FEED"))


def daily_loads_by_widget(events: DataFrame) -> DataFrame:
    """Distinct loaded sessions per event day and widget type (null type is FEED)."""
    return (
        events.where((F.col("event_name") == LOAD) & F.col("session_id").isNotNull())
        .select(day_of("event_created_at").alias("day"), widget_type_or_feed().alias("widget_type"), "session_id")
        .groupBy("day", "widget_type")
        .agg(F.countDistinct("session_id").alias("loads"))
    )


def daily_spend_by_widget(spend: DataFrame) -> DataFrame:
    """Cross-sell orders and spend per event day and widget type."""
    return (
        cross_sell_spend(spend)
        .select(day_of("event_created_at").alias("day"), widget_type_or_feed().alias("widget_type"),
                "order_id", "billable_amount")
        .groupBy("day", "widget_type")
        .agg(F.countDistinct("order_id").alias("orders"),
             F.sum("billable_amount").cast(MONEY).alias("spend"))
    )


def daily_funnel(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Loads drive the rows; days without spend get 0 orders and 0 spend."""
    return with_daily_spend(daily_loads_by_widget(events), spend)


def with_daily_spend(loads: DataFrame, spend: DataFrame) -> DataFrame:
    """Add each day's and widget type's cross-sell orders and spend to its loads."""
    return (
        loads.join(daily_spend_by_widget(spend), ["day", "widget_type"], "left")
        .withColumns({
            "orders": F.coalesce("orders", F.lit(0)).cast("bigint"),
            "spend": F.coalesce("spend", zero_money()),
        })
    )


def daily_rpl_report(events: DataFrame, spend: DataFrame) -> DataFrame:
    """Revenue per load by day and widget type, with seven-row moving averages."""
    df = unit_economics(daily_funnel(events, spend))
    return df.withColumns({
        "loads_7d": rolling_mean("loads", ["widget_type"], "day"),
        "orders_7d": rolling_mean("orders", ["widget_type"], "day"),
        "spend_7d": rolling_mean("spend", ["widget_type"], "day"),
    }).select("day", "widget_type", "loads", "orders", "spend", "cvr", "cpa", "rpl",
              "loads_7d", "orders_7d", "spend_7d")


def daily_totals(events: DataFrame, spend: DataFrame) -> DataFrame:
    """The daily funnel summed over widget types, with ratios of the sums."""
    df = (
        daily_funnel(events, spend)
        .groupBy("day")
        .agg(F.sum("loads").alias("loads"), F.sum("orders").alias("orders"),
             F.sum("spend").cast(MONEY).alias("spend"))
    )
    return unit_economics(df)


def _with_scalar(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (a broadcast scalar subquery)."""
    key = "__scalar_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(scalars.withColumn(key, F.lit(1))), key)
        .drop(key)
    )


def normalize_to_mean(daily: DataFrame, metrics: dict[str, str], dp: int = 4) -> DataFrame:
    """Each metric over the mean of its non-null values; null when the mean is 0.

    ``metrics`` maps a source column to an output column name.
    """
    means = daily.agg(*[F.avg(F.col(c).cast("double")).alias(f"__mean_{c}") for c in metrics])
    out = _with_scalar(daily, means)
    return out.select(
        "day",
        *[F.round(ratio(c, f"__mean_{c}"), dp).alias(name) for c, name in metrics.items()],
    )


def metric_correlation_matrix(daily: DataFrame, metrics: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of metrics, in one aggregate."""
    pairs = list(itertools.product(metrics, metrics))
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), pearson(x, y).alias(f"r{i}")]
    wide = daily.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"),
                 F.col(f"n{i}").cast("bigint").alias("days"), F.col(f"r{i}").alias("correlation"))
        for i, (x, y) in enumerate(pairs)
    ])
    return wide.select(F.inline(rows))


def daily_funnel_from_rollup(merchant_daily: DataFrame, spend: DataFrame) -> DataFrame:
    """Daily loads from the merchant rollup against daily cross-sell orders and spend.

    Days from either side appear; a missing side stays null. A ratio is null where either
    side of it is missing or zero.
    """
    loads = (
        once(merchant_daily, ["date", "merchant"])
        .groupBy(F.col("date").alias("day"))
        .agg(F.sum("widget_loads").alias("loads"))
    )
    facts = (
        cross_sell_spend(spend)
        .groupBy(day_of("event_created_at").alias("day"))
        .agg(F.countDistinct("order_id").alias("orders"),
             F.sum("billable_amount").cast(MONEY).alias("spend"))
    )
    some = lambda c, of: F.when(F.col(of) != 0, F.col(c)).alias(c)
    return unit_economics(loads.join(facts, "day", "full")).select(
        "day", "loads", "orders", "spend", some("cvr", "orders"), some("cpa", "spend"), some("rpl", "spend"))


def converting_events(events: DataFrame, spend: DataFrame, conversions: DataFrame) -> DataFrame:
    """Each billed cross-sell conversion with the event that earned it."""
    conv = cross_sell_spend(spend).select(
        "order_id", "event_id", "billable_amount", F.col("days_to_attribution").alias("lag_days"))
    ev = once(events, "event_id").select(
        "event_id", "publisher_name", "brand_name", "event_name", "widget_type", "ml_model",
        "vertical_display_position", "session_id")
    ctype = (
        conversions.where(F.col("version") == "v3")
        .groupBy("order_id").agg(F.min("customer_type").alias("customer_type"))
    )
    return (
        conv.join(ev, "event_id", "left").join(ctype, "order_id", "left")
        .select("order_id", "event_id", "publisher_name", "brand_name", "event_name", "widget_type",
                "ml_model", "vertical_display_position", "session_id", "billable_amount",
                "lag_days", "customer_type")
    )


def first_sessions(events: DataFrame) -> DataFrame:
    """(order_id, session_id) of each order's first session by start time."""
    starts = (
        events.where(F.col("order_id").isNotNull() & F.col("session_id").isNotNull())
        .groupBy("order_id", "session_id").agg(F.min("device_ts").alias("start"))
    )
    return top_k_per_group(starts, ["order_id"], [F.col("start"), F.col("session_id")], 1).select(
        "order_id", "session_id")


def slot_label(pos: Column) -> Column:
    return (
        F.when(pos.isin(0, 1, 2), (pos + 1).cast("string"))
        .when(pos >= 3, F.lit("below fold"))
    )


def slot_performance(events: DataFrame, spend: DataFrame, first_session_only: bool = False) -> DataFrame:
    """Displays, sessions, orders and spend per publisher, brand, widget type and slot.

    Distinct counts are taken per model and raw position, then summed to the slot.
    """
    displays = events.where((F.col("event_name") == BRAND_DISPLAY) & is_cross_sell_event())
    if first_session_only:
        displays = displays.join(first_sessions(events), ["order_id", "session_id"], "left_semi")
    displays = once(displays, "event_id").select(
        "event_id", "session_id", "publisher_name", "brand_name", "widget_type", "ml_model",
        "vertical_display_position")
    # Each order and each display occur once, so only the sessions need a distinct count.
    facts = cross_sell_spend(spend).groupBy("event_id").agg(
        F.count("order_id").alias("orders"), F.sum("billable_amount").alias("spend"))
    by_session = (
        displays.join(facts, "event_id", "left")
        .groupBy("publisher_name", "brand_name", "widget_type", "ml_model", "vertical_display_position", "session_id")
        .agg(F.count("event_id").alias("displays"), F.sum("orders").alias("orders"), F.sum("spend").alias("spend"))
    )
    return (
        by_session.withColumn("slot", slot_label(F.col("vertical_display_position")))
        .where(F.col("slot").isNotNull())
        .groupBy("publisher_name", "brand_name", "widget_type", "slot")
        .agg(F.sum("displays").alias("displays"), F.count("session_id").alias("sessions"),
             F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
             F.coalesce(F.sum("spend"), zero_money()).cast(MONEY).alias("spend"))
    )


def email_channel_rpl(events: DataFrame, spend: DataFrame, start, end) -> DataFrame:
    """Cross-sell revenue from sessions that received a product email, per such session."""
    day = day_of("event_created_at")
    email = (
        events.where(F.col("event_name").startswith("server_email") & F.col("session_id").isNotNull()
                     & in_range(day, start, end))
        .select("publisher_name", "session_id").distinct()
    )
    session_events = (
        events.select("session_id", "event_id")
        .join(email.select("session_id").distinct(), "session_id", "left_semi")
        .distinct()
    )
    by_session = (
        cross_sell_spend(spend).select("event_id", "order_id", "billable_amount")
        .join(session_events, "event_id")
    )
    sessions = email.groupBy("publisher_name").agg(F.countDistinct("session_id").alias("email_sessions"))
    earned = (
        by_session.join(email, "session_id")
        .groupBy("publisher_name")
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("billable_amount").cast(MONEY).alias("spend"))
    )
    return (
        sessions.join(earned, "publisher_name", "left")
        .withColumns({"orders": F.coalesce("orders", F.lit(0)).cast("bigint"),
                      "spend": F.coalesce("spend", zero_money())})
        .withColumn("rpl", rratio("spend", "email_sessions", 3))
        .select("publisher_name", "email_sessions", "orders", "spend", "rpl")
    )


def widget_revenue_per_display(events: DataFrame, spend: DataFrame, widget: str, start, end) -> DataFrame:
    """For one widget type: cross-sell conversion rows, spend, and spend per distinct display."""
    within = in_range(day_of("event_created_at"), start, end)
    displays = (
        events.where((F.col("event_name") == BRAND_DISPLAY) & (F.col("widget_type") == widget)
                     & is_cross_sell_event() & within)
        .groupBy("publisher_name").agg(F.countDistinct("event_id").alias("displays"))
    )
    conv = (
        spend.where((F.col("conversion_type") == CROSS_SELL) & (F.col("widget_type") == widget) & within)
        .groupBy(F.col("event_brand_name").alias("publisher_name"))
        .agg(F.count(F.lit(1)).alias("conversion_rows"), F.sum("billable_amount").cast(MONEY).alias("spend"))
    )
    return (
        displays.join(conv, "publisher_name", "full")
        .withColumns({
            "displays": F.coalesce("displays", F.lit(0)).cast("bigint"),
            "conversion_rows": F.coalesce("conversion_rows", F.lit(0)).cast("bigint"),
            "spend": F.coalesce("spend", zero_money()),
        })
        .withColumn("rpl", rratio("spend", "displays", 4))
        .select("publisher_name", "displays", "conversion_rows", "spend", "rpl")
    )


def merchant_value(merchant_daily: DataFrame, spend: DataFrame, brands: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per merchant, value to the network over the window as_of - days <= day < as_of.

    Spend facts count only on (merchant, day) pairs present in the daily rollup.
    """
    end = as_date(as_of)
    lo, hi = F.date_sub(F.lit(end), days), F.lit(end)
    names = brands.select("brand_id", F.col("name").alias("merchant"), fold_name("name").alias("mkey"))
    daily = (
        once(merchant_daily.where((F.col("date") >= lo) & (F.col("date") < hi)), ["date", "merchant"])
        .withColumn("mkey", fold_name("merchant"))
        .join(names.select("mkey", "merchant").withColumnRenamed("merchant", "brand"), "mkey")
        .select(F.col("brand").alias("merchant"), F.col("date").alias("day"), "widget_loads",
                (F.coalesce("widget_displays", F.lit(0)) + F.coalesce("email_displays", F.lit(0))
                 + F.coalesce("collective_displays", F.lit(0))).alias("displays"),
                "gmv", "order_count")
    )
    present = daily.select("merchant", "day").distinct()
    day = day_of("order_created_at")
    s = once(spend.where((day >= lo) & (day < hi)), "order_id").withColumn("day", day)
    adv = (
        s.groupBy(F.col("order_brand_name").alias("merchant"), "day")
        .agg(F.sum("billable_amount").alias("advertiser_spend"),
             F.countDistinct("order_id").alias("advertiser_orders"),
             F.sum(F.when(F.col("billable_amount") > 0, revenue_text("order_revenue")).otherwise(F.lit(0.0)))
             .alias("billable_revenue"))
    )
    pub = (
        s.groupBy(F.col("event_brand_name").alias("merchant"), "day")
        .agg(F.sum("billable_amount").alias("publisher_spend"))
    )
    facts = (
        adv.join(pub, ["merchant", "day"], "full")
        .join(present, ["merchant", "day"], "left_semi")
        .groupBy("merchant")
        .agg(F.sum("advertiser_spend").alias("advertiser_spend"), F.sum("publisher_spend").alias("publisher_spend"),
             F.sum("advertiser_orders").alias("advertiser_orders"), F.sum("billable_revenue").alias("billable_revenue"))
    )
    roll = daily.groupBy("merchant").agg(
        F.sum("widget_loads").alias("loads"), F.sum("displays").alias("displays"),
        F.sum("gmv").alias("gmv"), F.sum("order_count").alias("order_count"))
    out = (
        names.select("brand_id", "merchant")
        .join(facts, "merchant", "left")
        .join(roll, "merchant", "left")
    )
    zero = zero_money()
    out = out.withColumns({
        "advertiser_spend": F.coalesce("advertiser_spend", zero).cast(MONEY),
        "publisher_spend": F.coalesce("publisher_spend", zero).cast(MONEY),
        "billable_revenue": F.coalesce("billable_revenue", F.lit(0.0)),
        "advertiser_orders": F.coalesce("advertiser_orders", F.lit(0)).cast("bigint"),
        "loads": F.coalesce("loads", F.lit(0)).cast("bigint"),
        "displays": F.coalesce("displays", F.lit(0)).cast("bigint"),
        "gmv": F.coalesce("gmv", zero).cast(MONEY),
        "order_count": F.coalesce("order_count", F.lit(0)).cast("bigint"),
    })
    return out.select(
        "brand_id", "merchant", "advertiser_spend", "publisher_spend",
        (F.col("advertiser_spend") + F.col("publisher_spend")).cast(MONEY).alias("value"),
        "billable_revenue", "advertiser_orders", "loads", "displays", "gmv", "order_count",
        ratio("gmv", "order_count").alias("aov"),
        (ratio("publisher_spend", "loads") * F.lit(1000.0)).alias("rpm"),
    )


def publisher_advertiser_mix(merchant_daily: DataFrame, spend: DataFrame, brands: DataFrame, start, end,
                             min_loads: int = 100) -> DataFrame:
    """Per segmented publisher: advertisers and their spend as parallel lists, with totals."""
    pubs = brands.where(F.col("is_publisher") & json_value("segmentation").isNotNull()).select(
        F.col("name").alias("publisher"), json_value("segmentation").alias("segment"))
    loads = (
        once(merchant_daily.where(in_range(F.col("date"), start, end)), ["date", "merchant"])
        .groupBy(F.col("merchant").alias("publisher")).agg(F.sum("widget_loads").alias("loads"))
    )
    per_adv = (
        once(spend.where((F.col("billable_amount") > 0) & in_range(day_of("event_created_at"), start, end)), "order_id")
        .groupBy(F.col("event_brand_name").alias("publisher"), F.col("order_brand_name").alias("advertiser"))
        .agg(F.sum("billable_amount").cast(MONEY).alias("spend"), F.countDistinct("order_id").alias("orders"))
    )
    lists = (
        per_adv.groupBy("publisher").agg(
            F.sort_array(F.collect_list(F.struct((-F.col("spend")).alias("k"), F.col("advertiser").alias("a"),
                                                 F.col("spend").alias("s")))).alias("ranked"),
            F.sum("spend").cast(MONEY).alias("total_spend"), F.sum("orders").alias("total_orders"))
    )
    out = (
        pubs.join(loads, "publisher").where(F.col("loads") > min_loads)
        .join(lists, "publisher")
    )
    pct = F.round(ratio("total_orders", "loads") * F.lit(100.0), 2)
    return out.select(
        "publisher", "segment", "loads",
        F.col("ranked.a").alias("advertisers"), F.col("ranked.s").alias("spends"),
        "total_spend", "total_orders",
        F.format_string("%.2f%%", pct).alias("cvr"),
        rratio("total_spend", "loads", 3).alias("rpl"),
    )


def late_device_orders(candidates: DataFrame, method: str = "device_identifier_hash", hours: int = 6) -> DataFrame:
    """Order ids with a match of the method fired more than ``hours`` after its event."""
    late = F.col("matched_at") > F.col("event_created_at") + F.make_dt_interval(hours=F.lit(hours))
    return candidates.where((F.col("attribution_method") == method) & late).select("order_id").distinct()


def top_advertisers(spend: DataFrame, candidates: DataFrame, start, end, k: int = 25, hours: int = 6) -> DataFrame:
    kept = (
        cross_sell_spend(spend.where(in_range(day_of("order_created_at"), start, end)))
        .join(late_device_orders(candidates, hours=hours), "order_id", "left_anti")
    )
    per = kept.groupBy("order_brand_name").agg(
        F.sum("billable_amount").cast(MONEY).alias("spend"), F.countDistinct("order_id").alias("orders"))
    return (
        top_k_per_group(per, [], [F.col("spend").desc(), F.col("order_brand_name")], k)
        .select(F.col("rank").cast("int"), "order_brand_name", "spend", "orders")
    )


def ctr_index(events: DataFrame) -> DataFrame:
    """Per brand and day: display and session click-through, indexed to the brand's month."""
    ev = events.where(is_cross_sell_event()).withColumn("day", day_of("event_created_at"))
    is_display = F.col("event_name") == BRAND_DISPLAY
    is_click = F.col("event_name").isin(*CLICKS)
    daily = ev.groupBy("brand_name", "day").agg(
        F.countDistinct(F.when(is_display, F.col("event_id"))).alias("displays"),
        F.countDistinct(F.when(is_click, F.col("event_id"))).alias("clicks"),
        F.countDistinct(F.when(is_click, F.col("session_id"))).alias("clicked_sessions"),
        F.countDistinct(F.when(is_display, F.col("session_id"))).alias("shown_sessions"),
    )
    month = Window.partitionBy("brand_name", F.trunc("day", "month"))
    daily = daily.withColumns({
        "ctr": rratio("clicks", "displays", 3),
        "session_ctr": rratio("clicked_sessions", "shown_sessions", 3),
        "m_ctr": F.round(ratio(F.sum("clicks").over(month), F.sum("displays").over(month)), 3),
        "m_sctr": F.round(ratio(F.sum("clicked_sessions").over(month), F.sum("shown_sessions").over(month)), 3),
    })
    return daily.select(
        "brand_name", "day", "displays", "clicks", "ctr", "session_ctr",
        (F.lit(100.0) * ratio("ctr", "m_ctr")).alias("ctr_index"),
        (F.lit(100.0) * ratio("session_ctr", "m_sctr")).alias("session_index"),
    )


def session_ctr(events: DataFrame) -> DataFrame:
    """Share of loaded sessions whose first click fell on the calendar day of their first load."""
    day = day_of("event_created_at")
    per = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id").agg(
            F.min(F.when(F.col("event_name") == LOAD, day)).alias("first_load_date"),
            F.min(F.when(F.col("event_name").contains("click"), day)).alias("first_click_date"))
        .where(F.col("first_load_date").isNotNull())
    )
    return (
        per.groupBy(F.col("first_load_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("loaded_sessions"),
             F.count_if(F.col("first_click_date") == F.col("first_load_date")).alias("clicked_sessions"))
        .withColumn("share", rratio("clicked_sessions", "loaded_sessions", 4))
    )


SEGMENT_ORDER = {"High": 1, "Medium": 2, "Low": 3, "TBS": 4}


def publisher_daily_displays(merchant_daily: DataFrame, brands: DataFrame, as_of, days: int = 5) -> DataFrame:
    """Displays over widget, email and collective channels per merchant and day, by segment."""
    end = as_date(as_of)
    names = brands.select(F.col("name").alias("brand"), fold_name("name").alias("mkey"),
                          json_value("segmentation").alias("seg"))
    seg = F.when(F.col("seg").isin(*SEGMENT_ORDER), F.col("seg")).otherwise(F.lit("Other"))
    order = F.when(F.col("segment") == "High", 1).when(F.col("segment") == "Medium", 2) \
        .when(F.col("segment") == "Low", 3).when(F.col("segment") == "TBS", 4).otherwise(5)
    df = (
        once(merchant_daily, ["date", "merchant"])
        .where((F.col("date") >= F.date_sub(F.lit(end), days)) & (F.col("date") < F.lit(end)))
        .withColumn("mkey", fold_name("merchant"))
        .join(names, "mkey")
        .groupBy(F.col("brand").alias("merchant"), F.col("date").alias("day"), "seg")
        .agg(F.sum(F.coalesce("widget_displays", F.lit(0)) + F.coalesce("email_displays", F.lit(0))
                   + F.coalesce("collective_displays", F.lit(0))).alias("displays"))
        .withColumn("segment", seg)
    )
    return df.select("merchant", "day", "segment", order.cast("int").alias("segment_order"), "displays")


def focus_vs_rest(conversions: DataFrame, dim: str = "publisher_name", focus: str | None = None) -> DataFrame:
    """Daily conversions per widget type: one focus value of ``dim`` against Other, zero-filled.

    Without a focus, the value of ``dim`` with the most distinct orders is the focus.
    """
    conv = once(conversions.where(F.col("version") == "v3"), "order_id").withColumn(
        "day", day_of("event_created_at"))
    if focus is None:
        top = conv.groupBy(F.col(dim).alias("focus")).agg(F.countDistinct("order_id").alias("n"))
        top = top_k_per_group(top, [], [F.col("n").desc(), F.col("focus")], 1).select("focus")
        conv = _with_scalar(conv, top)
    else:
        conv = conv.withColumn("focus", F.lit(focus))
    conv = conv.withColumn("group_name", F.when(F.col(dim) == F.col("focus"), F.col("focus")).otherwise(F.lit("Other")))
    counts = conv.groupBy("day", "widget_type", "group_name").agg(F.countDistinct("order_id").alias("conversions"))
    # Dimension grid: every day present x every widget type present x both groups.
    dims = conv.agg(
        F.collect_set(F.coalesce("widget_type", F.lit("\u0000"))).alias("types"),
        F.first("focus").alias("focus"))
    days = conv.select("day").distinct()
    grid = (
        _with_scalar(days, dims)
        .withColumn("widget_type", F.explode("types"))
        .withColumn("widget_type", F.when(F.col("widget_type") != "\u0000", F.col("widget_type")))
        .withColumn("group_name", F.explode(F.array(F.col("focus"), F.lit("Other"))))
        .select("day", "widget_type", "group_name")
    )
    return _zero_fill(grid, counts)


def _zero_fill(grid: DataFrame, counts: DataFrame) -> DataFrame:
    g, c = grid.alias("g"), counts.alias("c")
    cond = (
        (F.col("g.day") == F.col("c.day"))
        & (F.col("g.group_name") == F.col("c.group_name"))
        & F.col("g.widget_type").eqNullSafe(F.col("c.widget_type"))
    )
    return g.join(c, cond, "left").select(
        F.col("g.day").alias("day"), F.col("g.widget_type").alias("widget_type"),
        F.col("g.group_name").alias("group_name"),
        F.coalesce(F.col("c.conversions"), F.lit(0)).cast("bigint").alias("conversions"))


def segment_distribution(conversions: DataFrame, column: str = "customer_type", focus: str | None = None,
                         mode: str = "percent", split_by_widget: bool = False) -> DataFrame:
    """Counts or percentages of a conversion attribute per publisher group."""
    conv = once(conversions.where(F.col("version") == "v3"), "order_id")
    if focus is None:
        top = conv.groupBy(F.col("publisher_name").alias("focus")).agg(F.countDistinct("order_id").alias("n"))
        top = top_k_per_group(top, [], [F.col("n").desc(), F.col("focus")], 1).select("focus")
        conv = _with_scalar(conv, top)
    else:
        conv = conv.withColumn("focus", F.lit(focus))
    conv = conv.withColumn(
        "group_name", F.when(F.col("publisher_name") == F.col("focus"), F.col("focus")).otherwise(F.lit("Other")))
    wt = F.col("widget_type") if split_by_widget else F.lit(None).cast("string")
    counts = (
        conv.select("group_name", wt.alias("widget_type"), F.col(column).cast("string").alias("value"))
        .groupBy("group_name", "widget_type", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("group_name", "widget_type"))
    out = counts.withColumn("percent", F.round(F.lit(100.0) * ratio(F.col("n"), total), 2))
    if mode == "count":
        out = out.withColumn("percent", F.lit(None).cast("double"))
    return out.select("group_name", "widget_type", "value", "n", "percent")


def geo_counts(conversions: DataFrame, zips: DataFrame) -> DataFrame:
    """Conversions per shipping point and publisher; codes without coordinates drop out."""
    conv = once(conversions.where(F.col("version") == "v3"), "order_id").where(F.col("shipping_zip").isNotNull())
    return (
        conv.join(zips.dropna().select(F.col("zip").alias("shipping_zip"), "latitude", "longitude"), "shipping_zip")
        .groupBy("latitude", "longitude", "publisher_name").agg(F.countDistinct("order_id").alias("conversions"))
    )


def load_type_daily(events: DataFrame) -> DataFrame:
    """Loads, cross-sell displays and clicks per day and load type; all five types every day."""
    ev = events.withColumns({"day": day_of("event_created_at"), "load_type": load_type()})
    cs = is_cross_sell_event()
    counts = ev.groupBy("day", "load_type").agg(
        F.countDistinct(F.when(F.col("event_name") == LOAD, F.col("event_id"))).alias("loads"),
        F.countDistinct(F.when((F.col("event_name") == BRAND_DISPLAY) & cs, F.col("event_id"))).alias(
            "cross_sell_displays"),
        F.countDistinct(F.when(F.col("event_name").isin(*CLICKS) & cs, F.col("event_id"))).alias("clicks"),
    )
    grid = ev.select("day").distinct().withColumn("load_type", F.explode(F.array(*[F.lit(t) for t in LOAD_TYPES])))
    return (
        grid.join(counts, ["day", "load_type"], "left")
        .select("day", "load_type",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loads", "cross_sell_displays", "clicks")])
    )


def event_class() -> Column:
    n = F.col("event_name")
    return (
        F.when(n == LOAD, "load")
        .when(n.isin(BRAND_DISPLAY, PRODUCT_DISPLAY), "display")
        .when(n.isin(*CLICKS), "click")
        .when(n.contains("email"), "email")
        .when(n.isin("page_load", "page_view"), "page")
        .otherwise("other")
    )


def daily_event_taxonomy(events: DataFrame) -> DataFrame:
    """Distinct events and sessions per day and event class (health check of the tracker)."""
    ev = events.withColumns({"day": day_of("event_created_at"), "event_class": event_class()})
    branded = F.col("event_class").isin("display", "click", "email")
    ev = ev.where(~branded | is_cross_sell_event())
    return ev.groupBy("day", "event_class").agg(
        F.countDistinct("event_id").alias("events"), F.countDistinct("session_id").alias("sessions"))


def dedupe_displays(events: DataFrame) -> DataFrame:
    """Collapse repeated cross-sell display rows of one brand, session and slot to the earliest."""
    keys = ["session_id", "brand_name", "vertical_display_position", "horizontal_display_position"]
    d = events.where((F.col("event_name") == BRAND_DISPLAY) & F.col("session_id").isNotNull() & is_cross_sell_event())
    g = d.groupBy(*keys).agg(
        F.min("publisher_name").alias("publisher_name"),
        F.min(F.struct("device_ts", "event_id")).alias("first"),
        F.count(F.lit(1)).alias("rows"))
    return g.select("session_id", "publisher_name", "brand_name", "vertical_display_position",
                    "horizontal_display_position", F.col("first.device_ts").alias("first_device_ts"),
                    F.col("first.event_id").alias("first_event_id"), "rows")


def missing_signal_rate(events: DataFrame) -> DataFrame:
    """Daily share of widget loads whose shopper session id was never set, with a seven-row mean.

    A load without a session id means the identity tracker did not fire for
    that render, so the load cannot be tied to later displays or orders.
    """
    loads = once(events.where(F.col("event_name") == LOAD), "event_id")
    daily = loads.groupBy(day_of("event_created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("loads"), F.count_if(F.col("session_id").isNull()).alias("not_fired"))
    daily = daily.withColumn("not_fired_rate", rratio("not_fired", "loads", 4))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return daily.withColumn("not_fired_rate_7d", F.avg("not_fired_rate").over(w))
