"""Budget caps: who neared a monthly cap, what it lost, and which brands took its place.

Every capped brand is carried as a key through the whole plan, so one job
handles all capped brands of a month at once: an event can be before one
brand's cap and after another's. The cap list has one row per capped advertiser;
joins against it are left to adaptive execution, which broadcasts it after
measuring its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.functions.exprs import BRAND_DISPLAY, CROSS_SELL, LOAD, is_cross_sell_event, pearson, ratio, rratio
from widgetlens.operators.common import month_bounds, once, top_k_per_group, zero_money

MONEY = "decimal(18,2)"


def budget_cap_times(spend: DataFrame, month: str) -> DataFrame:
    """Advertisers flagged near their monthly cap in the month: largest budget, first flag time."""
    lo, hi = month_bounds(month)
    return (
        spend.where(F.col("is_near_monthly_max_budget")
                    & (F.col("order_created_at") >= F.lit(lo)) & (F.col("order_created_at") < F.lit(hi)))
        .groupBy(F.col("order_brand_name").alias("brand_name"))
        .agg(F.max("max_budget").alias("max_budget"), F.min("order_created_at").alias("cap_time"))
    )


def _in_month(rows: DataFrame, column: str, month: str) -> DataFrame:
    """Rows of the month, by constant bounds that reach the scan."""
    lo, hi = month_bounds(month)
    return rows.where((F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi)))


def _cap_list(caps: DataFrame, month: str) -> DataFrame:
    lo, hi = month_bounds(month)
    return caps.select(F.col("brand_name").alias("capped_brand"), "cap_time",
                       F.lit(lo).cast("timestamp_ntz").alias("month_start"),
                       F.lit(hi).cast("timestamp_ntz").alias("next_month"))


def _displays(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_name") == BRAND_DISPLAY) & F.col("brand_name").isNotNull())


def pre_cap_performance(events: DataFrame, spend: DataFrame, caps: DataFrame, month: str) -> DataFrame:
    """Each capped brand's cross-sell impressions, orders and spend from month start to its cap."""
    c = _cap_list(caps, month)
    imp = (
        _displays(_in_month(events, "device_ts", month)).where(is_cross_sell_event())
        .join(c, F.col("brand_name") == F.col("capped_brand"))
        .where((F.col("device_ts") >= F.col("month_start")) & (F.col("device_ts") < F.col("cap_time")))
        .groupBy("capped_brand").agg(F.countDistinct("session_id").alias("impressions"))
    )
    conv = (
        once(_in_month(spend, "order_created_at", month).where(F.col("conversion_type") == CROSS_SELL), "order_id")
        .join(c, F.col("order_brand_name") == F.col("capped_brand"))
        .where((F.col("order_created_at") >= F.col("month_start")) & (F.col("order_created_at") < F.col("cap_time")))
        .groupBy("capped_brand").agg(F.countDistinct("order_id").alias("orders"),
                                     F.sum("billable_amount").cast(MONEY).alias("spend"))
    )
    out = c.select("capped_brand", "cap_time").join(imp, "capped_brand", "left").join(conv, "capped_brand", "left")
    out = out.select(
        F.col("capped_brand").alias("brand_name"), "cap_time",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", zero_money()).alias("spend"))
    return out.withColumns({
        "ecpm": F.round(ratio("spend", "impressions") * F.lit(1000.0), 2),
        "cvr": rratio("orders", "impressions", 4),
        "cpa": rratio("spend", "orders", 2),
    })


def pre_cap_sessions(events: DataFrame, caps: DataFrame, month: str) -> DataFrame:
    """All branded display rows of sessions that showed a capped brand (cross-sell) before its cap."""
    c = _cap_list(caps, month)
    d = _displays(events)
    qualifying = (
        _in_month(d, "device_ts", month).where(is_cross_sell_event() & F.col("session_id").isNotNull())
        .join(c, F.col("brand_name") == F.col("capped_brand"))
        .where((F.col("device_ts") >= F.col("month_start")) & (F.col("device_ts") < F.col("cap_time")))
        .select("capped_brand", "session_id").distinct()
    )
    return (
        d.select("session_id", "publisher_name", "brand_name", "vertical_display_position", "device_ts")
        .join(qualifying, "session_id")
        .select("capped_brand", "session_id", "publisher_name", "brand_name", "vertical_display_position", "device_ts")
        .distinct()
    )


def top_publishers(sessions: DataFrame, k: int = 10) -> DataFrame:
    per = sessions.groupBy("capped_brand", "publisher_name").agg(F.countDistinct("session_id").alias("sessions"))
    out = top_k_per_group(per, ["capped_brand"], [F.col("sessions").desc(), F.col("publisher_name")], k)
    return out.select("capped_brand", F.col("rank").cast("int"), "publisher_name", "sessions")


def top_co_brands(sessions: DataFrame, k: int = 10) -> DataFrame:
    per = (
        sessions.where(F.col("brand_name") != F.col("capped_brand"))
        .groupBy("capped_brand", F.col("brand_name").alias("co_brand"))
        .agg(F.countDistinct("session_id").alias("shared"))
    )
    kept = top_k_per_group(per, ["capped_brand"], [F.col("shared").desc(), F.col("co_brand")], k, "pos")
    rank = F.rank().over(Window.partitionBy("capped_brand").orderBy(F.col("shared").desc()))
    return kept.select("capped_brand", "co_brand", "shared", rank.cast("int").alias("rank"))


def _period(ts: Column) -> Column:
    return (
        F.when((ts >= F.col("month_start")) & (ts <= F.col("cap_time")), F.lit("pre"))
        .when((ts > F.col("cap_time")) & (ts < F.col("next_month")), F.lit("post"))
    )


def publisher_pre_post_detail(events: DataFrame, spend: DataFrame, caps: DataFrame, month: str,
                              publishers: DataFrame) -> DataFrame:
    """Per capped brand, publisher and period: loads, orders and spend, for publishers seen in both periods."""
    c = _cap_list(caps, month)
    pubs = publishers.select("capped_brand", "publisher_name").join(c, "capped_brand")
    events, spend = (_in_month(rows, "event_created_at", month) for rows in (events, spend))
    loads = (
        events.where((F.col("event_name") == LOAD) & F.col("session_id").isNotNull())
        .select("publisher_name", "session_id", "event_created_at")
        .join(pubs, "publisher_name")
        .withColumn("period", _period(F.col("event_created_at"))).where(F.col("period").isNotNull())
        .groupBy("capped_brand", "publisher_name", "period").agg(F.countDistinct("session_id").alias("loads"))
    )
    facts = (
        once(spend, "order_id")
        .select(F.col("event_brand_name").alias("publisher_name"), "order_id", "billable_amount", "event_created_at")
        .join(pubs, "publisher_name")
        .withColumn("period", _period(F.col("event_created_at"))).where(F.col("period").isNotNull())
        .groupBy("capped_brand", "publisher_name", "period")
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("billable_amount").alias("spend"))
    )
    keys = ["capped_brand", "publisher_name", "period"]
    detail = loads.join(facts, keys, "full").select(
        *keys, F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", zero_money()).cast(MONEY).alias("spend"))
    both = detail.groupBy("capped_brand", "publisher_name").agg(F.countDistinct("period").alias("n")).where(
        F.col("n") == 2).drop("n")
    return detail.join(both, ["capped_brand", "publisher_name"], "left_semi")


def publisher_pre_post(detail: DataFrame) -> DataFrame:
    out = detail.groupBy("capped_brand", "period").agg(
        F.countDistinct("publisher_name").alias("publishers"), F.sum("loads").alias("loads"),
        F.sum("orders").alias("orders"), F.sum("spend").cast(MONEY).alias("spend"))
    return out.withColumns({
        "cvr": rratio("orders", "loads", 4), "cpa": rratio("spend", "orders", 2), "rpl": rratio("spend", "loads", 3)})


def _impressions_by_period(events: DataFrame, targets: DataFrame, target_col: str, c: DataFrame,
                           by_publisher: bool) -> DataFrame:
    """Distinct sessions and active days with a cross-sell display of each target brand, per period."""
    keys = ["capped_brand", target_col] + (["publisher_name"] if by_publisher else [])
    d = (
        _displays(events).where(is_cross_sell_event())
        .select("publisher_name", F.col("brand_name").alias(target_col), "session_id", "event_created_at")
    )
    join_keys = [target_col] + (["publisher_name"] if by_publisher else [])
    d = d.join(targets.join(c, "capped_brand"), join_keys)
    d = d.withColumn("period", _period(F.col("event_created_at"))).where(F.col("period").isNotNull())
    return d.groupBy(*keys, "period").agg(
        F.countDistinct("session_id").alias("impressions"),
        F.countDistinct(F.to_date("event_created_at")).alias("active_days"))


def co_brand_pre_post(events: DataFrame, spend: DataFrame, caps: DataFrame, month: str,
                      co_brands: DataFrame) -> DataFrame:
    """Uncapped co-brands' impressions, orders and spend per active day before and after the cap."""
    c = _cap_list(caps, month)
    capped = caps.select(F.col("brand_name").alias("co_brand"))
    events, spend = (_in_month(rows, "event_created_at", month) for rows in (events, spend))
    targets = co_brands.select("capped_brand", "co_brand").join(capped, "co_brand", "left_anti")
    imp = _impressions_by_period(events, targets, "co_brand", c, False)
    facts = (
        once(spend, "order_id")
        .select(F.col("order_brand_name").alias("co_brand"), "order_id", "billable_amount", "event_created_at")
        .join(targets.join(c, "capped_brand"), "co_brand")
        .withColumn("period", _period(F.col("event_created_at"))).where(F.col("period").isNotNull())
        .groupBy("capped_brand", "co_brand", "period")
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("billable_amount").alias("spend"))
    )
    keys = ["capped_brand", "co_brand", "period"]
    out = imp.join(facts, keys, "full").select(
        *keys, F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", zero_money()).cast(MONEY).alias("spend"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"))
    return out.withColumns({
        "impressions_per_day": rratio("impressions", "active_days", 1),
        "orders_per_day": rratio("orders", "active_days", 1),
        "spend_per_day": rratio("spend", "active_days", 1),
    })


def emergent_brands(events: DataFrame, caps: DataFrame, month: str, detail: DataFrame,
                    min_post: float = 100.0, min_lift: float = 0.5) -> DataFrame:
    """Brands whose impressions per active day surged at a capped brand's top publishers after the cap."""
    c = _cap_list(caps, month)
    pubs = detail.select("capped_brand", "publisher_name").distinct()
    d = (
        _displays(_in_month(events, "event_created_at", month)).where(is_cross_sell_event())
        .select("publisher_name", "brand_name", "session_id", "event_created_at")
        .join(pubs.join(c, "capped_brand"), "publisher_name")
        .withColumn("period", _period(F.col("event_created_at"))).where(F.col("period").isNotNull())
        .groupBy("capped_brand", "publisher_name", "brand_name")
        .agg(*[ratio(F.countDistinct(F.when(F.col("period") == p, F.col("session_id"))),
                     F.countDistinct(F.when(F.col("period") == p, F.to_date("event_created_at")))).alias(p)
               for p in ("pre", "post")])
    )
    pre, post = F.round("pre", 1), F.round("post", 1)
    kept = d.withColumns({"pre": pre, "post": post}).where(
        (F.col("pre") > 0) & (F.col("post") > min_post) & (F.col("post") / F.col("pre") - 1 >= min_lift))
    capped = caps.select(F.col("brand_name"))
    return (
        kept.groupBy("capped_brand", "brand_name")
        .agg(F.countDistinct("publisher_name").alias("publishers"), F.sum("pre").alias("pre_per_day"),
             F.sum("post").alias("post_per_day"))
        .join(capped, "brand_name", "left_anti")
        .withColumn("lift", F.round(F.col("post_per_day") / F.col("pre_per_day") - 1, 2))
        .select("capped_brand", "brand_name", "publishers", "pre_per_day", "post_per_day", "lift")
    )


def session_slates(sessions: DataFrame, size: int = 3) -> DataFrame:
    """First three distinct brands by time in the top slots of each pre-cap session with at least three."""
    top = sessions.where(F.col("vertical_display_position").between(0, 2))
    first = top.groupBy("capped_brand", "session_id", "brand_name").agg(F.min("device_ts").alias("first_ts"))
    w = Window.partitionBy("capped_brand", "session_id")
    ranked = first.withColumns({
        "pos": F.row_number().over(w.orderBy("first_ts", "brand_name")),
        "n": F.count(F.lit(1)).over(w),
    }).where((F.col("n") >= size) & (F.col("pos") <= size))
    return ranked.groupBy("capped_brand", "session_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "brand_name"))), lambda s: s["brand_name"])
        .alias("slate"))


def companion_pairs(slates: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent unordered pairs of brands shown beside the capped brand in its slates."""
    others = slates.where(F.array_contains("slate", F.col("capped_brand"))).withColumn(
        "others", F.array_sort(F.array_remove("slate", F.col("capped_brand"))))
    pairs = others.where(F.size("others") == 2).select(
        "capped_brand", F.col("others")[0].alias("brand_a"), F.col("others")[1].alias("brand_b"))
    per = pairs.groupBy("capped_brand", "brand_a", "brand_b").agg(F.count(F.lit(1)).alias("sessions"))
    out = top_k_per_group(per, ["capped_brand"], [F.col("sessions").desc(), F.col("brand_a"), F.col("brand_b")], k)
    return out.select("capped_brand", F.col("rank").cast("int"), "brand_a", "brand_b", "sessions")


def replacement_sessions(events: DataFrame, caps: DataFrame, month: str, pairs: DataFrame) -> DataFrame:
    """(capped brand, pair, session, replacement) for post-cap sessions showing both pair brands on top.

    The brands on top are gathered once for each session, and then looked through for each pair.
    """
    top = _displays(_in_month(events, "device_ts", month)).where(
        F.col("vertical_display_position").between(0, 2) & F.col("session_id").isNotNull())
    shown = top.groupBy("session_id").agg(F.collect_set(F.struct("device_ts", "brand_name")).alias("shown"))
    shown = shown.withColumn("brand_a", F.explode(F.array_distinct("shown.brand_name")))
    p = pairs.select("capped_brand", "brand_a", "brand_b").join(_cap_list(caps, month), "capped_brand")
    after = F.filter("shown", lambda s: s["device_ts"] >= F.col("cap_time"))
    found = shown.join(p, "brand_a").withColumn("brands", F.transform(after, lambda s: s["brand_name"])).where(
        F.array_contains("brands", F.col("brand_a")) & F.array_contains("brands", F.col("brand_b")))
    other = F.array_min(F.array_except("brands", F.array("brand_a", "brand_b")))
    capped = caps.select(F.col("brand_name").alias("replacement"))
    return found.select("capped_brand", "brand_a", "brand_b", "session_id", other.alias("replacement")).where(
        F.trim("replacement") != "").join(capped, "replacement", "left_anti")


def replacement_brands(replacements: DataFrame, k: int = 5) -> DataFrame:
    per = replacements.groupBy("capped_brand", "brand_a", "brand_b", "replacement").agg(
        F.countDistinct("session_id").alias("sessions"))
    out = top_k_per_group(per, ["capped_brand", "brand_a", "brand_b"],
                          [F.col("sessions").desc(), F.col("replacement")], k)
    return out.select("capped_brand", "brand_a", "brand_b", F.col("rank").cast("int"), "replacement", "sessions")


def replacement_brands_overall(replacements: DataFrame, k: int = 5) -> DataFrame:
    per = replacements.groupBy("capped_brand", "replacement").agg(F.countDistinct("session_id").alias("sessions"))
    out = top_k_per_group(per, ["capped_brand"], [F.col("sessions").desc(), F.col("replacement")], k)
    return out.select("capped_brand", F.col("rank").cast("int"), "replacement", "sessions")


def brand_universe(*frames_and_cols: tuple[DataFrame, list[str]]) -> DataFrame:
    """Distinct brand names used across the study's result columns."""
    parts = [df.select(F.col(c).alias("brand_name")) for df, cols in frames_and_cols for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("brand_name").isNotNull()).distinct()


def _token_counts(label: Column) -> Column:
    """Map of lower-cased letter-run tokens of a label to their counts."""
    tokens = F.regexp_extract_all(F.lower(label), F.lit(r"(\p{L}+)"), 1)
    return F.map_from_entries(F.transform(
        F.array_distinct(tokens), lambda t: F.struct(t, F.size(F.filter(tokens, lambda x: x == t)).cast("double"))))


def _cosine(m1: Column, m2: Column) -> Column:
    dot = F.aggregate(F.map_keys(m1), F.lit(0.0), lambda acc, k: acc + m1[k] * F.coalesce(m2[k], F.lit(0.0)))
    n1 = F.sqrt(F.aggregate(F.map_values(m1), F.lit(0.0), lambda acc, v: acc + v * v))
    n2 = F.sqrt(F.aggregate(F.map_values(m2), F.lit(0.0), lambda acc, v: acc + v * v))
    return F.try_divide(dot, n1 * n2)


def label_vectors(labels: DataFrame) -> DataFrame:
    """Stand-in category vectors: word counts of the primary and the full label."""
    return labels.select("name", _token_counts(F.coalesce("primary_label", F.lit(""))).alias("pv"),
                         _token_counts(F.coalesce("full_label", F.lit(""))).alias("fv"))


def pair_similarity(pairs: DataFrame, vectors: DataFrame, left: str, right: str) -> DataFrame:
    """Cosine similarity of primary and full category labels of two brands per row."""
    a = vectors.select(F.col("name").alias(left), F.col("pv").alias("pv_a"), F.col("fv").alias("fv_a"))
    b = vectors.select(F.col("name").alias(right), F.col("pv").alias("pv_b"), F.col("fv").alias("fv_b"))
    out = pairs.join(a, left, "left").join(b, right, "left")
    return out.withColumns({
        "primary_similarity": _cosine(F.col("pv_a"), F.col("pv_b")),
        "full_similarity": _cosine(F.col("fv_a"), F.col("fv_b")),
    }).drop("pv_a", "fv_a", "pv_b", "fv_b")


def similarity_summary(scored: DataFrame) -> DataFrame:
    def weighted(c: str) -> Column:
        return F.round(ratio(F.sum(F.col("sessions") * F.col(c)),
                             F.sum(F.when(F.col(c).isNotNull(), F.col("sessions")))), 4)

    return scored.groupBy("capped_brand").agg(
        F.count(F.lit(1)).alias("replacements"), F.sum("sessions").alias("sessions"),
        weighted("primary_similarity").alias("weighted_primary"),
        weighted("full_similarity").alias("weighted_full"),
        F.round(pearson("sessions", "full_similarity"), 2).alias("corr_sessions_full"))
