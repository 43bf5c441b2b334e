"""Budget-cap study: caps of a month, pre-cap performance, neighbours, replacements, similarity."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widgetlens.operators import budget, prepare
from widgetlens.plans.defaults import newest_month
from widgetlens.session import checkpointed, work_dir
from widgetlens.sources.sinks import write_csv, write_report
from widgetlens.sources.tables import read_table


class CapMonth:
    """The steps that the cap reports share, for one month: by default the newest complete one.

    With ``keep``, the pre-cap sessions are written once, for reports that use them several times.
    """

    def __init__(self, spark: SparkSession, folder: str, month: str | None = None, keep: bool = False):
        self.month = month or newest_month(spark, folder)
        self.events, self.spend = read_table(spark, folder, "ad_events"), read_table(spark, folder, "ad_spend")
        self.caps = budget.budget_cap_times(self.spend, self.month)
        if keep:
            self.caps = checkpointed(self.caps)
        sessions = budget.pre_cap_sessions(self.events, self.caps, self.month)
        self.sessions = checkpointed(sessions) if keep else sessions

    def co_brands(self, k: int = 10) -> DataFrame:
        return budget.top_co_brands(self.sessions, k)

    def pairs(self, k: int = 5) -> DataFrame:
        return budget.companion_pairs(budget.session_slates(self.sessions), k)

    def publishers(self, min_sessions: int) -> DataFrame:
        """Before and after the cap, at the publishers where the capped brand was seen most."""
        top = budget.top_publishers(self.sessions).where(F.col("sessions") >= min_sessions)
        return budget.publisher_pre_post_detail(self.events, self.spend, self.caps, self.month, top)

    def emergent(self, min_sessions: int = 100, min_post: float = 100.0, min_lift: float = 0.5) -> DataFrame:
        return budget.emergent_brands(self.events, self.caps, self.month, self.publishers(min_sessions), min_post, min_lift)

    def replacements(self, k: int = 5) -> DataFrame:
        return budget.replacement_sessions(self.events, self.caps, self.month, self.pairs(k))

    def brands(self, k: int = 5) -> DataFrame:
        """Every brand name that any part of the study names."""
        return budget.brand_universe(
            (self.caps, ["brand_name"]), (self.co_brands(), ["co_brand"]), (self.emergent(), ["brand_name"]),
            (self.pairs(k), ["brand_a", "brand_b"]),
            (budget.replacement_brands(self.replacements(k), k), ["replacement"]),
            (budget.replacement_brands_overall(self.replacements(k), k), ["capped_brand", "replacement"]))


# The end of the newest month that events cover completely.
MONTH_END = "(SELECT date_trunc('month', MAX(event_created_at) + INTERVAL 1 DAY) FROM ad_events)"


def budget_cap_times(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Advertisers that neared their budget in a month, and when."""
    return CapMonth(spark, folder, month).caps


BUDGET_CAP_TIMES_SQL = f"""
SELECT order_brand_name AS brand_name, MAX(max_budget) AS max_budget, MIN(order_created_at) AS cap_time
FROM ad_spend
WHERE is_near_monthly_max_budget AND order_created_at >= ({MONTH_END} - INTERVAL 1 MONTH) AND order_created_at < {MONTH_END}
GROUP BY 1
"""


def pre_cap_performance(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """What each capped brand got for its money from the start of the month to its cap."""
    m = CapMonth(spark, folder, month)
    return budget.pre_cap_performance(m.events, m.spend, m.caps, m.month)


PRE_CAP_PERFORMANCE_SQL = """
WITH c AS (""" + BUDGET_CAP_TIMES_SQL + f"""),
i AS (SELECT c.brand_name, COUNT(DISTINCT session_id) AS impressions FROM ad_events e JOIN c ON e.brand_name = c.brand_name
      WHERE e.event_name = 'widget_brand_display' AND e.brand_name <> e.publisher_name
        AND e.device_ts >= ({MONTH_END} - INTERVAL 1 MONTH) AND e.device_ts < c.cap_time GROUP BY 1),
o AS (SELECT c.brand_name, COUNT(DISTINCT order_id) AS orders, SUM(billable_amount) AS spend
      FROM (SELECT DISTINCT * FROM ad_spend) s JOIN c ON s.order_brand_name = c.brand_name
      WHERE s.conversion_type = 'cross-sell' AND s.order_created_at >= ({MONTH_END} - INTERVAL 1 MONTH)
        AND s.order_created_at < c.cap_time GROUP BY 1),
j AS (SELECT c.brand_name, c.cap_time, COALESCE(impressions, 0) AS impressions, COALESCE(orders, 0) AS orders,
        COALESCE(spend, 0) AS spend FROM c LEFT JOIN i USING (brand_name) LEFT JOIN o USING (brand_name))
SELECT *, ROUND(spend / NULLIF(impressions, 0) * 1000, 2) AS ecpm, ROUND(orders / NULLIF(impressions, 0), 4) AS cvr,
  ROUND(spend / NULLIF(orders, 0), 2) AS cpa
FROM j
"""


def pre_cap_sessions(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """All that was shown in sessions with a capped brand before its cap."""
    return CapMonth(spark, folder, month).sessions


PRE_CAP_SESSIONS_SQL = """
WITH c AS (""" + BUDGET_CAP_TIMES_SQL + f"""),
q AS (SELECT DISTINCT c.brand_name AS capped_brand, e.session_id FROM ad_events e JOIN c ON e.brand_name = c.brand_name
      WHERE e.event_name = 'widget_brand_display' AND e.brand_name <> e.publisher_name AND e.session_id IS NOT NULL
        AND e.device_ts >= ({MONTH_END} - INTERVAL 1 MONTH) AND e.device_ts < c.cap_time)
SELECT DISTINCT q.capped_brand, e.session_id, e.publisher_name, e.brand_name, e.vertical_display_position, e.device_ts
FROM ad_events e JOIN q ON e.session_id = q.session_id
WHERE e.event_name = 'widget_brand_display' AND e.brand_name IS NOT NULL
"""


def cap_top_publishers(spark: SparkSession, folder: str, month: str | None = None, k: int = 10) -> DataFrame:
    """Where each capped brand was seen most before its cap."""
    return budget.top_publishers(CapMonth(spark, folder, month).sessions, k)


CAP_TOP_PUBLISHERS_SQL = """
WITH s AS (""" + PRE_CAP_SESSIONS_SQL + """),
p AS (SELECT capped_brand, publisher_name, COUNT(DISTINCT session_id) AS sessions FROM s GROUP BY 1, 2)
SELECT * FROM (
  SELECT capped_brand, CAST(ROW_NUMBER() OVER (PARTITION BY capped_brand ORDER BY sessions DESC, publisher_name)
    AS INTEGER) AS rank, publisher_name, sessions FROM p) WHERE rank <= 10
"""


def cap_top_co_brands(spark: SparkSession, folder: str, month: str | None = None, k: int = 10) -> DataFrame:
    """What was shown most beside each capped brand before its cap."""
    return CapMonth(spark, folder, month).co_brands(k)


CAP_TOP_CO_BRANDS_SQL = """
WITH s AS (""" + PRE_CAP_SESSIONS_SQL + """),
p AS (SELECT capped_brand, brand_name AS co_brand, COUNT(DISTINCT session_id) AS shared FROM s
      WHERE brand_name <> capped_brand GROUP BY 1, 2),
k AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY capped_brand ORDER BY shared DESC, co_brand) AS pos
      FROM p) WHERE pos <= 10)
SELECT capped_brand, co_brand, shared,
  CAST(RANK() OVER (PARTITION BY capped_brand ORDER BY shared DESC) AS INTEGER) AS rank FROM k
"""


def cap_publisher_pre_post(spark: SparkSession, folder: str, month: str | None = None,
                           min_sessions: int = 100) -> DataFrame:
    """Whether a capped brand's top publishers earned less after the cap."""
    return budget.publisher_pre_post(CapMonth(spark, folder, month).publishers(min_sessions))


def cap_co_brand_pre_post(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Whether the brands beside a capped one gained after its cap."""
    m = CapMonth(spark, folder, month)
    return budget.co_brand_pre_post(m.events, m.spend, m.caps, m.month, m.co_brands())


def cap_emergent_brands(spark: SparkSession, folder: str, month: str | None = None, min_sessions: int = 100,
                        min_post: float = 100.0, min_lift: float = 0.5) -> DataFrame:
    """Brands that surged at a capped brand's top publishers after the cap."""
    return CapMonth(spark, folder, month).emergent(min_sessions, min_post, min_lift)


def cap_session_slates(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """The first three brands on top in each pre-cap session."""
    return budget.session_slates(CapMonth(spark, folder, month).sessions)


def cap_companion_pairs(spark: SparkSession, folder: str, month: str | None = None, k: int = 5) -> DataFrame:
    """The pairs of brands shown most often beside each capped brand."""
    return CapMonth(spark, folder, month).pairs(k)


def cap_replacement_brands(spark: SparkSession, folder: str, month: str | None = None, k: int = 5) -> DataFrame:
    """Which brand took a capped brand's place beside each of its usual pairs."""
    return budget.replacement_brands(CapMonth(spark, folder, month).replacements(k), k)


def cap_replacement_overall(spark: SparkSession, folder: str, month: str | None = None, k: int = 5) -> DataFrame:
    """The brands that most often took each capped brand's place."""
    return budget.replacement_brands_overall(CapMonth(spark, folder, month).replacements(k), k)


def _similarity(spark: SparkSession, folder: str, overall: DataFrame) -> DataFrame:
    labels = prepare.brand_category_labels(read_table(spark, folder, "brands"))
    return budget.similarity_summary(budget.pair_similarity(overall, budget.label_vectors(labels), "capped_brand", "replacement"))


def category_similarity_summary(spark: SparkSession, folder: str, month: str | None = None, k: int = 5,
                                output: str | None = None) -> DataFrame:
    """Whether replacement brands resemble the capped brand, by category-label similarity.

    The names of all brands that the study uses are saved beside it.
    """
    m = CapMonth(spark, folder, month, keep=True)
    write_csv(m.brands(k), output or os.path.join(work_dir(spark, "cap_study_brands"), m.month))
    return _similarity(spark, folder, budget.replacement_brands_overall(m.replacements(k), k))


def budget_cap_study(spark: SparkSession, folder: str, month: str | None = None, output: str | None = None) -> DataFrame:
    """One summary row per capped brand; the study's detail tables are saved together beside it."""
    m = CapMonth(spark, folder, month, keep=True)
    caps = m.caps
    pre = budget.pre_cap_performance(m.events, m.spend, caps, m.month)
    pub = budget.publisher_pre_post(m.publishers(100))
    co = budget.co_brand_pre_post(m.events, m.spend, caps, m.month, m.co_brands())
    overall = checkpointed(budget.replacement_brands_overall(m.replacements()))
    sim = _similarity(spark, folder, overall)
    folder_out = output or os.path.join(work_dir(spark, "budget_cap_study"), m.month)
    write_report({"caps": caps, "pre_cap_performance": pre, "publisher_pre_post": pub, "co_brand_pre_post": co,
                  "replacements": overall, "similarity": sim, "brands": m.brands()}, folder_out)
    pub_w = pub.groupBy("capped_brand").agg(
        F.max(F.when(F.col("period") == "pre", F.col("rpl"))).alias("publisher_rpl_pre"),
        F.max(F.when(F.col("period") == "post", F.col("rpl"))).alias("publisher_rpl_post"))
    co_w = co.groupBy("capped_brand").agg(
        F.sum(F.when(F.col("period") == "pre", F.col("impressions_per_day"))).alias("co_brand_impressions_pre"),
        F.sum(F.when(F.col("period") == "post", F.col("impressions_per_day"))).alias("co_brand_impressions_post"))
    top = overall.where(F.col("rank") == 1).select("capped_brand", F.col("replacement").alias("top_replacement"),
                                                  F.col("sessions").alias("top_replacement_sessions"))
    return (
        pre.select(F.col("brand_name").alias("capped_brand"), "cap_time", F.col("impressions").alias("pre_impressions"),
                   F.col("spend").alias("pre_spend"), F.col("ecpm").alias("pre_ecpm"))
        .join(caps.select(F.col("brand_name").alias("capped_brand"), "max_budget"), "capped_brand")
        .join(pub_w, "capped_brand", "left").join(co_w, "capped_brand", "left")
        .join(top, "capped_brand", "left")
        .join(sim.select("capped_brand", "weighted_full"), "capped_brand", "left")
    )
