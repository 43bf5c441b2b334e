"""Funnel reports: revenue per load, slots, channels, merchants and event health."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from widgetlens.operators import funnel
from widgetlens.plans.defaults import dated, newest_year
from widgetlens.session import work_dir
from widgetlens.sources.sinks import write_csv
from widgetlens.sources.tables import read_table


def daily_rpl_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per load by day and widget type with seven-row moving averages."""
    return funnel.daily_rpl_report(read_table(spark, folder, "ad_events"), read_table(spark, folder, "ad_spend"))


DAILY_RPL_REPORT_SQL = """
WITH loads AS (
  SELECT CAST(event_created_at AS DATE) AS day, COALESCE(widget_type, 'FEED') AS widget_type,
         COUNT(DISTINCT session_id) AS loads
  FROM ad_events WHERE event_name = 'widget_display' AND session_id IS NOT NULL GROUP BY 1, 2),
facts AS (
  SELECT CAST(event_created_at AS DATE) AS day, COALESCE(widget_type, 'FEED') AS widget_type,
         COUNT(DISTINCT order_id) AS orders, SUM(billable_amount) AS spend
  FROM (SELECT DISTINCT * FROM ad_spend) s WHERE conversion_type = 'cross-sell' GROUP BY 1, 2),
j AS (
  SELECT l.day, l.widget_type, l.loads, COALESCE(f.orders, 0) AS orders, COALESCE(f.spend, 0) AS spend
  FROM loads l LEFT JOIN facts f ON l.day = f.day AND l.widget_type = f.widget_type)
SELECT day, widget_type, loads, orders, spend,
       ROUND(orders / NULLIF(loads, 0), 4) AS cvr, ROUND(spend / NULLIF(orders, 0), 2) AS cpa,
       ROUND(spend / NULLIF(loads, 0), 3) AS rpl,
       AVG(loads) OVER w AS loads_7d, AVG(orders) OVER w AS orders_7d, AVG(spend) OVER w AS spend_7d
FROM j
WINDOW w AS (PARTITION BY widget_type ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.daily_totals(read_table(spark, folder, "ad_events"), read_table(spark, folder, "ad_spend"))


def normalize_to_mean(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Daily loads, orders and spend as multiples of their mean over the range."""
    from pyspark.sql import functions as F

    from widgetlens.operators.common import in_range

    daily = daily_totals(spark, folder).where(in_range(F.col("day"), start, end))
    return funnel.normalize_to_mean(daily, {"loads": "loads_norm", "orders": "orders_norm", "spend": "spend_norm"})


def seasonality_index(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Each day's funnel metrics relative to the year's mean daily value, by default of the newest complete year."""
    from pyspark.sql import functions as F

    year = year or newest_year(spark, folder)
    daily = daily_totals(spark, folder).where(F.year("day") == year)
    return funnel.normalize_to_mean(daily, {
        "loads": "loads_index", "orders": "orders_index", "spend": "spend_index",
        "cvr": "cvr_index", "rpl": "rpl_index"})


def metric_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between all pairs of daily funnel metrics."""
    return funnel.metric_correlation_matrix(
        daily_totals(spark, folder), ["loads", "orders", "spend", "cvr", "cpa", "rpl"])


def daily_funnel_from_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.daily_funnel_from_rollup(
        read_table(spark, folder, "merchant_daily"), read_table(spark, folder, "ad_spend"))


DAILY_FUNNEL_FROM_ROLLUP_SQL = """
WITH l AS (SELECT date AS day, SUM(widget_loads) AS loads FROM (SELECT DISTINCT * FROM merchant_daily) m GROUP BY 1),
f AS (SELECT CAST(event_created_at AS DATE) AS day, COUNT(DISTINCT order_id) AS orders, SUM(billable_amount) AS spend
      FROM (SELECT DISTINCT * FROM ad_spend) s WHERE conversion_type = 'cross-sell' GROUP BY 1)
SELECT COALESCE(l.day, f.day) AS day, l.loads, f.orders, f.spend,
       ROUND(NULLIF(f.orders, 0) / NULLIF(l.loads, 0), 4) AS cvr, ROUND(NULLIF(f.spend, 0) / NULLIF(f.orders, 0), 2) AS cpa,
       ROUND(NULLIF(f.spend, 0) / NULLIF(l.loads, 0), 3) AS rpl
FROM l FULL OUTER JOIN f ON l.day = f.day
"""


def converting_events(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.converting_events(read_table(spark, folder, "ad_events"), read_table(spark, folder, "ad_spend"),
                                    read_table(spark, folder, "conversions"))


CONVERTING_EVENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM ad_spend),
e AS (SELECT DISTINCT * FROM ad_events),
c AS (SELECT order_id, MIN(customer_type) AS customer_type FROM conversions WHERE version = 'v3' GROUP BY 1)
SELECT s.order_id, s.event_id, e.publisher_name, e.brand_name, e.event_name, e.widget_type, e.ml_model,
       e.vertical_display_position, e.session_id, s.billable_amount, s.days_to_attribution AS lag_days,
       c.customer_type
FROM s LEFT JOIN e ON e.event_id = s.event_id LEFT JOIN c ON c.order_id = s.order_id
WHERE s.conversion_type = 'cross-sell'
"""


def slot_performance_report(spark: SparkSession, folder: str, first_session_only: bool = False) -> DataFrame:
    return funnel.slot_performance(read_table(spark, folder, "ad_events"), read_table(spark, folder, "ad_spend"),
                                   first_session_only=first_session_only)


SLOT_PERFORMANCE_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT event_id, session_id, publisher_name, brand_name, widget_type, ml_model, vertical_display_position
  FROM ad_events
  WHERE event_name = 'widget_brand_display' AND brand_name IS NOT NULL AND brand_name <> publisher_name),
s AS (SELECT DISTINCT event_id, order_id, billable_amount FROM (SELECT DISTINCT * FROM ad_spend) x
      WHERE conversion_type = 'cross-sell'),
fine AS (
  SELECT d.publisher_name, d.brand_name, d.widget_type, d.ml_model, d.vertical_display_position AS pos,
         COUNT(DISTINCT d.event_id) AS displays, COUNT(DISTINCT d.session_id) AS sessions,
         COUNT(DISTINCT s.order_id) AS orders, SUM(s.billable_amount) AS spend
  FROM d LEFT JOIN s ON s.event_id = d.event_id GROUP BY 1, 2, 3, 4, 5)
SELECT publisher_name, brand_name, widget_type,
       CASE WHEN pos IN (0, 1, 2) THEN CAST(pos + 1 AS VARCHAR) ELSE 'below fold' END AS slot,
       SUM(displays) AS displays, SUM(sessions) AS sessions, SUM(orders) AS orders, COALESCE(SUM(spend), 0) AS spend
FROM fine WHERE pos >= 0 GROUP BY 1, 2, 3, 4
"""


def email_channel_rpl(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return funnel.email_channel_rpl(read_table(spark, folder, "ad_events"), read_table(spark, folder, "ad_spend"),
                                    start, end)


EMAIL_CHANNEL_RPL_SQL = """
WITH email AS (
  SELECT DISTINCT publisher_name, session_id FROM ad_events
  WHERE event_name LIKE 'server_email%' AND session_id IS NOT NULL),
se AS (SELECT DISTINCT session_id, event_id FROM ad_events WHERE session_id IN (SELECT session_id FROM email)),
s AS (SELECT * FROM (SELECT DISTINCT * FROM ad_spend) x WHERE conversion_type = 'cross-sell'),
earned AS (
  SELECT email.publisher_name, COUNT(DISTINCT s.order_id) AS orders, SUM(s.billable_amount) AS spend
  FROM s JOIN se ON se.event_id = s.event_id JOIN email ON email.session_id = se.session_id GROUP BY 1),
sess AS (SELECT publisher_name, COUNT(DISTINCT session_id) AS email_sessions FROM email GROUP BY 1)
SELECT sess.publisher_name, email_sessions, COALESCE(orders, 0) AS orders, COALESCE(spend, 0) AS spend,
       ROUND(COALESCE(spend, 0) / NULLIF(email_sessions, 0), 3) AS rpl
FROM sess LEFT JOIN earned USING (publisher_name)
"""


def widget_revenue_per_display(spark: SparkSession, folder: str, widget: str = "LEAD_GEN",
                               start=None, end=None) -> DataFrame:
    return funnel.widget_revenue_per_display(read_table(spark, folder, "ad_events"),
                                             read_table(spark, folder, "ad_spend"), widget, start, end)


WIDGET_REVENUE_PER_DISPLAY_SQL = """
WITH d AS (
  SELECT publisher_name, COUNT(DISTINCT event_id) AS displays FROM ad_events
  WHERE event_name = 'widget_brand_display' AND widget_type = 'LEAD_GEN' AND brand_name IS NOT NULL
    AND brand_name <> publisher_name GROUP BY 1),
c AS (
  SELECT event_brand_name AS publisher_name, COUNT(*) AS conversion_rows, SUM(billable_amount) AS spend
  FROM ad_spend WHERE conversion_type = 'cross-sell' AND widget_type = 'LEAD_GEN' GROUP BY 1)
SELECT COALESCE(d.publisher_name, c.publisher_name) AS publisher_name, COALESCE(displays, 0) AS displays,
       COALESCE(conversion_rows, 0) AS conversion_rows, COALESCE(spend, 0) AS spend,
       ROUND(COALESCE(spend, 0) / NULLIF(COALESCE(displays, 0), 0), 4) AS rpl
FROM d FULL OUTER JOIN c ON d.publisher_name = c.publisher_name
"""


@dated
def merchant_value_report(spark: SparkSession, folder: str, as_of=None, days: int = 30,
                          output: str | None = None) -> DataFrame:
    """Per merchant value to the network over the window; also written as CSV with a header."""
    df = funnel.merchant_value(read_table(spark, folder, "merchant_daily"), read_table(spark, folder, "ad_spend"),
                               read_table(spark, folder, "brands"), as_of, days)
    write_csv(df, output or os.path.join(work_dir(spark, "merchant_value_report"), str(as_of)))
    return df


def publisher_advertiser_mix(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return funnel.publisher_advertiser_mix(read_table(spark, folder, "merchant_daily"),
                                           read_table(spark, folder, "ad_spend"), read_table(spark, folder, "brands"),
                                           start, end)


def top_advertisers(spark: SparkSession, folder: str, start=None, end=None,
                    k: int = 25, hours: int = 6) -> DataFrame:
    """Advertisers with the most cross-sell spend after removing late device matches."""
    return funnel.top_advertisers(read_table(spark, folder, "ad_spend"),
                                  read_table(spark, folder, "conversion_candidates"), start, end, k, hours)


TOP_ADVERTISERS_SQL = """
WITH late AS (
  SELECT DISTINCT order_id FROM conversion_candidates
  WHERE attribution_method = 'device_identifier_hash' AND matched_at > event_created_at + INTERVAL 6 HOUR),
s AS (
  SELECT * FROM (SELECT DISTINCT * FROM ad_spend) x
  WHERE conversion_type = 'cross-sell'
    AND order_id NOT IN (SELECT order_id FROM late)),
p AS (SELECT order_brand_name, SUM(billable_amount) AS spend, COUNT(DISTINCT order_id) AS orders FROM s GROUP BY 1)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, order_brand_name) AS INTEGER) AS rank, order_brand_name, spend, orders
  FROM p) WHERE rank <= 25
"""


def ctr_index(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.ctr_index(read_table(spark, folder, "ad_events"))


CTR_INDEX_SQL = """
WITH d AS (
  SELECT brand_name, CAST(event_created_at AS DATE) AS day,
    COUNT(DISTINCT CASE WHEN event_name = 'widget_brand_display' THEN event_id END) AS displays,
    COUNT(DISTINCT CASE WHEN event_name IN ('widget_brand_click', 'widget_product_click') THEN event_id END) AS clicks,
    COUNT(DISTINCT CASE WHEN event_name IN ('widget_brand_click', 'widget_product_click') THEN session_id END) AS cs,
    COUNT(DISTINCT CASE WHEN event_name = 'widget_brand_display' THEN session_id END) AS ss
  FROM ad_events WHERE brand_name IS NOT NULL AND brand_name <> publisher_name GROUP BY 1, 2),
r AS (
  SELECT *, ROUND(clicks / NULLIF(displays, 0), 3) AS ctr, ROUND(cs / NULLIF(ss, 0), 3) AS session_ctr,
    ROUND(SUM(clicks) OVER m / NULLIF(SUM(displays) OVER m, 0), 3) AS m_ctr,
    ROUND(SUM(cs) OVER m / NULLIF(SUM(ss) OVER m, 0), 3) AS m_sctr
  FROM d WINDOW m AS (PARTITION BY brand_name, date_trunc('month', day)))
SELECT brand_name, day, displays, clicks, ctr, session_ctr, 100.0 * ctr / NULLIF(m_ctr, 0) AS ctr_index,
       100.0 * session_ctr / NULLIF(m_sctr, 0) AS session_index
FROM r
"""


def session_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.session_ctr(read_table(spark, folder, "ad_events"))


SESSION_CTR_SQL = """
WITH s AS (
  SELECT session_id,
    MIN(CASE WHEN event_name = 'widget_display' THEN CAST(event_created_at AS DATE) END) AS fl,
    MIN(CASE WHEN event_name LIKE '%click%' THEN CAST(event_created_at AS DATE) END) AS fc
  FROM ad_events WHERE session_id IS NOT NULL GROUP BY 1)
SELECT fl AS day, COUNT(*) AS loaded_sessions, COUNT(*) FILTER (WHERE fc = fl) AS clicked_sessions,
       ROUND(COUNT(*) FILTER (WHERE fc = fl) / COUNT(*), 4) AS share
FROM s WHERE fl IS NOT NULL GROUP BY 1
"""


@dated
def publisher_daily_displays(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return funnel.publisher_daily_displays(read_table(spark, folder, "merchant_daily"),
                                           read_table(spark, folder, "brands"), as_of)


PUBLISHER_DAILY_DISPLAYS_SQL = """
WITH b AS (SELECT name, lower(trim(name)) AS k, json_extract_string(segmentation, '$.value') AS seg FROM brands),
m AS (SELECT DISTINCT * FROM merchant_daily WHERE date >= DATE '2024-05-01' - INTERVAL 5 DAY AND date < DATE '2024-05-01'),
j AS (
  SELECT b.name AS merchant, m.date AS day,
    CASE WHEN seg IN ('High', 'Medium', 'Low', 'TBS') THEN seg ELSE 'Other' END AS segment,
    SUM(COALESCE(widget_displays, 0) + COALESCE(email_displays, 0) + COALESCE(collective_displays, 0)) AS displays
  FROM m JOIN b ON lower(trim(m.merchant)) = b.k GROUP BY 1, 2, 3)
SELECT merchant, day, segment,
  CAST(CASE segment WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 WHEN 'TBS' THEN 4 ELSE 5 END AS INTEGER)
    AS segment_order, displays
FROM j
"""


def focus_vs_rest(spark: SparkSession, folder: str, dim: str = "publisher_name", focus: str | None = None) -> DataFrame:
    """Daily conversions per widget type for one focus brand or publisher against the rest."""
    return funnel.focus_vs_rest(read_table(spark, folder, "conversions"), dim, focus)


def segment_distribution(spark: SparkSession, folder: str, column: str = "customer_type", focus: str | None = None,
                         mode: str = "percent", split_by_widget: bool = False) -> DataFrame:
    return funnel.segment_distribution(read_table(spark, folder, "conversions"), column, focus, mode,
                                       split_by_widget)


def geo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversions per shipping point and publisher, for maps."""
    return funnel.geo_counts(read_table(spark, folder, "conversions"), read_table(spark, folder, "zip_points"))


def load_type_daily(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.load_type_daily(read_table(spark, folder, "ad_events"))


LOAD_TYPE_DAILY_SQL = """
WITH e AS (
  SELECT *, CAST(event_created_at AS DATE) AS day,
    CASE
      WHEN COALESCE(widget_type, 'FEED') = 'FEED' AND ml_model IS NOT NULL AND ml_model NOT LIKE '%waterfall%'
           AND ml_model NOT LIKE '%contextual%' THEN 'classic'
      WHEN ml_model LIKE '%waterfall%' THEN 'waterfall'
      WHEN widget_type = 'LEAD_GEN' THEN 'nurture'
      WHEN ml_model LIKE '%contextual%' THEN 'contextual'
      ELSE 'other' END AS load_type,
    brand_name IS NOT NULL AND brand_name <> publisher_name AS cs
  FROM ad_events),
c AS (
  SELECT day, load_type,
    COUNT(DISTINCT CASE WHEN event_name = 'widget_display' THEN event_id END) AS loads,
    COUNT(DISTINCT CASE WHEN event_name = 'widget_brand_display' AND cs THEN event_id END) AS cross_sell_displays,
    COUNT(DISTINCT CASE WHEN event_name IN ('widget_brand_click', 'widget_product_click') AND cs THEN event_id END)
      AS clicks
  FROM e GROUP BY 1, 2),
g AS (SELECT d.day, t.load_type FROM (SELECT DISTINCT day FROM e) d,
      (VALUES ('classic'), ('waterfall'), ('nurture'), ('contextual'), ('other')) t(load_type))
SELECT g.day, g.load_type, COALESCE(loads, 0) AS loads, COALESCE(cross_sell_displays, 0) AS cross_sell_displays,
       COALESCE(clicks, 0) AS clicks
FROM g LEFT JOIN c ON c.day = g.day AND c.load_type = g.load_type
"""


def daily_event_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.daily_event_taxonomy(read_table(spark, folder, "ad_events"))


DAILY_EVENT_TAXONOMY_SQL = """
WITH e AS (
  SELECT *, CAST(event_created_at AS DATE) AS day,
    CASE WHEN event_name = 'widget_display' THEN 'load'
         WHEN event_name IN ('widget_brand_display', 'widget_product_display') THEN 'display'
         WHEN event_name IN ('widget_brand_click', 'widget_product_click') THEN 'click'
         WHEN event_name LIKE '%email%' THEN 'email'
         WHEN event_name IN ('page_load', 'page_view') THEN 'page'
         ELSE 'other' END AS event_class
  FROM ad_events)
SELECT day, event_class, COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT session_id) AS sessions
FROM e
WHERE event_class NOT IN ('display', 'click', 'email') OR (brand_name IS NOT NULL AND brand_name <> publisher_name)
GROUP BY 1, 2
"""


def dedupe_displays(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.dedupe_displays(read_table(spark, folder, "ad_events"))


DEDUPE_DISPLAYS_SQL = """
SELECT session_id, MIN(publisher_name) AS publisher_name, brand_name, vertical_display_position,
       horizontal_display_position, MIN(device_ts) AS first_device_ts,
       arg_min(event_id, (device_ts, event_id)) AS first_event_id, COUNT(*) AS rows
FROM ad_events
WHERE event_name = 'widget_brand_display' AND session_id IS NOT NULL AND brand_name IS NOT NULL
  AND brand_name <> publisher_name
GROUP BY session_id, brand_name, vertical_display_position, horizontal_display_position
"""


def missing_signal_rate(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.missing_signal_rate(read_table(spark, folder, "ad_events"))
