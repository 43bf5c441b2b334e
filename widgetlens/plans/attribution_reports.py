"""Attribution reports: matching methods, late matches, versions and zero-day signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widgetlens.operators import attribution
from widgetlens.plans.defaults import VERSION_CUTOFF, dated
from widgetlens.sources.tables import read_table


def attribution_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.attribution_method_mix(read_table(spark, folder, "conversion_candidates"),
                                              read_table(spark, folder, "conversions"))


ATTRIBUTION_METHOD_MIX_SQL = """
WITH c AS (
  SELECT * FROM conversion_candidates
  WHERE order_id IN (SELECT order_id FROM conversions) AND conversion_type = 'cross-sell'
    AND is_within_conversion_window),
d AS (
  SELECT CAST(order_created_at AS DATE) AS day, COUNT(DISTINCT order_id) AS orders,
    COUNT(*) FILTER (WHERE attribution_method = 'consumer_hash') AS consumer_hash,
    COUNT(*) FILTER (WHERE attribution_method = 'cookie_hash') AS cookie_hash,
    COUNT(*) FILTER (WHERE attribution_method = 'device_identifier_hash') AS device_identifier_hash,
    COUNT(*) FILTER (WHERE attribution_method = 'direct_email_match') AS direct_email_match,
    COUNT(*) FILTER (WHERE attribution_method = 'order_mapping_hash') AS order_mapping_hash
  FROM c GROUP BY 1)
SELECT *, ROUND(consumer_hash / orders, 4) AS consumer_hash_share, ROUND(cookie_hash / orders, 4) AS cookie_hash_share,
  ROUND(device_identifier_hash / orders, 4) AS device_identifier_hash_share,
  ROUND(direct_email_match / orders, 4) AS direct_email_match_share,
  ROUND(order_mapping_hash / orders, 4) AS order_mapping_hash_share
FROM d
"""


def drop_late_matches(spark: SparkSession, folder: str, method: str = "device_identifier_hash",
                      hours: int = 6) -> DataFrame:
    return attribution.drop_late_matches(read_table(spark, folder, "conversions"),
                                         read_table(spark, folder, "conversion_candidates"), method, hours)


DROP_LATE_MATCHES_SQL = """
SELECT order_id, event_id, order_brand_name, publisher_name, conversion_type, version, order_created_at
FROM conversions
WHERE order_id NOT IN (
  SELECT order_id FROM conversion_candidates
  WHERE attribution_method = 'device_identifier_hash' AND matched_at > event_created_at + INTERVAL 6 HOUR)
"""


@dated
def conversion_version_comparison(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return attribution.conversion_version_comparison(read_table(spark, folder, "conversions"),
                                                     read_table(spark, folder, "ad_spend"), as_of)


CONVERSION_VERSION_COMPARISON_SQL = """
WITH s AS (SELECT order_id, SUM(billable_amount) AS amount FROM (SELECT DISTINCT * FROM ad_spend) x GROUP BY 1),
o AS (SELECT DISTINCT version, order_id, CAST(order_created_at AS DATE) AS day FROM conversions
      WHERE conversion_type = 'cross-sell' AND CAST(order_created_at AS DATE) <= DATE '2024-05-01' - INTERVAL 14 DAY),
p AS (SELECT version, day, COUNT(DISTINCT o.order_id) AS orders, COALESCE(SUM(amount), 0) AS spend
      FROM o LEFT JOIN s USING (order_id) GROUP BY 1, 2)
SELECT b.day, b.orders AS orders_v3, b.spend AS spend_v3, COALESCE(v.orders, 0) AS orders_v2,
       COALESCE(v.spend, 0) AS spend_v2, COALESCE(v.orders, 0) - b.orders AS delta_orders,
       COALESCE(v.spend, 0) - b.spend AS delta_spend
FROM p b LEFT JOIN p v ON v.day = b.day AND v.version = 'v2'
WHERE b.version = 'v3'
"""


def version_delta_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.version_delta_by_brand(read_table(spark, folder, "conversions"),
                                              read_table(spark, folder, "ad_spend"))


VERSION_DELTA_BY_BRAND_SQL = """
WITH s AS (SELECT order_id, SUM(billable_amount) AS amount FROM (SELECT DISTINCT * FROM ad_spend) x GROUP BY 1),
o AS (SELECT DISTINCT version, order_id, order_brand_name, CAST(order_created_at AS DATE) AS day FROM conversions
      WHERE conversion_type = 'cross-sell'),
p AS (SELECT version, day, order_brand_name AS brand_name, COUNT(DISTINCT o.order_id) AS orders,
             COALESCE(SUM(amount), 0) AS spend FROM o LEFT JOIN s USING (order_id) GROUP BY 1, 2, 3),
a AS (SELECT * FROM p WHERE version = 'v2'), b AS (SELECT * FROM p WHERE version = 'v3')
SELECT COALESCE(a.day, b.day) AS day, COALESCE(a.brand_name, b.brand_name) AS brand_name,
  COALESCE(a.orders, 0) AS orders_v2, COALESCE(b.orders, 0) AS orders_v3,
  COALESCE(b.orders, 0) - COALESCE(a.orders, 0) AS delta_orders,
  COALESCE(a.spend, 0) AS spend_v2, COALESCE(b.spend, 0) AS spend_v3,
  COALESCE(b.spend, 0) - COALESCE(a.spend, 0) AS delta_spend
FROM a FULL OUTER JOIN b ON a.day = b.day AND a.brand_name = b.brand_name
WHERE COALESCE(a.day, b.day) <= (SELECT MAX(CAST(order_created_at AS DATE)) FROM conversions WHERE version = 'v2')
"""


@dated
def zero_day_indicator_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return attribution.zero_day_indicator(read_table(spark, folder, "ad_events"), read_table(spark, folder, "ad_spend"),
                                          read_table(spark, folder, "conversions"), as_of)


ZERO_DAY_INDICATOR_REPORT_SQL = """
WITH l AS (SELECT CAST(event_created_at AS DATE) AS day, COUNT(DISTINCT event_id) AS loads FROM ad_events
           WHERE event_name = 'widget_display' GROUP BY 1),
n AS (SELECT DISTINCT order_id FROM conversions WHERE version = 'v3' AND customer_type = 'new'),
s AS (SELECT x.*, x.order_id IN (SELECT order_id FROM n) AS is_new, x.days_to_attribution = 0 AS zd
      FROM (SELECT DISTINCT * FROM ad_spend) x WHERE conversion_type = 'cross-sell'),
f AS (SELECT CAST(event_created_at AS DATE) AS day,
        COUNT(DISTINCT CASE WHEN zd THEN order_id END) AS zero_day_orders,
        COUNT(DISTINCT CASE WHEN zd AND is_new THEN order_id END) AS zero_day_new_orders,
        COUNT(DISTINCT order_id) AS final_orders,
        SUM(CASE WHEN zd THEN billable_amount END) AS zero_day_spend,
        SUM(CASE WHEN zd AND is_new THEN billable_amount END) AS zero_day_new_spend,
        SUM(billable_amount) AS final_spend
      FROM s GROUP BY 1),
j AS (SELECT l.day, loads, COALESCE(zero_day_orders, 0) AS zero_day_orders,
        COALESCE(zero_day_new_orders, 0) AS zero_day_new_orders, COALESCE(final_orders, 0) AS final_orders,
        COALESCE(zero_day_spend, 0) AS zero_day_spend, COALESCE(zero_day_new_spend, 0) AS zero_day_new_spend,
        COALESCE(final_spend, 0) AS final_spend
      FROM l LEFT JOIN f USING (day) WHERE l.day <= DATE '2024-05-01' - INTERVAL 14 DAY)
SELECT *, ROUND(zero_day_new_orders / NULLIF(zero_day_orders, 0), 2) AS new_share,
  ROUND(zero_day_spend / NULLIF(loads, 0), 3) AS rpl_zero_day,
  ROUND(zero_day_new_spend / NULLIF(loads, 0), 3) AS rpl_zero_day_new,
  ROUND(final_spend / NULLIF(loads, 0), 3) AS rpl_final
FROM j
"""


@dated
def early_signal_correlations(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """How strongly zero-day metrics track final ones across mature days."""
    return attribution.early_signal_correlations(zero_day_indicator_report(spark, folder, as_of))


def new_customer_shift(spark: SparkSession, folder: str, cutoff=VERSION_CUTOFF, max_rank: int = 50) -> DataFrame:
    return attribution.new_customer_shift(read_table(spark, folder, "conversions"),
                                          read_table(spark, folder, "ad_spend"), cutoff, max_rank)
