"""Cohort, basket, preparation and audit jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widgetlens.operators import audit, baskets, cohorts, prepare
from widgetlens.session import work_dir
from widgetlens.sources.sinks import write_csv
from widgetlens.sources.tables import read_table


def acquired_cohort(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return cohorts.acquired_cohort(read_table(spark, folder, "conversions"), read_table(spark, folder, "shop_orders"),
                                   start, end)


ACQUIRED_COHORT_SQL = """
WITH c AS (
  SELECT order_brand_name AS brand_name, lower(trim(email)) AS email, MIN(CAST(order_created_at AS DATE)) AS d
  FROM conversions WHERE version = 'v3' AND email IS NOT NULL GROUP BY 1, 2),
o AS (SELECT lower(trim(publisher)) AS shop, lower(trim(email)) AS email, MIN(CAST(created_at_gmt AS DATE)) AS d
      FROM shop_orders WHERE email IS NOT NULL GROUP BY 1, 2)
SELECT c.brand_name, c.email, c.d AS first_conversion_date
FROM c JOIN o ON o.shop = lower(trim(c.brand_name)) AND o.email = c.email AND o.d = c.d
"""


def cohort_ltv(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    cohort = acquired_cohort(spark, folder, start, end)
    return cohorts.cohort_ltv(read_table(spark, folder, "shop_orders"), cohort, start)


COHORT_LTV_SQL = """
WITH k AS (""" + ACQUIRED_COHORT_SQL + """),
s AS (SELECT brand_name, COUNT(*) AS size FROM k GROUP BY 1),
o AS (SELECT DISTINCT order_id, lower(trim(email)) AS email, order_cost, strftime(created_at_gmt, '%Y-%m') AS month
      FROM (SELECT DISTINCT * FROM shop_orders) x WHERE email IS NOT NULL)
SELECT k.brand_name, o.month, s.size, COUNT(DISTINCT k.email) AS buyers, COUNT(DISTINCT o.order_id) AS orders,
  SUM(o.order_cost) AS value
FROM k JOIN o ON o.email = k.email JOIN s ON s.brand_name = k.brand_name GROUP BY 1, 2, 3
"""


def control_cohort(spark: SparkSession, folder: str, start=None, end=None, seed: int = 42) -> DataFrame:
    """A seeded sample of each brand's non-converting buyers, as large as its acquired cohort."""
    conv, orders = read_table(spark, folder, "conversions"), read_table(spark, folder, "shop_orders")
    sizes = cohorts.acquired_cohort(conv, orders, start, end).groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("size"))
    return cohorts.control_cohort(orders, conv, sizes, start, end, seed)


def shopper_ltv_study(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Month-by-month value of acquired shoppers next to an equal control sample of each brand's buyers."""
    orders = read_table(spark, folder, "shop_orders")
    acquired = cohorts.cohort_ltv(orders, acquired_cohort(spark, folder, start, end), start, "acquired")
    control = cohorts.cohort_ltv(orders, control_cohort(spark, folder, start, end), start, "control")
    both = acquired.unionByName(control)
    return both.withColumn("value_per_shopper", F.try_divide(F.col("value").cast("double"), F.col("size")))


def basket_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.explode_line_items(read_table(spark, folder, "order_pairs"))


def next_product_recommendations(spark: SparkSession, folder: str, k: int = 5, output: str | None = None) -> DataFrame:
    """Top converted products after each publisher product, by sales; written as CSV with a header."""
    recs = baskets.next_products_by_sales(basket_line_items(spark, folder), k)
    write_csv(recs, output or work_dir(spark, "next_product_recommendations"))
    return recs


def next_products_by_frequency(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return baskets.next_products_by_frequency(basket_line_items(spark, folder), k)


def canonicalize_merchant_names(spark: SparkSession, folder: str, aliases: DataFrame | None = None) -> DataFrame:
    return prepare.canonicalize_names(read_table(spark, folder, "merchant_daily"), read_table(spark, folder, "brands"),
                                      aliases)


def merchant_directory(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.merchant_directory(read_table(spark, folder, "brands"), read_table(spark, folder, "merchant_daily"))


MERCHANT_DIRECTORY_SQL = """
WITH f AS (SELECT lower(trim(merchant)) AS k, MIN(date) AS first_load_date FROM merchant_daily
           WHERE widget_loads > 0 GROUP BY 1)
SELECT brand_id, name, is_publisher, widget_live_date, first_load_date, primary_category,
  CASE WHEN owner_first_name IS NULL AND owner_last_name IS NULL THEN NULL
       ELSE concat_ws(' ', owner_first_name, owner_last_name) END AS owner,
  json_extract_string(segmentation, '$.value') AS segment
FROM brands LEFT JOIN f ON f.k = lower(trim(name))
"""


def brand_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.brand_category_labels(read_table(spark, folder, "brands"))


BRAND_CATEGORY_LABELS_SQL = """
SELECT brand_id, name, COALESCE(primary_category, categories[1]) AS primary_label,
  array_to_string(list_sort(list_distinct(categories)), ', ') AS full_label
FROM brands WHERE active
"""


def ticket_url_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ticket_url_audit(read_table(spark, folder, "tickets"))


TICKET_URL_AUDIT_SQL = """
WITH t AS (SELECT *, lower(trim(order_url)) AS url FROM tickets
           WHERE order_url IS NOT NULL AND trim(order_url) <> ''
             AND NOT regexp_matches(lower(trim(order_url)), '^([a-z][a-z0-9+.-]*://)?track\\.')),
c AS (SELECT url, COUNT(*) AS copies FROM t GROUP BY 1),
s AS (SELECT COUNT(DISTINCT url) AS distinct_urls,
        COUNT(DISTINCT CASE WHEN url NOT LIKE '%/orders/%' THEN url END) AS non_checkout_urls FROM t)
SELECT ticket, member, t.url, copies, distinct_urls, non_checkout_urls
FROM t JOIN c ON c.url = t.url, s WHERE copies >= 2
"""


def ticket_url_presence(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ticket_url_presence(read_table(spark, folder, "tickets"), read_table(spark, folder, "ad_events"),
                                     read_table(spark, folder, "conversions"))


def flag_consecutive_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return audit.flag_consecutive_tickets(read_table(spark, folder, "tickets"))


def orders_by_url_prefix(spark: SparkSession, folder: str, prefixes: DataFrame | None = None) -> DataFrame:
    """Shop orders whose status URL starts with a ticket URL (or a supplied prefix list)."""
    if prefixes is None:
        prefixes = read_table(spark, folder, "tickets").select(F.col("order_url").alias("prefix"))
    return audit.orders_by_url_prefix(read_table(spark, folder, "shop_orders"), prefixes)


ORDERS_BY_URL_PREFIX_SQL = """
WITH p AS (SELECT DISTINCT trim(order_url) AS prefix FROM tickets WHERE order_url IS NOT NULL AND trim(order_url) <> ''),
o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status_url IS NOT NULL)
SELECT o.order_id, p.prefix, o.email, o.publisher, o.order_cost, o.created_at_gmt
FROM o JOIN p ON starts_with(lower(o.order_status_url), lower(p.prefix))
"""


def purchase_claim_audit(spark: SparkSession, folder: str, days: int = 2, output: str | None = None) -> DataFrame:
    """Each claimed purchase with its matching shop orders; unmatched claims are written as a report."""
    claims = audit.audit_purchases(read_table(spark, folder, "purchase_claims"), read_table(spark, folder, "shop_orders"),
                                   days)
    write_csv(claims.where(~F.col("matched")),
              output or os.path.join(work_dir(spark, "purchase_claim_audit"), "unmatched"))
    return claims


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket URL with the final URL it redirects to, null where that is unknown."""
    return audit.resolve_redirects(read_table(spark, folder, "tickets"), read_table(spark, folder, "redirects"))
