"""Declared input schemas and readers for the network's tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Reading with a
declared schema keeps column types stable across files and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B, D = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "ad_events": _schema(
        ("event_id", S), ("session_id", S), ("order_id", S), ("remote_order_id", S),
        ("event_name", S), ("publisher_name", S), ("brand_name", S), ("widget_type", S),
        ("ml_model", S), ("page_url", S), ("vertical_display_position", I),
        ("horizontal_display_position", I), ("device_ts", TS), ("event_created_at", TS),
    ),
    "conversions": _schema(
        ("order_id", S), ("remote_order_id", S), ("event_id", S), ("email", S),
        ("order_brand_name", S), ("publisher_name", S), ("conversion_type", S),
        ("attribution_method", S), ("customer_type", S), ("event_classification", S),
        ("widget_type", S), ("days_to_attribution", I), ("discount_codes", S),
        ("shipping_zip", S), ("version", S), ("event_created_at", TS), ("order_created_at", TS),
    ),
    "ad_spend": _schema(
        ("order_id", S), ("event_id", S), ("event_brand_name", S), ("order_brand_name", S),
        ("conversion_type", S), ("widget_type", S), ("billable_amount", MONEY),
        ("order_revenue", S), ("days_to_attribution", I), ("max_budget", MONEY),
        ("is_near_monthly_max_budget", B), ("event_created_at", TS), ("order_created_at", TS),
    ),
    "conversion_candidates": _schema(
        ("order_id", S), ("attribution_method", S), ("conversion_type", S),
        ("is_within_conversion_window", B), ("event_id", S), ("event_created_at", TS),
        ("matched_at", TS), ("order_created_at", TS),
    ),
    "shop_orders": _schema(
        ("order_id", S), ("email", S), ("publisher", S), ("order_source_name", S),
        ("order_status_url", S), ("order_cost", MONEY), ("created_at_gmt", TS),
    ),
    "offer_events": _schema(
        ("session_id", S), ("publisher_name", S), ("brand_name", S),
        ("sequence_number", I), ("claimed_or_browsed", S),
    ),
    "order_pairs": _schema(
        ("order_id", S), ("event_brand_name", S), ("conv_brand_name", S),
        ("event_line_items", S), ("conv_line_items", S),
    ),
    "tickets": _schema(("ticket", L), ("member", S), ("order_url", S), ("timestamp", S)),
    "purchase_claims": _schema(
        ("member_email", S), ("purchase_email", S), ("purchase_url", S), ("purchase_date", D),
    ),
    "brands": T.StructType([
        T.StructField("brand_id", L), T.StructField("name", S), T.StructField("remote_id", S),
        T.StructField("primary_category", S), T.StructField("categories", T.ArrayType(S)),
        T.StructField("active", B), T.StructField("is_publisher", B),
        T.StructField("widget_live_date", D), T.StructField("owner_first_name", S),
        T.StructField("owner_last_name", S), T.StructField("segmentation", S),
        T.StructField("tier", S), T.StructField("cpa", MONEY), T.StructField("cpo", MONEY),
    ]),
    "merchant_daily": _schema(
        ("merchant", S), ("date", D), ("widget_loads", L), ("widget_displays", L),
        ("email_displays", L), ("collective_displays", L), ("gmv", MONEY), ("order_count", L),
    ),
    "redirects": _schema(("original_url", S), ("redirected_url", S)),
    "zip_points": _schema(("zip", S), ("latitude", T.DoubleType()), ("longitude", T.DoubleType())),
    # The performance export arrives as text; numbers are parsed by pair_export_ingest.
    "pair_performance": _schema(
        ("publisher", S), ("brand_name", S), ("display_customer_type", S), ("ml_model", S),
        ("distinct_merchants_at_load_time", S), ("brand_impressions", S), ("conv_count", L),
        ("total_ad_spend", S), ("revenue_per_brand_impression", S), ("cvr", S),
    ),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
