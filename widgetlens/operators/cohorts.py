"""Shopper cohorts: shoppers the widget acquired, a control sample, and their value over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.functions.exprs import fold_email, fold_name
from widgetlens.operators.common import as_date, in_range, once

MONEY = "decimal(18,2)"


def _orders(shop_orders: DataFrame) -> DataFrame:
    return once(shop_orders, "order_id").where(F.col("email").isNotNull()).withColumns({
        "email_key": fold_email("email"), "shop_key": fold_name("publisher"), "day": F.to_date("created_at_gmt")})


def acquired_cohort(conversions: DataFrame, shop_orders: DataFrame, start, end) -> DataFrame:
    """Per brand, shoppers whose first order at the brand fell on the day of their first conversion to it."""
    conv = (
        conversions.where((F.col("version") == "v3") & F.col("email").isNotNull()
                          & in_range(F.to_date("order_created_at"), start, end))
        .groupBy(F.col("order_brand_name").alias("brand_name"), fold_email("email").alias("email"))
        .agg(F.min(F.to_date("order_created_at")).alias("first_conversion_date"))
        .withColumn("shop_key", fold_name("brand_name"))
    )
    first = _orders(shop_orders).groupBy("shop_key", F.col("email_key").alias("email")).agg(
        F.min("day").alias("first_order_date"))
    return (
        conv.join(first, ["shop_key", "email"])
        .where(F.col("first_order_date") == F.col("first_conversion_date"))
        .select("brand_name", "email", "first_conversion_date")
    )


def cohort_ltv(shop_orders: DataFrame, cohort: DataFrame, start, label: str | None = None) -> DataFrame:
    """Per brand and month from the start month on (without a start, all): cohort size, active buyers, orders and value at any shop."""
    since = F.lit(True) if start is None else F.col("created_at_gmt") >= F.trunc(F.lit(as_date(start)), "month").cast("timestamp_ntz")
    members = cohort.select("brand_name", "email").distinct()
    size = members.groupBy("brand_name").agg(F.count(F.lit(1)).alias("size"))
    o = _orders(shop_orders).where(since).select(
        F.col("email_key").alias("email"), "order_id", "order_cost", F.date_format("created_at_gmt", "yyyy-MM").alias("month"))
    per = (
        members.join(o, "email")
        .groupBy("brand_name", "month")
        .agg(F.countDistinct("email").alias("buyers"), F.countDistinct("order_id").alias("orders"),
             F.sum("order_cost").cast(MONEY).alias("value"))
    )
    out = per.join(size, "brand_name").select("brand_name", "month", "size", "buyers", "orders", "value")
    if label is not None:
        out = out.withColumn("cohort", F.lit(label))
    return out


def control_cohort(shop_orders: DataFrame, conversions: DataFrame, sizes: DataFrame, start, end,
                   seed: int = 42) -> DataFrame:
    """Per brand, an equally sized seeded sample of its buyers in the range who never converted anywhere.

    The sample order is a hash of (seed, brand, email), so it is stable under
    repartitioning. The largest cohort size bounds every brand's sample, which
    lets Spark cut each brand's candidates per task before the shuffle.
    """
    converted = conversions.where(F.col("email").isNotNull()).select(fold_email("email").alias("email")).distinct()
    buyers = (
        _orders(shop_orders).where(in_range(F.col("day"), start, end))
        .select("shop_key", F.col("email_key").alias("email")).distinct()
        .join(converted, "email", "left_anti")
    )
    sz = sizes.select("brand_name", "size", fold_name("brand_name").alias("shop_key"))
    cand = buyers.join(sz, "shop_key").withColumn(
        "draw", F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("brand_name"), F.col("email"))))
    cap_row = sizes.agg(F.max("size").alias("m")).first()
    cap = int(cap_row["m"] or 0) if cap_row is not None else 0
    w = Window.partitionBy("brand_name").orderBy("draw", "email")
    return (
        cand.withColumn("draw_rank", F.row_number().over(w)).where(F.col("draw_rank") <= cap)
        .where(F.col("draw_rank") <= F.col("size"))
        .select("brand_name", "email", F.col("draw_rank").cast("int"))
    )
