"""Preparation: typed performance export, canonical merchant names, brand directory, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widgetlens.functions.exprs import fold_name, json_value, money_text, percent_text, whole_number_text


def pair_export_typed(raw: DataFrame) -> DataFrame:
    """Typed view of the raw pair-performance export, with a validity flag for impressions."""
    return raw.select(
        "publisher", "brand_name", "display_customer_type", "ml_model",
        F.regexp_replace(F.trim("distinct_merchants_at_load_time"), ",", "").try_cast("int").alias("distinct_merchants"),
        whole_number_text("brand_impressions").alias("impressions"),
        F.col("conv_count").cast("bigint").alias("conv_count"),
        money_text("total_ad_spend").alias("total_ad_spend"),
        F.trim("revenue_per_brand_impression").try_cast("double").alias("revenue_per_brand_impression"),
        percent_text("cvr").alias("cvr"),
    )


def pair_export_ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined raw rows): rows whose impression count is junk are quarantined."""
    valid = whole_number_text("brand_impressions").isNotNull()
    return pair_export_typed(raw.where(valid)), raw.where(~valid)


def name_key(c: str | Column) -> Column:
    """Merchant-name key: trimmed, case folded, a trailing ' Inc.' dropped."""
    return F.regexp_replace(fold_name(c), r"\s+inc\.$", "")


def canonicalize_names(daily: DataFrame, brands: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Replace merchant spellings by canonical brand names; unknown names pass through.

    Of several aliases for one spelling the first in alphabetical order counts.
    """
    canon = brands.groupBy(name_key("name").alias("k")).agg(F.min("name").alias("canonical"))
    out = daily.withColumn("original_merchant", F.col("merchant")).withColumn("k", name_key("merchant"))
    out = out.join(canon, "k", "left")
    if aliases is not None:
        a = aliases.groupBy(F.col("spelling").alias("original_merchant")).agg(F.min("canonical").alias("alias_canonical"))
        out = out.join(a, "original_merchant", "left")
        name = F.coalesce("alias_canonical", "canonical", "original_merchant")
    else:
        name = F.coalesce("canonical", "original_merchant")
    return out.select(
        name.alias("merchant"), "original_merchant", "date", "widget_loads", "widget_displays", "email_displays",
        "collective_displays", "gmv", "order_count")


def merchant_directory(brands: DataFrame, daily: DataFrame) -> DataFrame:
    """One directory row per brand: ids, publisher flag, live date, first day with loads, owner, segment."""
    first = (
        daily.where(F.col("widget_loads") > 0)
        .groupBy(fold_name("merchant").alias("k")).agg(F.min("date").alias("first_load_date"))
    )
    owner = F.when(F.col("owner_first_name").isNull() & F.col("owner_last_name").isNull(), F.lit(None)).otherwise(
        F.concat_ws(" ", "owner_first_name", "owner_last_name"))
    return (
        brands.withColumn("k", fold_name("name")).join(first, "k", "left")
        .select("brand_id", "name", "is_publisher", "widget_live_date", "first_load_date", "primary_category",
                owner.alias("owner"), json_value("segmentation").alias("segment"))
    )


def brand_category_labels(brands: DataFrame) -> DataFrame:
    """Per active brand: primary category and all categories (sorted, distinct) as one label."""
    return brands.where(F.col("active")).select(
        "brand_id", "name",
        F.coalesce("primary_category", F.try_element_at("categories", F.lit(1))).alias("primary_label"),
        F.array_join(F.array_sort(F.array_distinct("categories")), ", ").alias("full_label"),
    )
