"""Ranking of brands and publishers from the pair-performance export.

Pairs are (publisher, brand) rows summed over the export's segments. Ranks by
revenue per impression let ties take the highest rank (the count of pairs with
an equal or better value), and null values stay unranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.functions.exprs import ratio
from widgetlens.operators.common import ordered_row_number


def pair_totals(clean: DataFrame) -> DataFrame:
    """Clean export rows summed per (publisher, brand) over all segments."""
    return clean.groupBy("publisher", "brand_name").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("conv_count").alias("conversions"),
        F.sum("total_ad_spend").alias("spend"),
    ).withColumn("rpl", ratio("spend", "impressions"))


def _with_scalar(df: DataFrame, scalars: DataFrame) -> DataFrame:
    key = "__scalar_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(scalars.withColumn(key, F.lit(1))), key).drop(key)


def significant_pairs(pairs: DataFrame, pair_share: float = 0.10, publisher_share: float = 0.005,
                      min_publishers: int | None = 3) -> DataFrame:
    """Pairs that matter, filtered in order: pair share of its publisher, publisher share, brand reach."""
    pub_total = F.sum("impressions").over(Window.partitionBy("publisher"))
    p = pairs.withColumn("__pub_total", pub_total).where(
        F.col("impressions") > F.lit(pair_share) * F.col("__pub_total")).drop("__pub_total")
    pub = p.groupBy("publisher").agg(F.sum("impressions").alias("pub_impressions"))
    pub = _with_scalar(pub, pub.agg(F.sum("pub_impressions").alias("all_impressions")))
    keep = pub.where(F.col("pub_impressions") >= F.lit(publisher_share) * F.col("all_impressions")).select("publisher")
    p = p.join(keep, "publisher", "left_semi")
    if min_publishers is not None:
        reach = F.count(F.lit(1)).over(Window.partitionBy("brand_name"))
        p = p.withColumn("__reach", reach).where(F.col("__reach") >= min_publishers).drop("__reach")
    return p


def rank_ties_high(value: str, within: str) -> Column:
    """Rank by value descending where ties take the highest rank; null values unranked."""
    w = Window.partitionBy(within).orderBy(F.col(value).desc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return F.when(F.col(value).isNotNull(), F.count(F.col(value)).over(w)).cast("int")


def _ordered_list(value: str, by: str) -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(by).alias("k"), F.col(value).alias("v")))),
                       lambda s: s["v"])


def brand_rank_summary(sig: DataFrame) -> DataFrame:
    ranked = sig.withColumn("rank", rank_ties_high("rpl", "publisher"))
    return ranked.groupBy("brand_name").agg(
        F.round(F.avg("rank"), 2).alias("mean_rank"),
        _ordered_list("rank", "publisher").alias("ranks"),
        F.count(F.lit(1)).alias("publishers"),
        F.sum("impressions").cast("bigint").alias("impressions"),
    )


def brand_z_scores(sig: DataFrame) -> DataFrame:
    w = Window.partitionBy("publisher")
    std = F.stddev_samp("rpl").over(w)
    z = F.when(std.isNull(), F.lit(None).cast("double")).when(std == 0, F.lit(0.0)).otherwise(
        F.round((F.col("rpl") - F.avg("rpl").over(w)) / std, 3))
    scored = sig.withColumn("z", z)
    zs = scored.groupBy("brand_name").agg(
        F.round(F.avg("z"), 2).alias("mean_z"), _ordered_list("z", "publisher").alias("z_scores"))
    ranks = brand_rank_summary(sig).select("brand_name", "mean_rank", "publishers")
    return zs.join(ranks, "brand_name").select("brand_name", "mean_z", "z_scores", "mean_rank", "publishers")


def publisher_rank_summary(sig_two_filters: DataFrame) -> DataFrame:
    ranked = sig_two_filters.withColumn("rank", rank_ties_high("rpl", "brand_name"))
    return ranked.groupBy("publisher").agg(
        F.round(F.avg("rank"), 2).alias("mean_rank"),
        _ordered_list("rank", "brand_name").alias("ranks"),
        F.count(F.lit(1)).alias("brands"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("spend").cast("decimal(18,2)").alias("spend"),
    )


def impute_cost_per_conversion(pairs: DataFrame, brands: DataFrame) -> DataFrame:
    """Cost per conversion per pair: own history, else the brand's, else the rate card, else global."""
    brand_w = Window.partitionBy("brand_name")
    rate = brands.select(F.col("name").alias("brand_name"),
                         (F.lit(0.2) * F.col("cpa").cast("double") + F.lit(0.8) * F.col("cpo").cast("double"))
                         .alias("rate_card"))
    glob = pairs.agg(F.round(ratio(F.sum("spend"), F.sum("conversions")), 2).alias("global_cost"))
    p = pairs.withColumns({
        "pair_cost": F.round(ratio("spend", "conversions"), 2),
        "brand_cost": F.round(ratio(F.sum("spend").over(brand_w), F.sum("conversions").over(brand_w)), 2),
    }).join(rate, "brand_name", "left")
    p = _with_scalar(p, glob)
    cost = F.coalesce("pair_cost", "brand_cost", "rate_card", "global_cost")
    source = (
        F.when(F.col("pair_cost").isNotNull(), F.lit("pair"))
        .when(F.col("brand_cost").isNotNull(), F.lit("brand"))
        .when(F.col("rate_card").isNotNull(), F.lit("rate_card"))
        .when(F.col("global_cost").isNotNull(), F.lit("global"))
    )
    return p.select(
        "publisher", "brand_name", F.col("impressions").cast("bigint").alias("impressions"),
        F.col("conversions").cast("bigint").alias("conversions"),
        cost.alias("cost_per_conversion"), source.alias("source"),
        F.round(ratio("spend", "impressions") * F.lit(1000.0), 2).alias("rpm"),
    )


def publisher_impression_rank(clean: DataFrame) -> DataFrame:
    per = clean.groupBy("publisher").agg(F.sum("impressions").cast("bigint").alias("impressions"))
    return ordered_row_number(per, [F.col("impressions").desc(), F.col("publisher")])


def blended_rank(scores: DataFrame, rpm: DataFrame) -> DataFrame:
    """Mean of the supplied score rank and the RPM rank within publisher, renumbered 1..n."""
    df = scores.select("publisher", "brand_name", "score").join(
        rpm.select("publisher", "brand_name", "rpm"), ["publisher", "brand_name"])
    w = Window.partitionBy("publisher")
    df = df.withColumns({
        "score_rank": F.row_number().over(w.orderBy(F.col("score").desc_nulls_last(), "brand_name")).cast("int"),
        "rpm_rank": F.row_number().over(w.orderBy(F.col("rpm").desc_nulls_last(), "brand_name")).cast("int"),
    })
    df = df.withColumn("mean_rank", (F.col("score_rank") + F.col("rpm_rank")) / F.lit(2.0))
    return df.withColumn(
        "blended_rank",
        F.row_number().over(w.orderBy("mean_rank", "score_rank", "brand_name")).cast("int"))
