"""Order audit of tester programmes: tickets, claimed purchases, URL matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widgetlens.functions.exprs import base_url, fold_email, url_host
from widgetlens.operators.common import once
from widgetlens.session import checkpointed


def clean_ticket_urls(tickets: DataFrame) -> DataFrame:
    """Tickets with a usable URL: null, empty and tracker links dropped; url normalised."""
    url = F.lower(F.trim("order_url"))
    return tickets.withColumn("url", url).where(
        F.col("url").isNotNull() & (F.col("url") != "") & ~url_host(F.col("url")).startswith("track."))


def ticket_url_audit(tickets: DataFrame) -> DataFrame:
    """Every ticket of a URL submitted more than once, with distinct and non-checkout URL counts."""
    t = clean_ticket_urls(tickets)
    copies = t.groupBy("url").agg(F.count(F.lit(1)).alias("copies"))
    summary = t.agg(F.countDistinct("url").alias("distinct_urls"),
                    F.countDistinct(F.when(~F.col("url").contains("/orders/"), F.col("url"))).alias("non_checkout_urls"))
    key = "__k"
    dup = t.join(copies.where(F.col("copies") >= 2), "url")
    return (
        dup.withColumn(key, F.lit(1)).join(F.broadcast(summary.withColumn(key, F.lit(1))), key)
        .select("ticket", "member", "url", "copies", "distinct_urls", "non_checkout_urls")
    )


def ticket_url_presence(tickets: DataFrame, events: DataFrame, conversions: DataFrame) -> DataFrame:
    """Flag tickets whose URL is a page where the widget fired; list those events and their conversions."""
    t = tickets.where(F.col("order_url").isNotNull()).select("ticket", F.trim("order_url").alias("order_url"))
    ev = once(events.where(F.col("page_url").isNotNull()), "event_id").select(
        F.trim("page_url").alias("order_url"), "event_id", "event_name", "brand_name")
    conv = (
        conversions.where(F.col("version") == "v3")
        .groupBy("event_id").agg(F.min("order_id").alias("order_id"))
    )
    j = t.join(ev, "order_url", "left").join(conv, "event_id", "left")
    return j.select(
        "ticket", "order_url", F.col("event_id").isNotNull().alias("on_event_page"), "event_id", "event_name",
        "brand_name", F.when(F.col("event_id").isNotNull(), F.col("order_id").isNotNull()).otherwise(F.lit(False))
        .alias("converted"), "order_id")


def previous_row(df: DataFrame, order: str, cols: list[str], partitions: int = 64) -> DataFrame:
    """Add prev_<col> for each col: the value on the previous row in a global order.

    Rows are range-partitioned on the order column and each partition takes its
    previous rows locally; the first row of a partition takes the last row of the
    nearest earlier non-empty partition from a table with one row per partition.
    The whole table never passes through one task. The partitioned rows are written once:
    range bounds come from samples, so computing them twice could deal rows differently.
    """
    r = checkpointed(df.repartitionByRange(partitions, order).withColumn("__pid", F.spark_partition_id()))
    w = Window.partitionBy("__pid").orderBy(order)
    r = r.withColumn("__rn", F.row_number().over(w))
    for c in cols:
        r = r.withColumn(f"__lag_{c}", F.lag(c).over(w))
    last = r.groupBy("__pid").agg(F.max_by(F.struct(*cols), F.col(order)).alias("__last"))
    # Each partition's predecessor is the nearest earlier partition that has rows.
    carried = last.select(F.col("__pid").alias("__next"), "__last").withColumn(
        "__pid", F.lead("__next").over(Window.orderBy("__next")))
    r = r.join(F.broadcast(carried.select("__pid", "__last")), "__pid", "left")
    for c in cols:
        r = r.withColumn(f"prev_{c}", F.when(F.col("__rn") == 1, F.col(f"__last.{c}")).otherwise(F.col(f"__lag_{c}")))
    return r.drop("__pid", "__rn", "__last", *[f"__lag_{c}" for c in cols])


def flag_consecutive_tickets(tickets: DataFrame) -> DataFrame:
    """Flag tickets filed by the same member on the same date as the ticket before them."""
    ts = F.try_to_timestamp(F.trim("timestamp"), F.lit("d/MMM/yy h:mm a"))
    t = tickets.withColumn("__ts", ts).select(
        "ticket", "member", F.to_date("__ts").alias("date"), F.date_format("__ts", "HH:mm:ss").alias("time"))
    t = previous_row(t, "ticket", ["member", "date"])
    same_member = F.coalesce(F.col("member") == F.col("prev_member"), F.lit(False))
    same_date = F.coalesce(F.col("date") == F.col("prev_date"), F.lit(False))
    return t.select("ticket", "member", "date", "time", same_member.alias("same_member"),
                    same_date.alias("same_date"), (same_member & same_date).alias("both"))


def orders_by_url_prefix(shop_orders: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Shop orders whose status URL starts with a listed prefix, ignoring case.

    Each URL is cut to every length that a prefix has, and the cuts are equi-joined
    with the prefixes, so no URL is compared with prefixes it does not start with.
    """
    p = prefixes.select(F.trim("prefix").alias("prefix")).where(
        F.col("prefix").isNotNull() & (F.col("prefix") != "")).distinct()
    p = p.withColumn("start", F.lower("prefix")).withColumn("size", F.length("start"))
    o = once(shop_orders.where(F.col("order_status_url").isNotNull()), "order_id").withColumn("lu", F.lower("order_status_url"))
    # One row with the distinct lengths, of which there are no more than characters in the longest URL.
    key, sizes = "__k", p.agg(F.collect_set("size").alias("sizes"))
    o = o.withColumn(key, F.lit(1)).join(F.broadcast(sizes.withColumn(key, F.lit(1))), key).drop(key)
    cuts = o.withColumn("size", F.explode(F.filter("sizes", lambda n: n <= F.length("lu")))).withColumn("start", F.left("lu", F.col("size")))
    return cuts.join(p, ["size", "start"]).select(
        "order_id", "prefix", "email", "publisher", "order_cost", "created_at_gmt")


def audit_purchases(claims: DataFrame, shop_orders: DataFrame, days: int = 2) -> DataFrame:
    """Match each claimed purchase to shop orders by email, shop base URL and a date band."""
    cols = ["member_email", "purchase_email", "purchase_url", "purchase_date"]
    distinct_claims = claims.select(*cols).distinct().withColumns({
        "ek": fold_email("purchase_email"), "uk": base_url(F.col("purchase_url")),
        "lo": F.date_sub("purchase_date", days).cast("timestamp_ntz"),
        "hi": F.date_add("purchase_date", days).cast("timestamp_ntz"),
    })
    o = once(shop_orders, "order_id").where(F.col("email").isNotNull() & F.col("order_status_url").isNotNull()).select(
        "order_id", "created_at_gmt", fold_email("email").alias("ek"), base_url(F.col("order_status_url")).alias("uk"))
    usable = (F.col("ek").isNotNull() & (F.col("uk") != "") & F.col("purchase_date").isNotNull()
              & F.col("member_email").isNotNull())
    m = (
        distinct_claims.where(usable).join(o, ["ek", "uk"])
        .where((F.col("created_at_gmt") >= F.col("lo")) & (F.col("created_at_gmt") <= F.col("hi")))
        .groupBy(*cols).agg(F.countDistinct("order_id").alias("matches"))
    )
    c, mm = claims.alias("c"), m.alias("m")
    cond = None
    for k in cols:
        e = F.col(f"c.{k}").eqNullSafe(F.col(f"m.{k}"))
        cond = e if cond is None else cond & e
    out = c.join(mm, cond, "left").select(*[F.col(f"c.{k}").alias(k) for k in cols],
                                          F.coalesce(F.col("m.matches"), F.lit(0)).cast("bigint").alias("matches"))
    return out.withColumn("matched", F.col("matches") > 0)


def resolve_redirects(tickets: DataFrame, redirects: DataFrame) -> DataFrame:
    """Each ticket URL with the final URL it redirects to, over any number of hops.

    The final URL is null where the ticket's address was never requested, a request on the
    way failed, or the hops run in a circle. Each pass doubles the hops taken; only circles
    are left once a pass brings no further address to its end.
    """
    hops = (redirects.where(F.col("original_url").isNotNull()).groupBy(F.trim("original_url").alias("url"))
            .agg(F.min(F.trim("redirected_url")).alias("to")))
    listed = hops.select(F.col("url").alias("to"), F.lit(True).alias("listed"))
    ends = F.col("to").isNull() | (F.col("to") == F.col("url")) | F.col("listed").isNull()
    at = checkpointed(hops.join(listed, "to", "left").select("url", "to", ends.alias("done")))
    going = None
    while (left := at.where(~F.col("done")).count()) not in (0, going):
        going = left
        further = at.select(F.col("url").alias("to"), F.col("to").alias("next"), F.col("done").alias("end"))
        moved = at.where(~F.col("done")).join(further, "to").select("url", F.col("next").alias("to"), F.col("end").alias("done"))
        at = checkpointed(at.where(F.col("done")).union(moved))
    final = at.where(F.col("done")).select(F.col("url").alias("original_url"), F.col("to").alias("final_url"))
    urls = tickets.select("ticket", F.trim("order_url").alias("original_url"))
    return urls.join(final, "original_url", "left").select("ticket", "original_url", "final_url")
