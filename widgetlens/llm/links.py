"""Groups of linked items: connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widgetlens.session import checkpointed


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that each linked item can reach: columns ``node`` and ``component``.

    Every item's neighbours are hooked to the smallest of them, first those above
    the item, then those below it, until each component is a star around its
    smallest id. The table never grows, and each pass shortens every chain by a
    constant factor. Rows with a null end and links of an item with itself are
    ignored; items without links do not appear.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = checkpointed(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    before = None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = tuple(state)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        above = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        # Every item is now hooked to the smallest neighbour of one below it.
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        edges = checkpointed(
            above.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
            .union(least.select("u", "m")).distinct())
