"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicast.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: each linked node with the smallest node it can reach.

    ``links`` has two columns, ``a`` and ``b``, of one ordered type.  Each
    round hangs all neighbours of a node on the smallest of them, first the
    larger neighbours and then the smaller ones, until every component is a
    star.  The number of rounds grows with the logarithm of the longest chain.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u").select("v", "m").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        new = stored(least.select("u", F.col("m").alias("v")).union(hung).distinct(), "links")
        same = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if same(new) == same(edges):
            stars = new.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return stars.union(new.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        edges = new
