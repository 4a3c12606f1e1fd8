"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every node of ``links`` (``a``, ``b``; no nulls).

    Every round hangs each node's larger neighbours, then its smaller ones, on its smallest neighbour, until all links are stars
    around the roots.  Rounds grow with the logarithm of the graph; nodes with very many links are aggregated
    before any shuffle and joined, never gathered.
    """
    stars = saved(links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    mark = None
    while True:
        both = stars.union(stars.select("u", "v")).toDF("x", "y")
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = both.join(least, "x").where("y > x").select(F.col("y").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        joined = large.join(least, "v")
        small = joined.where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u")).union(least.toDF("v", "u"))
        stars = saved(small.distinct())
        now = stars.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("v", "u").cast("decimal(38,0)")), F.lit(0))).first()
        if now == mark:
            break
        mark = now
    return stars.toDF("node", "root").union(stars.select("u", "u").distinct())
