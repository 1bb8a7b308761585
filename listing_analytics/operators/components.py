"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_analytics.sources.workspace import Versions


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node with an edge.

    ``edges`` has columns ``a`` and ``b`` of one type that can be ordered; repeated edges and loops do
    no harm, rows with a null are ignored. Each pass links all larger
    neighbours of a node, then all smaller ones, to its smallest neighbour,
    until only stars around the roots are left: the number of passes grows
    with the logarithm of the longest chain. Minima are pre-aggregated before
    each shuffle, so a node with very many edges is no burden to one task.
    """
    pair = lambda x, y: F.struct(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    table = Versions(edges.sparkSession, "links")
    links = table.advance(edges.filter("a <> b").select(pair("a", "b").alias("_e")).select("_e.*").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("_m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        links = table.advance(smaller.union(lowest.select("a", "_m")).filter("a <> b").distinct())
