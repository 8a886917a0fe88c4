"""Connected components of a link table, found with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyseries.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): the smallest node reachable.

    Each pass hangs the larger neighbours of a node, then the smaller ones, on its
    smallest neighbour, until every node hangs on its component's smallest node.
    The number of links never grows, and a node's neighbours are never gathered in
    one place: minima are pre-aggregated and joined back.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = written(links.where("a != b").select(a, b).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(small.union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
