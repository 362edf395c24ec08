"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) -> (id, component): the smallest id that links lead to, for every id that has a link.

    Each pass first moves every node's larger neighbours to the smallest one around it, then its
    smaller neighbours, so paths halve and a few passes suffice. Nodes with very many links are
    handled by aggregates and joins, never as one group.
    """
    edges = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        moved = checkpointed(small.unionByName(lowest.select("a", F.col("least").alias("b"))).distinct())
        if moved.count() == edges.count() and moved.join(edges, ["a", "b"], "left_anti").isEmpty():
            break
        edges = moved
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
