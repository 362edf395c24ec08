"""Approximate nearest neighbours by NN-descent and greedy graph search.

Every distinct vector is a node of a graph that links it to its nearest vectors found so far. A first
graph comes from sorting the vectors along a few random directions and comparing those that fall close
together. Then neighbours of a common node, likely to be near each other, are compared, and the graph
keeps the best, until a pass changes few links. A query walks the graph from its own place in it, always
on from the nearest nodes seen, until it has followed the links of them all. Nearness is the largest cosine.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credere.llm.common import saved
from credere.sources import read_table

DEGREE = 24
DIRECTIONS = 4
BLOCK = 256
FEW = 0.001  # share of changed links at which the graph counts as settled
BEAM = 320


def first_of(rows: DataFrame, n: int, by: list[str], *order: Column) -> DataFrame:
    """The first ``n`` rows of every group; map tasks already drop the rest."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("_place", place).filter(F.col("_place") <= n).drop("_place")


def nearest_pairs(found: DataFrame, n: int = DEGREE) -> DataFrame:
    return first_of(found.distinct(), n, ["node"], F.desc("score"), F.col("near"))


def distinct_vectors(vectors: DataFrame, key: str, vector: str, most: int) -> tuple[DataFrame, DataFrame]:
    """(node, unit) of every distinct usable vector, and (node, id) of at most ``most`` ids each, smallest first.

    Null, empty and zero vectors and those with a null or non-finite component take no part.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: x.cast("double")).alias("v")).filter(F.col("id").isNotNull() & usable_of("v"))
    nodes = rows.groupBy("v").agg(F.min("id").alias("node"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    units = nodes.withColumn("length", length).select("node", "v", F.transform("v", lambda x: (x / F.col("length")).cast("float")).alias("unit"))
    members = first_of(rows.join(nodes, "v").select("node", "id").distinct(), most, ["node"], F.col("id"))
    return units, members


def usable_of(v: str) -> Column:
    return (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
            & F.exists(v, lambda x: x != 0))


def top_of(scores: np.ndarray, n: int) -> np.ndarray:
    n = min(n, scores.shape[1])
    return np.argpartition(-scores, n - 1, axis=1)[:, :n]


def first_graph(units: DataFrame) -> DataFrame:
    """(node, near, score) from vectors that lie close together along random directions."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK // 2):  # overlapping, so no place is a border everywhere
                part = batch.iloc[start:start + BLOCK]
                node, x = part["node"].to_numpy(), np.stack(part["unit"])
                scores = x @ x.T
                np.fill_diagonal(scores, -2.0)
                best = top_of(scores, DEGREE)
                rows = np.repeat(np.arange(len(part)), best.shape[1])
                found = pd.DataFrame({"node": node[rows], "near": node[best.ravel()], "score": scores[rows, best.ravel()]})
                yield found[found["node"] != found["near"]]

    found = None
    for d in range(DIRECTIONS):
        axis = F.aggregate(F.transform("unit", lambda x, i: x * ((F.pmod(F.xxhash64(F.lit(d), i), F.lit(2001)) - 1000) / 1000)),
                           F.lit(0.0), lambda s, x: s + x)
        ordered = units.withColumn("axis", axis).repartitionByRange("axis").sortWithinPartitions("axis")
        part = ordered.select("node", "unit").mapInPandas(compare, "node long, near long, score float")
        found = part if found is None else found.unionByName(part)
    return nearest_pairs(found)


def whole_groups(batches: Iterator[pd.DataFrame], by: str) -> Iterator[pd.DataFrame]:
    """Batches of sorted rows, cut again so that no group is split."""
    left = None
    for batch in batches:
        batch = batch if left is None else pd.concat([left, batch], ignore_index=True)
        cut = int(np.searchsorted(batch[by].to_numpy(), batch[by].iloc[-1])) if len(batch) else 0
        if cut:
            yield batch.iloc[:cut]
        left = batch.iloc[cut:]
    if left is not None and len(left):
        yield left


def descend(graph: DataFrame, units: DataFrame) -> DataFrame:
    """One pass: compare the neighbours of every node with each other and keep each one's best; new links are ``fresh``."""
    worst = graph.groupBy("node").agg(F.min("score").alias("worst"), F.count("*").alias("n"))
    limits = units.select("node", "unit").join(worst, "node").withColumn(
        "worst", F.when(F.col("n") < DEGREE, -2.0).otherwise(F.col("worst")).cast("float")).drop("n")
    back = first_of(graph.select(F.col("near").alias("centre"), F.col("node").alias("node"), "score"), DEGREE, ["centre"],
                    F.desc("score"), F.col("node"))
    around = graph.select(F.col("node").alias("centre"), F.col("near").alias("node")).unionByName(back.drop("score")).distinct()
    rows = around.join(limits, "node").repartition("centre").sortWithinPartitions("centre")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, "centre"):
            node, worst, x = batch["node"].to_numpy(), batch["worst"].to_numpy(), np.stack(batch["unit"])
            starts = np.flatnonzero(np.diff(batch["centre"].to_numpy(), prepend=np.nan))
            found = []
            for a, b in zip(starts, np.append(starts[1:], len(batch))):
                scores = x[a:b] @ x[a:b].T
                np.fill_diagonal(scores, -3.0)
                i, j = np.nonzero(scores > worst[a:b, None])
                found.append((node[a + i], node[a + j], scores[i, j]))
            yield pd.DataFrame({name: np.concatenate([f[k] for f in found]) for k, name in enumerate(("node", "near", "score"))})

    better = rows.mapInPandas(compare, "node long, near long, score float")
    return nearest_pairs(graph.withColumn("fresh", F.lit(False)).unionByName(better.withColumn("fresh", F.lit(True)))
                         .groupBy("node", "near").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh")))


def neighbour_graph(units: DataFrame) -> DataFrame:
    """(node, near, score, fresh): the approximate ``DEGREE`` nearest neighbours of every node."""
    graph = saved(first_graph(units).withColumn("fresh", F.lit(True)), "neighbour-graph")
    while graph.filter("fresh").count() > FEW * graph.count():
        graph = saved(descend(graph, units), "neighbour-graph")
    return graph


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors in double precision."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, z: s + z)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def search_graph(queries: DataFrame, graph: DataFrame, units: DataFrame) -> DataFrame:
    """(node) -> (query, node, score): the best ``BEAM`` nodes that greedy search from the query's node meets."""
    target = queries.select(F.col("node").alias("query")).distinct().join(
        units.select(F.col("node").alias("query"), F.col("v").alias("q")), "query")
    links = graph.select("node", "near")
    seen = saved(target.select("query", F.col("query").alias("node"), F.lit(1.0).alias("score"), F.lit(False).alias("open"))
                 .unionByName(target.join(graph, F.col("query") == F.col("node")).select(
                     "query", F.col("near").alias("node"), F.col("score").cast("double"), F.lit(True).alias("open"))), "search")
    while not seen.filter("open").isEmpty():
        fresh = (seen.filter("open").join(links, "node").select("query", F.col("near").alias("node")).distinct()
                 .join(seen.select("query", "node"), ["query", "node"], "left_anti")
                 .join(target, "query").join(units.select("node", "v"), "node")
                 .select("query", "node", cosine(F.col("q"), F.col("v")).alias("score"), F.lit(True).alias("open")))
        seen = saved(first_of(seen.withColumn("open", F.lit(False)).unionByName(fresh), BEAM, ["query"], F.desc("score"), F.col("node")), "search")
    return seen.select("query", "node")


def nearest(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for every row that ``queries`` selects.

    Ties go to the smaller id; rows that share an id count as one. Unusable vectors take no part.
    """
    units, members = distinct_vectors(vectors, key, vector, k + 1)
    units, members = saved(units, "distinct-vectors"), saved(members, "vector-ids")
    asked = vectors.filter(queries).select(F.col(key).cast("long").alias("query_id"), F.transform(vector, lambda x: x.cast("double")).alias("v"))
    asked = saved(asked.filter(usable_of("v")).join(units.select("v", "node"), "v").select("query_id", "node").distinct(), "queries")
    found = search_graph(asked, neighbour_graph(units), units)
    exact = (found.join(units.select(F.col("node").alias("query"), F.col("v").alias("q")), "query").join(units.select("node", "v"), "node")
             .select("query", "node", cosine(F.col("q"), F.col("v")).alias("score")))
    rows = (asked.withColumnRenamed("node", "query").join(exact, "query").join(members, "node").filter("id <> query_id")
            .select("query_id", F.col("id").alias("vec_id"), "score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
