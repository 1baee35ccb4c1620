"""Connected components of an edge table, by alternating star contractions.

Every round points the neighbours of each node at the smallest of them, first
the larger ones, then the smaller ones, until all edges lead straight to the
smallest id of their component. The number of rounds grows with the logarithm
of the longest path. A node's neighbours are never gathered: each round is a
minimum per node (combined before the shuffle) and a join, which adaptive
execution splits for hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tifo.llm.tables import saved


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest(both)
    return (both.join(low, both["a"] == low["node"]).where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    low = _lowest(edges)
    linked = edges.join(low, edges["a"] == low["node"])
    return (linked.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of the edges (a, b) with the smallest id of their component:
    (id, component_id), one row per node other than that smallest id.

    Loops and edges with a null end are ignored; an empty table gives none.
    """
    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    state = None
    while True:
        # Done when each node has one edge and no root has an edge of its own.
        new = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = new
        current = saved(_small_star(_large_star(current)))
