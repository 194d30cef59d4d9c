"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it can reach.

    Alternates two steps until nothing changes: link a node's larger
    neighbours to its smallest one, then its smaller neighbours. Components
    turn into stars in few rounds, even long chains, and a node's edges are
    never gathered in one task. Returns ``node`` and ``component``; nodes
    without edges are left out.
    """
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                        .where("node > low").distinct())
    while not links.isEmpty():
        # Larger neighbours: both directions of every edge, each node's smallest neighbour or itself.
        both = links.union(links.select("low", "node")).toDF("node", "other")
        # Smallest neighbours are saved, so that the joins can split a node with very many edges.
        least = cut_lineage(both.groupBy("node").agg(F.min("other").alias("m")).select(
            "node", F.least("node", "m").alias("m")))
        spread = cut_lineage(both.join(least, "node").where("other > node")
                             .select(F.col("other").alias("node"), F.col("m").alias("low")).distinct())
        # Smaller neighbours: every edge once, from its larger end.
        least = cut_lineage(spread.groupBy("node").agg(F.min("low").alias("m")))
        pairs = spread.join(least, "node")
        after = cut_lineage(pairs.select(F.explode(F.array(
            F.struct("node", F.col("m").alias("low")),
            F.struct(F.col("low").alias("node"), F.col("m").alias("low")))).alias("e"))
            .select("e.*").where("node > low").distinct())
        # Done when every node has one link and no target is itself linked.
        doubled = after.groupBy("node").count().where("count > 1").select("node")
        chained = after.join(after.select(F.col("node").alias("low")).distinct(), "low", "left_semi")
        links = after
        if doubled.union(chained.select("node")).isEmpty():
            break
    return links.select("node", F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
