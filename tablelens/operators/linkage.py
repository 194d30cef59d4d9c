"""Leaf counts of agglomerative merge trees by pointer doubling.

Every node starts with its own weight (1 for a leaf, 0 for a merge) and a
pointer to its parent. Each round adds to every node the current sums of
the nodes pointing at it and replaces each pointer by its pointer's
pointer. After round r a node holds the leaves within 2^r levels below
it, so a tree of depth d needs about log2(d) rounds -- a chain of 3,000
leaves takes 12 -- and every round is two equi-joins, with the lineage cut
by a reliable checkpoint so a lost executor never replays old rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import cut_lineage


def subtree_sizes(steps: DataFrame, tree: str = "tree_id", step: str = "step",
                  left: str = "left", right: str = "right",
                  max_rounds: int = 64) -> DataFrame:
    """(tree, node, size) for every node of every tree given as merge steps.

    With n = steps + 1 leaves, ids below n are leaves and n + i is the node
    made by step i.
    """
    steps = steps.dropDuplicates([tree, step])
    n = steps.groupBy(tree).agg((F.count(F.lit(1)) + 1).alias("_n"))
    s = steps.join(n, tree)
    parent = F.col("_n") + F.col(step)
    edges = s.select(tree, F.explode(F.array(F.col(left), F.col(right))).alias("node"),
                     parent.alias("up"), "_n")
    roots = n.select(tree, (2 * F.col("_n") - 2).alias("node"),
                     F.lit(None).cast("long").alias("up"), "_n")
    nodes = edges.unionByName(roots).select(
        tree, "node", "up",
        F.when(F.col("node") < F.col("_n"), F.lit(1)).otherwise(F.lit(0)).cast("long")
        .alias("size"))
    nodes = cut_lineage(nodes)
    for _ in range(max_rounds):
        if nodes.where(F.col("up").isNotNull()).limit(1).count() == 0:
            break
        adds = (nodes.where(F.col("up").isNotNull())
                .groupBy(tree, F.col("up").alias("node")).agg(F.sum("size").alias("_add")))
        jumps = nodes.select(tree, F.col("node").alias("up"), F.col("up").alias("_up2"))
        nodes = (nodes.join(adds, [tree, "node"], "left")
                 .join(jumps, [tree, "up"], "left")
                 .select(tree, "node", F.col("_up2").alias("up"),
                         (F.col("size") + F.coalesce(F.col("_add"), F.lit(0))).alias("size")))
        nodes = cut_lineage(nodes)
    else:
        raise RuntimeError("merge tree deeper than 2^max_rounds levels")
    return nodes.select(tree, "node", "size")


def linkage_table(steps: DataFrame) -> DataFrame:
    """Merge steps with the number of leaves under each new node."""
    sizes = subtree_sizes(steps)
    n = steps.dropDuplicates(["tree_id", "step"]).groupBy("tree_id").agg(
        (F.count(F.lit(1)) + 1).alias("_n"))
    s = steps.dropDuplicates(["tree_id", "step"]).join(n, "tree_id") \
        .withColumn("node", F.col("_n") + F.col("step"))
    return s.join(sizes, ["tree_id", "node"]).select(
        "tree_id", "step", "left", "right", "distance", "size")
