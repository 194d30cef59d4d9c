"""Merkle manifest of a dataset, with proofs for every row from few shared tree nodes.

Each row's fields are hashed into a leaf. Leaves form one tree per group, in
id order, and the groups' roots form another tree whose root names the whole
dataset. A row's proof is the list of digests beside its path to the root.

Proofs of neighbouring rows are mostly equal, so they are never fetched one
by one. Rows are handled in blocks that are whole subtrees. A block works
out which nodes it can't derive from its own leaves, fetches just those,
once, derives all others, and writes out the proof of each row on the spot
(an octopus multiproof).
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.relational import join_lookup, ranked_sums
from tablelens.session import cut_lineage, ship_package

BLOCK = 4096    # most leaves in a block
NODES = pa.schema([("tree", pa.string()), ("level", pa.int32()), ("position", pa.int64()),
                   ("digest", pa.string()), ("width", pa.int64())])


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over the length and value of each field in turn; ``-`` stands for null."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


def _levels(width: int, arity: int) -> int:
    """Levels above ``width`` nodes up to the root."""
    n = 0
    while width > 1:
        width, n = -(-width // arity), n + 1
    return n


def _parents(nodes: list[str], arity: int) -> list[str]:
    return [digest(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]


def _grow(leaves: DataFrame, arity: int, height: int, inner: bool) -> DataFrame:
    """Nodes of each tree from the level of block roots up, or all nodes if ``inner``.

    ``leaves`` holds tree, position, digest and ``width``, the tree's number of
    leaves; the result also the level, and ``width`` is that of the level.
    """
    def climb(table: pa.Table) -> pa.Table:
        order = table.sort_by("position")
        nodes = order["digest"].to_pylist()
        tree, level, at, width = (order[c][0].as_py() for c in ("tree", "level", "position", "width"))
        out: dict[str, list] = {c: [] for c in ("tree", "level", "position", "digest", "width")}
        for n in range(1, min(height, _levels(width, arity)) + 1):
            nodes, at, width = _parents(nodes, arity), at // arity, -(-width // arity)
            for i, node in enumerate(nodes):
                for column, value in zip(out.values(), (tree, level + n, at + i, node, width)):
                    column.append(value)
        return pa.table(out, schema=NODES)

    columns = ["tree", "level", "position", "digest", "width"]
    found = leaves.withColumn("level", F.lit(0)).select(columns)
    grown, level = found if inner else found.where("width = 1"), 0
    while not found.isEmpty():
        above = found.groupBy("tree", F.floor(F.col("position") / arity ** height)).applyInArrow(
            climb, "tree string, level int, position long, digest string, width long")
        if not level and not inner:
            above = above.where((F.col("level") == height) | (F.col("width") == 1))
        above = cut_lineage(above)
        grown, level = grown.union(above), level + height
        found = above.where((F.col("level") == level) & (F.col("width") > 1))
    return grown


def _missing(blocks: DataFrame, nodes: DataFrame, arity: int, height: int) -> DataFrame:
    """The digests beside each block's path from level ``height`` to the root.

    ``blocks`` holds tree, block and ``across``, the tree's number of blocks.
    Returns tree, block and ``steps``, a pair (before, after) for each level.
    """
    units = F.array(*[F.lit(arity ** n).cast("long") for n in range(int(62 / math.log2(arity)))])
    path = (blocks.select("*", F.posexplode(F.filter(units, lambda u: u < F.col("across"))).alias("n", "unit"))
            .withColumn("level", F.col("n") + height).withColumn("own", F.expr("block div unit"))
            .withColumn("first", F.col("own") - F.col("own") % arity)
            .withColumn("last", F.least(F.col("first") + arity - 1, F.expr("(across - 1) div unit"))))
    # The own coordinate comes along, so that a node without siblings keeps its level.
    wanted = path.select("tree", "block", "level", "own", F.explode(F.sequence("first", "last")).alias("position"))
    beside = wanted.join(nodes.select("tree", "level", "position", "digest"), ["tree", "level", "position"])
    joined = lambda keep: F.array_join(F.transform(F.filter("nodes", keep), lambda n: n["digest"]), "")
    steps = beside.groupBy("tree", "block", "level", "own").agg(
        F.array_sort(F.collect_list(F.struct("position", "digest"))).alias("nodes")).select(
        "tree", "block", F.struct("level", joined(lambda n: n["position"] < F.col("own")).alias("before"),
                                  joined(lambda n: n["position"] > F.col("own")).alias("after")).alias("step"))
    return steps.groupBy("tree", "block").agg(F.array_sort(F.collect_list("step")).alias("steps"))


def _fold(node: str, steps: list[dict]) -> str:
    for step in steps:
        node = digest(step["before"], node, step["after"])
    return node


def _expand(leaves: pa.Table, blocks: pa.Table, arity: int, height: int, root: str) -> pa.Table:
    """The proofs of a block's rows, and the roots that follow from what was observed."""
    block, order = blocks.to_pylist()[0], leaves.sort_by("position")
    nodes, observed = order["digest"].to_pylist(), order["observed"].to_pylist()
    levels = [nodes]
    for _ in range(min(height, _levels(block["width"], arity))):
        levels.append(_parents(levels[-1], arity))
    above = (block["steps"] or []) + (block["trunk"] or [])
    shared = "".join(s["before"] + s["after"] for s in above)
    whole = _fold(levels[-1][0], above)
    proofs, roots = [], []
    for i, leaf in enumerate(nodes):
        inner = []
        for level in levels[:-1]:
            first = i - i % arity
            inner.append({"before": "".join(level[first:i]), "after": "".join(level[i + 1:first + arity])})
            i //= arity
        proofs.append(digest(*[s["before"] + s["after"] for s in inner], shared))
        changed = observed[len(proofs) - 1]
        roots.append(whole if changed == leaf else _fold(changed, inner + above))
    n = len(nodes)
    return pa.table({"id": order["id"], "leaf": order["digest"], "subroot": pa.array([block["subroot"]] * n, pa.string()),
                     "root": pa.array([root] * n, pa.string()), "proof_sha256": pa.array(proofs, pa.string()),
                     "folded_root": pa.array(roots, pa.string())})


def manifest_proofs(docs: DataFrame, fields: list[Column], observed: list[Column] | None = None, *,
                    id_col: str = "doc_id", group_col: str = "lang", arity: int = 2,
                    block: int = BLOCK) -> DataFrame:
    """Build the manifest of ``docs`` and check each row's ``observed`` fields against it.

    Nodes are hashed ``arity`` at a time, in id order within a group and
    then over the groups (null first, then by their bytes); what is left
    over at the end of a level is hashed alone. ``observed`` are the values of ``fields`` as
    found later, for example in a copy of the data; by default, the fields themselves.
    A task handles at most ``block`` rows at a time.

    Returns one row per input row: ``id_col``, ``leaf``, ``subroot`` (of its
    group), ``root``, ``proof_sha256`` (over the row's proof: the digests
    beside its path, level by level, left to right), ``folded_root`` (what
    follows from the observed fields and that proof) and ``verified``, true if both roots agree.

    * Null fields, ids and groups are values of their own; null ids come first.
    * Rows that repeat an id are leaves of their own, ordered by their digest.
    * An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    height = int(math.log(block, arity) + 1e-9)  # levels of the largest full subtree that fits into a block
    group = F.col(group_col).cast("string")
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_col).cast("long").alias("id"),
        leaf_digest(fields).alias("digest"), leaf_digest(observed or fields).alias("observed"), F.lit(1).alias("one"))
    placed = cut_lineage(ranked_sums(rows, ["tree"], [F.col("id").asc_nulls_first(), F.col("digest"), F.col("observed")],
                                     "one").select("tree", (F.col("rank") - 1).alias("position"), "id", "digest", "observed"))
    widths = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("width"))
    nodes = _grow(join_lookup(placed, widths, "tree"), arity, height, inner=False)

    # The trunk: a tree over the groups' roots, each of them a block of its own.
    subroots = nodes.where("width = 1").select(F.lit("trunk").alias("trunk"), F.col("tree").alias("group"),
                                               F.col("digest").alias("subroot"), F.lit(1).alias("one"))
    groups = cut_lineage(ranked_sums(subroots, ["trunk"], [F.col("group")], "one").select(
        F.col("trunk").alias("tree"), "group", "subroot", (F.col("rank") - 1).alias("block")))
    across = F.lit(groups.count()).cast("long")
    trunk = _grow(groups.select("tree", F.col("block").alias("position"), F.col("subroot").alias("digest"),
                                across.alias("width")), arity, height, inner=True)
    root = next((r["digest"] for r in trunk.where("width = 1").take(1)), None)
    outer = groups.join(_missing(groups.select("tree", "block", across.alias("across")), trunk, arity, 0),
                        ["tree", "block"], "left").select(F.col("group").alias("tree"), "subroot",
                                                          F.col("steps").alias("trunk"))

    blocks = widths.withColumn("across", F.ceil(F.col("width") / arity ** height)).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("across") - 1)))
    known = blocks.select("tree", "block", "width").join(
        _missing(blocks.select("tree", "block", "across"), nodes, arity, height), ["tree", "block"], "left").join(outer, "tree")
    # Renamed, since both sides stem from the same rows.
    dealt = placed.select(F.col("tree").alias("own_tree"), F.floor(F.col("position") / arity ** height).alias("own_block"),
                          "position", "id", "digest", "observed")
    found = dealt.groupBy("own_tree", "own_block").cogroup(known.groupBy("tree", "block")).applyInArrow(
        lambda leaves, block: _expand(leaves, block, arity, height, root),
        "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return found.withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root"))
