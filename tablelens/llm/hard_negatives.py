"""Hard negatives for contrastive training, searched in a packed R-tree.

For an anchor and one of its nearest vectors with the same label (a
positive), hard negatives are the nearest vectors with another label whose
score lies within a window below the positive's score: hard to tell apart,
yet unlikely to be mislabelled positives.

The tree is packed by Sort-Tile-Recursive: vectors are sorted by one
coordinate, cut into slabs, and each slab is cut along the next coordinate,
down to boxes of at most ``LEAF`` vectors. A box bounds every coordinate,
and with it the inner product of any vector inside. Boxes are searched from
the highest bound down; a box is skipped if it lies outside the score
window or strictly below the k-th best score found so far.

Pages of the tree are spread over the cluster. An anchor first asks the
page it lies in, and what it finds there is the bar for all other pages.
Scores are sums of whole numbers, so they are exact and ties are real.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import cut_lineage, ship_package

PAGE = 10_000       # vectors in a part of the tree that one task searches
LEAF = 128          # most vectors in a box
ASKING = 4_096      # queries that meet a page at once
LARGEST = 1 << 20   # scaled coordinates below this keep every score exact in double precision

FOUND = "query long, id long, node long, score long"


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def tile(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """Cut ``rows`` of ``vectors`` into groups of at most ``LEAF``, one coordinate after another."""
    boxes = math.ceil(len(rows) / LEAF)
    if boxes <= 1:
        yield rows
        return
    width = vectors.shape[1]
    slabs = math.ceil(boxes ** (1 / (width - axis % width)))
    ordered = rows[np.argsort(vectors[rows, axis % width], kind="stable")]
    for slab in np.array_split(ordered, slabs):
        yield from tile(vectors, slab, axis + 1)


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per box: its bounds and its vectors, by ascending id."""
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(batch.column("vector"))
        groups = list(tile(x, np.argsort(batch.column("id").to_numpy(), kind="stable"), 1))
        groups = [g[np.argsort(batch.column("id").to_numpy()[g], kind="stable")] for g in groups]
        lists = {c: [batch.column(c).to_numpy()[g] for g in groups] for c in ("id", "node", "label")}
        yield pa.RecordBatch.from_pydict({
            "page": np.repeat(batch.column("page").to_numpy()[:1], len(groups)),
            "low": [x[g].min(axis=0) for g in groups], "high": [x[g].max(axis=0) for g in groups],
            "ids": lists["id"], "nodes": lists["node"], "labels": lists["label"],
            "vectors": [x[g].ravel() for g in groups]})


def best_in_page(leaves: pa.Table, queries: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The ``k`` highest scores of each query within its window, ties by smaller id."""
    found: dict[str, np.ndarray] = {c: np.zeros(0, np.int64) for c in ("query", "id", "node", "score")}
    if leaves.num_rows and queries.num_rows:
        q = _matrix(queries["vector"]).astype(float)
        own, label, low, high, bar = (queries[c].to_numpy() for c in ("node", "label", "low", "high", "bar"))
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        lows, highs = _matrix(leaves["low"]).astype(float), _matrix(leaves["high"]).astype(float)
        most, least = up @ highs.T + down @ lows.T, up @ lows.T + down @ highs.T
        score = np.full((len(q), k), -np.inf)
        ident, place = np.full((len(q), k), np.iinfo(np.int64).max), np.full((len(q), k), -1)
        members = {c: leaves[c].to_pylist() for c in ("ids", "nodes", "labels", "vectors")}
        for box in np.argsort(-most.max(axis=0), kind="stable"):
            bar = np.maximum(bar, score[:, -1])
            ask = np.flatnonzero((most[:, box] >= np.maximum(bar, low)) & (least[:, box] <= high))
            if not len(ask):
                continue
            ids, nodes, labels = (np.array(members[c][box]) for c in ("ids", "nodes", "labels"))
            s = q[ask] @ np.array(members["vectors"][box], float).reshape(len(ids), -1).T
            fits = ((s >= np.maximum(bar, low)[ask, None]) & (s <= high[ask, None])
                    & ((labels == label[ask, None]) == same_label) & (nodes != own[ask, None]))
            hit = fits.any(axis=1)
            ask, s = ask[hit], np.where(fits, s, -np.inf)[hit]
            top = np.argsort(-s, axis=1, kind="stable")[:, :k]
            all_s = np.c_[score[ask], np.take_along_axis(s, top, 1)]
            all_i, all_n = np.c_[ident[ask], ids[top]], np.c_[place[ask], nodes[top]]
            order = np.lexsort((all_i, -all_s), axis=1)[:, :k]
            score[ask], ident[ask], place[ask] = (np.take_along_axis(a, order, 1) for a in (all_s, all_i, all_n))
        row, n = np.nonzero(score > -np.inf)
        found = {"query": queries["query"].to_numpy()[row], "id": ident[row, n], "node": place[row, n],
                 "score": score[row, n].astype(np.int64)}
    return pa.table(found)


def search(leaves: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors of each query (query, node, label, vector, low, high, page) in the whole tree."""
    def ask(asked: DataFrame, tree: DataFrame) -> DataFrame:
        return tree.groupBy("page", "block").cogroup(asked.groupBy("page", "block")).applyInArrow(
            lambda left, right: best_in_page(left, right, same_label, k), FOUND)

    home = cut_lineage(ask(queries.withColumn("bar", F.lit(-math.inf)).withColumn("block", F.lit(0)),
                           leaves.withColumn("block", F.lit(0))))
    bars = home.groupBy("query").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("bar"))
    pages = (leaves.agg(F.max("page")).first()[0] or 0) + 1
    blocks = math.ceil(queries.count() / ASKING) or 1
    away = (queries.join(bars, "query", "left").withColumn("bar", F.coalesce("bar", F.lit(-math.inf)))
            .withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumnRenamed("page", "home")
            .withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).where("page != home").drop("home"))
    rest = ask(away, leaves.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id", "node"))
    return home.union(rest).withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", *, scale: int = 256, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95) -> DataFrame:
    """Find hard negatives for the rows that the condition ``anchors`` selects.

    A coordinate x counts as floor(``scale`` * x); scores are inner products
    of these whole numbers. Each anchor has up to ``positives`` positives:
    the best other rows with its label. For each of them, up to
    ``negatives`` rows with another label are returned, best first, whose
    scores are ``lowest`` to ``highest`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    * Rows take no part if the id, label or vector is null, or any
      coordinate is null, NaN or infinite. Empty vectors score 0; a shorter
      vector counts as padded with zeros. Scaled coordinates of 2**20 or more are an error.
    * Equal scores go by smaller id. Rows that repeat an id are vectors of
      their own, so a copy of an anchor may be its positive.
    * A positive with a negative score has no hard negatives. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull()
            & F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))))
    size, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)

    def whole(x: Column) -> Column:
        scaled = F.floor(x * scale)
        return F.when(F.abs(x * scale) < LARGEST, scaled.cast("int")).otherwise(
            F.raise_error(F.lit(f"a scaled coordinate is not below {LARGEST}")).cast("int"))

    numbers = F.concat(F.transform("vector", whole), F.array_repeat(F.lit(0), F.lit(width) - F.size("vector")))
    rows = cut_lineage(
        usable.select("id", "label", "anchor", numbers.alias("vector"), F.monotonically_increasing_id().alias("node"))
        .repartitionByRange(math.ceil(size / PAGE) or 1, F.col("vector")[0], F.xxhash64("node"))
        .withColumn("page", F.spark_partition_id()))
    leaves = cut_lineage(rows.mapInArrow(
        _leaves, "page int, low array<int>, high array<int>, ids array<long>, nodes array<long>, "
                 "labels array<long>, vectors array<int>"))

    asked = rows.where("anchor").select(
        F.col("node").alias("query"), "node", "id", "label", "vector", "page",
        F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high"))
    near = search(leaves, asked.drop("id"), True, positives).select(
        "query", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Windows in whole numbers: lowest * positive <= 100 * negative <= highest * positive.
    pairs = cut_lineage(near.where("positive_score >= 0").join(asked.drop("low", "high"), "query")
                        .withColumn("low", F.ceil(F.col("positive_score") * lowest / 100).cast("double"))
                        .withColumn("high", F.floor(F.col("positive_score") * highest / 100).cast("double"))
                        .withColumn("query", F.monotonically_increasing_id()))
    hard = search(leaves, pairs.select("query", "node", "label", "vector", "page", "low", "high"), False, negatives)
    named = pairs.select("query", F.col("id").alias("anchor_id"), "positive_id", "positive_score")
    return hard.join(named, "query").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
