"""Exact nearest rows by Euclidean distance, found through boxes of space.

Rows are dealt into boxes that a tree of median cuts marks off; only the
boxes' bounds and sizes reach the Spark driver. A query first looks into
the nearest box, then into ever more of them, and stops when no unread box
can hold a row as near as its k-th best. So most pairs of a query and a
row are never compared, and none that matters is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.relational import top_k_per_group
from tablelens.session import cut_lineage, ship_package

BOX_ROWS = 20_000        # most rows of a box, or of a part of one, that a task compares at once
FEW_ROWS = 1_000         # boxes with fewer rows save less than the further rounds cost
MAX_BOXES = 4096         # beyond it boxes grow, and are read in parts
SAMPLE_ROWS = 100_000    # rows that decide where to cut; they have no influence on results
WIDEN = 8                # a round looks into this many times the boxes of the one before
PAIRS_AT_ONCE = 2_000_000


class SpaceCuts:
    """A binary tree of cuts, each at the median of the widest column."""

    def __init__(self, points: np.ndarray, boxes: int):
        self.column, self.cut, self.low, self.high = [], [], [], []
        self._grow(points, boxes)
        self.column, self.cut, self.low, self.high = map(np.array, (self.column, self.cut, self.low, self.high))

    def _grow(self, points: np.ndarray, boxes: int) -> int:
        node = len(self.column)
        self.column.append(0)
        self.cut.append(0.0)
        self.low.append(node)      # a leaf leads to itself
        self.high.append(node)
        spread = np.ptp(points, axis=0) if boxes > 1 and len(points) else np.zeros(1)
        if spread.max() > 0:
            column = int(spread.argmax())
            x = points[:, column]
            cut = min(np.median(x), x[x < x.max()].max())
            self.column[node], self.cut[node] = column, cut
            self.low[node] = self._grow(points[x <= cut], boxes // 2)
            self.high[node] = self._grow(points[x > cut], boxes - boxes // 2)
        return node

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf that holds each row."""
        node, row = np.zeros(len(x), np.int64), np.arange(len(x))
        while True:
            below = np.where(x[row, self.column[node]] <= self.cut[node], self.low[node], self.high[node])
            if np.array_equal(below, node):
                return node
            node = below


def box_count(n_rows: int, most: int = BOX_ROWS) -> int:
    """How many boxes to mark off. A query is compared with all boxes and all rows of some, so both grow alike."""
    return min(MAX_BOXES, math.ceil(n_rows / min(most, max(FEW_ROWS, math.isqrt(n_rows)))))


def box_gaps(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box. Added up column by column as
    distances to rows are, so rounding never puts a box beyond a row that it holds."""
    total = np.zeros((len(x), len(low)))
    for j in range(x.shape[1]):
        own = x[:, j, None]
        total += np.maximum(0, np.maximum(low[:, j] - own, own - high[:, j])) ** 2
    return total


def nearest_in_block(x: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and squared distance of the k nearest rows, lower row numbers first on ties."""
    k = min(k, len(rows))
    found = []
    step = max(1, PAIRS_AT_ONCE // len(rows))
    for start in range(0, len(x), step):
        part = x[start:start + step]
        d = np.zeros((len(part), len(rows)))
        for j in range(x.shape[1]):
            d += (part[:, j, None] - rows[:, j]) ** 2
        q, r = np.nonzero(d <= np.partition(d, k - 1, axis=1)[:, k - 1:k])
        order = np.lexsort((r, d[q, r], q))
        q, r = q[order], r[order]
        first = np.searchsorted(q, np.arange(len(part)))
        keep = np.arange(len(q)) - first[q] < k
        found.append((q[keep] + start, r[keep], d[q[keep], r[keep]]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def nearest_rows(queries: DataFrame, query_id: str, rows: DataFrame, cols: list[str], order: list[str],
                 k: int, box_rows: int = BOX_ROWS) -> DataFrame:
    """The ``k`` rows nearest to each query over the numeric columns ``cols``, which hold no nulls.

    Returns ``query_id`` (a unique long), ``rank`` from 1, ``distance2`` (squared) and the columns
    ``order`` of the row found; equal distances are ranked by these. If there are fewer than ``k`` rows,
    all are returned. ``queries`` should be a saved table, as it is read once a round.
    """
    spark = queries.sparkSession
    ship_package(spark)
    queries = queries.select(query_id, *[F.col(c).cast("double").alias(c) for c in cols])
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    payload = ", ".join(f"`{c}` {types[c]}" for c in order)
    coords = [f"_x{j}" for j in range(len(cols))]
    rows = rows.select(*[F.col(c).cast("double").alias(x) for c, x in zip(cols, coords)], *order)

    n_rows = rows.count()
    n_boxes = box_count(n_rows, box_rows)
    sample = np.zeros((0, len(cols)))
    if n_boxes > 1:
        sample = rows.select(*coords).sample(min(1.0, SAMPLE_ROWS / n_rows), seed=52).toPandas().to_numpy()
    cuts = SpaceCuts(sample, n_boxes)

    def place(batches):
        for part in batches:
            yield part.assign(_box=cuts.place(part[coords].to_numpy(float)))

    boxed = ", ".join(f"{x} double" for x in coords) + f", {payload}, _box long"
    placed = cut_lineage(rows.mapInPandas(place, boxed).withColumn("_row", F.monotonically_increasing_id()))
    bounds = (placed.groupBy("_box").agg(F.count(F.lit(1)).alias("n"), *[F.min(x).alias(f"l{x}") for x in coords],
                                         *[F.max(x).alias(f"h{x}") for x in coords])
              .orderBy("_box").toPandas())
    ids = bounds["_box"].to_numpy()
    low, high = (bounds[[f"{s}{x}" for x in coords]].to_numpy(float) for s in "lh")
    size = dict(zip(ids.tolist(), bounds["n"].tolist()))

    def next_boxes(seen: int, step: int):
        def look(batches):
            at_once = max(1, PAIRS_AT_ONCE // len(ids))
            for batch in batches:
                for start in range(0, len(batch), at_once):
                    part = batch.iloc[start:start + at_once]
                    gaps = box_gaps(part[cols].to_numpy(float), low, high)
                    if seen:
                        # Only boxes within reach are put in order.
                        q, b = np.nonzero(gaps <= part["_reach"].to_numpy(float)[:, None])
                        b = b[np.lexsort((gaps[q, b], q))]
                        place = np.arange(len(q)) - np.searchsorted(q, q)
                        due = (place >= seen) & (place < seen + step)
                        q, b = q[due], b[due]
                    else:
                        q, b = np.arange(len(part)), gaps.argmin(1)
                    yield part.iloc[q].drop(columns="_reach").assign(_box=ids[b])
        return look

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame(columns=[query_id, "distance2", *order])
        held = held.sort_values(order, kind="stable", na_position="first")
        q, r, d = nearest_in_block(asked[cols].to_numpy(float), held[coords].to_numpy(float), k)
        out = held[order].iloc[r].reset_index(drop=True)
        out.insert(0, query_id, asked[query_id].to_numpy()[q])
        out.insert(1, "distance2", d)
        return out

    found_schema = f"`{query_id}` long, distance2 double, {payload}"
    best = spark.createDataFrame([], f"{found_schema}, rank int")
    asking = queries.withColumn("_reach", F.lit(float("inf")))
    visit_schema = f"`{query_id}` long, " + ", ".join(f"`{c}` double" for c in cols) + ", _box long"
    seen, step = 0, 1
    while seen < len(ids):
        visits = cut_lineage(asking.mapInPandas(next_boxes(seen, step), visit_schema))
        visitors = visits.groupBy("_box").count().collect()     # at most one row a box
        if not visitors:
            break
        # Boxes with many rows or many visitors are dealt over several tasks.
        deal = [(v["_box"], math.ceil(size[v["_box"]] / box_rows), math.ceil(v["count"] / box_rows)) for v in visitors]
        for_asked, for_held = (F.broadcast(spark.createDataFrame(deal, "_box long, parts long, blocks long"))
                               for _ in range(2))
        asked = (visits.join(for_asked, "_box").withColumn("_block", F.pmod(F.xxhash64(query_id), "blocks"))
                 .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
        held = (placed.join(for_held, "_box").withColumn("_part", F.pmod(F.xxhash64("_row"), "parts"))
                .withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        task = ["_box", "_part", "_block"]
        found = asked.groupBy(*task).cogroup(held.groupBy(*task)).applyInPandas(compare, found_schema)
        best = cut_lineage(top_k_per_group(best.drop("rank").unionByName(found), [query_id],
                                           [F.col("distance2"), *[F.col(c) for c in order]], k))
        seen, step = seen + step, step * WIDEN
        if seen < len(ids):
            full = best.where(F.col("rank") == k).select(query_id, F.col("distance2").alias("_reach"))
            asking = queries.join(full, query_id, "left").fillna(float("inf"), ["_reach"])
    return best
