"""Summaries of any number of points by a bounded number of weighted cells.

A cell holds the count, mean and squared deviations of its points, so cells
can be merged and summarised again. Every partition reduces its points to
cells, then these are reduced together in two steps. The cell whose points
differ most is always split next; so far outliers soon have cells of their
own, and if there are no more different points than cells, each cell is
exactly one point.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.session import ship_package

REDUCERS = 256       # groups of partitions whose cells are reduced together in the first step


def split_into_cells(n: np.ndarray, mean: np.ndarray, dev: np.ndarray, cells: int):
    """Reduce cells (count, means, squared deviations per column) to at most ``cells``."""
    waiting, done = [], []

    def add(rows):
        points, w = mean[rows], n[rows]
        if not np.ptp(points, axis=0).any():
            done.append((w.sum(), points[0], dev[rows].sum(0)))   # the very point, free of rounding
            return
        centre = w @ points / w.sum()
        between = w @ (points - centre) ** 2
        heapq.heappush(waiting, (-between.sum(), len(waiting) + len(done), rows[0], rows, centre, between))

    add(np.arange(len(n)))
    while waiting and len(waiting) + len(done) < cells:
        *_, rows, centre, between = heapq.heappop(waiting)
        column = between.argmax()
        x = mean[rows, column]
        low = x <= min(centre[column], x[x < x.max()].max(initial=x.min()))
        add(rows[low])
        add(rows[~low])
    done += [(n[rows].sum(), centre, dev[rows].sum(0) + between) for *_, rows, centre, between in waiting]
    return tuple(np.array(part) for part in zip(*done))


def summarise(df: DataFrame, cols: list[str], cells: int, group: str | None = None) -> pd.DataFrame:
    """At most ``cells`` cells for all rows, or for each of the few values of ``group`` (an integer).

    One row per cell: ``g`` (the group, else 0), ``n``, the mean of each column as ``m0``, ``m1``, ...
    and the squared deviations from it as ``d0``, ``d1``, ... Rows with a null among ``cols`` are left out.
    """
    ship_package(df.sparkSession)
    means, devs = ([f"{s}{j}" for j in range(len(cols))] for s in "md")
    schema = "g long, n double, " + ", ".join(f"{c} double" for c in means + devs)

    def reduce(held: pd.DataFrame) -> pd.DataFrame:
        out = []
        for g, part in held.groupby("g"):
            n, mean, dev = split_into_cells(*[part[c].to_numpy(float) for c in ("n", means, devs)], cells)
            out.append(pd.DataFrame(np.column_stack([n, mean, dev]), columns=["n", *means, *devs]).assign(g=g))
        return pd.concat(out)[["g", "n", *means, *devs]]

    def reduce_all(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows > 16 * cells + 2 * len(held[0]):
                held = [reduce(pd.concat(held))]
                rows = 0
        if sum(map(len, held)):
            yield reduce(pd.concat(held))

    points = df.select((F.col(group) if group else F.lit(0)).cast("long").alias("g"), F.lit(1.0).alias("n"),
                       *[F.col(c).cast("double").alias(m) for c, m in zip(cols, means)],
                       *[F.lit(0.0).alias(d) for d in devs]).dropna()
    parts = points.mapInPandas(reduce_all, schema).repartition(F.pmod(F.spark_partition_id(), F.lit(REDUCERS)))
    return parts.mapInPandas(reduce_all, schema).repartition(1).mapInPandas(reduce_all, schema).toPandas()
