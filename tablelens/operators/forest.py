"""Random forests over cells of binned rows.

Trees split on histogram bins, so rows whose features fall into the same bins
are alike to them. Spark adds such rows up into cells once, and the trees are
then grown side by side over the cells. A fit therefore costs one pass over the
rows, however many trees it has, and the fitted forest is a table with one
prediction per cell. Cells are bounded by the bins: three measurements in 32
bins and two flags give 131,072. For many features use ``models.fit_forest``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import ship_package

MAX_CELLS = 4_000_000
UNLIMITED = 30          # levels of a tree without a depth limit
NODES = 4096            # nodes whose histograms are held at once
TREE_TASKS = 64         # tasks that return a table of cells each
QUANTILE_ERROR = 0.002  # share of the rows by which a bin's edge may be off


@dataclass
class Cells:
    """Rows added up by the bins of their features; bin b holds values in (cuts[b - 1], cuts[b]]."""
    features: list[str]
    cuts: list[np.ndarray]
    n: np.ndarray           # rows in each cell, in the order of the flattened grid
    mean: np.ndarray        # of their labels, less ``centre``
    spread: np.ndarray      # their standard deviation
    centre: float

    @property
    def shape(self) -> tuple[int, ...]:
        return tuple(len(c) + 1 for c in self.cuts)


def bin_steps(n_bins: int = 32) -> list[float]:
    """Shares of the rows at which bins end."""
    return [i / (n_bins - 1) for i in range(n_bins)]


def bin_cuts(quantiles: list[list[float]]) -> list[np.ndarray]:
    """Upper edges of each feature's bins but the last, from its quantiles at ``bin_steps``.

    The smallest value gets a bin of its own, which tells apart the values of a rare flag.
    """
    return [np.array(sorted(set(q))[:-1]) for q in quantiles]


def gather_cells(df: DataFrame, features: list[str], label: str, n_bins: int = 32) -> Cells:
    """Add up the rows of ``df``. Features are numbers without nulls."""
    cuts = bin_cuts(df.approxQuantile(features, bin_steps(n_bins), QUANTILE_ERROR))
    shape = [len(c) + 1 for c in cuts]
    if math.prod(shape) > MAX_CELLS:
        raise ValueError(f"the features span more than {MAX_CELLS} cells; use models.fit_forest")
    ship_package(df.sparkSession)

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        return pd.Series(np.ravel_multi_index([np.searchsorted(c, x) for c, x in zip(cuts, columns)], shape))

    at = place(*[F.col(f).cast("double") for f in features])
    got = df.groupBy(at.alias("at")).agg(F.count(label).alias("n"), F.avg(label).alias("m"),
                                         F.stddev_pop(label).alias("s")).where("n > 0").toPandas()
    centre = float(np.average(got["m"], weights=got["n"]))
    n, mean, spread = np.zeros(math.prod(shape), np.int64), np.zeros(math.prod(shape)), np.zeros(math.prod(shape))
    n[got["at"]], mean[got["at"]], spread[got["at"]] = got["n"], got["m"] - centre, got["s"]
    return Cells(list(features), cuts, n, mean, spread, centre)


def features_tried(max_features: str, p: int) -> int:
    """How many of ``p`` features are drawn for every node."""
    return {"all": p, "sqrt": math.ceil(math.sqrt(p))}[max_features]


def resample(cells: Cells, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Draw rows with replacement: how many of each cell, and the sum of their labels.

    A drawn row lies one standard deviation above or below its cell's mean,
    which is exact for cells of one or two rows and keeps mean and variance in others.
    """
    n = rng.poisson(cells.n)
    if not n.any():
        n = cells.n
    return n, n * cells.mean + cells.spread * (2 * rng.binomial(n, 0.5) - n)


def grow(bins: np.ndarray, n: np.ndarray, total: np.ndarray, depths: list[int], min_leaf: int, tried: int,
         shape: tuple[int, ...], rng: np.random.Generator, leaves: list | None = None,
         gains: list | None = None) -> np.ndarray:
    """Grow a least-squares tree; returns each cell's prediction for the tree cut at each of ``depths``.

    ``tried`` features are drawn for every node. ``leaves`` receives arrays of leaf values, of the
    first and last bin of each feature in a leaf, and of the share of rows that its splits on it keep.
    ``gains`` receives the features that nodes split on, with the squared error that each split saves.
    """
    features, slots, deepest = len(shape), sum(shape), max(depths)
    start = np.cumsum([0, *shape[:-1]])
    owner = np.repeat(np.arange(features), shape)     # the feature of each place in a histogram
    held = np.flatnonzero(n)                          # only cells with rows decide on splits
    bins, n, total = bins[held], n[held].astype(float), total[held]
    column = [np.ascontiguousarray(b) for b in bins.T]   # a feature at a time is quicker to look up
    found: list[list] = [[] for _ in depths]
    waiting = [(0, np.arange(len(held)), np.zeros(len(held), np.int64), np.zeros((1, features), int),
                np.array([shape]) - 1, np.ones((1, features)))]
    while waiting:
        level, at, node, first, last, share = waiting.pop()
        nodes = len(first)
        if nodes > NODES:
            half = nodes // 2
            low = node < half
            waiting += [(level, at[low], node[low], first[:half], last[:half], share[:half]),
                        (level, at[~low], node[~low] - half, first[half:], last[half:], share[half:])]
            continue
        w, t = n[at], total[at]
        n_all, s_all = np.bincount(node, w, nodes), np.bincount(node, t, nodes)
        value = s_all / np.maximum(n_all, 1)
        split, best, kept, saved = np.zeros(nodes, bool), np.zeros(nodes, np.int64), np.zeros(nodes), np.zeros(nodes)
        if level < deepest:
            # Only nodes that can be divided get a histogram.
            able = np.flatnonzero((n_all >= 2 * min_leaf) & (np.bincount(node, minlength=nodes) > 1))
            k, number = len(able), np.full(nodes, -1)
            number[able] = np.arange(k)
            use = np.flatnonzero(number[node] >= 0)
            own, cell, w, t = number[node[use]], at[use], w[use], t[use]
            n_left, s_left = np.empty((k, slots)), np.empty((k, slots))
            for b, first_slot, size in zip(column, start, shape):
                slot = own * size + b[cell]
                for sums, x in ((n_left, w), (s_left, t)):
                    sums[:, first_slot:first_slot + size] = np.bincount(slot, x, k * size).reshape(k, size)
            n_node, s_node = n_all[able], s_all[able]
            # A split behind an empty bin equals the one before it, so only bins with rows are tried.
            place = np.flatnonzero(n_left)
            # Running sums go on from feature to feature, each of which holds the whole node.
            n_left, s_left = (np.cumsum(x, 1, out=x).ravel() for x in (n_left, s_left))
            own = place // slots
            where = place - own * slots
            n_here, s_here = n_node[own], s_node[own]
            n_left, s_left = n_left[place] - n_here * owner[where], s_left[place] - s_here * owner[where]
            n_right, s_right = n_here - n_left, s_here - s_left
            allowed = (n_left >= min_leaf) & (n_right >= min_leaf)
            if tried < features:
                allowed &= (rng.random((k, features)).argsort(1).argsort(1) < tried)[own, owner[where]]
            gain = np.where(allowed, s_left ** 2 / np.maximum(n_left, 1) + s_right ** 2 / np.maximum(n_right, 1), -1.0)
            if k:
                begin = np.searchsorted(own, np.arange(k))
                most = np.maximum.reduceat(gain, begin)
                top = np.flatnonzero(gain == most[own])
                top = top[np.searchsorted(own[top], np.arange(k))]      # the first of equal ones
                best[able], kept[able] = where[top], n_left[top] / n_node
                saved[able] = most - s_node ** 2 / n_node
                split[able] = most > s_node ** 2 / n_node * (1 + 1e-12) + 1e-12
        for ends, depth in zip(found, depths):
            if level <= depth:
                end = ~split if level < depth else slice(None)
                ends.append((value[end], first[end], last[end], share[end]))
        if not split.any():
            continue
        feature = owner[best[split]]
        if gains is not None:
            gains.append((feature, saved[split]))
        threshold, kept, k = best[split] - start[feature], kept[split], np.arange(split.sum())
        first, last, share = (np.repeat(x[split], 2, axis=0) for x in (first, last, share))
        last[2 * k, feature] = threshold
        first[2 * k + 1, feature] = threshold + 1
        share[2 * k, feature] *= kept
        share[2 * k + 1, feature] *= 1 - kept
        on = split[node]
        at, node = at[on], (split.cumsum() - 1)[node[on]]
        right = bins.ravel()[at * features + feature[node]] > threshold[node]
        waiting.append((level + 1, at, 2 * node + right, first, last, share))
    if leaves is not None:
        leaves += found[depths.index(deepest)]
    return np.array([spread(ends, shape).ravel() for ends in found])


def spread(leaves: list, shape: tuple[int, ...], unknown: bool = False) -> np.ndarray:
    """Sum of the values of the leaves that hold each cell.

    A value is added where its leaf begins and taken off where it ends, and running
    sums carry it over the cells between. With ``unknown``, each axis has one place more,
    where every leaf counts by its share of rows.
    """
    value, first, last, share = (np.concatenate(x) for x in zip(*leaves))
    at, leaf = np.zeros(len(value), np.int64), np.arange(len(value))
    for j, size in enumerate(shape):
        at, end = at * (size + unknown), last[:, j][leaf] + 1
        inner = end < size
        parts = [(at + first[:, j][leaf], value, leaf), ((at + end)[inner], -value[inner], leaf[inner])]
        if unknown:
            parts.append((at + size, value * share[leaf, j], leaf))
        at, value, leaf = (np.concatenate(x) for x in zip(*parts))
    full = [size + unknown for size in shape]
    out = np.bincount(at, value, math.prod(full)).reshape(full)
    for j, size in enumerate(shape):
        known = out[(slice(None),) * j + (slice(size),)]
        np.cumsum(known, axis=j, out=known)
    return out


def coalition_values(leaves: list, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of trees for every cell and every set of known features.

    Each axis has one place more than the feature has bins. It stands for
    an unknown value: all branches count there, by their share of rows.
    """
    return spread(leaves, shape, unknown=True)


def _over_trees(spark: SparkSession, cells: Cells, trees: int, min_leaf: int, max_features: str, seed: int,
                depths: list[int], make) -> np.ndarray:
    """Grow the trees in parallel tasks and add up ``make(tree number, predictions, leaves)``."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(cells)
    p = len(cells.features)
    tried = features_tried(max_features, p)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        bins = np.indices(own.shape).reshape(p, -1).T
        out = None
        for tree in (int(t) for batch in batches for t in batch["id"]):
            rng = np.random.default_rng([seed, tree])
            n, total = resample(own, rng)
            leaves: list = []
            made = make(tree, grow(bins, n, total, depths, min_leaf, tried, own.shape, rng, leaves), leaves)
            out = made if out is None else out + made
        if out is not None:
            yield pd.DataFrame({"total": [out.tobytes()]})

    tasks = min(trees, TREE_TASKS, max(1, spark.sparkContext.defaultParallelism))
    parts = spark.range(0, trees, 1, tasks).mapInPandas(run, "total binary").collect()
    shared.unpersist()
    return sum(np.frombuffer(r["total"]) for r in parts)


@dataclass
class CellForest:
    """A fitted forest: its mean prediction for every cell."""
    features: list[str]
    cuts: list[np.ndarray]
    grid: np.ndarray
    name: str = "rf"

    def values(self, x: np.ndarray) -> np.ndarray:
        """Predictions for rows of features, or whatever the grid holds for their cells."""
        return self.grid[tuple(np.searchsorted(c, x[:, j]) for j, c in enumerate(self.cuts))]

    def predict(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        model = self

        @F.pandas_udf("double")
        def look_up(*columns: pd.Series) -> pd.Series:
            return pd.Series(model.values(np.column_stack([c.to_numpy(float) for c in columns])))

        return df.withColumn("prediction", look_up(*[F.col(f).cast("double") for f in self.features]))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.features, [c.tolist() for c in self.cuts], self.grid.tobytes())
        spark.createDataFrame([row], "features array<string>, cuts array<array<double>>, grid binary") \
            .write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CellForest:
        row = spark.read.parquet(path).first()
        cuts = [np.array(c, float) for c in row["cuts"]]
        return cls(list(row["features"]), cuts, np.frombuffer(row["grid"]).reshape([len(c) + 1 for c in cuts]))


def fit_forests(df: DataFrame, features: list[str], label: str, parts: list[tuple[int, int | None]],
                min_leaf: int = 1, max_features: str = "all", seed: int = 52) -> list[CellForest]:
    """Fit forests that differ in their number of trees and depth (None: no limit) at the cost of the largest.

    A tree grown less deep has the same upper levels, so each tree is grown once and cut.
    """
    cells = gather_cells(df, features, label)
    depths = [UNLIMITED if depth is None else int(depth) for _, depth in parts]
    sizes = np.array([n for n, _ in parts])

    def counted(tree, found, leaves):
        return found * (tree < sizes)[:, None]

    total = _over_trees(df.sparkSession, cells, int(sizes.max()), min_leaf, max_features, seed, depths, counted)
    means = total.reshape(len(parts), -1) / sizes[:, None] + cells.centre
    return [CellForest(cells.features, cells.cuts, m.reshape(cells.shape)) for m in means]


def forest_attributions(df: DataFrame, features: list[str], label: str, n_trees: int, max_depth: int | None,
                        min_leaf: int, max_features: str, seed: int = 52) -> tuple[CellForest, float]:
    """Exact path-dependent Shapley values of the forest that ``fit_forests`` fits, and their base value.

    The grid of the first result holds an attribution per feature for every cell.
    """
    cells = gather_cells(df, features, label)
    shape, p = cells.shape, len(features)
    total = _over_trees(df.sparkSession, cells, n_trees, min_leaf, max_features, seed,
                        [UNLIMITED if max_depth is None else int(max_depth)],
                        lambda tree, found, leaves: coalition_values(leaves, shape))
    known = total.reshape([size + 1 for size in shape]) / n_trees
    grid = np.zeros((*shape, p))
    for i in range(p):
        for others in itertools.product([False, True], repeat=p - 1):
            size = sum(others)
            part = [*others[:i], True, *others[i:]]
            use = lambda s: known[tuple(slice(0, -1) if on else slice(-1, None) for on in s)]
            weight = math.factorial(size) * math.factorial(p - size - 1) / math.factorial(p)
            grid[..., i] += weight * (use(part) - use([*part[:i], False, *part[i + 1:]]))
    return CellForest(cells.features, cells.cuts, grid), float(known[(-1,) * p]) + cells.centre


def attribute(prepared: DataFrame, table: CellForest, base: float, keys: list[str]) -> DataFrame:
    """Long table (keys..., feature, value, shap, base_value) for every row."""
    ship_package(prepared.sparkSession)

    @F.pandas_udf("array<double>")
    def look_up(*columns: pd.Series) -> pd.Series:
        return pd.Series(list(table.values(np.column_stack([c.to_numpy(float) for c in columns]))))

    found = prepared.withColumn("_shap", look_up(*[F.col(f).cast("double") for f in table.features]))
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                               F.col("_shap")[j].alias("shap")) for j, f in enumerate(table.features)])
    return found.select(*keys, F.inline(cells)).withColumn("base_value", F.lit(base))
