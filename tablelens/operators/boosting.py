"""Boosted trees for many parameter settings at once.

A search over boosted trees needs hundreds of fits of the same rows. Trees
split on histogram bins, so rows whose features fall in the same bins are
alike to them: Spark adds such rows up into cells once, and each setting is
then fitted in a task of its own over the cells. The cells are bounded by
the bins, not by the rows. A single fit works the same way. For many features
use ``models.fit_boosted``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.forest import UNLIMITED, CellForest, gather_cells, grow
from tablelens.operators.relational import join_lookup
from tablelens.session import cut_lineage, ship_package

BINS = 32
#: Bins of a single fit, which only holds cells with rows while it grows a tree.
FINE_BINS = 64
#: Five features in 32 bins, two of them flags, give at most 131,072 cells.
MAX_CELLS = 500_000
#: Levels of a tree without a depth limit; it has up to 63 splits then.
FREE_DEPTH = 6


def grow_tree(bins: np.ndarray, weight: np.ndarray, total: np.ndarray, depth: int, min_leaf: float,
              n_bins: int) -> np.ndarray:
    """Fit a least-squares tree to cells; returns each cell's leaf value.

    ``bins`` is cells x features, ``weight`` the rows of each cell and
    ``total`` the sum of their targets. Cells of weight 0 are only predicted.
    """
    cells, features = bins.shape
    slots = features * n_bins
    column = bins + n_bins * np.arange(features)
    node = np.zeros(cells, np.int64)
    for level in range(depth):
        nodes = 1 << level
        at = (node[:, None] * slots + column).ravel()
        shape = (nodes, features, n_bins)
        n_left = np.bincount(at, np.repeat(weight, features), nodes * slots).reshape(shape).cumsum(2)
        s_left = np.bincount(at, np.repeat(total, features), nodes * slots).reshape(shape).cumsum(2)
        n, s = n_left[:, :, -1:], s_left[:, :, -1:]
        n_right, s_right = n - n_left, s - s_left
        allowed = (n_left >= min_leaf) & (n_right >= min_leaf)
        gain = np.where(allowed, s_left ** 2 / np.maximum(n_left, 1) + s_right ** 2 / np.maximum(n_right, 1)
                        - s ** 2 / np.maximum(n, 1), 0.0).reshape(nodes, slots)
        best = gain.argmax(1)
        split = gain[np.arange(nodes), best] > 1e-12
        if not split.any():
            break
        feature, threshold = best // n_bins, best % n_bins
        right = split[node] & (bins[np.arange(cells), feature[node]] > threshold[node])
        node = 2 * node + right
    n = np.bincount(node, weight)
    return (np.bincount(node, total) / np.maximum(n, 1))[node]


def boost(bins: np.ndarray, weight: np.ndarray, total: np.ndarray, stops: list[int], learning_rate: float,
          max_depth: int, min_leaf: int, subsample: float, seed: int, n_bins: int) -> Iterator[np.ndarray]:
    """Boost cells and yield every cell's prediction after each number of trees in ``stops``.

    ``subsample`` draws how many of a cell's rows a tree sees; they count with the cell's mean.
    """
    rng = np.random.default_rng(seed)
    mean = total / np.maximum(weight, 1)
    predicted = np.full(len(bins), total.sum() / weight.sum())
    depth = FREE_DEPTH if max_depth < 0 else max_depth
    for i in range(1, max(stops) + 1):
        seen = rng.binomial(weight, subsample) if subsample < 1 else weight
        predicted = predicted + learning_rate * grow_tree(
            bins, seen.astype(float), seen * (mean - predicted), depth, min_leaf, n_bins)
        if i in stops:
            yield predicted


def boosted_predictions(rows: DataFrame, features: list[str], label: str, held_out: str,
                        settings: list[dict], *, n_bins: int = BINS, seed: int = 52) -> DataFrame:
    """Fit each of ``settings`` to the rows where ``held_out`` is false and predict the others.

    A setting has ``n_iter, learning_rate, max_depth`` (negative: no limit),
    ``min_leaf`` and ``subsample``. Settings that differ in ``n_iter`` alone
    share one run. Returns the held-out rows with ``boosted``, a map from a
    setting's number to its prediction. Features are numbers without nulls.
    """
    spark = rows.sparkSession
    ship_package(spark)
    cuts = rows.approxQuantile(features, [i / n_bins for i in range(1, n_bins)], 0.001)
    bin_of = [F.size(F.filter(F.array(*[F.lit(v) for v in sorted(set(own))]), lambda v: v < F.col(f)))
              for f, own in zip(features, cuts)]
    binned = rows.withColumn("_bins", F.array(*bin_of))
    y = F.when(~F.col(held_out), F.col(label))
    cells = (binned.groupBy("_bins").agg(F.count(y).alias("n"), F.coalesce(F.sum(y), F.lit(0.0)).alias("s"),
                                         F.max(held_out).alias("asked")).limit(MAX_CELLS + 1).toPandas())
    if len(cells) > MAX_CELLS:
        raise ValueError(f"the features fill more than {MAX_CELLS} cells; use fewer bins")
    cells = cells.assign(key=[tuple(b) for b in cells["_bins"]]).sort_values("key")  # the same order in every run
    shared = spark.sparkContext.broadcast((np.array(cells["key"].tolist(), np.int64), cells["n"].to_numpy(np.int64),
                                           cells["s"].to_numpy(float), cells["asked"].to_numpy(bool)))
    runs: dict[str, dict[int, list[int]]] = {}
    for number, setting in enumerate(settings):
        rest = json.dumps({k: v for k, v in setting.items() if k != "n_iter"}, sort_keys=True)
        runs.setdefault(rest, {}).setdefault(int(setting["n_iter"]), []).append(number)
    tasks = spark.createDataFrame([(i, rest, json.dumps(stops)) for i, (rest, stops) in enumerate(runs.items())],
                                  "run int, setting string, stops string").repartition(len(runs), "run")

    def fit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, n, s, asked = shared.value
        for batch in batches:
            for setting, stops in zip(batch["setting"], batch["stops"]):
                numbers = {int(k): v for k, v in json.loads(stops).items()}
                found = boost(bins, n, s, sorted(numbers), seed=seed, n_bins=n_bins, **json.loads(setting))
                for stop, predicted in zip(sorted(numbers), found):
                    for number in numbers[stop]:
                        yield pd.DataFrame({"_bins": list(bins[asked]), "setting": number,
                                            "prediction": predicted[asked]})

    by_cell = (tasks.mapInPandas(fit, "_bins array<int>, setting int, prediction double").groupBy("_bins")
               .agg(F.map_from_entries(F.collect_list(F.struct("setting", "prediction"))).alias("boosted")))
    return join_lookup(binned.where(held_out), cut_lineage(by_cell), "_bins").drop("_bins")


@dataclass
class BoostingHistory:
    """What boosting did: the training RMSE after each tree, and (feature, mean gain, splits) of each used feature.

    A gain is the squared error that a split saves over all rows.
    """
    losses: list[float]
    gains: list[tuple[str, float, int]]


def boost_cells(df: DataFrame, features: list[str], label: str, n_iter: int = 100, learning_rate: float = 0.1,
                max_depth: int = 5, min_leaf: int = 1, subsample: float = 1.0, seed: int = 52,
                first_rate: float | None = None) -> tuple[CellForest, BoostingHistory]:
    """Boosted trees from one pass over the rows, however many trees: a table with a prediction per cell.

    The first tree counts by ``first_rate``, if given, instead of ``learning_rate``.
    """
    spark = df.sparkSession
    cells = gather_cells(df, features, label, FINE_BINS)
    depth = UNLIMITED if max_depth is None or max_depth < 0 else max_depth
    rates = [learning_rate if first_rate is None else first_rate] + [learning_rate] * (n_iter - 1)
    shared = spark.sparkContext.broadcast(cells)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        bins = np.indices(own.shape).reshape(len(own.shape), -1).T
        for batch in batches:
            for _ in batch["id"]:
                rng, found = np.random.default_rng(seed), np.zeros(len(bins))
                losses, gains = [], [(np.zeros(0, np.int64), np.zeros(0))]
                for rate in rates:
                    seen = rng.binomial(own.n, subsample) if subsample < 1 else own.n
                    tree, = grow(bins, seen, seen * (own.mean - found), [depth], min_leaf, len(features), own.shape, rng,
                                 gains=gains)
                    found += rate * tree
                    losses.append(float(np.sqrt(own.n @ (own.spread ** 2 + (own.mean - found) ** 2) / own.n.sum())))
                feature, gain = (np.concatenate(x) for x in zip(*gains))
                yield pd.DataFrame({"grid": [found.tobytes()], "losses": [losses],
                                    "splits": [np.bincount(feature, minlength=len(features))],
                                    "gains": [np.bincount(feature, gain, len(features))]})

    row = spark.range(0, 1, 1, 1).mapInPandas(
        run, "grid binary, losses array<double>, splits array<long>, gains array<double>").first()
    shared.unpersist()
    grid = np.frombuffer(row["grid"]) + cells.centre
    used = [(f, gain / n, n) for f, gain, n in zip(features, row["gains"], row["splits"]) if n]
    return CellForest(cells.features, cells.cuts, grid.reshape(cells.shape), "gbt"), BoostingHistory(row["losses"], used)


def fit_boosted_cells(df: DataFrame, features: list[str], label: str, **params) -> CellForest:
    """The model that ``boost_cells`` fits."""
    return boost_cells(df, features, label, **params)[0]
