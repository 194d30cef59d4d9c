"""Forests fitted to many overlapping samples of the same rows.

Cross-validation and learning curves fit a forest to dozens of samples. Here
all samples are prepared, binned and added up into cells together, in four
passes over the rows however many samples there are. Trees are then grown in
one task per sample and batch of trees. Errors are sums over cells too: a cell
holds the number, mean and spread of its labels, which is all that a squared
error needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import nan_to_null
from tablelens.operators.forest import (QUANTILE_ERROR, UNLIMITED, Cells, bin_cuts, bin_steps, features_tried, grow,
                                        resample)
from tablelens.operators.models import Preparation, fit_preparations
from tablelens.session import cut_lineage, ship_package

BATCH = 25              # fewest trees of a task, unless a forest has fewer


@dataclass
class SampleCells:
    """Rows of each sample added up by the bins of their features, once for training and once for testing rows.

    ``table`` has the columns sample, place, n, mean, spread, held_n, held_mean and held_spread.
    """
    table: DataFrame
    shapes: list[tuple[int, ...]]


def transform_samples(rows: DataFrame, preparations: list[Preparation]) -> tuple[DataFrame, list[str]]:
    """Prepare each row by the preparation that its column ``sample`` numbers, as ``Preparation.transform`` does.

    Returns the columns sample, held, y and the features, and the names of these. A
    feature is null for samples that don't have it, as those may know fewer levels.
    """
    numeric, categorical = preparations[0].numeric, preparations[0].categorical
    shown = [[[None, *p.encoder.levels[c]][-len(p.encoder.indicator_names(c)):] if p.encoder.levels[c] else []
              for c in categorical] for p in preparations]
    most = [max(len(own[k]) for own in shown) for k in range(len(categorical))]
    own = []
    for i, p in enumerate(preparations):
        at = [*numeric, *[(p.encoder.indicator_names(c) + [None] * most[k])[j] for k, c in enumerate(categorical)
                          for j in range(most[k])]]
        own.append((i, [p.fill[c] for c in numeric], [p.mean.get(f) for f in at], [p.std.get(f) for f in at], shown[i],
                    [p.encoder.levels[c] for c in categorical], [p.encoder.fill[c] for c in categorical]))
    known = rows.sparkSession.createDataFrame(own, "sample int, fill array<double>, mean array<double>, std array<double>, "
                                                   "shown array<array<string>>, levels array<array<string>>, usual array<string>")
    x = [F.coalesce(nan_to_null(c), F.col("fill")[k]) for k, c in enumerate(numeric)]
    for k, c in enumerate(categorical):
        value = F.when(F.array_contains(F.col("levels")[k], F.col(c).cast("string")), F.col(c).cast("string")).otherwise(
            F.col("usual")[k])
        x += [(value == F.get(F.col("shown")[k], F.lit(j))).cast("double") for j in range(most[k])]
    scaled = [F.when(F.col("std")[j] == 0, F.lit(0.0)).otherwise((v - F.col("mean")[j]) / F.col("std")[j]).alias(f"x{j}")
              for j, v in enumerate(x)]
    return rows.join(F.broadcast(known), "sample").select("sample", "held", "y", *scaled), [f"x{j}" for j in range(len(x))]


def gather_samples(rows: DataFrame, samples: list[tuple[Column, Column]], numeric: list[str], categorical: list[str],
                   label: str) -> SampleCells:
    """Add up ``samples``, each a condition for its training rows and one for its testing rows.

    A sample's preparation and bins are fitted to its training rows.
    """
    ship_package(rows.sparkSession)
    rows = rows.persist()
    preparations = fit_preparations(rows, [train for train, _ in samples], numeric, categorical)
    member = F.array_compact(F.array(*[F.when(train | held, F.struct(F.lit(i).alias("sample"), held.alias("held")))
                                       for i, (train, held) in enumerate(samples)]))
    every, names = transform_samples(
        rows.select(F.col(label).cast("double").alias("y"), *numeric, *categorical, F.inline(member)), preparations)
    found = every.where("not held").groupBy("sample").agg(*[
        F.percentile_approx(n, bin_steps(), round(1 / QUANTILE_ERROR)).alias(n) for n in names]).collect()
    used = [[j for j, n in enumerate(names) if r[n]] for r in sorted(found, key=lambda r: r["sample"])]
    cuts = [bin_cuts([r[names[j]] for j in used[r["sample"]]]) for r in sorted(found, key=lambda r: r["sample"])]
    shapes = [tuple(len(c) + 1 for c in own) for own in cuts]

    @F.pandas_udf("long")
    def place(sample: pd.Series, *columns: pd.Series) -> pd.Series:
        out = np.zeros(len(sample), np.int64)
        for i in sample.unique():
            at = np.flatnonzero(sample == i)
            out[at] = np.ravel_multi_index([np.searchsorted(c, columns[j].to_numpy()[at])
                                            for c, j in zip(cuts[i], used[i])], shapes[i])
        return pd.Series(out)

    train, held = F.when(~F.col("held"), F.col("y")), F.when(F.col("held"), F.col("y"))
    table = cut_lineage(every.select("sample", "held", "y", place("sample", *names).alias("place"))
                        .groupBy("sample", "place").agg(
        F.count(train).alias("n"), F.avg(train).alias("mean"), F.stddev_pop(train).alias("spread"),
        F.count(held).alias("held_n"), F.avg(held).alias("held_mean"), F.stddev_pop(held).alias("held_spread")))
    rows.unpersist()
    return SampleCells(table, shapes)


def forest_errors(cells: SampleCells, samples: list[int], parts: list[tuple[int, int | None]], min_leaf: int = 1,
                  max_features: str = "all", seed: int = 52) -> list[list[tuple[float, float]]]:
    """RMSE on training and on testing rows of forests fitted to each of ``samples``, for each of ``parts``.

    Parts are numbers of trees and depths, and the forests those of ``forest.fit_forests``.
    """
    spark = cells.table.sparkSession
    shapes = cells.shapes
    depths = [UNLIMITED if depth is None else int(depth) for _, depth in parts]
    sizes = np.array([n for n, _ in parts])
    trees = int(sizes.max())
    batches = max(1, min(trees // BATCH, math.ceil(4 * spark.sparkContext.defaultParallelism / len(samples))))
    ends = [trees * i // batches for i in range(batches + 1)]
    tasks = [(s, b * len(samples) + i, ends[b], ends[b + 1]) for i, s in enumerate(samples) for b in range(batches)]
    totals = [f"t{i}" for i in range(len(parts))]

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        sample, first, last = (int(own[c].iloc[0]) for c in ("sample", "first", "last"))
        shape, at, n = shapes[sample], own["place"].to_numpy(), own["n"].to_numpy()
        bins = np.column_stack(np.unravel_index(at, shape))
        mean, spread = own["mean"].fillna(0.0).to_numpy(), own["spread"].fillna(0.0).to_numpy()
        centre = float(np.average(mean, weights=n))
        filled = Cells([], [], n, np.where(n > 0, mean - centre, 0.0), spread, centre)
        total = np.zeros((len(parts), len(at)))
        for tree in range(first, last):
            rng = np.random.default_rng([seed, tree])
            drawn, labels = resample(filled, rng)
            grown = grow(bins, drawn, labels, depths, min_leaf, features_tried(max_features, len(shape)), shape, rng)
            total += (grown[:, at] + centre) * (tree < sizes)[:, None]
        return pd.DataFrame({"sample": sample, "place": at, **dict(zip(totals, total))})

    wanted = spark.createDataFrame(tasks, "sample int, task int, first int, last int")
    # One partition per task: there are few rows, but each task works on them for seconds.
    dealt = cells.table.join(F.broadcast(wanted), "sample").repartitionByRange(len(tasks), "task")
    grown = dealt.groupBy("task").applyInPandas(fit, "sample int, place long, " + ", ".join(f"{t} double" for t in totals))
    forest = grown.groupBy("sample", "place").agg(*[(F.sum(t) / int(n)).alias(t) for t, n in zip(totals, sizes)])

    def rmse(total: str, role: str) -> Column:
        off = F.col(f"{role}spread") ** 2 + (F.col(f"{role}mean") - F.col(total)) ** 2
        return F.sqrt(F.sum(F.col(f"{role}n") * off) / F.sum(f"{role}n"))

    errors = cells.table.join(forest, ["sample", "place"]).groupBy("sample").agg(
        *[rmse(t, role).alias(f"{role}{t}") for t in totals for role in ("", "held_")])
    found = {r["sample"]: [(r[t], r[f"held_{t}"]) for t in totals] for r in errors.collect()}
    return [found[s] for s in samples]
