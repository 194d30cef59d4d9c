"""Forests over cells of binned rows."""

import itertools
import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators.forest import (CellForest, Cells, attribute, coalition_values, fit_forests,
                                        forest_attributions, grow, resample)


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows with a known curve and a rare flag.
    df = spark.range(3000).select("id", (F.rand(1) * 6).alias("x"), (F.rand(2) * 4).alias("z"),
                                  (F.rand(3) < 0.02).cast("int").alias("flag"))
    return df.withColumn("y", F.sin("x") * 10 + F.col("z") + F.col("flag") * 50).cache()


def test_smaller_forests_are_read_from_the_largest(spark, rows, tmp_path):
    features = ["x", "z", "flag"]
    large, small, flat = fit_forests(rows, features, "y", [(20, None), (5, 4), (20, 0)], min_leaf=2)
    alone, = fit_forests(rows, features, "y", [(5, 4)], min_leaf=2)
    assert np.allclose(small.grid, alone.grid)
    assert np.ptp(flat.grid) == pytest.approx(0, abs=1e-9)
    error = large.predict(rows).agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0]
    assert error < 1
    large.save(spark, str(tmp_path / "forest"))
    assert (CellForest.load(spark, str(tmp_path / "forest")).grid == large.grid).all()


def test_attributions_are_shapley_values_of_the_tree_game(rows):
    features = ["x", "z", "flag"]
    args = {"n_trees": 3, "max_depth": 4, "min_leaf": 5, "max_features": "all"}
    table, base = forest_attributions(rows, features, "y", **args)
    forest, = fit_forests(rows, features, "y", [(3, 4)], min_leaf=5)
    assert np.allclose(table.grid.sum(-1) + base, forest.grid)
    out = attribute(rows.limit(50), table, base, ["id"])
    assert out.count() == 150 and out.where("shap is null").isEmpty()


def test_attributions_match_every_order_of_features():
    # A made-up tree: x <= 0 gives 1 (half of the rows), else z <= 0 gives 3 (a quarter of those) or 7.
    leaves = [(np.array([1.0, 3.0, 7.0]), np.array([[0, 0], [1, 0], [1, 1]]), np.array([[0, 1], [1, 0], [1, 1]]),
               np.array([[0.5, 1.0], [0.5, 0.25], [0.5, 0.75]]))]
    known = coalition_values(leaves, (2, 2))
    assert known[:2, :2].tolist() == [[1, 1], [3, 7]]
    assert known[2].tolist() == [2.0, 4.0, 3.5] and known[:, 2].tolist() == [1.0, 6.0, 3.5]


def test_a_tree_tells_cells_apart_and_respects_leaf_size():
    bins = np.array(list(itertools.product(range(2), range(3))))
    n, total = np.array([4, 4, 4, 4, 4, 1]), np.array([4.0, 4, 4, 20, 20, 9])
    rng = np.random.default_rng(1)
    free, = grow(bins, n, total, [30], 1, 2, (2, 3), rng)
    assert free.tolist() == [1, 1, 1, 5, 5, 9]
    held, = grow(bins, n, total, [30], 4, 2, (2, 3), rng)
    assert held[5] == pytest.approx(29 / 5)


def traced_peak(job) -> float:
    """Most memory that ``job`` holds at once, in MB."""
    tracemalloc.start()
    try:
        job()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_growing_works_on_cells_with_rows_only():
    shape = (100, 100, 100)
    bins = np.indices(shape).reshape(3, -1).T
    n = np.zeros(len(bins), np.int64)
    n[::50_000] = 1
    total = n * np.arange(len(bins), dtype=float)
    rng = np.random.default_rng(3)
    assert traced_peak(lambda: grow(bins, n, total, [30], 1, 3, shape, rng)) < 40


def test_coalitions_of_many_leaves_need_one_table():
    # Made-up leaves: single cells of a grid with room for three measurements and two flags.
    shape = (32, 32, 32, 2, 2)
    at = np.random.default_rng(4).integers(0, shape, (4000, 5))
    leaves = [(np.ones(4000), at, at, np.full((4000, 5), 0.5))]
    assert traced_peak(lambda: coalition_values(leaves, shape)) < 200


def test_resampling_keeps_mean_and_variance():
    cells = Cells(["x"], [np.array([0.0])], np.array([50, 1]), np.array([3.0, 7.0]), np.array([2.0, 0.0]), 0.0)
    rng = np.random.default_rng(2)
    drawn = np.array([resample(cells, rng)[1] for _ in range(20000)])
    assert drawn.mean(0) == pytest.approx([150, 7], rel=0.02)
    assert drawn[:, 0].std() == pytest.approx(math.sqrt(50 * (9 + 4)), rel=0.03)
    assert set(drawn[:, 1] % 7) == {0.0}
