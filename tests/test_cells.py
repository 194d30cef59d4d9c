import numpy as np
import pandas as pd

from tablelens.operators.cells import summarise
from tablelens.operators.cluster import silhouette, ward_hierarchy, ward_merges


def _exact(x, own):
    d = np.sqrt(((x[:, None, :] - x) ** 2).sum(2))
    s = np.zeros(len(x))
    for i, c in enumerate(own):
        if (own == c).sum() > 1:
            a = d[i, own == c].sum() / ((own == c).sum() - 1)
            b = min(d[i, own == o].mean() for o in set(own) - {c})
            s[i] = (b - a) / max(a, b)
    return {None: s.mean(), **{c: s[own == c].mean() for c in set(own.tolist())}}


def test_cells_keep_counts_means_and_spread(spark):
    # Made-up points in many partitions, with one extreme outlier.
    x = np.random.default_rng(1).normal(size=(5000, 3))
    x[17] = 1e7
    df = spark.createDataFrame(pd.DataFrame(x, columns=list("abc"))).repartition(7)
    cells = summarise(df, list("abc"), 64)
    n, mean = cells["n"].to_numpy(), cells[["m0", "m1", "m2"]].to_numpy()
    assert len(cells) == 64 and n.sum() == 5000
    assert cells[cells.m0 == 1e7].n.tolist() == [1]
    assert np.allclose(n @ mean / 5000, x.mean(0))
    near = mean[:, 0] < 1e6
    rest = np.delete(x, 17, 0)
    within = cells[["d0", "d1", "d2"]].to_numpy()[near].sum(0)
    assert np.allclose(within + n[near] @ (mean[near] - rest.mean(0)) ** 2, ((rest - rest.mean(0)) ** 2).sum(0))


def test_few_different_points_are_kept_exactly(spark):
    rows = [(0.1, 0.2), (0.3, 0.7), (1e-9, 5.0)] * 500 + [(None, 1.0)]
    cells = summarise(spark.createDataFrame(rows, "x double, y double").repartition(5), ["x", "y"], 8)
    assert sorted(zip(cells.m0, cells.m1, cells.n)) == [(1e-9, 5.0, 500), (0.1, 0.2, 500), (0.3, 0.7, 500)]
    assert not cells[["d0", "d1"]].to_numpy().any()


def test_silhouette_of_touching_clusters_with_extreme_outliers(spark):
    # Made-up points: three clusters that touch, and two rows far away.
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(c, 1, (1500, 2)) for c in ((0, 0), (2, 0), (0, 3))] + [[[1e5, 0], [0, -1e5]]])
    own = np.r_[np.repeat([0, 1, 2], 1500), 0, 2]
    df = spark.createDataFrame(pd.DataFrame({"x": x[:, 0], "y": x[:, 1], "c": own}))
    got = {r.c: r for r in silhouette(df, ["x", "y"], "c", cells=512).collect()}
    for c, s in _exact(x, own).items():
        assert abs(got[c].silhouette - s) < 0.01
    assert got[None].n_members == len(x) and got[0].n_members == 1501


def test_ward_hierarchy_of_few_points_is_exact_in_a_large_table(spark):
    points = np.array([[0.0], [1.0], [5.0], [7.0]])
    df = spark.createDataFrame([(float(p),) for p in points.ravel()] * 300, "x double")
    labelled, merges = ward_hierarchy(df, ["x"], k=2, leaves=4)
    assert {(r.x, r.cluster) for r in labelled.distinct().collect()} == {(0.0, 0), (1.0, 0), (5.0, 1), (7.0, 1)}
    assert np.allclose([m[2] for m in merges], [m[2] for m in ward_merges(points, np.full(4, 300))])
