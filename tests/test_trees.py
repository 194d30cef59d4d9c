"""Smaller forests read from a large one, and saved search results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators.models import fit_forest
from tablelens.operators.trees import node_table, partial_forest_predictions
from tablelens.plans import store_sales as SS
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def rows(spark):
    x = np.random.default_rng(2).normal(size=(300, 2))
    y = np.sin(3 * x[:, 0]) + x[:, 1] ** 2
    return spark.createDataFrame([(int(i), float(a), float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))],
                                 "id long, a double, b double, y double")


def test_parts_of_a_forest(spark, rows, tmp_path):
    model = fit_forest(rows, ["a", "b"], "y", n_trees=6, max_depth=None, min_leaf=3)
    nodes = node_table(spark, model.model, str(tmp_path / "forest"))
    parts = [(6, None), (2, None), (3, 0), (6, 2)]
    got = {r.id: r.predictions for r in partial_forest_predictions(rows, nodes, ["a", "b"], parts).collect()}
    whole = {r.id: r.prediction for r in model.predict(rows).collect()}

    def walk(tree, x, depth):
        t, at, level = nodes[nodes.treeID == tree].set_index("id"), 0, 0
        while t.leftChild[at] >= 0 and level != depth:
            at = t.leftChild[at] if x[int(t.feature[at])] <= t.threshold[at] else t.rightChild[at]
            level += 1
        return t.prediction[at]

    for r in rows.where("id < 20").collect():
        assert got[r.id][0] == pytest.approx(whole[r.id])
        for i, (n, depth) in enumerate(parts):
            assert got[r.id][i] == pytest.approx(np.mean([walk(t, (r.a, r.b), depth) for t in range(n)]))


def test_an_interrupted_search_goes_on(spark):
    base, calls = data_dir("sf0.001"), []

    def job(name, fails=False):
        def run():
            calls.append(name)
            if fails:
                raise RuntimeError("stopped")
            return [float(len(name))]
        return run

    with pytest.raises(RuntimeError):
        SS.saved_scores(spark, base, "resumed", {"a": job("a"), "bb": job("bb", fails=True)})
    assert SS.saved_scores(spark, base, "resumed", {"a": job("a"), "bb": job("bb")}) == {"a": [1.0], "bb": [2.0]}
    assert calls.count("a") == 1


def test_grid_reads_all_settings_from_few_forests(spark, monkeypatch):
    monkeypatch.setattr(SS, "RF_GRID", {"n_trees": [3, 6], "max_depth": [None, 2], "min_leaf": [5], "max_features": ["all"]})
    monkeypatch.setitem(SS.MD.DEFAULTS, "rf", {"n_trees": 4, "max_depth": 3, "min_leaf": 1, "max_features": "all"})
    base = data_dir("sf0.001")
    monkeypatch.setattr(SS, "_MEMO", {})
    out = SS.store_sales_rf_grid_tune(spark, base).collect()
    assert [(r.n_trees, r.max_depth) for r in out] == [(4, 3), (3, None), (3, 2), (6, None), (6, 2)]
    assert sum(r.chosen for r in out) == 1
    best = min(out, key=lambda r: r.cv_rmse_mean)
    assert best.chosen and all(r.cv_rmse_std > 0 for r in out)
    # Five forests of three levels, scored fold by fold in the usual way, agree with the first row.
    folds = SS.experiment(spark, base).fold_scores(SS.fitter("rf"), list(range(SS.FOLDS)))
    assert out[0].cv_rmse_mean == pytest.approx(np.mean([f["rmse"] for f in folds]))
    spread = SS.experiment(spark, base).rows.agg(F.stddev_pop("sales")).first()[0]
    assert best.cv_rmse_mean < spread * 1.2
