import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelens.operators import models as MD
from tablelens.operators.trees import forest_tables, node_table, shap_batch


def _frame(spark, n=300, p=3, seed=7):
    # Made-up regression rows for model tests.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    y = 3 * x[:, 0] - 2 * x[:, 1] + np.sin(3 * x[:, 2]) + rng.normal(scale=0.1, size=n)
    pdf = pd.DataFrame(x, columns=[f"f{i}" for i in range(p)])
    pdf["y"] = y
    pdf["k"] = np.arange(n)
    return spark.createDataFrame(pdf), pdf


def test_linear_fits_match_closed_forms(spark):
    df, pdf = _frame(spark)
    feats = ["f0", "f1", "f2"]
    x = pdf[feats].to_numpy()
    y = pdf["y"].to_numpy()
    xc, yc = x - x.mean(0), y - y.mean()
    ols = MD.fit_linear(df, feats, "y", "none")
    assert np.allclose(ols.coef, np.linalg.lstsq(xc, yc, rcond=None)[0], rtol=1e-9)
    ridge = MD.fit_linear(df, feats, "y", "ridge", alpha=5.0)
    assert np.allclose(ridge.coef, np.linalg.solve(xc.T @ xc + 5.0 * np.eye(3), xc.T @ yc))
    lasso = MD.fit_linear(df, feats, "y", "lasso", alpha=0.1)
    # Optimality (subgradient) conditions of the lasso objective.
    grad = xc.T @ (yc - xc @ lasso.coef) / len(y)
    for g, b in zip(grad, lasso.coef):
        assert (abs(g - 0.1 * np.sign(b)) < 1e-6) if b != 0 else abs(g) <= 0.1 + 1e-6


def test_knn_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    # Made-up points on a coarse grid so that distance ties occur.
    train = pd.DataFrame({"a": rng.integers(0, 4, 120).astype(float),
                          "b": rng.integers(0, 4, 120).astype(float),
                          "y": rng.normal(size=120), "sid": np.arange(120) % 7,
                          "day": np.arange(120)})
    query = pd.DataFrame({"a": rng.integers(0, 4, 30).astype(float),
                          "b": rng.integers(0, 4, 30).astype(float), "q": np.arange(30)})
    model = MD.fit_knn(spark.createDataFrame(train), ["a", "b"], "y", ["sid", "day"], k=5)
    model.block_rows = 25
    got = {r.q: r.prediction for r in model.predict(spark.createDataFrame(query)).collect()}
    for _, row in query.iterrows():
        d = (train["a"] - row.a) ** 2 + (train["b"] - row.b) ** 2
        order = train.assign(d=d).sort_values(["d", "sid", "day"]).head(5)
        assert got[row.q] == pytest.approx(order["y"].mean(), rel=1e-12)


def _path_dependent_value(nodes, x, subset):
    by_id = nodes.set_index("id")

    def walk(nid):
        node = by_id.loc[nid]
        if node["leftChild"] < 0:
            return node["prediction"]
        j = int(node["feature"])
        left, right = int(node["leftChild"]), int(node["rightChild"])
        if j in subset:
            return walk(left if x[j] <= node["threshold"] else right)
        cl, cr = by_id.loc[left, "rawCount"], by_id.loc[right, "rawCount"]
        return (cl * walk(left) + cr * walk(right)) / (cl + cr)
    return walk(int(nodes["id"].min()))


def test_tree_shap_matches_brute_force_shapley(spark, tmp_path):
    df, pdf = _frame(spark, n=200)
    feats = ["f0", "f1", "f2"]
    model = MD.fit_forest(df, feats, "y", n_trees=3, max_depth=4, min_leaf=5)
    tables = forest_tables(spark, model.model, str(tmp_path / "forest"))
    nodes = node_table(spark, model.model, str(tmp_path / "forest2"))
    x = pdf[feats].to_numpy()[:12]
    phi, base = shap_batch(x, tables["trees"])
    p = len(feats)
    for r in range(len(x)):
        exact = np.zeros(p)
        for t, tn in nodes.groupby("treeID"):
            for i in range(p):
                others = [j for j in range(p) if j != i]
                for size in range(p):
                    for s in itertools.combinations(others, size):
                        w = math.factorial(size) * math.factorial(p - size - 1) / math.factorial(p)
                        exact[i] += w * (_path_dependent_value(tn, x[r], set(s) | {i})
                                         - _path_dependent_value(tn, x[r], set(s)))
        exact /= nodes["treeID"].nunique()
        assert np.allclose(phi[r], exact, rtol=1e-9, atol=1e-9)
    pred = model.predict(spark.createDataFrame(pdf.head(12))).select("prediction").collect()
    assert np.allclose(base + phi.sum(1), [q.prediction for q in pred], rtol=1e-9)


def test_svr_beats_linear_on_nonlinear_rows(spark):
    df, _ = _frame(spark, n=600)
    # Made-up strongly non-linear target.
    df = df.withColumn("y", F.sin(2 * F.col("f0")) * 3 + F.col("f1") ** 2)
    feats = ["f0", "f1", "f2"]
    svr = MD.fit_svr(df, feats, "y", c=10.0, epsilon=0.05)
    lin = MD.fit_linear(df, feats, "y", "none")

    def rmse(m):
        e = m.predict(df).select(((F.col("y") - F.col("prediction")) ** 2).alias("e"))
        return math.sqrt(e.agg(F.avg("e")).first()[0])
    assert rmse(svr) < 0.7 * rmse(lin)
