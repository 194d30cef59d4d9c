"""Fitted tree ensembles as tables: node tables, split gains and exact
path-dependent tree Shapley values.

An MLlib tree model is saved to shared storage and its node table
(``<path>/data``) read back as a DataFrame; that table is model-sized
and becomes the broadcast state of the scoring tasks.

Shapley values use the per-leaf form of path-dependent TreeSHAP. For a
leaf with value v and, for every feature j, z_j = product of cover
ratios of the splits on j along the path and o_j = 1 when the row
satisfies all those splits (both 1 for features not on the path),

    phi_i += v * (o_i - z_i) * integral_0^1 prod_{j != i} (z_j + t (o_j - z_j)) dt.

The integrand is a polynomial of degree < p, so Gauss-Legendre with
ceil(p / 2) nodes is exact. Splits on one feature along a path intersect
to an interval, so o_j is an interval test, vectorised over rows and
leaves of a tree at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.session import ship_package


def node_table(spark: SparkSession, model, path: str) -> pd.DataFrame:
    """Save ``model`` and return its nodes (tree, id, children, split, cover, gain)."""
    model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        nd = data.select("treeID", "nodeData.*")
    else:
        nd = data.select(F.lit(0).alias("treeID"), "*")
    cols = nd.select("treeID", "id", "prediction", "rawCount", "gain", "leftChild", "rightChild",
                     F.col("split.featureIndex").alias("feature"),
                     F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
                     F.col("split.numCategories").alias("ncat"))
    pdf = cols.toArrow().to_pandas()   # model-sized: one row per tree node
    if ((pdf["leftChild"] >= 0) & (pdf["ncat"] != -1)).any():
        raise ValueError("categorical splits are not supported; assemble numeric features")
    weights = getattr(model, "treeWeights", [1.0])  # a single tree has none
    pdf["weight"] = np.array(weights, float)[pdf["treeID"]]
    return pdf


def tree_arrays(nodes: pd.DataFrame) -> list[dict]:
    """Per tree: its nodes as arrays. Node ids count from 0, so they are places in the arrays."""
    names = {"feature": "feature", "threshold": "threshold", "left": "leftChild", "right": "rightChild",
             "value": "prediction", "cover": "rawCount"}
    return [{**{k: t[c].to_numpy() for k, c in names.items()}, "weight": float(t["weight"].iloc[0])}
            for _, t in nodes.sort_values(["treeID", "id"]).groupby("treeID")]


def leaf_arrays(nodes: pd.DataFrame, n_features: int) -> list[dict]:
    """Per tree: leaf values, intervals (lo, hi] per feature and cover products z."""
    trees = []
    for tree in tree_arrays(nodes):
        cover, values, lo, hi, z = tree["cover"], [], [], [], []
        stack = [(0, np.full(n_features, -np.inf), np.full(n_features, np.inf), np.ones(n_features))]
        while stack:
            at, low, high, ratio = stack.pop()
            if tree["left"][at] < 0:
                values.append(tree["value"][at])
                lo.append(low)
                hi.append(high)
                z.append(ratio)
                continue
            j, thr = tree["feature"][at], tree["threshold"][at]
            for child, left in ((tree["left"][at], True), (tree["right"][at], False)):
                cl, ch, cz = low.copy(), high.copy(), ratio.copy()
                if left:
                    ch[j] = min(ch[j], thr)
                else:
                    cl[j] = max(cl[j], thr)
                cz[j] *= cover[child] / cover[at] if cover[at] else 0.0
                stack.append((child, cl, ch, cz))
        trees.append({"v": np.array(values), "lo": np.array(lo), "hi": np.array(hi),
                      "z": np.array(z), "w": tree["weight"], "cover": cover[0]})
    return trees


def shap_batch(x: np.ndarray, trees: list[dict]) -> tuple[np.ndarray, float]:
    """Attributions (rows x features) averaged over trees, and the base value."""
    n, p = x.shape
    m = max(1, math.ceil(p / 2))
    nodes, weights = np.polynomial.legendre.leggauss(m)
    t = (nodes + 1) / 2
    wq = weights / 2
    phi = np.zeros((n, p))
    base = 0.0
    total_w = sum(tr["w"] for tr in trees)
    for tr in trees:
        v, lo, hi, z = tr["v"], tr["lo"], tr["hi"], tr["z"]
        base += tr["w"] * float((v * z.prod(axis=1)).sum())
        for r0 in range(0, n, 256):
            xb = x[r0:r0 + 256]
            o = ((xb[:, None, :] > lo[None]) & (xb[:, None, :] <= hi[None])).astype(float)
            diff = o - z[None]                                  # rows x leaves x p
            acc = np.zeros_like(diff)
            for tq, wt in zip(t, wq):
                fac = z[None] + tq * diff
                prod = fac.prod(axis=2, keepdims=True)
                acc += wt * prod / fac
            phi[r0:r0 + 256] += tr["w"] * np.einsum("l,rlp->rp", v, diff * acc)
    return phi / total_w, base / total_w


def partial_forest_predictions(held: DataFrame, nodes: pd.DataFrame, features: list[str],
                               parts: list[tuple[int, int | None]]) -> DataFrame:
    """Append ``predictions``: those of smaller forests that a fitted forest contains.

    A part (n, depth) is the mean of the first n trees, cut below ``depth``
    levels (None: uncut). Growing a tree less deep gives the same upper
    levels, and each inner node knows the mean of its rows, so one large
    forest answers for all smaller ones.
    """
    ship_package(held.sparkSession)
    nodes = nodes.sort_values(["treeID", "id"])
    sizes = nodes.groupby("treeID").size().to_numpy()
    roots = np.r_[0, np.cumsum(sizes)[:-1]]
    first = np.repeat(roots, sizes)
    feature, threshold, value = (nodes[c].to_numpy() for c in ("feature", "threshold", "prediction"))
    leaf = nodes["leftChild"].to_numpy() < 0
    itself = np.arange(len(nodes))
    left = np.where(leaf, itself, first + nodes["leftChild"].to_numpy())
    right = np.where(leaf, itself, first + nodes["rightChild"].to_numpy())
    split = np.where(leaf, 0, feature).astype(int)

    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(float)
            rows = np.arange(len(x))[:, None]
            at, level = np.tile(roots, (len(x), 1)), 0
            found = [None] * len(parts)
            while True:
                done = leaf[at].all()
                for i, (n, depth) in enumerate(parts):
                    if found[i] is None and (done or level == depth):
                        found[i] = value[at[:, :n]].mean(axis=1)
                if done:
                    break
                at, level = np.where(x[rows, split[at]] <= threshold[at], left[at], right[at]), level + 1
            yield pdf.assign(predictions=list(np.column_stack(found)))

    schema = T.StructType([*held.schema.fields, T.StructField("predictions", T.ArrayType(T.DoubleType()))])
    return held.mapInPandas(run, schema)


def forest_tables(spark: SparkSession, model, path: str) -> dict:
    nodes = node_table(spark, model, path)
    n_features = model.numFeatures
    return {"trees": leaf_arrays(nodes, n_features), "n_features": n_features}


def tree_shap(prepared: DataFrame, tables: dict, features: list[str], keys: list[str]) -> DataFrame:
    """Long table (keys..., feature, value, shap, base_value) for every row."""
    ship_package(prepared.sparkSession)
    trees = tables["trees"]
    key_types = {f.name: f.dataType.simpleString() for f in prepared.schema.fields}

    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(float)
            phi, base = shap_batch(x, trees)
            out = {k: np.repeat(pdf[k].to_numpy(), len(features)) for k in keys}
            out["feature"] = np.tile(np.array(features, dtype=object), len(pdf))
            out["value"] = x.ravel()
            out["shap"] = phi.ravel()
            out["base_value"] = np.full(len(pdf) * len(features), base)
            yield pd.DataFrame(out)

    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + \
        ", feature string, value double, shap double, base_value double"
    # Attribution costs far more per row than moving the row, so spread the
    # rows over at least every core even when the input arrives in few partitions.
    rows = prepared.select(*keys, *features)
    spark = prepared.sparkSession
    n_parts = max(spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions())
    return rows.repartition(n_parts).mapInPandas(run, schema)


def gain_importance(spark: SparkSession, model, path: str) -> DataFrame:
    """Mean split gain per used feature of a boosted model, later trees rescaled.

    Gains are total squared-error reductions (gain x cover). Trees after
    the first fit twice the residual, so their gains are divided by four
    to put them on the first tree's scale.
    """
    nodes = node_table(spark, model.model, path)
    splits = nodes[nodes["leftChild"] >= 0].copy()
    splits["g"] = splits["gain"] * splits["rawCount"] / np.where(splits["treeID"] > 0, 4.0, 1.0)
    names = model.features
    agg = splits.groupby("feature").agg(gain=("g", "mean"), n_splits=("g", "size")).reset_index()
    rows = [(names[int(r.feature)], float(r.gain), int(r.n_splits)) for r in agg.itertuples()]
    return spark.createDataFrame(rows, "feature string, gain double, n_splits bigint")
