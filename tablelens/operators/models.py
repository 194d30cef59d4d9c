"""Regression and classification models on Spark DataFrames.

* ``Preparation``: mean / mode imputation, 0/1 encoding of categorical
  columns and z-scoring, fitted on training rows only (two aggregates).
* Linear models (least squares, ridge, lasso, elastic net) are solved
  exactly from one aggregate of sufficient statistics (X^T X, X^T y);
  only the p x p system reaches the driver.
* Single trees use MLlib, and so do ``fit_forest`` and ``fit_boosted`` for many features.
* ``rf`` and ``gbt`` are grown over cells of binned rows (see ``forest`` and
  ``boosting``), each a table of one prediction per cell.
* ``knn`` averages the labels of the exact nearest training rows, which
  ``neighbours`` finds through boxes of space.
* ``svr`` approximates an RBF support-vector regression with random
  Fourier features and fits the epsilon-insensitive loss by damped
  Newton steps whose gradient and Hessian are summed over partitions.

Every fitted model exposes ``predict(df)`` that appends ``prediction``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor,
                                   RandomForestRegressor)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import nan_to_null
from tablelens.operators.boosting import fit_boosted_cells
from tablelens.operators.decompose import moment_matrix
from tablelens.operators.encode import MAX_LEVELS, Encoder, encoder_of, fit_encoder, level_counts
from tablelens.operators.forest import fit_forests
from tablelens.operators.neighbours import BOX_ROWS, nearest_rows
from tablelens.session import cut_lineage, ship_package

MAX_TREE_DEPTH = 30            # MLlib's cap; stands for "unlimited"
# Caching node ids saves re-walking deep trees on every level but costs a
# persisted, periodically checkpointed RDD per fit; worth it only for deep trees.
DEEP_TREE = 10
HESSIAN_ROWS = 128             # rows of a Hessian that are added up together


# ---------------------------------------------------------------- preparation

@dataclass
class Preparation:
    numeric: list[str]
    categorical: list[str]
    fill: dict[str, float]
    encoder: Encoder | None
    mean: dict[str, float]
    std: dict[str, float]
    features: list[str]

    def raw_columns(self) -> list[Column]:
        cols = [F.coalesce(nan_to_null(c), F.lit(self.fill[c])).alias(c) for c in self.numeric]
        if self.encoder is not None:
            cols += [e for c in self.categorical for e in self.encoder.columns(c)]
        return cols

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus the prepared feature columns."""
        enc = df.select(*keep, *self.raw_columns())
        out = []
        for f in self.features:
            s = self.std[f]
            x = F.col(f).cast("double")
            out.append((F.lit(0.0) if not s else (x - self.mean[f]) / s).alias(f))
        return enc.select(*keep, *out)


def fit_preparation(train: DataFrame, numeric: list[str], categorical: list[str]) -> Preparation:
    fill_row = train.agg(*[F.avg(nan_to_null(c)).alias(c) for c in numeric]).first()
    fill = {c: fill_row[c] for c in numeric}
    encoder = fit_encoder(train, categorical) if categorical else None
    features = list(numeric) + ([n for c in categorical for n in encoder.indicator_names(c)]
                                if encoder else [])
    tmp = Preparation(numeric, categorical, fill, encoder, {}, {}, features)
    enc = train.select(*tmp.raw_columns())
    row = enc.agg(*[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
                  *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features]
                  ).first()
    return Preparation(numeric, categorical, fill, encoder,
                       {f: row[f"m_{f}"] for f in features},
                       {f: row[f"s_{f}"] for f in features}, features)


def fit_preparations(rows: DataFrame, samples: list[Column], numeric: list[str],
                     categorical: list[str]) -> list[Preparation]:
    """What ``fit_preparation`` finds for the rows of each condition in ``samples``, from two aggregates in all.

    Filling gaps with the mean keeps a column's mean and its sum of squared deviations.
    """
    member = F.array_compact(F.array(*[F.when(s, F.lit(i)) for i, s in enumerate(samples)])).alias("_samples")
    rows = rows.select(*numeric, *categorical, member)
    stats = {r["_sample"]: r for r in rows.select(*numeric, F.explode("_samples").alias("_sample")).groupBy("_sample").agg(
        F.count(F.lit(1)).alias("_n"), *[f(nan_to_null(c)).alias(f"{name}_{c}") for c in numeric for name, f in
                                         (("n", F.count), ("m", F.avg), ("v", F.var_pop))]).collect()}
    # Rows of the same samples are counted together before the counts are dealt to each sample.
    counts = (level_counts(rows, categorical, ("_samples",)).select(F.explode("_samples").alias("_sample"), "field", "v", "n")
              .groupBy("_sample", "field", "v").agg(F.sum("n").alias("n"))
              .limit(len(samples) * (MAX_LEVELS * len(categorical) + 1)).collect()) if categorical else []
    out = []
    for i in range(len(samples)):
        own = stats[i]
        mean = {c: own[f"m_{c}"] for c in numeric}
        std = {c: math.sqrt(own[f"v_{c}"] * own[f"n_{c}"] / own["_n"]) for c in numeric}
        found = [r for r in counts if r["_sample"] == i]
        encoder = encoder_of(found, categorical) if categorical else None
        for c in categorical:
            got = {r["v"]: r["n"] for r in found if r["field"] == c}
            chosen = encoder.levels[c][1:] if len(got) == 2 else encoder.levels[c]
            for v, name in zip(chosen, encoder.indicator_names(c)):
                n = got[v] + (own["_n"] - sum(got.values()) if v == encoder.fill[c] else 0)
                mean[name], std[name] = n / own["_n"], math.sqrt(n * (own["_n"] - n)) / own["_n"]
        out.append(Preparation(numeric, categorical, {c: mean[c] for c in numeric}, encoder, mean, std, list(mean)))
    return out


# ---------------------------------------------------------------- fitted models

class Fitted:
    name = "model"
    features: list[str]

    def predict(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


@dataclass
class LinearModel(Fitted):
    features: list[str]
    intercept: float
    coef: np.ndarray
    name: str = "lr"

    def predict(self, df: DataFrame) -> DataFrame:
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coef):
            expr = expr + F.col(f) * float(b)
        return df.withColumn("prediction", expr)

    def values(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + x @ np.asarray(self.coef, float)


def _soft(x: float, t: float) -> float:
    return math.copysign(max(abs(x) - t, 0.0), x)


def fit_linear(df: DataFrame, features: list[str], label: str, penalty: str = "none",
               alpha: float = 1.0, l1_ratio: float = 0.5, tol: float = 1e-12,
               max_iter: int = 100_000) -> LinearModel:
    """Exact linear fit with an unpenalised intercept.

    none:  min ||y - Xb - c||^2
    ridge: min ||y - Xb - c||^2 + alpha ||b||^2
    lasso: min ||y - Xb - c||^2 / (2n) + alpha ||b||_1
    en:    min ||y - Xb - c||^2 / (2n) + alpha l1 ||b||_1 + alpha (1 - l1) ||b||^2 / 2
    """
    cols = list(features) + [label]
    n, sums, g = moment_matrix(df.select(*cols), cols)
    p = len(features)
    mean = sums / n
    c = g - n * np.outer(mean, mean)          # centred cross products
    sxx, sxy = c[:p, :p], c[:p, p]
    if penalty in ("none", "lr"):
        # On unit-variance features, so that redundant ones are recognised whatever their scale.
        unit = np.sqrt(np.diag(sxx))
        unit[unit == 0] = 1.0
        b = np.linalg.lstsq(sxx / np.outer(unit, unit), sxy / unit, rcond=1e-11)[0] / unit
    elif penalty == "ridge":
        b = np.linalg.solve(sxx + alpha * np.eye(p), sxy)
    elif penalty in ("lasso", "en"):
        l1 = alpha * (1.0 if penalty == "lasso" else l1_ratio)
        l2 = 0.0 if penalty == "lasso" else alpha * (1 - l1_ratio)
        gm, gy = sxx / n, sxy / n
        b = np.zeros(p)
        for _ in range(max_iter):
            delta = 0.0
            for j in range(p):
                if gm[j, j] == 0:
                    continue
                rho = gy[j] - gm[j] @ b + gm[j, j] * b[j]
                new = _soft(rho, l1) / (gm[j, j] + l2)
                delta = max(delta, abs(new - b[j]))
                b[j] = new
            if delta < tol * max(1.0, np.abs(b).max()):
                break
    else:
        raise ValueError(f"unknown penalty {penalty!r}")
    intercept = float(mean[p] - mean[:p] @ b)
    return LinearModel(list(features), intercept, b, penalty if penalty != "none" else "lr")


@dataclass
class MLlibModel(Fitted):
    features: list[str]
    model: object
    name: str

    def predict(self, df: DataFrame) -> DataFrame:
        vec = VectorAssembler(inputCols=self.features, outputCol="_features")
        out = self.model.transform(vec.transform(df))
        return out.drop("_features")


def _assemble(df: DataFrame, features: list[str], label: str) -> DataFrame:
    vec = VectorAssembler(inputCols=features, outputCol="_features")
    return vec.transform(df.select(*features, F.col(label).alias("_label")))


def fit_tree(df, features, label, max_depth=5, seed=52, max_bins=256) -> MLlibModel:
    est = DecisionTreeRegressor(featuresCol="_features", labelCol="_label", maxDepth=max_depth,
                                maxBins=max_bins, seed=seed)
    return MLlibModel(list(features), est.fit(_assemble(df, features, label)), "dt")


def fit_forest(df, features, label, n_trees=100, max_depth=12, min_leaf=1,
               max_features="all", seed=52, max_bins=32) -> MLlibModel:
    depth = MAX_TREE_DEPTH if max_depth is None else int(max_depth)
    est = RandomForestRegressor(
        featuresCol="_features", labelCol="_label", numTrees=int(n_trees), maxDepth=depth,
        minInstancesPerNode=int(min_leaf), featureSubsetStrategy=max_features, seed=seed,
        maxBins=max_bins, maxMemoryInMB=256, cacheNodeIds=depth > DEEP_TREE, subsamplingRate=1.0,
        bootstrap=True)
    return MLlibModel(list(features), est.fit(_assemble(df, features, label)), "rf")


def fit_boosted(df, features, label, n_iter=100, learning_rate=0.1, max_depth=5,
                min_leaf=1, subsample=1.0, seed=52, max_bins=256) -> MLlibModel:
    """Boosted trees. MLlib fits each tree to twice the residual, so the
    step size is half the usual learning rate."""
    depth = MAX_TREE_DEPTH if max_depth is None or max_depth < 0 else int(max_depth)
    est = GBTRegressor(featuresCol="_features", labelCol="_label", maxIter=int(n_iter),
                       stepSize=float(learning_rate) / 2, maxDepth=depth,
                       minInstancesPerNode=int(min_leaf), subsamplingRate=float(subsample),
                       seed=seed, maxBins=max_bins, maxMemoryInMB=512,
                       cacheNodeIds=depth > DEEP_TREE)
    return MLlibModel(list(features), est.fit(_assemble(df, features, label)), "gbt")


@dataclass
class LogisticModel(Fitted):
    features: list[str]
    model: object
    name: str = "logistic"

    def predict(self, df: DataFrame) -> DataFrame:
        from pyspark.ml.functions import vector_to_array
        vec = VectorAssembler(inputCols=self.features, outputCol="_features")
        out = self.model.transform(vec.transform(df))
        return (out.withColumn("probability", vector_to_array("probability")[1])
                .withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
                .drop("_features", "rawPrediction"))


def fit_logistic(df, features, label, reg=0.0, max_iter=200) -> LogisticModel:
    est = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg,
                             maxIter=max_iter, standardization=False)
    return LogisticModel(list(features), est.fit(_assemble(df, features, label)))


# ---------------------------------------------------------------- k nearest neighbours

@dataclass
class KnnModel(Fitted):
    features: list[str]
    train: DataFrame           # prepared training rows: features, label, tie keys
    label: str
    tie_keys: list[str]
    k: int = 5
    block_rows: int = BOX_ROWS
    name: str = "knn"

    def predict(self, df: DataFrame) -> DataFrame:
        # Saved, since a second evaluation may number the rows in another order.
        q = cut_lineage(df.withColumn("_qid", F.monotonically_increasing_id()))
        rows = self.train.select(*self.features, *self.tie_keys, F.col(self.label).cast("double").alias("_y"))
        near = nearest_rows(q, "_qid", rows, self.features, [*self.tie_keys, "_y"], self.k, self.block_rows)
        # Added up in order of rank, so that repeated runs agree to the last digit.
        labels = F.array_sort(F.collect_list(F.struct("rank", "_y")))
        pred = near.groupBy("_qid").agg((F.aggregate(labels, F.lit(0.0), lambda acc, s: acc + s["_y"])
                                         / F.count(F.lit(1))).alias("prediction"))
        return q.join(pred, "_qid", "left").drop("_qid")


def fit_knn(df: DataFrame, features: list[str], label: str, tie_keys: list[str],
            k: int = 5) -> KnnModel:
    return KnnModel(list(features), df.select(*features, label, *tie_keys), label,
                    list(tie_keys), k)


# ---------------------------------------------------------------- support-vector regression

@dataclass
class SvrModel(Fitted):
    features: list[str]
    landmarks: np.ndarray
    whiten: np.ndarray         # turns kernel values at the landmarks into features
    gamma: float
    weights: np.ndarray        # a weight per feature, then the intercept
    y_mean: float
    y_std: float
    name: str = "svr"

    def _phi(self, x: np.ndarray) -> np.ndarray:
        d2 = ((x ** 2).sum(1)[:, None] + (self.landmarks ** 2).sum(1) - 2 * x @ self.landmarks.T)
        return np.exp(-self.gamma * np.maximum(d2, 0)) @ self.whiten

    def predict(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        feats = self.features
        model = self
        from pyspark.sql import types as T
        schema = T.StructType(list(df.schema.fields) +
                              [T.StructField("prediction", T.DoubleType())])

        def score(batches):
            for pdf in batches:
                x = pdf[feats].to_numpy(float)
                z = model._phi(x) @ model.weights[:-1] + model.weights[-1]
                yield pdf.assign(prediction=z * model.y_std + model.y_mean)

        return df.mapInPandas(score, schema)


def fit_svr(df: DataFrame, features: list[str], label: str, c: float = 1.0,
            epsilon: float = 0.1, gamma: float | str = "scale", n_landmarks: int = 2000,
            seed: int = 52, smooth: float = 0.01, max_iter: int = 30) -> SvrModel:
    """RBF-kernel SVR on z-scored labels, with the kernel projected on landmark rows.

    The projection is exact while there are no more than ``n_landmarks``
    training rows, and the usual Nystroem approximation beyond.

    Minimises 1/2 ||w||^2 + C sum L(y - phi(x) w - b) where L is the
    epsilon-insensitive loss with its corners rounded over ``smooth``.
    """
    ship_package(df.sparkSession)
    p = len(features)
    stats = df.agg(F.avg(label).alias("m"), F.stddev_pop(label).alias("s"),
                   *[F.var_pop(f).alias(f"v{i}") for i, f in enumerate(features)],
                   *[F.avg(f).alias(f"a{i}") for i, f in enumerate(features)]).first()
    y_mean, y_std = stats["m"], stats["s"] or 1.0
    if gamma == "scale":
        # Variance of all feature values pooled together.
        means = np.array([stats[f"a{i}"] for i in range(p)])
        var = np.array([stats[f"v{i}"] for i in range(p)])
        pooled = float(np.mean(var + means ** 2) - np.mean(means) ** 2)
        gamma = 1.0 / (p * pooled) if pooled > 0 else 1.0
    elif gamma == "auto":
        gamma = 1.0 / p
    chosen = df.select(*features).distinct().orderBy(F.xxhash64(F.lit(seed), *features), *features)
    marks = chosen.limit(n_landmarks).toPandas().to_numpy(float)
    model = SvrModel(list(features), marks, np.eye(len(marks)), float(gamma), np.zeros(0), y_mean, y_std)
    values, vectors = np.linalg.eigh(model._phi(marks))
    real = values > 1e-8 * values.max()
    model.whiten = vectors[:, real] / np.sqrt(values[real])
    data = df.select(*features, ((F.col(label) - y_mean) / y_std).alias("_y")).cache()
    D = int(real.sum()) + 1

    def pass_over(w, smooth):
        def part(batches):
            g = np.zeros(D)
            h = np.zeros((D, D))
            f = 0.0
            for pdf in batches:
                x = pdf[features].to_numpy(float)
                phi = np.hstack([model._phi(x), np.ones((len(x), 1))])
                r = pdf["_y"].to_numpy(float) - phi @ w
                a = np.abs(r) - epsilon
                quad = (a > 0) & (a <= smooth)
                lin = a > smooth
                f += (a[quad] ** 2).sum() / (2 * smooth) + (a[lin] - smooth / 2).sum()
                dl = np.where(quad, a / smooth, np.where(lin, 1.0, 0.0)) * np.sign(r)
                g -= phi.T @ dl
                h += (phi[quad].T @ phi[quad]) / smooth
            slices = [np.r_[f, g], *[h[i:i + HESSIAN_ROWS].ravel() for i in range(0, D, HESSIAN_ROWS)]]
            yield pd.DataFrame({"slice": range(len(slices)), "total": [x.tobytes() for x in slices]})

        def add(pdf):
            total = sum(np.frombuffer(x) for x in pdf["total"])
            return pd.DataFrame({"slice": pdf["slice"][:1], "total": [total.tobytes()]})

        # Executors add the partitions up slice by slice, so the driver gets one matrix, not one from each.
        sums = data.mapInPandas(part, "slice int, total binary").groupBy("slice").applyInPandas(
            add, "slice int, total binary").collect()
        first, *rest = [np.frombuffer(r["total"]) for r in sorted(sums, key=lambda r: r["slice"])]
        f, g, h = first[0], first[1:], np.concatenate(rest).reshape(D, D)
        reg = np.ones(D)
        reg[-1] = 0.0
        return (0.5 * (w[:-1] @ w[:-1]) + c * f, w * reg + c * g,
                np.diag(reg + 1e-8) + c * h)

    w = np.zeros(D)
    # Newton steps need rows inside the rounded corners, so these start wide and narrow down.
    for rounding in (1.0, 0.1, smooth):
        fw, gw, hw = pass_over(w, rounding)
        for _ in range(max_iter):
            step, t, before = np.linalg.solve(hw, -gw), 1.0, fw
            while t > 1e-4:
                fc, gc, hc = pass_over(w + t * step, rounding)
                if fc < fw:
                    w, fw, gw, hw = w + t * step, fc, gc, hc
                    break
                t /= 4
            if before - fw < 1e-6 * before:
                break
    data.unpersist()
    model.weights = w
    return model


# ---------------------------------------------------------------- dispatch

DEFAULTS = {
    "lr": {}, "ridge": {"alpha": 1.0}, "lasso": {"alpha": 1.0},
    "en": {"alpha": 1.0, "l1_ratio": 0.5}, "knn": {"k": 5}, "dt": {"max_depth": 5},
    "rf": {"n_trees": 100, "max_depth": 12, "min_leaf": 1, "max_features": "all"},
    "gbt": {"n_iter": 100, "learning_rate": 0.1, "max_depth": 5, "min_leaf": 1,
            "subsample": 1.0},
    "svr": {"c": 1.0, "epsilon": 0.1, "gamma": "scale"},
}


def fit_model(name: str, df: DataFrame, features: list[str], label: str,
              tie_keys: list[str] | None = None, **params) -> Fitted:
    """Fit model ``name`` with its defaults overridden by ``params``."""
    args = {**DEFAULTS[name], **params}
    if name == "lr":
        return fit_linear(df, features, label, "none")
    if name in ("ridge", "lasso", "en"):
        return fit_linear(df, features, label, name, **args)
    if name == "knn":
        return fit_knn(df, features, label, tie_keys or [], **args)
    if name == "dt":
        return fit_tree(df, features, label, **args)
    if name == "rf":
        return fit_forests(df, features, label, [(args.pop("n_trees"), args.pop("max_depth"))], **args)[0]
    if name == "gbt":
        return fit_boosted_cells(df, features, label, **args)
    if name == "svr":
        return fit_svr(df, features, label, **args)
    raise ValueError(f"unknown model {name!r}")


@dataclass
class BlendModel(Fitted):
    members: list[Fitted]
    features: list[str] = field(default_factory=list)
    name: str = "blend"

    def predict(self, df: DataFrame) -> DataFrame:
        out = df
        for i, m in enumerate(self.members):
            out = m.predict(out).withColumnRenamed("prediction", f"_p{i}")
        mean = sum((F.col(f"_p{i}") for i in range(len(self.members))), F.lit(0.0)) \
            / len(self.members)
        return out.withColumn("prediction", mean).drop(
            *[f"_p{i}" for i in range(len(self.members))])
