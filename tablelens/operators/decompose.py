"""Factor models on Spark: PCA (centred) and truncated SVD (uncentred).

One distributed aggregate computes the row count, the column sums and
the p x p cross-product matrix X^T X; the eigen-decomposition of that
model-sized matrix runs on the driver. Scores are plain column
expressions with the loadings as literals, so projecting rows stays in
whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_matrix(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column sums and X^T X of ``cols`` in one aggregate pass."""
    p = len(cols)
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(cols)]
    for i in range(p):
        for j in range(i, p):
            exprs.append(F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"g{i}_{j}"))
    row = df.agg(*exprs).first()
    n = int(row["n"])
    sums = np.array([row[f"s{i}"] or 0.0 for i in range(p)], dtype=float)
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
    return n, sums, g


def orient(components: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive."""
    out = components.copy()
    for f in range(out.shape[1]):
        idx = int(np.argmax(np.abs(out[:, f])))
        if out[idx, f] < 0:
            out[:, f] = -out[:, f]
    return out


def _eigh_desc(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    return vals, orient(vecs[:, order])


def fewest_exceeding(cumulative: np.ndarray, threshold: float) -> int:
    """Fewest leading factors whose cumulative ratio exceeds ``threshold``."""
    hits = np.nonzero(cumulative > threshold)[0]
    return int(hits[0] + 1) if len(hits) else len(cumulative)


@dataclass
class FactorModel:
    """A fitted PCA or SVD: loadings are the columns of ``components``."""

    features: list[str]
    n: int
    center: np.ndarray          # subtracted before projecting (zeros for SVD)
    eigenvalues: np.ndarray     # descending; covariance (PCA) or X^T X (SVD)
    components: np.ndarray      # p x r, unit columns, sign-fixed
    ratios: np.ndarray          # explained-variance ratio per factor

    @property
    def cumulative(self) -> np.ndarray:
        return np.cumsum(self.ratios)

    def rank_for(self, threshold: float) -> int:
        return fewest_exceeding(self.cumulative, threshold)

    def score_columns(self, k: int, names: list[str] | None = None) -> list[Column]:
        """Column expressions for the first ``k`` scores (x - center) . v_f."""
        names = names or [f"score_{f + 1}" for f in range(k)]
        out = []
        for f in range(k):
            expr = None
            for j, c in enumerate(self.features):
                term = (F.col(c) - float(self.center[j])) * float(self.components[j, f])
                expr = term if expr is None else expr + term
            out.append(expr.alias(names[f]))
        return out

    def reconstruction_columns(self, k: int, names: list[str] | None = None) -> list[Column]:
        """Rank-k reconstruction of every feature: (x - center) V_k V_k^T."""
        v = self.components[:, :k]
        proj = v @ v.T
        names = names or self.features
        out = []
        for jout, name in enumerate(names):
            expr = None
            for j, c in enumerate(self.features):
                term = (F.col(c) - float(self.center[j])) * float(proj[j, jout])
                expr = term if expr is None else expr + term
            out.append(expr.alias(name))
        return out


def fit_pca(df: DataFrame, cols: list[str]) -> FactorModel:
    """Principal components of the centred columns (population covariance)."""
    n, sums, g = moment_matrix(df, cols)
    mean = sums / n
    cov = g / n - np.outer(mean, mean)
    vals, vecs = _eigh_desc(cov)
    total = vals.sum()
    ratios = vals / total if total > 0 else np.zeros_like(vals)
    return FactorModel(list(cols), n, mean, vals, vecs, ratios)


def fit_svd(df: DataFrame, cols: list[str]) -> FactorModel:
    """Uncentred SVD X = U S V^T from X^T X; ratios are score variances over
    the total column variance, as for a truncated SVD."""
    n, sums, g = moment_matrix(df, cols)
    vals, vecs = _eigh_desc(g)
    r = min(n, len(cols))
    vals, vecs = vals[:r], vecs[:, :r]
    mean = sums / n
    centred_cov = g / n - np.outer(mean, mean)
    score_var = np.array([vecs[:, f] @ centred_cov @ vecs[:, f] for f in range(r)])
    total = float(np.trace(centred_cov))
    ratios = score_var / total if total > 0 else np.zeros(r)
    return FactorModel(list(cols), n, np.zeros(len(cols)), vals, vecs, ratios)


@dataclass
class StandardisedFactors:
    """Factors of standardised columns: z = (x - mean) * scale, with a scale of 0 for constant columns."""

    mean: np.ndarray
    scale: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    def rank_for(self, threshold: float) -> int:
        return fewest_exceeding(np.cumsum(self.eigenvalues) / max(self.eigenvalues.sum(), 1e-300), threshold)

    def reconstruct(self, values: np.ndarray, k: int) -> np.ndarray:
        """Rank-k reconstruction of rows of raw values, in standardised units."""
        v = self.components[:, :k]
        return (values - self.mean) * self.scale @ v @ v.T


def fit_standardised(df: DataFrame, values: str) -> StandardisedFactors:
    """Factor the standardised entries of the array column ``values``.

    Their cross products are the correlations of the raw entries, which
    Spark computes in one pass for up to some thousand entries.
    """
    rows = df.select(array_to_vector(values).alias("x"))
    s = rows.select(Summarizer.metrics("mean", "variance", "min", "max", "count").summary(F.col("x")).alias("s")
                    ).select("s.*").first()
    n, constant = s["count"], s["min"].toArray() == s["max"].toArray()
    spread = np.sqrt(s["variance"].toArray() * (n - 1) / n)
    scale = np.where(constant, 0.0, 1 / np.where(constant, 1.0, spread))
    if constant.all():
        gram = np.zeros((len(scale), len(scale)))
    else:
        gram = Correlation.corr(rows, "x").first()[0].toArray()
        gram = np.where(constant[:, None] | constant[None, :], 0.0, gram)
    values_, vectors = _eigh_desc(gram)
    return StandardisedFactors(s["mean"].toArray(), scale, values_, vectors)


def minka_rank(eigenvalues: np.ndarray, n: int) -> int:
    """Rank with the largest Laplace evidence for probabilistic PCA (Minka, 2000).

    ``eigenvalues`` are the covariance eigenvalues; the criterion does not
    depend on their scale, so sample or population covariance give the
    same rank.
    """
    lam = np.sort(np.asarray(eigenvalues, dtype=float))[::-1]
    p = len(lam)
    tiny = lam[0] * 1e-12 if lam[0] > 0 else 0.0
    best_k, best = 1, -math.inf
    for k in range(1, p):
        if lam[k - 1] <= tiny:
            continue
        v = lam[k:].mean()
        if v <= 0:
            continue
        prior = -k * math.log(2.0)
        for i in range(1, k + 1):
            a = (p - i + 1) / 2.0
            prior += math.lgamma(a) - a * math.log(math.pi)
        likelihood = -(n / 2.0) * (np.log(lam[:k]).sum() + (p - k) * math.log(v))
        m = p * k - k * (k + 1) / 2.0
        h = np.where(np.arange(p) < k, lam, v)
        volume = (m + k) / 2.0 * math.log(2 * math.pi) - k / 2.0 * math.log(n)
        acc, defined = 0.0, True
        for i in range(k):
            for j in range(i + 1, p):
                term = n * (lam[i] - lam[j]) * (1.0 / h[j] - 1.0 / h[i])
                if term <= 0:
                    defined = False
                    break
                acc += math.log(term)
            if not defined:
                break
        if not defined:
            continue
        total = prior + likelihood + volume - 0.5 * acc
        if total > best:
            best, best_k = total, k
    return best_k
