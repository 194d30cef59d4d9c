"""Model validation: cross-validation, learning curves, fit diagnosis.

Folds are columns of the input (contiguous runs in a stated order), so
every fit sees a filter of one persisted frame. Independent fits run
concurrently from a thread pool; Spark schedules their tasks together.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.metrics import EPS, present
from tablelens.operators.models import Fitted, fit_preparation

PARALLEL_FITS = 4

CURVE_FRACTIONS = [i / 10 for i in range(1, 11)]


def run_parallel(jobs: list[Callable], parallelism: int = PARALLEL_FITS) -> list:
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(j) for j in jobs]
        return [f.result() for f in futures]


def score_frame(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """mae, mse, rmse, r2, rmsle (NULL if a value is <= -1) and mape (fraction)."""
    y, p = F.col(label), F.col(prediction)
    e = y - p
    agg = df.where(present(label, prediction)).agg(
        F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
        F.var_pop(y).alias("_v"), F.count(F.lit(1)).alias("_n"),
        F.avg(F.pow(F.log1p(p) - F.log1p(y), 2)).alias("_sl"),
        F.count_if((y <= -1) | (p <= -1)).alias("_bad"),
        F.avg(F.abs(e) / F.greatest(F.abs(y), F.lit(EPS))).alias("mape"),
        F.avg(F.try_divide(e, y)).alias("_mpe"), F.count_if(y == 0).alias("_zeros"))
    return agg.select(
        "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_v") > 0, 1 - F.col("mse") / F.col("_v")).alias("r2"),
        F.when(F.col("_bad") == 0, F.sqrt("_sl")).alias("rmsle"), "mape",
        F.when(F.col("_zeros") == 0, F.col("_mpe") * 100).alias("mpe"))


def scores(df: DataFrame, label: str) -> dict:
    return score_frame(df, label).first().asDict()




class Experiment:
    """Rows with raw features, a label, tie keys and a fold column."""

    def __init__(self, rows: DataFrame, numeric: list[str], categorical: list[str], label: str,
                 keys: list[str], fold: str = "fold"):
        self.rows = rows
        self.numeric = numeric
        self.categorical = categorical
        self.label = label
        self.keys = keys
        self.fold = fold

    def fit(self, train: DataFrame, fit_fn: Callable[..., Fitted]):
        prep = fit_preparation(train, self.numeric, self.categorical)
        prepared = prep.transform(train, [*self.keys, self.label]).cache()
        model = fit_fn(prepared, prep.features, self.label, self.keys)
        return prep, model, prepared

    def predict(self, prep, model: Fitted, df: DataFrame) -> DataFrame:
        return model.predict(prep.transform(df, [*self.keys, self.label]))

    def fold_scores(self, fit_fn, folds: list[int]) -> list[dict]:
        def one(i):
            train = self.rows.where(F.col(self.fold) != i)
            held = self.rows.where(F.col(self.fold) == i)
            prep, model, prepared = self.fit(train, fit_fn)
            s = scores(self.predict(prep, model, held), self.label)
            prepared.unpersist()
            return {"fold": i, **s}
        return run_parallel([lambda i=i: one(i) for i in folds])


def mean_std(values: list[float]) -> tuple[float | None, float | None]:
    vals = [v for v in values if v is not None and not math.isnan(v)]
    if not vals:
        return None, None
    m = sum(vals) / len(vals)
    return m, math.sqrt(sum((v - m) ** 2 for v in vals) / len(vals))


def curve_sizes(n_first_train: int, fractions=CURVE_FRACTIONS) -> list[int]:
    out = []
    for f in fractions:
        s = max(1, int(math.floor(f * n_first_train + 1e-9)))
        if s not in out:
            out.append(s)
    return out


def regression_verdict(train: float, cv: float, cv_std: float, train_slope: float,
                       cv_slope: float, baseline: float) -> tuple[float, float, str]:
    """Fit verdict of an error-metric curve (lower is better); first rule wins."""
    gap = train / cv if cv else float("inf")
    var = cv_std / cv if cv else float("inf")
    if gap >= 0.95 and cv > baseline:
        verdict = "underfit"
    elif gap <= 0.8 and train_slope > 0 and cv_slope < 0:
        verdict = "more_data_helps"
    elif gap <= 0.8:
        verdict = "overfit"
    elif gap <= 0.95 and var <= 0.10:
        verdict = "generalizes"
    elif var > 0.15:
        verdict = "insufficient_data"
    else:
        verdict = "inconclusive"
    return gap, var, verdict


def classification_verdict(train: float, cv: float, cv_std: float) -> tuple[float, float, str]:
    """Fit verdict of a score curve (higher is better, e.g. AUC)."""
    gap = train - cv
    var = cv_std
    if train < 0.6 and cv < 0.6:
        verdict = "underfit"
    elif gap > 0.1:
        verdict = "overfit"
    elif gap <= 0.05 and var <= 0.05:
        verdict = "generalizes"
    elif var > 0.1:
        verdict = "insufficient_data"
    else:
        verdict = "inconclusive"
    return gap, var, verdict
