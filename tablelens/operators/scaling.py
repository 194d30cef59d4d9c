"""Column scalers fitted by aggregates and applied as projections.

* z-score: (x - mean) / population std
* min-max: (x - min) / (max - min)
* max-abs: x / max |x|
* robust:  (x - median) / (q3 - q1), exact interpolated quartiles

A zero divisor (constant column) gives 0; NULL and NaN stay NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import nan_to_null
from tablelens.operators.quantiles import exact_quantiles

METHODS = ("zscore", "minmax", "maxabs", "robust", "raw")


@dataclass
class Scaler:
    method: str
    center: dict[str, float]
    scale: dict[str, float]     # divisor; 0 means a constant column

    def column(self, c: str, source: Column | None = None) -> Column:
        x = nan_to_null(source if source is not None else F.col(c))
        if self.method == "raw":
            return x
        s = self.scale[c]
        if s is None:
            return F.lit(None).cast("double")
        if s == 0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(self.center[c])) / F.lit(s)

    def columns(self, cols: list[str], suffix: str = "") -> list[Column]:
        return [self.column(c).alias(c + suffix) for c in cols]

    def inverse(self, c: str, value: float) -> float:
        if self.method == "raw":
            return value
        s = self.scale[c]
        return self.center[c] + (value * s if s else 0.0)


def fit_scaler(df: DataFrame, cols: list[str], method: str = "zscore") -> Scaler:
    """Fit one scaler per column from aggregates."""
    if method not in METHODS:
        raise ValueError(f"unknown scaling {method!r}")
    if method == "raw":
        return Scaler(method, {c: 0.0 for c in cols}, {c: 1.0 for c in cols})
    exprs = []
    for i, c in enumerate(cols):
        x = nan_to_null(c)
        if method == "zscore":
            exprs += [F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"b{i}")]
        elif method == "minmax":
            exprs += [F.min(x).alias(f"a{i}"), (F.max(x) - F.min(x)).alias(f"b{i}")]
        elif method == "maxabs":
            exprs += [F.lit(0.0).alias(f"a{i}"), F.max(F.abs(x)).alias(f"b{i}")]
    quartiles = exact_quantiles(df, {c: F.col(c) for c in cols}, [0.25, 0.5, 0.75]) if method == "robust" else {}
    row = df.agg(*exprs).first() if exprs else None
    center, scale = {}, {}
    for i, c in enumerate(cols):
        if method == "robust":
            q = quartiles[c]
            center[c] = None if q is None else q[1]
            scale[c] = None if q is None else q[2] - q[0]
        else:
            center[c], scale[c] = row[f"a{i}"], row[f"b{i}"]
    return Scaler(method, center, scale)
