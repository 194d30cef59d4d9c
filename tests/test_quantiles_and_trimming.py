"""Exact quantiles and joint trimming against NumPy and by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators import quantiles as Q
from tablelens.operators.trimming import mark_outlying
from tablelens.plans import store_sales as SS
from tests.conftest import data_dir


@pytest.mark.parametrize("driver_rows,accuracy", [(100_000, 10_000), (0, 20)])
def test_quantiles_equal_numpy(spark, monkeypatch, driver_rows, accuracy):
    # With no rows allowed on the driver, counts are added up by many tasks; a rough sketch makes narrow windows miss.
    monkeypatch.setattr(Q, "DRIVER_ROWS", driver_rows)
    monkeypatch.setattr(Q, "ACCURACY", accuracy)
    rng = np.random.default_rng(4)
    wild = np.r_[rng.standard_cauchy(2990) * 1e6, np.repeat([np.inf, -np.inf], 5)]
    rows = [(float(a), float(b), None if i % 3 else float(i), None, math.nan if i % 2 else 7.0)
            for i, (a, b) in enumerate(zip(wild, rng.integers(0, 3, 3000)))]
    df = spark.createDataFrame(rows, "wild double, few double, some double, none double, same double").repartition(5)
    probabilities = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = Q.exact_quantiles(df, {c: F.col(c) for c in df.columns}, probabilities)
    assert got["none"] is None
    for name, values in (("wild", wild), ("few", [r[1] for r in rows]), ("some", [r[2] for r in rows if r[2] is not None]),
                         ("same", [7.0])):
        assert got[name] == pytest.approx(list(np.quantile(np.array(values), probabilities)), rel=1e-12), name


def test_trimming_by_hand(spark):
    #      depth:  a        b
    rows = [(1, 1.0, 5.0),   # 1 (smallest a)
            (2, 2.0, 5.0),   # 2
            (3, 3.0, 5.0),   # 3
            (4, 4.0, None),  # 2, from a alone
            (5, 9.0, 5.0),   # 1 (largest a)
            (6, None, 6.0),  # 1 (largest b)
            (7, None, math.nan)]  # no depth: stays to the last
    df = spark.createDataFrame(rows, "id long, a double, b double").repartition(3)
    removed = lambda share: [r.id for r in mark_outlying(df, ["a", "b"], share, ["id"]).where("removed").orderBy("id").collect()]
    assert removed(0.0) == []
    assert removed(2 / 7) == [1, 5]          # of three rows of depth one, the smallest ids
    assert removed(4 / 7) == [1, 2, 5, 6]
    assert removed(6 / 7) == [1, 2, 3, 4, 5, 6]


def test_trimmed_fit(spark):
    base = data_dir("sf0.001")
    pdf = SS.store_sales_trimmed_fit(spark, base).toPandas()
    train = pdf[pdf.split == "train"]
    assert pdf.removed.sum() == train.removed.sum() == math.floor(0.05 * len(train) + 0.5)
    assert len(pdf) == SS.model_rows(spark, base).count()
    features = SS.model_rows(spark, base).select(*SS.KEYS, *SS.NUMERIC, *SS.CATEGORICAL).toPandas()
    both = pdf.merge(features, on=SS.KEYS)
    for name, used in (("base", both[both.split == "train"]), ("trimmed", both[(both.split == "train") & ~both.removed])):
        fill = used[SS.NUMERIC].mean()
        flags = {c: used[c].mode()[0] for c in SS.CATEGORICAL}
        x = lambda d: np.c_[np.ones(len(d)), d[SS.NUMERIC].fillna(fill), *[d[c].fillna(flags[c]) == "Y" for c in flags]].astype(float)
        weights = np.linalg.lstsq(x(used), used.sales, rcond=None)[0]
        assert both[f"prediction_{name}"].to_numpy() == pytest.approx(x(both) @ weights, rel=1e-6)
