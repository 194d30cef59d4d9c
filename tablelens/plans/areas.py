"""Recommendations of detailed industries to small areas."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.decompose import fit_standardised
from tablelens.plans.spending import TOP_N, VARIANCE_TARGET
from tablelens.session import cut_lineage, ship_package
from tablelens.sources.tables import load_table

BLANKS = " \t\n\x0b\x0c\r"
#: Affinities closer than this are equal.
TIE = 1e-9


def area_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spend per area and industry, from valid records, each counted once."""
    label = F.lower(F.btrim("industry", F.lit(BLANKS)))
    return (load_table(spark, base_dir, "area_spend")
            .select("record_id", "area_id", label.alias("industry"), F.col("amount").cast("double"))
            .where("industry != '' and amount is not null and not isnan(amount)")
            .dropDuplicates(["record_id"])
            .groupBy("area_id", "industry").agg(F.sum("amount").alias("total")))


def best_unseen(affinity: np.ndarray, bought: np.ndarray, top: int) -> np.ndarray:
    """Column numbers of each row's ``top`` largest affinities among columns not bought, -1 where none is left.

    Of equal affinities the first column wins.
    """
    left = np.where(bought, -np.inf, affinity)
    rows, out = np.arange(len(left)), np.full((len(left), top), -1)
    for rank in range(top):
        best = left.max(1, keepdims=True)
        pick = (left > best - TIE).argmax(1)
        out[:, rank] = np.where(np.isfinite(best[:, 0]), pick, -1)
        left[rows, pick] = -np.inf
    return out


def district_industry_recommend_unseen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three best-fitting industries that each area has not bought from yet.

    A refund alone counts as bought. Later ranks are null if fewer industries remain.
    """
    ship_package(spark)
    totals = cut_lineage(area_industries(spark, base_dir))
    industries = sorted(r[0] for r in totals.select("industry").distinct().collect())  # a fixed list of labels
    if not industries:
        return spark.createDataFrame([], "area_id long, rank1 string, rank2 string, rank3 string")
    cells = totals.groupBy("area_id").agg(
        F.map_from_entries(F.collect_list(F.struct("industry", "total"))).alias("bought"))
    total = F.transform(F.array(*[F.lit(i) for i in industries]), lambda i: F.try_element_at("bought", i))
    areas = cut_lineage(cells.select("area_id", total.alias("totals")).select(
        "area_id", F.transform("totals", lambda t: F.log1p(F.greatest(F.coalesce(t, F.lit(0.0)), F.lit(0.0))))
        .alias("logs"), F.transform("totals", lambda t: t.isNotNull()).alias("bought")))
    factors = fit_standardised(areas, "logs")
    k = factors.rank_for(VARIANCE_TARGET)
    names = np.array([*industries, None], dtype=object)

    @F.pandas_udf("rank1 string, rank2 string, rank3 string")
    def ranks(logs: pd.Series, bought: pd.Series) -> pd.DataFrame:
        picks = best_unseen(factors.reconstruct(np.stack(logs), k), np.stack(bought), TOP_N)
        return pd.DataFrame(names[picks], columns=["rank1", "rank2", "rank3"])

    return areas.select("area_id", ranks("logs", "bought").alias("r")).select("area_id", "r.*")
