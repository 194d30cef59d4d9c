"""Joint trimming of outlying rows over several columns."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import nan_to_null
from tablelens.operators.relational import join_lookup, ranked_sums
from tablelens.session import cut_lineage


def tail_depths(df: DataFrame, columns: list[str]) -> DataFrame:
    """Append ``depth``: how few rows lie at or beyond the row's value, on either side, in any column.

    Depths come from counted values, so they don't depend on units. Null and
    NaN are skipped; a row without any value has a null depth.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), nan_to_null(c).alias("value")) for c in columns]))
    counts = df.select(cells).where("value is not null").groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    summed = ranked_sums(counts, ["field"], [F.col("value")], "n", sum_name="upto")
    totals = counts.groupBy("field").agg(F.sum("n").alias("total"))
    # Saved, so that joins can split a value that very many rows share.
    sides = cut_lineage(summed.join(F.broadcast(totals), "field").select(  # a row for each column
        "field", "value", F.least(F.col("upto"), F.col("total") - F.col("upto") + F.col("n")).alias("side")))
    out = df
    for i, c in enumerate(columns):
        one = sides.where(F.col("field") == c).select(F.col("value").alias(f"_v{i}"), F.col("side").alias(f"_s{i}"))
        out = join_lookup(out.withColumn(f"_v{i}", nan_to_null(c)), one, f"_v{i}", "left").drop(f"_v{i}")
    found = [F.col(f"_s{i}") for i in range(len(columns))]
    return out.withColumn("depth", F.array_min(F.array(*found))).drop(*[f"_s{i}" for i in range(len(columns))])


def mark_outlying(df: DataFrame, columns: list[str], share: float, keys: list[str]) -> DataFrame:
    """Append ``removed``, true for the ``share`` of rows that lie furthest out.

    Exactly floor(share * n + 0.5) of n rows are marked, those of smallest
    depth; equal depths go by ``keys``.
    """
    deep = tail_depths(df, columns).withColumn("_all", F.lit(0)).withColumn("_one", F.lit(1))
    most = math.floor(share * df.count() + 0.5)
    ranked = ranked_sums(deep, ["_all"], [F.col("depth").asc_nulls_last(), *[F.col(k) for k in keys]], "_one",
                         rank_name="_rank", sum_name="_sum")
    return ranked.withColumn("removed", F.col("_rank") <= most).drop("_all", "_one", "_rank", "_sum", "depth")
