"""Column profiles: counts, missing values, quartiles, Tukey fences and skew.

Exact profiles scan the table twice with all columns in one aggregate per
pass (statistics, then outliers against the fences found in the first
pass). Quartiles are exact and come from distributed selection
(``quantiles``); ``approx_numeric_profile`` reads them from a sketch alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import (is_missing, log_need, nan_to_null,
                                         skew_bias_corrected, skew_dist)
from tablelens.operators.quantiles import exact_quantiles
from tablelens.operators.relational import has_at_most

QUARTILES = [0.25, 0.5, 0.75]

PROFILE_SCHEMA = (
    "field string, count bigint, na_count bigint, na_rate double, mean double, std double, "
    "min double, q1 double, median double, q3 double, max double, iqr double, up double, "
    "down double, outlier_count bigint, outlier_rate double, skew double, dist string, "
    "log_need string")


def numeric_fields(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Numeric columns of ``df`` (booleans are categorical), minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def category_fields(df: DataFrame) -> list[str]:
    """Text and boolean columns of ``df``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.StringType, T.CharType, T.VarcharType, T.BooleanType))]


def category_counts(df: DataFrame) -> DataFrame:
    """Rows (field, category, count) for every value, null included, of every categorical column."""
    cells = [F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").cast("string").alias("category"))
             for c in category_fields(df)]
    if not cells:
        return df.sparkSession.createDataFrame([], "field string, category string, count long")
    return df.select(F.inline(F.array(*cells))).groupBy("field", "category").count()


def _skew_expr(n: Column, pop_skew: Column) -> Column:
    return skew_bias_corrected(n, pop_skew)


def numeric_stats(df: DataFrame, fields: list[str]) -> dict[str, dict]:
    """First pass: count, mean, std, extremes, exact quartiles and skew per field."""
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        x = nan_to_null(f)
        exprs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"), F.skewness(x).alias(f"sk{i}"),
        ]
    row = df.agg(*exprs).first()
    quartiles = exact_quantiles(df, {f: F.col(f) for f in fields}, QUARTILES)
    out = {}
    for i, f in enumerate(fields):
        n = row[f"n{i}"]
        qs = quartiles[f] or [None, None, None]
        sk = row[f"sk{i}"]
        if n < 3:
            skew = None
        elif sk is None:
            skew = 0.0
        else:
            skew = sk * ((n * (n - 1)) ** 0.5) / (n - 2)
        out[f] = dict(rows=row["_rows"], count=n, mean=row[f"mean{i}"], std=row[f"std{i}"],
                      min=row[f"min{i}"], max=row[f"max{i}"], q1=qs[0], median=qs[1],
                      q3=qs[2], skew=skew)
    return out


def count_outside(df: DataFrame, fences: dict[str, tuple[float, float]]) -> dict[str, int]:
    """Second pass: values strictly outside (down, up) per field."""
    exprs = []
    for i, (f, (down, up)) in enumerate(fences.items()):
        x = nan_to_null(f)
        if down is None or up is None:
            exprs.append(F.lit(0).cast("long").alias(f"o{i}"))
        else:
            exprs.append(F.count_if((x < F.lit(down)) | (x > F.lit(up))).alias(f"o{i}"))
    if not exprs:
        return {}
    row = df.agg(*exprs).first()
    return {f: int(row[f"o{i}"]) for i, f in enumerate(fences)}


def _label(skew):
    if skew is None:
        return None, None
    a = abs(skew)
    side = "right" if skew > 0 else "left"
    if a < 0.5:
        return "symmetric", "low"
    if a < 1:
        return f"slight_{side}", "medium"
    if a < 2:
        return f"moderate_{side}", "high"
    return f"extreme_{side}", "high"


def numeric_profile(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """18 statistics per numeric field (one output row per field).

    NaN counts as missing. Rates are percents of all rows. Skew is the
    bias-corrected sample skewness (NULL under three values, 0 for a
    constant column). Fields of the wrong type are skipped; no field
    gives an empty frame with the full schema.
    """
    spark = df.sparkSession
    numeric = numeric_fields(df)
    fields = [f for f in (fields or numeric) if f in numeric]
    if not fields:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    stats = numeric_stats(df, fields)
    fences = {}
    for f, s in stats.items():
        if s["q1"] is None:
            fences[f] = (None, None)
        else:
            iqr = s["q3"] - s["q1"]
            fences[f] = (s["q1"] - 1.5 * iqr, s["q3"] + 1.5 * iqr)
    outside = count_outside(df, fences)
    rows = []
    for f, s in stats.items():
        total = s["rows"]
        na = total - s["count"]
        iqr = None if s["q1"] is None else s["q3"] - s["q1"]
        dist, need = _label(s["skew"])
        rows.append((f, s["count"], na, na * 100.0 / total if total else None,
                     s["mean"], s["std"], s["min"], s["q1"], s["median"], s["q3"], s["max"],
                     iqr, fences[f][1], fences[f][0], outside[f],
                     outside[f] * 100.0 / total if total else None, s["skew"], dist, need))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def tukey_outliers(df: DataFrame, fields: list[str]) -> DataFrame:
    """Exact quartiles, fences and outliers (strictly outside) per field."""
    spark = df.sparkSession
    prof = numeric_profile(df, fields)
    return prof.select("field", "q1", "q3", "down", "up", "outlier_count", "outlier_rate")


def skew_profile(df: DataFrame, fields: list[str]) -> DataFrame:
    """Bias-corrected skewness with shape label and log-transform need, per field."""
    aggs = []
    for i, f in enumerate(fields):
        x = nan_to_null(f)
        aggs += [F.count(x).alias(f"n{i}"), F.skewness(x).alias(f"s{i}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"),
                 skew_bias_corrected(F.col(f"n{i}"), F.col(f"s{i}")).alias("skew"))
        for i, f in enumerate(fields)])).alias("r")
    out = one.select(rows).select("r.*")
    return out.select("field", "skew", skew_dist(F.col("skew")).alias("dist"),
                      log_need(F.col("skew")).alias("log_need"))


def missing_summary(df: DataFrame) -> DataFrame:
    """Missing count and percent of all rows per column; NaN counts as missing."""
    numeric = set(numeric_fields(df))
    fields = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_if(is_missing(f, f in numeric and isinstance(
            df.schema[f].dataType, (T.FloatType, T.DoubleType)))).alias(f"m{i}")
        for i, f in enumerate(fields)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"m{i}").alias("na_count"))
        for i, f in enumerate(fields)])).alias("r")
    return (one.select("_rows", rows)
            .select("r.field", "r.na_count",
                    (F.col("r.na_count") * 100.0 / F.col("_rows")).alias("na_rate")))


def approx_numeric_profile(df: DataFrame, group_cols: list[str], fields: list[str],
                           accuracy: int = 10_000) -> DataFrame:
    """Per group and field: exact count/mean/min/max, sketch quartiles, outliers.

    Quartiles come from ``percentile_approx`` (rank error at most
    count / accuracy, and always an input value); outliers are counted
    against fences built from those quartiles. Every aggregate is partial
    before the shuffle, so a hot group does not gather its rows in one task.
    """
    long = df.select(*group_cols, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), nan_to_null(f).alias("value")) for f in fields
    ])).alias("kv")).select(*group_cols, "kv.field", "kv.value")
    keys = [*group_cols, "field"]
    stats = long.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", F.array(*[F.lit(q) for q in QUARTILES]), accuracy)
        .alias("qs"))
    stats = stats.select(*keys, "count", "mean", "min",
                         F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                         F.col("qs")[2].alias("q3"), "max")
    stats = stats.cache()
    iqr = F.col("s.q3") - F.col("s.q1")
    fenced = stats.alias("s")
    if has_at_most(stats, 100_000):
        fenced = F.broadcast(fenced)
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    joined = long.alias("l").join(fenced, cond, "inner")
    outside = (F.col("l.value") < F.col("s.q1") - 1.5 * iqr) | \
              (F.col("l.value") > F.col("s.q3") + 1.5 * iqr)
    counted = joined.groupBy(*[F.col(f"l.{k}").alias(k) for k in keys]).agg(
        F.count_if(outside).alias("outlier_count"))
    cond2 = None
    for k in keys:
        c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond2 = c if cond2 is None else cond2 & c
    out = stats.alias("a").join(counted.alias("b"), cond2, "left")
    return out.select(*[F.col(f"a.{k}").alias(k) for k in keys],
                      "a.count", "a.mean", "a.min", "a.q1", "a.median", "a.q3", "a.max",
                      F.coalesce(F.col("b.outlier_count"), F.lit(0)).alias("outlier_count"))


def table_info(df: DataFrame, table_name: str) -> DataFrame:
    """Column type and non-null count per column, and the table's row count.

    NaN is a value, so it counts as non-null.
    """
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("column_no"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(fields)])).alias("r")
    return one.select(F.lit(table_name).alias("table_name"), rows, "_rows").select(
        "table_name", "r.column_no", "r.column_name", "r.data_type", "r.non_null",
        F.col("_rows").alias("n_rows"))
