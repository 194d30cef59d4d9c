"""Wine jobs: numeric profile, robust scaling, principal components of the
11 lab measurements (variance table, scores, loadings, Minka rank and
biplot coordinates).

The PCA works on complete rows, z-scored with the population std; one
aggregate yields the 11 x 11 cross-product matrix, the decomposition is
model-sized, and scores are projections evaluated in the JVM.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.decompose import fit_pca, minka_rank
from tablelens.operators.profile import numeric_profile
from tablelens.operators.scaling import fit_scaler
from tablelens.sources.tables import load_table

MEASUREMENTS = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar",
                "chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph",
                "sulphates", "alcohol"]
VARIANCE_TARGET = 0.8
ARROW_LABEL = 1.15


def wine(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "wine_samples")


def complete(df: DataFrame) -> DataFrame:
    cond = reduce(lambda a, b: a & b,
                  [F.col(c).isNotNull() & ~F.isnan(c) for c in MEASUREMENTS])
    return df.where(cond)


def zscored(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = complete(wine(spark, base_dir))
    s = fit_scaler(rows, MEASUREMENTS, "zscore")
    return rows.select("sample_id", "quality", "color", *s.columns(MEASUREMENTS))


def wine_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    df = wine(spark, base_dir)
    return numeric_profile(df, [c for c in df.columns if c != "sample_id"])


def wine_robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    df = wine(spark, base_dir)
    maxabs = fit_scaler(df, MEASUREMENTS, "maxabs")
    robust = fit_scaler(df, MEASUREMENTS, "robust")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), maxabs.column(c).alias("maxabs"),
                 robust.column(c).alias("robust")) for c in MEASUREMENTS])).alias("kv")
    return df.select("sample_id", cells).select("sample_id", "kv.*")


def pca_model(spark: SparkSession, base_dir: str):
    z = zscored(spark, base_dir)
    model = fit_pca(z, MEASUREMENTS)
    return z, model, model.rank_for(VARIANCE_TARGET)


def wine_pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    _, model, k = pca_model(spark, base_dir)
    cum = model.cumulative
    rows = [(i + 1, float(r), float(cum[i]), i < k) for i, r in enumerate(model.ratios)]
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, "
                                       "cumulative_explained_variance double, chosen boolean")


def wine_pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    z, model, k = pca_model(spark, base_dir)
    names = [str(i + 1) for i in range(k)]
    wide = z.select("sample_id", "quality", *model.score_columns(k, names))
    return (wide.unpivot(["sample_id", "quality"], names, "component", "score")
            .withColumn("component", F.col("component").cast("int")))


def wine_pca_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    _, model, k = pca_model(spark, base_dir)
    rows = [(f, c + 1, float(model.components[j, c]))
            for j, f in enumerate(MEASUREMENTS) for c in range(k)]
    return spark.createDataFrame(rows, "feature string, component int, loading double")


def loading_labels(loadings: dict[str, float]) -> list[str]:
    """Labels such as ``alcohol (0.52)``, largest absolute loading first; those under 1e-9 apart go by name."""
    ordered = sorted(loadings, key=lambda f: -abs(loadings[f]))
    runs = [[ordered[0]]]
    for before, name in zip(ordered, ordered[1:]):
        if abs(loadings[before]) - abs(loadings[name]) < 1e-9:
            runs[-1].append(name)
        else:
            runs.append([name])
    return [f"{name} ({loadings[name]:.2f})" for run in runs for name in sorted(run)]


def wine_component_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each kept component stands for, and how its scores go with tasting quality."""
    z, model, k = pca_model(spark, base_dir)
    names = [f"s{c}" for c in range(k)]
    scores = z.select("quality", *model.score_columns(k, names))
    varied = F.min("quality") < F.max("quality")
    corr = scores.agg(*[F.when(varied, F.corr(n, F.col("quality").cast("double"))).alias(n) for n in names]).first()
    rows = [(c + 1, float(model.ratios[c]),
             loading_labels({f: float(model.components[j, c]) for j, f in enumerate(MEASUREMENTS)}), corr[n])
            for c, n in enumerate(names)]
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, "
                                       "labels array<string>, quality_corr double")


def wine_pca_rank_mle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minka's evidence rank from the (sample) covariance eigenvalues."""
    _, model, _ = pca_model(spark, base_dir)
    n = model.n
    sample_eig = model.eigenvalues * n / (n - 1) if n > 1 else model.eigenvalues
    rank = minka_rank(sample_eig, n)
    return spark.createDataFrame([(n, rank, [float(v) for v in sample_eig])],
                                 "n bigint, rank int, eigenvalues array<double>")


def wine_biplot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of components 1-2 divided by their range, and one arrow per feature."""
    z, model, _ = pca_model(spark, base_dir)
    scores = z.select("sample_id", "quality", *model.score_columns(2, ["s1", "s2"]))
    r = scores.agg((F.max("s1") - F.min("s1")).alias("r1"),
                   (F.max("s2") - F.min("s2")).alias("r2")).first()
    points = scores.select(
        F.lit("point").alias("kind"), F.col("sample_id").alias("id"),
        F.lit(None).cast("string").alias("feature"),
        F.try_divide(F.col("s1"), F.lit(r["r1"])).alias("x"),
        F.try_divide(F.col("s2"), F.lit(r["r2"])).alias("y"),
        F.lit(None).cast("double").alias("label_x"), F.lit(None).cast("double").alias("label_y"),
        "quality")
    v = model.components
    arrows = spark.createDataFrame(
        [("arrow", None, f, float(v[j, 0]), float(v[j, 1]), ARROW_LABEL * float(v[j, 0]),
          ARROW_LABEL * float(v[j, 1]), None) for j, f in enumerate(MEASUREMENTS)],
        "kind string, id bigint, feature string, x double, y double, label_x double, "
        "label_y double, quality int")
    return points.unionByName(arrows)


_MEAS = ", ".join(MEASUREMENTS)

WINE_ROBUST_SQL = "\nUNION ALL\n".join(
    f"""SELECT sample_id, '{c}' AS field,
  CASE WHEN {c} IS NULL THEN NULL WHEN (SELECT max(abs({c})) FROM wine_samples) = 0 THEN 0
       ELSE {c} / (SELECT max(abs({c})) FROM wine_samples) END AS maxabs,
  CASE WHEN {c} IS NULL THEN NULL
       WHEN (SELECT quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) FROM wine_samples) = 0 THEN 0
       ELSE ({c} - (SELECT quantile_cont({c}, 0.5) FROM wine_samples))
            / (SELECT quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) FROM wine_samples) END AS robust
FROM wine_samples""" for c in MEASUREMENTS)
