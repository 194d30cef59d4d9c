"""Summaries of per-row feature attributions (Shapley values) in long form.

Input rows are (model_id, row_key, feature, value, shap). Summaries are
grouped aggregates; the per-model feature tables they produce are small
(one row per feature), so ranking them needs no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.relational import group_positions, join_lookup

CORE_SHARE = 0.80
CV_EPS = 1e-9
MAX_RUN = 50


def shap_summary(attr: DataFrame, model: str = "model_id") -> DataFrame:
    """Per model and feature: mean |shap|, mean, sample std, direction,
    stability, share of the model total, running share and core flag."""
    agg = attr.groupBy(model, "feature").agg(
        F.avg(F.abs("shap")).alias("mean_abs_shap"), F.avg("shap").alias("mean_shap"),
        F.stddev_samp("shap").alias("std_shap"))
    w_all = Window.partitionBy(model)
    w_rank = Window.partitionBy(model).orderBy(F.col("mean_abs_shap").desc(),
                                               F.col("feature").asc())
    cv = F.col("std_shap") / (F.col("mean_abs_shap") + CV_EPS)
    out = (agg
           .withColumn("direction", F.when(F.col("mean_shap") > 0, "positive")
                       .when(F.col("mean_shap") < 0, "negative").otherwise("mixed"))
           .withColumn("cv", cv)
           .withColumn("variability", F.when(F.col("cv") < 1, "stable").otherwise("variable"))
           .withColumn("importance_ratio",
                       F.try_divide(F.col("mean_abs_shap"), F.sum("mean_abs_shap").over(w_all)))
           .withColumn("importance_cumsum", F.sum("importance_ratio").over(
               w_rank.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("is_important", F.coalesce(F.col("importance_cumsum") <= CORE_SHARE,
                                                  F.lit(False))))
    return out.select(model, "feature", "mean_abs_shap", "mean_shap", "std_shap", "direction",
                      "cv", "variability", "importance_ratio", "importance_cumsum",
                      "is_important")


def interaction_pairs(summary: DataFrame, include_secondary: bool = False,
                      model: str = "model_id") -> DataFrame:
    """(feature, partner) pairs worth a dependence plot, per model.

    Features: core or variable; partners: core (plus every secondary
    feature when asked and fewer than two are core); never the same.
    """
    w_rank = Window.partitionBy(model).orderBy(F.col("mean_abs_shap").desc(),
                                               F.col("feature").asc())
    ranked = summary.withColumn("rank", F.row_number().over(w_rank)).withColumn(
        "_n_core", F.count_if(F.col("is_important")).over(Window.partitionBy(model)))
    feats = ranked.where(F.col("is_important") | (F.col("variability") == "variable")) \
        .select(model, "feature", F.col("rank").alias("_fr"), "_n_core")
    partner_ok = F.col("is_important")
    if include_secondary:
        partner_ok = partner_ok | (F.col("_n_core") < 2)
    partners = ranked.where(partner_ok).select(
        model, F.col("feature").alias("partner"), F.col("rank").alias("_pr"))
    pairs = feats.join(partners, model).where(F.col("feature") != F.col("partner"))
    pairs = pairs.where(F.col("_n_core") > 0)
    w = Window.partitionBy(model).orderBy("_fr", "_pr")
    return pairs.select(model, F.row_number().over(w).cast("int").alias("pair_rank"),
                        "feature", "partner")


def dependence_rows(attr: DataFrame, pairs: DataFrame, model: str = "model_id") -> DataFrame:
    """For each pair and row: the feature's value and shap and the partner's value."""
    f = attr.select(model, "row_key", "feature", "value", "shap")
    g = attr.select(model, "row_key", F.col("feature").alias("partner"),
                    F.col("value").alias("partner_value"))
    with_pairs = join_lookup(f, pairs.select(model, "feature", "partner"), [model, "feature"])
    return with_pairs.join(g, [model, "row_key", "partner"]).select(
        model, "row_key", "feature", "partner", "value", "shap", "partner_value")


def interaction_partner(attr: DataFrame, model: str = "model_id") -> DataFrame:
    """Per model and feature f, the other feature whose values track f's
    attributions best: summed |correlation| over runs of similar f values."""
    f = attr.select(model, "row_key", "feature", "value", "shap")
    counts = f.groupBy(model, "feature").agg(F.count(F.lit(1)).alias("_n"))
    run_len = F.least(F.lit(MAX_RUN), F.greatest(F.lit(1), F.floor(F.col("_n") / 10)))
    pos = group_positions(f, [model, "feature"], ["value", "row_key"])
    runs = join_lookup(pos, counts, [model, "feature"]).select(
        model, "row_key", "feature", "shap",
        F.floor(F.col("position") / run_len).alias("run"))
    g = attr.select(model, "row_key", F.col("feature").alias("partner"),
                    F.col("value").alias("g_value"))
    paired = runs.join(g, [model, "row_key"]).where(F.col("feature") != F.col("partner"))
    per_run = paired.groupBy(model, "feature", "partner", "run").agg(
        F.covar_pop("shap", "g_value").alias("_cov"),
        F.stddev_pop("shap").alias("_sx"), F.stddev_pop("g_value").alias("_sy"))
    corr = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0),
                  F.abs(F.col("_cov") / (F.col("_sx") * F.col("_sy")))).otherwise(F.lit(0.0))
    scores = per_run.groupBy(model, "feature", "partner").agg(F.sum(corr).alias("score"))
    best = scores.groupBy(model, "feature").agg(
        F.min(F.struct(-F.col("score"), F.col("partner"), F.col("score").alias("s")))
        .alias("b"))
    return best.select(model, "feature", F.col("b.partner").alias("partner"),
                       F.col("b.s").alias("score"))
