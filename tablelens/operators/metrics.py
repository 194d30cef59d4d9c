"""Model scores over frames of labels and predictions, grouped by any columns.

Each metric is one grouped aggregate (partial before the shuffle). ROC
points and the exact AUC need running sums over sorted scores; those use
``running_sums``, which spreads a group holding most rows over many tasks
by cutting its score range into buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import safe_div
from tablelens.operators.relational import running_sums

EPS = 2.220446049250313e-16     # machine epsilon of float64: floor of MAPE divisors
CLIP = 1e-15                    # probability clip for log-likelihoods
SCORE_BUCKETS = 1024


def present(*cols: str) -> Column:
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return cond


def regression_scores(df: DataFrame, label: str = "label", prediction: str = "prediction",
                      by: list[str] | None = None) -> DataFrame:
    """n, R2, MAE, MSE, RMSE, MAPE (fraction) and MPE (percent) per group.

    R2 is NULL when all labels are equal; MPE is NULL when a label is 0.
    """
    by = by or []
    y, p = F.col(label), F.col(prediction)
    err = y - p
    agg = df.where(present(label, prediction)).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(y).alias("_var"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(EPS))).alias("mape"),
        F.avg(F.try_divide(err, y)).alias("_mpe"),
        F.count_if(y == 0).alias("_zeros"))
    sst = F.col("_var") * F.col("n")
    return agg.select(
        *by, "n",
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
        "mae", "mse", F.sqrt("mse").alias("rmse"), "mape",
        F.when(F.col("_zeros") == 0, F.col("_mpe") * 100).alias("mpe"))


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction",
              by: list[str] | None = None) -> DataFrame:
    """True/false negatives and positives per group (class 1 positive)."""
    by = by or []
    y, p = F.col(label) == 1, F.col(prediction) == 1
    return df.where(present(label, prediction)).groupBy(*by).agg(
        F.count_if(~y & ~p).alias("tn"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(y & p).alias("tp"))


def _score_counts(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    y = F.col(label) == 1
    return df.groupBy(*by, score).agg(
        F.count_if(y).cast("double").alias("pos"), F.count_if(~y).cast("double").alias("neg"))


def _bucket(score: str) -> Column:
    return F.floor(F.col(score) * SCORE_BUCKETS)


def roc_auc(df: DataFrame, label: str = "label", score: str = "probability",
            by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC per group: P(positive scores above negative), ties half.

    Per distinct score, ``below`` is the number of negatives with a lower
    score; AUC = sum(pos * (below + neg / 2)) / (P * N). NULL when a class
    is absent.
    """
    by = by or []
    counts = _score_counts(df.where(present(label, score)), label, score, by)
    cum = running_sums(counts, by, score, _bucket(score), ["neg"])
    agg = cum.groupBy(*by).agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"),
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2))
        .alias("_u"))
    return agg.select(
        *by, F.col("_p").cast("long").alias("n_pos"), F.col("_n").cast("long").alias("n_neg"),
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "probability",
              by: list[str] | None = None) -> DataFrame:
    """One ROC point per distinct score t (shares with score >= t), plus (0, 0).

    Every threshold is kept, collinear points included; ``point_no`` counts
    from 0 at the origin by descending threshold.
    """
    by = by or []
    counts = _score_counts(df.where(present(label, score)), label, score, by) \
        .withColumn("one", F.lit(1))
    cum = running_sums(counts, by, score, _bucket(score), ["pos", "neg", "one"],
                       descending=True)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    joined = cum.join(totals, by) if by else cum.crossJoin(totals)
    points = joined.select(
        *by, F.col("cum_one").cast("int").alias("point_no"),
        F.col(score).alias("threshold"),
        safe_div(F.col("cum_neg"), F.col("_N")).alias("fpr"),
        safe_div(F.col("cum_pos"), F.col("_P")).alias("tpr"))
    origin = totals.select(*by, F.lit(0).alias("point_no"),
                           F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin)


def binary_scores(df: DataFrame, label: str = "label", prediction: str = "prediction",
                  score: str = "probability", by: list[str] | None = None) -> DataFrame:
    """Accuracy, precision, recall, FPR, TNR, F1 and exact AUC per group.

    Undefined precision, recall and F1 are 0; undefined FPR, TNR, AUC NULL.
    """
    by = by or []
    rows = df.where(present(label, prediction, score))
    cm = confusion(rows, label, prediction, by)
    auc = roc_auc(rows, label, score, by).select(*by, "auc")
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = F.coalesce(safe_div(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(safe_div(tp, tp + fn), F.lit(0.0))
    fpr = safe_div(fp, fp + tn)
    scored = cm.select(
        *by, safe_div(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"),
        (1 - fpr).alias("tnr"),
        F.coalesce(safe_div(2 * precision * recall, precision + recall), F.lit(0.0))
        .alias("f1"))
    return scored.join(auc, by, "left") if by else scored.crossJoin(auc)


def pseudo_r2(df: DataFrame, label: str = "label", score: str = "probability",
              by: list[str] | None = None) -> DataFrame:
    """Log-likelihood, that of the base rate, and McFadden's 1 - ll / ll_null.

    A group with one class only has ll_null 0 and a null pseudo R2.
    """
    by = by or []
    p = F.least(F.greatest(F.col(score), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col(label)
    agg = df.groupBy(*by).agg(
        F.sum(y * F.log(p) + (1 - y) * F.log(1 - p)).alias("ll"),
        F.sum(y).alias("_pos"), F.count(F.lit(1)).alias("_n"))
    rate, neg = F.col("_pos") / F.col("_n"), F.col("_n") - F.col("_pos")
    ll_null = (F.when(F.col("_pos") > 0, F.col("_pos") * F.log(rate)).otherwise(0.0)
               + F.when(neg > 0, neg * F.log(1 - rate)).otherwise(0.0))
    return agg.select(*by, "ll", ll_null.alias("ll_null")).select(
        *by, "ll", "ll_null",
        F.when(F.col("ll_null") != 0, 1 - F.col("ll") / F.col("ll_null")).alias("pseudo_r2"))


def fold_rmse(df: DataFrame, label: str = "label", prediction: str = "prediction",
              by: list[str] | None = None, fold: str = "fold") -> DataFrame:
    """RMSE per group and fold, then mean and population std over folds.

    Rows without a fold belong to none and are left out.
    """
    by = by or []
    err = F.col(label) - F.col(prediction)
    per_fold = df.where(present(label, prediction) & F.col(fold).isNotNull()).groupBy(*by, fold).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
    summary = per_fold.groupBy(*by).agg(
        F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"))
    rows = per_fold.select(*by, F.col(fold).cast("int").alias("fold"), "n", "rmse",
                           F.lit(None).cast("double").alias("rmse_mean"),
                           F.lit(None).cast("double").alias("rmse_std"))
    tail = summary.select(*by, F.lit(None).cast("int").alias("fold"),
                          F.lit(None).cast("long").alias("n"),
                          F.lit(None).cast("double").alias("rmse"), "rmse_mean", "rmse_std")
    return rows.unionByName(tail)
