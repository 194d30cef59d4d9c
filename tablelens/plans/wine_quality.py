"""Good-wine classifier (quality at least 7) and its learning-curve diagnosis.

Complete samples are split 75/25 by a seeded hash of ``sample_id`` within
each label, so both sets keep the class balance and the split does not
depend on partitioning. Preparation (z-scores of the 11 measurements,
color as 0/1) is fitted on the rows each model trains on; the model is
MLlib's logistic regression. Areas under the ROC curve are exact and
computed in one distributed aggregate per scored set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import validation as V
from tablelens.operators.metrics import roc_auc
from tablelens.operators.models import fit_logistic, fit_preparation
from tablelens.operators.relational import group_positions
from tablelens.operators.sampling import key_hash, seeded_split
from tablelens.plans.wine import MEASUREMENTS, complete, wine
from tablelens.session import cut_lineage

GOOD_QUALITY = 7
TRAIN_SIZE = 0.75
SEED = 52
FOLDS = 5
KEY = "sample_id"


def labelled_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete samples with label and a stratified seeded ``split``."""
    rows = complete(wine(spark, base_dir)).select(
        KEY, *MEASUREMENTS, "color",
        (F.col("quality") >= GOOD_QUALITY).cast("int").alias("label"))
    return seeded_split(rows, [KEY], TRAIN_SIZE, SEED, strata=["label"])


def fit_classifier(train: DataFrame):
    prep = fit_preparation(train, MEASUREMENTS, ["color"])
    prepared = prep.transform(train, [KEY, "label"])
    return prep, fit_logistic(prepared, prep.features, "label")


def score(prep, model, rows: DataFrame) -> DataFrame:
    return model.predict(prep.transform(rows, [KEY, "label"]))


def wine_quality_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out samples with label, predicted class and probability of a good wine."""
    rows = cut_lineage(labelled_samples(spark, base_dir))
    prep, model = fit_classifier(rows.where(F.col("split") == "train"))
    out = score(prep, model, rows.where(F.col("split") == "test"))
    return out.select(KEY, F.col("label").cast("int"), F.col("prediction").cast("int"),
                      F.col("probability").cast("double"))


def stratified_folds(df: DataFrame, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """``fold`` 0..k-1 dealt round-robin within each label in seeded hash order,
    and ``order`` = that hash, the order in which training prefixes are taken."""
    hashed = df.withColumn("order", key_hash([KEY], seed))
    ranked = group_positions(hashed, ["label"], ["order", KEY], name="_r")
    return ranked.withColumn("fold", (F.col("_r") % k).cast("int")).drop("_r")


def auc_learning_curve(rows: DataFrame, k: int = FOLDS) -> list[tuple]:
    """(size, train AUC mean, cv AUC mean, cv AUC std) at ten training sizes.

    For fold i, training rows are the other folds' rows in ``order``; a
    size-s fit uses the first s of them and is scored on them (train) and
    on all of fold i (cv).
    """
    fold_sizes = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    n = sum(fold_sizes.values())
    sizes = V.curve_sizes(n - fold_sizes.get(0, 0))
    ranked = {}
    for i in range(k):
        others = rows.where(F.col("fold") != i)
        ranked[i] = cut_lineage(group_positions(
            others.withColumn("_all", F.lit(0)), ["_all"], ["order", KEY], name="_rank"))

    def one(size, i):
        train = ranked[i].where(F.col("_rank") < size)
        held = rows.where(F.col("fold") == i)
        prep, model = fit_classifier(train)
        tr = roc_auc(score(prep, model, train)).first()["auc"]
        cv = roc_auc(score(prep, model, held)).first()["auc"]
        return size, i, tr, cv

    out = V.run_parallel([lambda s=s, i=i: one(s, i) for s in sizes for i in range(k)])
    curve = []
    for s in sizes:
        tr = [o[2] for o in out if o[0] == s]
        cv = [o[3] for o in out if o[0] == s]
        cm, cs = V.mean_std(cv)
        curve.append((s, V.mean_std(tr)[0], cm, cs))
    return curve


def wine_classifier_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit verdict of the classifier's AUC learning curve, one row."""
    rows = labelled_samples(spark, base_dir).where(F.col("split") == "train").drop("split")
    folds = cut_lineage(stratified_folds(rows))
    curve = auc_learning_curve(folds)
    _, tr, cv, cs = curve[-1]
    gap, var, verdict = V.classification_verdict(tr, cv, cs)
    return spark.createDataFrame(
        [("logistic", "auc", tr, cv, cs, gap, var, verdict)],
        "model string, metric string, train_score double, cv_mean double, cv_std double, "
        "gap double, variability double, verdict string")
