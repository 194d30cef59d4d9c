import math

import pytest

from tablelens.operators import metrics as M
from tablelens.plans import evaluation as E
from tablelens.plans import training_logs as L
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.mark.parametrize("job,sql", [
    (E.regression_scores_by_model, E.REGRESSION_SCORES_SQL),
    (E.binary_confusion_by_model, E.CONFUSION_SQL),
    (E.binary_scores_by_model, E.BINARY_SCORES_SQL),
    (E.roc_curve_by_model, E.ROC_CURVE_SQL),
    (E.roc_auc_by_model_split, E.ROC_AUC_SQL),
    (E.pseudo_r2_by_model, E.PSEUDO_R2_SQL),
    (E.cv_fold_scores, E.CV_FOLD_SCORES_SQL),
    (L.train_log_clean, L.TRAIN_LOG_CLEAN_SQL),
    (L.train_log_run_summary, L.TRAIN_LOG_SUMMARY_SQL),
])
def test_matches_sql(spark, base, job, sql):
    assert_same_rows(job(spark, base), sql, base)


def test_odd_tables_run(spark):
    odd = data_dir("odd")
    for job, sql in [(E.regression_scores_by_model, E.REGRESSION_SCORES_SQL),
                     (E.roc_auc_by_model_split, E.ROC_AUC_SQL),
                     (L.train_log_run_summary, L.TRAIN_LOG_SUMMARY_SQL)]:
        assert_same_rows(job(spark, odd), sql, odd)


def test_regression_scores_hand_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 2.0)], "label double, prediction double")
    r = M.regression_scores(df).first()
    assert r.mae == pytest.approx(1.0)
    assert r.mse == pytest.approx(5 / 3)
    assert r.r2 == pytest.approx(-1 / 14)
    assert r.mape == pytest.approx(0.5)
    assert r.mpe == pytest.approx(-16.6666667)


def test_regression_scores_zero_label_and_constant(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0)], "label double, prediction double")
    r = M.regression_scores(df).first()
    assert r.mpe is None and r.r2 is None


def test_binary_hand_case(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.1), (0.0, 0.0, 0.4), (1.0, 0.0, 0.4), (1.0, 1.0, 0.8)],
        "label double, prediction double, probability double")
    r = M.binary_scores(df).first()
    assert (r.accuracy, r.precision, r.recall) == (0.75, 1.0, 0.5)
    assert r.auc == pytest.approx(0.875)


def test_single_class_gives_nulls(spark):
    df = spark.createDataFrame([(1.0, 1.0, 0.9), (1.0, 0.0, 0.3)],
                               "label double, prediction double, probability double")
    r = M.binary_scores(df).first()
    assert r.fpr is None and r.tnr is None and r.auc is None
    cm = M.confusion(df).first()
    assert (cm.tn, cm.fp) == (0, 0)


def test_auc_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(float(rnd.random() < 0.4), round(rnd.random(), 2)) for _ in range(600)]
    df = spark.createDataFrame(rows, "label double, probability double")
    got = M.roc_auc(df).first().auc
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_one_class_has_no_pseudo_r2_and_missing_folds_are_left_out(spark):
    from tablelens.functions.columns import pct_half_even
    from tablelens.operators.metrics import fold_rmse, pseudo_r2

    # Made-up scores of a model that saw one class only.
    one = spark.createDataFrame([(1.0, 0.9), (1.0, 0.8)], "label double, probability double")
    row = pseudo_r2(one).first()
    assert row["ll_null"] == 0 and row["pseudo_r2"] is None
    folds = spark.createDataFrame([(1.0, 2.0, 0), (1.0, 4.0, None)], "label double, prediction double, fold int")
    assert sorted((r["fold"] is None, r["rmse"], r["rmse_mean"]) for r in fold_rmse(folds).collect()) == [
        (False, 1.0, None), (True, None, 1.0)]
    counts = spark.createDataFrame([(333349999, 1000000000), (1, 800), (3, 800), (1, 1), (0, 7)], "n long, total long")
    got = [r[0] for r in counts.select(pct_half_even(counts["n"], counts["total"])).collect()]
    assert got == [33.33, 0.12, 0.38, 100.0, 0.0]
