import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.plans import store_sales as SS
from tablelens.plans import wine_quality as WQ
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def _rmse(df):
    return math.sqrt(df.agg(F.avg((F.col("sales") - F.col("prediction")) ** 2)).first()[0])


def test_linear_fit_matches_numpy_on_prepared_rows(spark, base):
    exp, prep, _ = SS.fit_on_training(spark, base, "lr")
    pdf = prep.transform(exp.rows, SS.KEYS + [SS.LABEL]).toPandas()
    x = pdf[prep.features].to_numpy(float)
    y = pdf[SS.LABEL].to_numpy(float)
    a = np.hstack([np.ones((len(x), 1)), x])
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    got = {r.term: r.coefficient for r in SS.store_sales_linear_fit(spark, base).collect()}
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-8)
    for f, b in zip(prep.features, coef[1:]):
        assert got[f] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_forest_beats_tree_and_mean(spark, base):
    tree = SS.store_sales_tree_fit(spark, base)
    forest = SS.store_sales_forest_fit(spark, base)
    assert tree.count() == forest.count() > 0
    train_mean = SS.model_rows(spark, base).where(F.col("split") == "train") \
        .agg(F.avg("sales")).first()[0]
    mean_rmse = _rmse(forest.withColumn("prediction", F.lit(train_mean)))
    assert _rmse(forest) < _rmse(tree)
    assert _rmse(forest) < mean_rmse


def test_cross_validate_rows(spark, base):
    out = SS.store_sales_cross_validate(spark, base).collect()
    folds = [r for r in out if r.stat == "value"]
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    mean = [r for r in out if r.stat == "mean"][0]
    assert mean.rmse == pytest.approx(np.mean([r.rmse for r in folds]))
    std = [r for r in out if r.stat == "std"][0]
    assert std.rmse == pytest.approx(np.std([r.rmse for r in folds]))


def test_tree_shap_adds_up_to_forest_prediction(spark, base):
    shap = SS.store_sales_tree_shap(spark, base)
    sums = shap.groupBy(*SS.KEYS).agg((F.first("base_value") + F.sum("shap")).alias("total"))
    exp, prep, model = SS.fit_on_training(spark, base, "rf", **dict(SS.MD.DEFAULTS["rf"]))
    pred = exp.predict(prep, model, SS.labelled_reports(spark, base)).select(*SS.KEYS,
                                                                            "prediction")
    joined = sums.join(pred, SS.KEYS)
    assert joined.count() == SS.labelled_reports(spark, base).count()
    worst = joined.agg(F.max(F.abs(F.col("total") - F.col("prediction"))
                             / F.greatest(F.abs("prediction"), F.lit(1.0)))).first()[0]
    assert worst < 1e-9


def test_fit_verdict_rules():
    from tablelens.operators.validation import classification_verdict, regression_verdict
    assert regression_verdict(10, 10, 1, 0, 0, 5)[2] == "underfit"
    assert regression_verdict(5, 10, 1, 1, -1, 50)[2] == "more_data_helps"
    assert regression_verdict(5, 10, 1, -1, -1, 50)[2] == "overfit"
    assert regression_verdict(9, 10, 0.5, 0, 0, 50)[2] == "generalizes"
    assert regression_verdict(9.6, 10, 2, 0, 0, 50)[2] == "insufficient_data"
    assert regression_verdict(9.6, 10, 1.2, 0, 0, 50)[2] == "inconclusive"
    assert classification_verdict(0.5, 0.55, 0.01)[2] == "underfit"
    assert classification_verdict(0.95, 0.8, 0.01)[2] == "overfit"
    assert classification_verdict(0.9, 0.88, 0.02)[2] == "generalizes"
    assert classification_verdict(0.9, 0.83, 0.12)[2] == "insufficient_data"
    assert classification_verdict(0.9, 0.83, 0.07)[2] == "inconclusive"


def test_wine_classifier_auc_and_stratified_split(spark):
    base = data_dir("sf0.01")
    from tablelens.operators.metrics import roc_auc
    out = WQ.wine_quality_classifier(spark, base)
    assert roc_auc(out).first()["auc"] > 0.7
    assert out.where((F.col("probability") >= 0.5) != (F.col("prediction") == 1)).count() == 0
    rows = WQ.labelled_samples(spark, base)
    for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(F.col("split") == "train").alias("t")).collect():
        assert r.t == math.floor(0.75 * r.n + 0.5)


def test_support_vectors_beat_least_squares_on_held_out_days(spark):
    base = data_dir("sf0.01")

    def rmse(name):
        rows = SS._test_predictions(spark, base, name).collect()
        return (sum((r["sales"] - r["prediction"]) ** 2 for r in rows) / len(rows)) ** 0.5

    assert rmse("svr") < rmse("lr")


def test_learning_curve_uses_training_rows_only(spark):
    rows = SS.curve_frame(spark, data_dir("sf0.001"))
    assert rows.where("split <> 'train' or fold is null").count() == 0


def test_new_deliveries_are_scored_by_their_own_report(spark, base, tmp_path, monkeypatch):
    monkeypatch.setattr(SS, "chosen_params", lambda *a: {"n_trees": 5, "max_depth": 4})
    spark.read.parquet(f"{base}/store_days.parquet").write.parquet(f"{tmp_path}/store_days.parquet")
    new = spark.read.parquet(f"{base}/new_store_days.parquet")
    # A flag that training never saw counts like a missing one.
    odd = new.withColumn("weekend", F.when(F.col("store_id") % 2 == 0, "?").otherwise(F.col("weekend")))
    odd.write.parquet(f"{tmp_path}/new_store_days.parquet")
    whole = SS.store_sales_predict_batch(spark, str(tmp_path)).toPandas()
    assert len(whole) == new.select("store_id", "sale_date").distinct().count() and whole["prediction"].notna().all()
    missing = odd.withColumn("weekend", F.nullif("weekend", F.lit("?"))).where("store_id % 2 = 0")
    missing.write.mode("overwrite").parquet(f"{tmp_path}/new_store_days.parquet")
    monkeypatch.setattr(SS, "_save_chosen_model", None)  # the saved model is used, not fitted again
    part = SS.store_sales_predict_batch(spark, str(tmp_path)).toPandas()
    both = part.merge(whole, on=["store_id", "sale_date", "loaded_at"])
    assert len(both) == len(part) and (both["prediction_x"] == both["prediction_y"]).all()


def test_transformed_sales_return_to_sales_units(spark, base):
    got = SS.store_sales_transformed_target(spark, base)
    sales = SS.model_rows(spark, base).where("split = 'train'").agg(F.min("sales"), F.max("sales"), F.avg("sales")).first()
    assert got.where(~F.col("prediction").between(sales[0], sales[1])).isEmpty()
    assert _rmse(got) < _rmse(got.withColumn("prediction", F.lit(sales[2])))
