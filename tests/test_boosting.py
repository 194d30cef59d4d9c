import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators.boosting import boost_cells, boosted_predictions, fit_boosted_cells, grow_tree

SETTING = {"n_iter": 60, "learning_rate": 0.1, "max_depth": 3, "min_leaf": 5, "subsample": 1.0}


def test_a_tree_splits_where_the_squared_error_falls_most():
    # Made-up cells: targets jump between bins 1 and 2 of the second feature; the last cell has no rows.
    bins = np.array([[0, 0], [1, 1], [0, 2], [1, 3], [0, 3]])
    weight = np.array([2.0, 1.0, 1.0, 2.0, 0.0])
    total = weight * np.array([1.0, 1.0, 7.0, 7.0, 0.0])
    assert grow_tree(bins, weight, total, 1, 1, 4).tolist() == [1, 1, 7, 7, 7]
    assert grow_tree(bins, weight, total, 3, 4, 4) == pytest.approx([4, 4, 4, 4, 4])  # too few rows for a split


def test_settings_predict_held_out_rows(spark):
    # Made-up rows with a known curve and a flag.
    rows = spark.range(4000).select(
        "id", (F.rand(1) * 6).alias("x"), (F.rand(2) < 0.3).cast("int").alias("flag"),
        (F.col("id") % 4 == 0).alias("held_out"))
    rows = rows.withColumn("y", F.sin("x") * 10 + F.col("flag") * 5).cache()
    settings = [SETTING, {**SETTING, "n_iter": 5}, {**SETTING, "max_depth": -1, "subsample": 0.8}]
    got = boosted_predictions(rows, ["x", "flag"], "y", "held_out", settings)
    assert got.count() == 1000 and got.where("not held_out").isEmpty()
    rmse = got.agg(*[F.sqrt(F.avg((F.col("y") - F.col("boosted")[i]) ** 2)) for i in range(3)]).first()
    assert rmse[0] < 1 and rmse[2] < 1 and rmse[1] > 2 * rmse[0]
    alone = boosted_predictions(rows, ["x", "flag"], "y", "held_out", settings[1:2])
    both = got.select("id", F.col("boosted")[1].alias("a")).join(alone.select("id", F.col("boosted")[0].alias("b")), "id")
    assert both.where("abs(a - b) > 1e-9").isEmpty()


def test_one_fit_costs_few_jobs_however_many_trees(spark):
    from tablelens.operators.models import fit_model

    # Made-up rows with a known curve and a flag.
    rows = spark.range(4000).select("id", (F.rand(1) * 6).alias("x"), (F.rand(2) < 0.3).cast("int").alias("flag"))
    rows = rows.withColumn("y", F.sin("x") * 10 + F.col("flag") * 5).cache()
    spark.sparkContext.setJobGroup("boosted", "one fit")
    try:
        model = fit_model("gbt", rows, ["x", "flag"], "y", n_iter=60)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosted")) < 20
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    error = F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))
    assert model.predict(rows).agg(error).first()[0] < 0.5
    part = fit_boosted_cells(rows, ["x", "flag"], "y", n_iter=60, subsample=0.8, min_leaf=5)
    assert part.predict(rows).agg(error).first()[0] < 0.5


def test_permuting_a_column_costs_twice_its_share_of_the_variance(spark):
    from tablelens.operators.models import fit_linear
    from tablelens.plans.store_sales import permuted_r2_drop

    # Made-up rows: nine tenths of the variance of y come from a, a tenth from b.
    rows = spark.range(2000).select("id", F.randn(1).alias("a"), F.randn(2).alias("b"))
    rows = rows.withColumn("y", F.col("a") * 3 + F.col("b")).cache()
    drops = permuted_r2_drop(rows, fit_linear(rows, ["a", "b"], "y"), ["a", "b"], "y", ["id"], 4, 42)
    assert {f: mean for f, mean, _ in drops} == pytest.approx({"a": 1.8, "b": 0.2}, abs=0.1)


def test_equal_values_are_left_as_they_are_by_the_power_transform(spark):
    from tablelens.plans.store_days import fit_yeo_johnson

    assert fit_yeo_johnson(spark.createDataFrame([(5.0,)] * 4, "v double"), "v") == 1.0


def test_boosting_tells_its_losses_and_gains(spark):
    # Made-up rows: y depends on x and the flag, and not on the third column, which has one value.
    rows = spark.range(4000).select((F.rand(1) * 6).alias("x"), (F.rand(2) < 0.3).cast("int").alias("flag"), F.lit(1).alias("same"))
    rows = rows.withColumn("y", F.sin("x") * 10 + F.col("flag") * 5).cache()
    model, history = boost_cells(rows, ["x", "flag", "same"], "y", n_iter=40, max_depth=3, first_rate=1.0)
    error = model.predict(rows).agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0]
    assert len(history.losses) == 40 and history.losses[-1] == pytest.approx(error)
    assert history.losses[-1] < history.losses[0] < rows.agg(F.stddev_pop("y")).first()[0]
    assert [f for f, _, _ in history.gains] == ["x", "flag"] and all(g > 0 and n > 0 for _, g, n in history.gains)
    # A single whole tree saves exactly what its splits gain.
    _, one = boost_cells(rows, ["x", "flag"], "y", n_iter=1, max_depth=3, first_rate=1.0)
    saved = 4000 * (rows.agg(F.var_pop("y")).first()[0] - one.losses[0] ** 2)
    assert sum(g * n for _, g, n in one.gains) == pytest.approx(saved)
