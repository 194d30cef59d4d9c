"""Forests fitted to many samples at once, against fits of one sample after another."""

import pytest
from pyspark.sql import functions as F

from tablelens.operators.forest import fit_forests
from tablelens.operators.models import fit_preparation, fit_preparations
from tablelens.operators.samples import forest_errors, gather_samples


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows with gaps; only the later ones have the flag's second level.
    df = spark.range(2000).select("id", F.when(F.rand(1) < 0.9, F.rand(2) * 6).alias("x"), F.rand(3).alias("z"), F.when(
        F.rand(4) < 0.9, F.when((F.rand(5) < 0.2) & (F.col("id") > 500), "Y").otherwise("N")).alias("flag"))
    return df.withColumn("y", F.sin(F.coalesce("x", F.lit(1.0))) * 10 + F.col("z") + F.col("flag").eqNullSafe("Y").cast("int") * 5).cache()


@pytest.fixture(scope="module")
def samples(spark):
    return [(F.expr(train), F.expr(held)) for train, held in
            (("id < 400", "id >= 1500"), ("id < 1500", "id >= 1500"), ("id >= 500", "id < 500"))]


def test_preparations_equal_those_of_each_sample(rows, samples):
    found = fit_preparations(rows, [train for train, _ in samples], ["x", "z"], ["flag"])
    for got, (train, _) in zip(found, samples):
        alone = fit_preparation(rows.where(train), ["x", "z"], ["flag"])
        assert got.features == alone.features and got.encoder == alone.encoder
        assert got.fill == pytest.approx(alone.fill)
        assert got.mean == pytest.approx(alone.mean) and got.std == pytest.approx(alone.std)


def test_errors_equal_those_of_single_fits(rows, samples):
    parts = [(60, None), (20, 4)]
    cells = gather_samples(rows, samples, ["x", "z"], ["flag"], "y")
    found = forest_errors(cells, [0, 1, 2], parts, min_leaf=3, max_features="sqrt")
    assert forest_errors(cells, [2], parts, min_leaf=3, max_features="sqrt")[0] == [pytest.approx(e) for e in found[2]]
    for got, (train, held) in zip(found, samples):
        prep = fit_preparation(rows.where(train), ["x", "z"], ["flag"])
        forests = fit_forests(prep.transform(rows.where(train), ["y"]), prep.features, "y", parts, 3, "sqrt")
        for errors, forest in zip(got, forests):
            for error, part in zip(errors, (train, held)):
                scored = forest.predict(prep.transform(rows.where(part), ["y"]))
                assert error == pytest.approx(scored.agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))).first()[0], rel=0.02)


def test_all_samples_share_their_jobs(spark, rows, samples):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("samples", "")
    many = samples * 5
    forest_errors(gather_samples(rows, many, ["x", "z"], ["flag"], "y"), list(range(len(many))), [(5, 3)])
    assert len(tracker.getJobIdsForGroup("samples")) < 2 * len(many)
    spark.sparkContext.setJobGroup("", "")
