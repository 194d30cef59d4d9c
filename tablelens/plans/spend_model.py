"""Does the latent structure of card spending help to predict the amount of a record?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.models import fit_linear
from tablelens.operators.relational import join_lookup
from tablelens.operators.sampling import seeded_split
from tablelens.operators.validation import score_frame
from tablelens.plans.spending import (_run_dir, factors_of, load_classified, matrix_of, valid_spend)
from tablelens.plans.store_days import SEED, TRAIN_SIZE
from tablelens.session import cut_lineage


def split_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records without refunds, three quarters of them for training."""
    valid = valid_spend(load_classified(spark, base_dir),
                        ["txn_id", "district", "industry", "card_kind", "amount", "n_uses"])
    return cut_lineage(seeded_split(valid.where("amount >= 0 and not isnan(amount)"), ["txn_id"], TRAIN_SIZE, SEED))


def with_structure(rows: DataFrame, train: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the loadings of each row's industry and the affinity of its district, learned from ``train``.

    They are 0 for a district or industry that ``train`` lacks.
    """
    factors = factors_of(matrix_of(train))
    names = [f"loading_{f + 1}" for f in range(factors.k)]
    loadings = rows.sparkSession.createDataFrame(
        [(c, *map(float, v[:factors.k])) for c, v in zip(factors.matrix.industries, factors.loadings())],
        "industry string, " + ", ".join(f"{n} double" for n in names))
    affinity = factors.affinity_long().select("district", "industry", "affinity")
    joined = join_lookup(rows.join(F.broadcast(loadings), "industry", "left"),  # one row per known industry
                         affinity, ["district", "industry"], "left")
    return joined.fillna(0.0, [*names, "affinity"]), [*names, "affinity"]


def card_spend_structure_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted amounts of held-out records, without and with the features of latent structure.

    Both least-squares fits predict ln(1 + amount). Their R2, MAE and RMSE on
    the held-out records, in amounts and in logarithms, are written as a table.
    """
    rows = split_records(spark, base_dir)
    train = rows.where("split = 'train'")
    kinds = sorted(r[0] for r in train.select("card_kind").distinct().collect() if r[0] is not None)
    base = ["n_uses", *(f"kind_{i}" for i in range(len(kinds)))]
    featured, structure = with_structure(rows, train)
    featured = cut_lineage(featured.withColumns({
        "label": F.log1p("amount"), "n_uses": F.coalesce(F.col("n_uses").cast("double"), F.lit(0.0)),
        **{f"kind_{i}": F.col("card_kind").eqNullSafe(kind).cast("double") for i, kind in enumerate(kinds)}}))
    known, tested = featured.where("split = 'train'"), featured.where("split = 'test'")
    for name, features in (("base", base), ("structure", base + structure)):
        model = fit_linear(known, features, "label")
        tested = model.predict(tested).withColumnRenamed("prediction", f"log_{name}").withColumn(
            f"prediction_{name}", F.expm1(f"log_{name}"))
    run = _run_dir(spark, base_dir, "card_spend_structure_model")
    tested.select("txn_id", "amount", "label", "log_base", "log_structure", "prediction_base",
                  "prediction_structure").write.mode("overwrite").parquet(f"{run}/predictions")
    tested = spark.read.parquet(f"{run}/predictions")
    scores = [score_frame(tested, label, f"{prefix}_{name}").select(
        F.lit(name).alias("fit"), F.lit(unit).alias("unit"), "r2", "mae", "rmse")
        for name in ("base", "structure")
        for unit, label, prefix in (("amount", "amount", "prediction"), ("log", "label", "log"))]
    reduce(DataFrame.unionByName, scores).coalesce(1).write.mode("overwrite").parquet(f"{run}/scores")
    return tested.select("txn_id", "amount", "prediction_base", "prediction_structure")
