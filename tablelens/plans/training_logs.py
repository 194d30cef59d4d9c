"""Boosted-training log jobs: clean loss curves and per-run summaries.

A run's own line for an iteration is the earliest (smallest elapsed time);
later lines with the same iteration are leftovers of a concurrent run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.tables import load_table

CHECKPOINT_ITERS = (99, 199, 299)


def clean_curves(log: DataFrame) -> DataFrame:
    """One line per (run_id, iter): the earliest one, with its rmse."""
    first = log.groupBy("run_id", "iter").agg(
        F.min(F.struct("passed_ms", "rmse")).alias("m"), F.count(F.lit(1)).alias("_lines"))
    return first.select("run_id", "iter", F.col("m.rmse").alias("rmse"),
                        F.col("m.passed_ms").alias("passed_ms"), "_lines")


def train_log_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    curves = clean_curves(load_table(spark, base_dir, "train_log"))
    runs = curves.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_iters"),
        F.max_by("rmse", "iter").alias("final_rmse"))
    return curves.join(runs, "run_id").select(
        "run_id", "iter", "rmse", "passed_ms", "n_iters", "final_rmse")


def train_log_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    curves = clean_curves(load_table(spark, base_dir, "train_log"))
    at = {i: F.max(F.when(F.col("iter") == i, F.col("rmse"))) for i in (0, *CHECKPOINT_ITERS)}
    runs = curves.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_iters"),
        at[0].alias("rmse_first"),
        *[at[i].alias(f"rmse_{i}") for i in CHECKPOINT_ITERS],
        F.max_by("rmse", "iter").alias("rmse_last"),
        F.max_by("passed_ms", "iter").alias("total_ms"),
        (F.sum("_lines") - F.count(F.lit(1))).cast("int").alias("n_leftover"))
    return runs.select("run_id", "n_iters", "rmse_first",
                       *[f"rmse_{i}" for i in CHECKPOINT_ITERS], "rmse_last", "total_ms",
                       (F.col("total_ms") / F.col("n_iters")).alias("ms_per_iter"),
                       "n_leftover")


TRAIN_LOG_CLEAN_SQL = """
WITH f AS (SELECT run_id, iter, arg_min(rmse, (passed_ms, rmse)) AS rmse, min(passed_ms) AS passed_ms
           FROM train_log GROUP BY run_id, iter),
r AS (SELECT run_id, CAST(count(*) AS INTEGER) AS n_iters, arg_max(rmse, iter) AS final_rmse
      FROM f GROUP BY run_id)
SELECT f.run_id, f.iter, f.rmse, f.passed_ms, r.n_iters, r.final_rmse FROM f JOIN r USING (run_id)
"""

TRAIN_LOG_SUMMARY_SQL = """
WITH f AS (SELECT run_id, iter, arg_min(rmse, (passed_ms, rmse)) AS rmse, min(passed_ms) AS passed_ms,
                  count(*) AS lines FROM train_log GROUP BY run_id, iter)
SELECT run_id, CAST(count(*) AS INTEGER) AS n_iters,
  max(CASE WHEN iter = 0 THEN rmse END) AS rmse_first,
  max(CASE WHEN iter = 99 THEN rmse END) AS rmse_99,
  max(CASE WHEN iter = 199 THEN rmse END) AS rmse_199,
  max(CASE WHEN iter = 299 THEN rmse END) AS rmse_299,
  arg_max(rmse, iter) AS rmse_last, arg_max(passed_ms, iter) AS total_ms,
  arg_max(passed_ms, iter) / count(*) AS ms_per_iter,
  CAST(sum(lines) - count(*) AS INTEGER) AS n_leftover
FROM f GROUP BY run_id
"""
