"""Scoring jobs over stored predictions (``scored_rows``): regression scores,
confusion counts, binary scores, ROC points, exact AUC, pseudo R2 and
cross-validation fold summaries, per model (and split)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import metrics as M
from tablelens.sources.tables import load_table


def _rows(spark: SparkSession, base_dir: str, task: str) -> DataFrame:
    return (load_table(spark, base_dir, "scored_rows")
            .where(F.col("task") == task)
            .select("model", "split", "fold", "label", "prediction", "probability"))


def regression_scores_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.regression_scores(_rows(spark, base_dir, "regression"), by=["model", "split"])


def binary_confusion_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.confusion(_rows(spark, base_dir, "binary"), by=["model", "split"])


def binary_scores_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.binary_scores(_rows(spark, base_dir, "binary"), by=["model"])


def roc_curve_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _rows(spark, base_dir, "binary").where(M.present("label", "prediction", "probability"))
    return M.roc_curve(rows, by=["model"])


def roc_auc_by_model_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.roc_auc(_rows(spark, base_dir, "binary"), by=["model", "split"])


def pseudo_r2_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _rows(spark, base_dir, "binary").where(M.present("label", "prediction", "probability"))
    return M.pseudo_r2(rows, by=["model"])


def cv_fold_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _rows(spark, base_dir, "regression").where(F.col("split") == "cv")
    return M.fold_rmse(rows, by=["model"])


# ---------------------------------------------------------------- SQL statements of results

_REG = """(SELECT * FROM scored_rows WHERE task = 'regression' AND label IS NOT NULL
  AND NOT isnan(label) AND prediction IS NOT NULL AND NOT isnan(prediction))"""
_BIN = """(SELECT * FROM scored_rows WHERE task = 'binary' AND label IS NOT NULL
  AND NOT isnan(label) AND prediction IS NOT NULL AND NOT isnan(prediction)
  AND probability IS NOT NULL AND NOT isnan(probability))"""

REGRESSION_SCORES_SQL = f"""
SELECT model, split, count(*) AS n,
  CASE WHEN var_pop(label) > 0 THEN 1 - sum((label - prediction) ^ 2) / (var_pop(label) * count(*)) END AS r2,
  avg(abs(label - prediction)) AS mae, avg((label - prediction) ^ 2) AS mse,
  sqrt(avg((label - prediction) ^ 2)) AS rmse,
  avg(abs(label - prediction) / greatest(abs(label), 2.220446049250313e-16)) AS mape,
  CASE WHEN sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) = 0
       THEN avg((label - prediction) / label) * 100 END AS mpe
FROM {_REG} r GROUP BY model, split
"""

CONFUSION_SQL = """
SELECT model, split,
  count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn,
  count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM scored_rows WHERE task = 'binary' AND label IS NOT NULL AND NOT isnan(label)
  AND prediction IS NOT NULL AND NOT isnan(prediction)
GROUP BY model, split
"""

_AUC_BODY = """
g AS (SELECT {keys}, probability,
        sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
        sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
      FROM r GROUP BY {keys}, probability),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY probability
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT {keys}, sum(pos) AS n_pos, sum(neg) AS n_neg,
        sum(pos * (below + neg / 2.0)) AS u FROM c GROUP BY {keys})
"""

ROC_AUC_SQL = f"""
WITH r AS (SELECT * FROM scored_rows WHERE task = 'binary' AND label IS NOT NULL
  AND NOT isnan(label) AND probability IS NOT NULL AND NOT isnan(probability)),
{_AUC_BODY.format(keys="model, split")}
SELECT model, split, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc FROM a
"""

BINARY_SCORES_SQL = f"""
WITH r AS {_BIN},
{_AUC_BODY.format(keys="model")},
m AS (SELECT model,
  count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn,
  count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM r GROUP BY model),
s AS (SELECT model, (tp + tn) * 1.0 / (tp + tn + fp + fn) AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp * 1.0 / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN fp + tn > 0 THEN fp * 1.0 / (fp + tn) END AS fpr FROM m)
SELECT s.model, accuracy, precision, recall, fpr, 1 - fpr AS tnr,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  CASE WHEN a.n_pos > 0 AND a.n_neg > 0 THEN a.u / (a.n_pos * a.n_neg) END AS auc
FROM s JOIN a ON s.model = a.model
"""

ROC_CURVE_SQL = f"""
WITH r AS {_BIN},
g AS (SELECT model, probability, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
        sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg FROM r GROUP BY model, probability),
t AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM g GROUP BY model),
c AS (SELECT g.model, probability,
        CAST(row_number() OVER (PARTITION BY g.model ORDER BY probability DESC) AS INTEGER) AS point_no,
        sum(pos) OVER (PARTITION BY g.model ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cp,
        sum(neg) OVER (PARTITION BY g.model ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cn
      FROM g)
SELECT c.model, point_no, probability AS threshold,
  CASE WHEN t.N > 0 THEN cn / t.N END AS fpr, CASE WHEN t.P > 0 THEN cp / t.P END AS tpr
FROM c JOIN t ON c.model = t.model
UNION ALL
SELECT model, 0, NULL, 0.0, 0.0 FROM t
"""

PSEUDO_R2_SQL = f"""
WITH r AS (SELECT model, label, least(greatest(probability, 1e-15), 1 - 1e-15) AS p FROM {_BIN} b),
a AS (SELECT model, sum(label * ln(p) + (1 - label) * ln(1 - p)) AS ll, sum(label) AS pos,
        count(*) AS n FROM r GROUP BY model),
c AS (SELECT model, ll, CASE WHEN pos > 0 AND pos < n THEN pos * ln(pos / n) + (n - pos) * ln(1 - pos / n)
        ELSE 0 END AS ll_null FROM a)
SELECT model, ll, ll_null, CASE WHEN ll_null <> 0 THEN 1 - ll / ll_null END AS pseudo_r2 FROM c
"""

CV_FOLD_SCORES_SQL = f"""
WITH f AS (SELECT model, fold, count(*) AS n, sqrt(avg((label - prediction) ^ 2)) AS rmse
           FROM {_REG} r WHERE split = 'cv' AND fold IS NOT NULL GROUP BY model, fold)
SELECT model, CAST(fold AS INTEGER) AS fold, n, rmse, CAST(NULL AS DOUBLE) AS rmse_mean,
       CAST(NULL AS DOUBLE) AS rmse_std FROM f
UNION ALL
SELECT model, NULL, NULL, NULL, avg(rmse), stddev_pop(rmse) FROM f GROUP BY model
"""
