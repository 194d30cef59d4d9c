"""Jobs over stored attributions: summaries, interaction pairs, dependence
data and interaction partners, per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators import attributions as A
from tablelens.sources.tables import load_table


def _attr(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "attributions")


def shap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.shap_summary(_attr(spark, base_dir))


def shap_interaction_pairs(spark: SparkSession, base_dir: str,
                           include_secondary: bool = False) -> DataFrame:
    return A.interaction_pairs(A.shap_summary(_attr(spark, base_dir)), include_secondary)


def shap_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    attr = _attr(spark, base_dir)
    return A.dependence_rows(attr, A.interaction_pairs(A.shap_summary(attr)))


def shap_interaction_partner(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.interaction_partner(_attr(spark, base_dir))


_SUMMARY_BODY = """
a AS (SELECT model_id, feature, avg(abs(shap)) AS mean_abs_shap, avg(shap) AS mean_shap,
        stddev_samp(shap) AS std_shap FROM attributions GROUP BY model_id, feature),
b AS (SELECT *, CASE WHEN mean_shap > 0 THEN 'positive' WHEN mean_shap < 0 THEN 'negative'
        ELSE 'mixed' END AS direction, std_shap / (mean_abs_shap + 1e-9) AS cv,
        mean_abs_shap / sum(mean_abs_shap) OVER (PARTITION BY model_id) AS importance_ratio
      FROM a),
s AS (SELECT *, CASE WHEN cv < 1 THEN 'stable' ELSE 'variable' END AS variability,
        sum(importance_ratio) OVER (PARTITION BY model_id ORDER BY mean_abs_shap DESC, feature
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS importance_cumsum,
        row_number() OVER (PARTITION BY model_id ORDER BY mean_abs_shap DESC, feature) AS rnk
      FROM b)
"""

SHAP_SUMMARY_SQL = f"""
WITH {_SUMMARY_BODY}
SELECT model_id, feature, mean_abs_shap, mean_shap, std_shap, direction, cv, variability,
  importance_ratio, importance_cumsum, coalesce(importance_cumsum <= 0.8, false) AS is_important
FROM s
"""

_PAIRS_BODY = f"""
{_SUMMARY_BODY},
c AS (SELECT *, coalesce(importance_cumsum <= 0.8, false) AS core FROM s),
p AS (SELECT f.model_id, f.feature, q.feature AS partner, f.rnk AS fr, q.rnk AS pr
      FROM c f JOIN c q ON f.model_id = q.model_id AND f.feature <> q.feature
      WHERE (f.core OR f.variability = 'variable') AND q.core)
"""

SHAP_PAIRS_SQL = f"""
WITH {_PAIRS_BODY}
SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY fr, pr) AS INTEGER) AS pair_rank,
  feature, partner FROM p
"""

SHAP_DEPENDENCE_SQL = f"""
WITH {_PAIRS_BODY}
SELECT f.model_id, f.row_key, f.feature, p.partner, f.value, f.shap, g.value AS partner_value
FROM attributions f JOIN p ON f.model_id = p.model_id AND f.feature = p.feature
JOIN attributions g ON g.model_id = f.model_id AND g.row_key = f.row_key AND g.feature = p.partner
"""

SHAP_PARTNER_SQL = """
WITH n AS (SELECT model_id, feature, count(*) AS n FROM attributions GROUP BY model_id, feature),
o AS (SELECT a.model_id, a.row_key, a.feature, a.shap,
        floor((row_number() OVER (PARTITION BY a.model_id, a.feature ORDER BY a.value, a.row_key) - 1)
              / least(50, greatest(1, floor(n.n / 10)))) AS run
      FROM attributions a JOIN n USING (model_id, feature)),
j AS (SELECT o.model_id, o.feature, g.feature AS partner, o.run, o.shap, g.value AS gv
      FROM o JOIN attributions g ON g.model_id = o.model_id AND g.row_key = o.row_key
      WHERE g.feature <> o.feature),
r AS (SELECT model_id, feature, partner, run,
        CASE WHEN stddev_pop(shap) > 0 AND stddev_pop(gv) > 0
             THEN abs(covar_pop(shap, gv) / (stddev_pop(shap) * stddev_pop(gv))) ELSE 0 END AS c
      FROM j GROUP BY model_id, feature, partner, run),
s AS (SELECT model_id, feature, partner, sum(c) AS score FROM r GROUP BY ALL)
SELECT model_id, feature, arg_min(partner, (-score, partner)) AS partner, max(score) AS score
FROM s GROUP BY model_id, feature
"""
