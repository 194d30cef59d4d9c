import pytest

from tablelens.operators import attributions as A
from tablelens.plans import explanations as X
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.mark.parametrize("job,sql", [
    (X.shap_summary, X.SHAP_SUMMARY_SQL),
    (X.shap_interaction_pairs, X.SHAP_PAIRS_SQL),
    (X.shap_dependence, X.SHAP_DEPENDENCE_SQL),
    (X.shap_interaction_partner, X.SHAP_PARTNER_SQL),
])
def test_matches_sql(spark, base, job, sql):
    assert_same_rows(job(spark, base), sql, base)


def _attr(spark, means):
    rows = []
    for i, m in enumerate(means):
        for k in range(4):
            rows.append((1, k, f"f{i}", float(k), m if k % 2 else m))
    return spark.createDataFrame(rows, "model_id long, row_key long, feature string, value double, shap double")


def test_core_features(spark):
    s = A.shap_summary(_attr(spark, [5.0, 2.5, 1.5, 1.0]))
    core = sorted(r.feature for r in s.collect() if r.is_important)
    assert core == ["f0", "f1"]
    s2 = A.shap_summary(_attr(spark, [9.0, 1.0]))
    assert not any(r.is_important for r in s2.collect())
    assert A.interaction_pairs(s2).count() == 0


def test_mixed_direction(spark):
    rows = [(1, 0, "a", 0.0, 1.0), (1, 1, "a", 1.0, -1.0)]
    df = spark.createDataFrame(rows, "model_id long, row_key long, feature string, value double, shap double")
    assert A.shap_summary(df).first().direction == "mixed"
