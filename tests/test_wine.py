import numpy as np
import pytest

from tablelens.operators.decompose import minka_rank
from tablelens.operators.profile import numeric_profile
from tablelens.plans import wine as W
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_profile_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "v double")
    r = numeric_profile(df).first()
    assert (r["count"], r.q1, r.median, r.q3) == (5, 2.0, 3.0, 4.0)
    assert (r.down, r.up, r.outlier_count) == (-1.0, 7.0, 1)
    assert r.na_rate == pytest.approx(16.6666667) and r.outlier_rate == pytest.approx(16.6666667)
    assert r.skew == pytest.approx(2.2324, abs=1e-4)
    assert (r.dist, r.log_need) == ("extreme_right", "high")


def test_profile_constant_and_short(spark):
    const = spark.createDataFrame([(7.0,)] * 5, "v double")
    r = numeric_profile(const).first()
    assert (r.skew, r.dist, r.log_need) == (0.0, "symmetric", "low")
    short = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    r = numeric_profile(short).first()
    assert r.skew is None and r.dist is None


def test_profile_skips_wrong_roles(spark):
    df = spark.createDataFrame([("a", True)], "s string, b boolean")
    assert numeric_profile(df).count() == 0
    assert len(numeric_profile(df).columns) == 19


def test_wine_profile_matches_pandas(spark, base):
    got = {r.field: r for r in W.wine_numeric_profile(spark, base).collect()}
    pdf = duck(base).sql("SELECT * FROM wine_samples").df()
    for f in [c for c in pdf.columns if c not in ("sample_id", "color")]:
        s = pdf[f].astype(float)
        r = got[f]
        assert r["count"] == s.count()
        assert r.q1 == pytest.approx(s.quantile(0.25)) and r.q3 == pytest.approx(s.quantile(0.75))
        assert r.std == pytest.approx(s.std())
        assert r.skew == pytest.approx(s.skew())


def test_robust_scale_matches_sql(spark, base):
    assert_same_rows(W.wine_robust_scale(spark, base), W.WINE_ROBUST_SQL, base)


def test_pca_matches_numpy(spark, base):
    pdf = duck(base).sql(f"SELECT * FROM wine_samples").df()[W.MEASUREMENTS].dropna()
    x = pdf.to_numpy()
    z = (x - x.mean(0)) / x.std(0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    ratio = vals / vals.sum()
    k = int(np.argmax(np.cumsum(ratio) > 0.8) + 1)
    var = sorted(W.wine_pca_variance(spark, base).collect())
    assert np.allclose([r.explained_variance_ratio for r in var], ratio, atol=1e-10)
    assert sum(r.chosen for r in var) == k
    load = W.wine_pca_loadings(spark, base).toPandas()
    mat = load.pivot(index="feature", columns="component", values="loading").loc[W.MEASUREMENTS]
    v = mat.to_numpy()
    assert np.allclose(v.T @ v, np.eye(k), atol=1e-9)
    for c in range(k):
        assert np.allclose(np.abs(v[:, c]), np.abs(vecs[:, c]), atol=1e-7)
        assert v[np.argmax(np.abs(v[:, c])), c] > 0
    scores = W.wine_pca_scores(spark, base).toPandas()
    assert len(scores) == len(x) * k
    first = scores[scores.component == 1]["score"].to_numpy()
    assert np.var(first) == pytest.approx(vals[0], rel=1e-8)


@pytest.mark.parametrize("rank", [1, 3, 6])
def test_minka_recovers_planted_rank(rank):
    rng = np.random.default_rng(rank)
    n, p = 1000, 11
    x = rng.normal(size=(n, rank)) @ rng.normal(size=(rank, p)) + rng.normal(0, 0.3, (n, p))
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    assert minka_rank(eig, n) == rank


def test_biplot_rows(spark, base):
    out = W.wine_biplot(spark, base)
    arrows = out.where("kind = 'arrow'").collect()
    assert len(arrows) == 11
    assert all(r.label_x == pytest.approx(1.15 * r.x) for r in arrows)
    pts = out.where("kind = 'point'").toPandas()
    assert pts.x.max() - pts.x.min() == pytest.approx(1.0)


def test_loading_labels():
    loadings = {"b": 0.5, "a": -0.5 - 1e-12, "c": -0.001, "d": 0.7}
    assert W.loading_labels(loadings) == ["d (0.70)", "a (-0.50)", "b (0.50)", "c (-0.00)"]


def test_component_report_agrees_with_scores(spark):
    base = data_dir("sf0.001")
    scores = W.wine_pca_scores(spark, base).toPandas()
    ratios = {r.component: r.explained_variance_ratio for r in W.wine_pca_variance(spark, base).collect()}
    out = W.wine_component_report(spark, base).collect()
    assert [r.component for r in out] == sorted(scores.component.unique())
    for r in out:
        own = scores[scores.component == r.component]
        assert r.quality_corr == pytest.approx(np.corrcoef(own.score, own.quality)[0, 1], abs=1e-9)
        assert r.explained_variance_ratio == pytest.approx(ratios[r.component])
        assert len(r.labels) == len(W.MEASUREMENTS)
