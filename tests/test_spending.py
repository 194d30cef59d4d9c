import numpy as np
import pandas as pd
import pytest

from tablelens.plans import spending as S
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_ingest_matches_sql(spark, base):
    assert_same_rows(S.card_spend_ingest(spark, base), S.CLEAN_SPEND_SQL, base)


def test_ingest_rerun_is_idempotent(spark, base):
    first = sorted(S.card_spend_ingest(spark, base).collect())
    second = sorted(S.card_spend_ingest(spark, base).collect())
    assert first == second


def test_quarantine(spark, base):
    assert_same_rows(S.card_spend_quarantine_report(spark, base), S.QUARANTINE_COUNTS_SQL, base)


def test_category_frequencies_and_extremes(spark, base):
    assert_same_rows(S.card_spend_category_frequencies(spark, base),
                     S.CATEGORY_FREQUENCIES_SQL, base)
    assert_same_rows(S.card_spend_category_extremes(spark, base),
                     S.CATEGORY_EXTREMES_SQL, base)


def test_category_extremes_small(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "c string")
    freq = S.category_frequencies(df, ["c"])
    got = {r["category"]: r["rate_pct"] for r in freq.collect()}
    assert got == {"a": 50.0, None: 33.33, "b": 16.67}
    ext = S.category_extremes(freq).first()
    assert (ext.most_category, ext.least_category) == ("a", "b")


def test_pivot_scaled_share(spark, base):
    assert_same_rows(S.district_industry_pivot(spark, base), S.PIVOT_SQL, base)
    assert_same_rows(S.district_spend_matrix_scaled(spark, base), S.SCALED_MATRIX_SQL, base)
    assert_same_rows(S.industry_spend_share(spark, base), S.INDUSTRY_SHARE_SQL, base)


def _numpy_factors(base):
    z = duck(base).sql(S.SCALED_MATRIX_SQL).df()
    m = z.pivot(index="district", columns="industry", values="z").sort_index()
    x = m.to_numpy()
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    scores = x @ vt.T
    ratio = scores.var(axis=0) / x.var(axis=0).sum()
    k = int(np.argmax(np.cumsum(ratio) > 0.9) + 1)
    recon = scores[:, :k] @ vt[:k]
    return m, s, ratio, k, pd.DataFrame(recon, index=m.index, columns=m.columns)


def test_factors_match_numpy(spark, base):
    m, s, ratio, k, recon = _numpy_factors(base)
    vals = sorted(S.district_spend_svd_values(spark, base).collect())
    assert np.allclose([r.singular_value for r in vals], s, atol=1e-8)
    assert all(r.k_90 == k for r in vals)
    fac = sorted(S.district_spend_factors(spark, base).collect())
    assert np.allclose([r.explained_variance_ratio for r in fac], ratio, atol=1e-9)
    aff = S.district_industry_affinity(spark, base).toPandas()
    piv = aff.pivot(index="district", columns="industry", values="affinity").sort_index()
    assert np.allclose(piv.to_numpy(), recon.to_numpy(), atol=1e-8)
    rec = {r.district: (r.rank1, r.rank2, r.rank3)
           for r in S.district_industry_recommend(spark, base).collect()}
    for d, row in recon.iterrows():
        best = sorted(row.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        assert rec[d] == tuple(b[0] for b in best)


def test_loadings_orthonormal_and_oriented(spark, base):
    sf = S.spend_factors(spark, base)
    v = sf.model.components
    assert np.allclose(v.T @ v, np.eye(v.shape[1]), atol=1e-9)
    for f in range(v.shape[1]):
        assert v[np.argmax(np.abs(v[:, f])), f] > 0
    top = S.industry_top_loadings(spark, base).collect()
    assert len(top) == 4 * sf.k


def test_full_rank_reconstruction_equals_input(spark, base):
    sf = S.spend_factors(spark, base, threshold=1.1)
    aff = sf.affinity_long().toPandas()
    z = duck(base).sql(S.SCALED_MATRIX_SQL).df()
    merged = aff.merge(z, on=["district", "industry"])
    assert np.allclose(merged["affinity"], merged["z"], atol=1e-8)


def test_enrich_covers_every_valid_record(spark, base):
    out = S.card_spend_affinity_enrich(spark, base)
    assert out.count() == out.select("txn_id").distinct().count()
    assert out.where("affinity IS NULL").count() == 0


def test_loadings_are_unit_factors_and_give_the_affinity(spark):
    import numpy as np

    from tablelens.plans import spending

    base = data_dir("sf0.001")
    rows = spending.card_spend_loadings_enrich(spark, base).collect()
    by_industry = {}
    for r in rows:
        assert by_industry.setdefault(r["industry"], r["loadings"]) == r["loadings"]
    assert np.allclose((np.array(list(by_industry.values())) ** 2).sum(0), 1)
    scores = {}
    for r in spending.district_factor_scores(spark, base).collect():
        scores.setdefault(r["district"], {})[r["factor"]] = r["score"]
    affinity = {r["txn_id"]: r["affinity"] for r in spending.card_spend_affinity_enrich(spark, base).collect()}
    assert len(rows) == len(affinity)
    for r in rows[:300]:
        own = [scores[r["district"]][f + 1] for f in range(len(r["loadings"]))]
        assert abs(np.dot(own, r["loadings"]) - affinity[r["txn_id"]]) < 1e-6
