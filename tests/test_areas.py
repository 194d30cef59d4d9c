"""Recommendations to small areas."""

import numpy as np

from tablelens.plans.areas import best_unseen, district_industry_recommend_unseen


def test_equal_affinities_go_by_column_and_bought_ones_are_left_out():
    affinity = np.array([[1.0, 2.0, 2.0 + 1e-12, 3.0], [1.0, 2.0, 3.0, 4.0]])
    bought = np.array([[False, False, False, True], [True, True, False, True]])
    assert best_unseen(affinity, bought, 3).tolist() == [[1, 2, 0], [2, -1, -1]]


def test_recommendations_match_a_dense_factoring(spark, tmp_path):
    rng = np.random.default_rng(3)
    names = [f"trade_{i}" for i in range(6)]
    # Made-up spending; area 0 buys everything, area 1 has only a refund in trade_0.
    spend = [(a, i, float(rng.integers(1, 900))) for a in range(12) for i in range(6)
             if a == 0 or (a != 1 and rng.random() < 0.6)] + [(1, 0, -50.0)]
    rows = [(n, a, f" {names[i].upper()}\t" if n % 3 else names[i], x) for n, (a, i, x) in enumerate(spend)]
    rows += [rows[0], (900, 3, None, 5.0), (901, 3, " ", 5.0), (902, 3, names[0], None), (903, 3, "x", float("nan"))]
    spark.createDataFrame(rows, "record_id long, area_id long, industry string, amount double") \
        .write.parquet(f"{tmp_path}/area_spend.parquet")
    got = {r[0]: tuple(r[1:]) for r in district_industry_recommend_unseen(spark, str(tmp_path)).collect()}

    logs, bought = np.zeros((12, 6)), np.zeros((12, 6), bool)
    for a, i, x in spend:
        logs[a, i], bought[a, i] = np.log1p(max(x, 0)), True
    z = (logs - logs.mean(0)) / logs.std(0)
    _, s, v = np.linalg.svd(z, full_matrices=False)
    k = int(np.argmax(np.cumsum(s ** 2) / (s ** 2).sum() > 0.9)) + 1
    picks = best_unseen(z @ v[:k].T @ v[:k], bought, 3)
    assert got == {a: tuple(names[i] if i >= 0 else None for i in p) for a, p in enumerate(picks)}
    assert got[0] == (None, None, None)
