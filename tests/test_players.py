import numpy as np
import pytest

from tablelens.operators import cluster as C
from tablelens.plans import players as P
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.mark.parametrize("job,sql", [
    (P.player_zscore, P.PLAYER_ZSCORE_SQL),
    (P.player_minmax, P.PLAYER_MINMAX_SQL),
    (P.player_tukey_outliers, P.PLAYER_TUKEY_SQL),
    (P.player_remove_outliers, P.PLAYER_REMOVE_OUTLIERS_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), sql, base)


def test_hull_hand_case(spark):
    # Unit square corners plus its centre; a second group lies on one line.
    rows = [("a", 0.0, 0.0), ("a", 1.0, 0.0), ("a", 1.0, 1.0), ("a", 0.0, 1.0), ("a", 0.5, 0.5),
            ("a", 0.5, 0.0), ("b", 0.0, 0.0), ("b", 1.0, 1.0), ("b", 2.0, 2.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(3)
    got = [(r.g, r.vertex_no, r.x, r.y) for r in
           C.group_hulls(df, "g", "x", "y").orderBy("g", "vertex_no").collect()]
    assert got == [("a", 0, 0.0, 0.0), ("a", 1, 1.0, 0.0), ("a", 2, 1.0, 1.0),
                   ("a", 3, 0.0, 1.0), ("a", 4, 0.0, 0.0)]


def _brute_hull(pts):
    pts = sorted(set(pts))
    hull = C.monotone_chain(np.array(pts))
    return [tuple(p) for p in hull]


def test_hulls_contain_points_and_match_single_task(spark, base):
    hulls = P.player_group_hulls(spark, base).toPandas()
    pts = duck(base).sql("""SELECT lower(trim(platform)) AS g, time_spent, game_level FROM players
                            WHERE time_spent IS NOT NULL AND game_level IS NOT NULL""").df()
    for g, grp in pts.groupby("g", dropna=False):
        ring = hulls[hulls.platform.isna()] if g is None or g != g else hulls[hulls.platform == g]
        ring = ring.sort_values("vertex_no")
        expected = _brute_hull(list(zip(grp.time_spent, grp.game_level)))
        got = list(zip(ring.x, ring.y))
        assert got[:-1] == expected and got[-1] == got[0]


def _cost(x, centres):
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    return d.min(1).sum()


def test_segments_are_fixed_point_and_near_best(spark, base):
    players, scaler, scaled, km = P.segment_model(spark, base)
    pdf = scaled.toPandas()
    x = pdf[["s_time_spent", "s_game_level"]].to_numpy()
    lab = ((x[:, None, :] - km.centres[None]) ** 2).sum(-1).argmin(1)
    for i in range(4):
        assert np.allclose(x[lab == i].mean(0), km.centres[i], atol=1e-9)
    rng = np.random.default_rng(0)
    best = np.inf
    for _ in range(10):
        c = x[rng.choice(len(x), 4, replace=False)]
        for _ in range(300):
            l = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[l == j].mean(0) if (l == j).any() else c[j] for j in range(4)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, _cost(x, c))
    assert _cost(x, km.centres) <= best * 1.01
    seg = P.player_segments(spark, base)
    assert seg.count() == len(x)
    order = [tuple(c) for c in km.centres]
    assert order == sorted(order)


def test_silhouette_close_to_exact(spark, base):
    _, _, scaled, km = P.segment_model(spark, base)
    assigned = km.assign(scaled)
    got = {r.cluster: r.silhouette for r in
           C.silhouette(assigned, ["s_time_spent", "s_game_level"], "cluster").collect()}
    pdf = assigned.toPandas()
    x = pdf[["s_time_spent", "s_game_level"]].to_numpy()
    lab = pdf["cluster"].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(-1))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = (b - a) / max(a, b)
    assert abs(got[None] - s.mean()) < 0.01
    for c in set(lab):
        assert abs(got[c] - s[lab == c].mean()) < 0.01


def test_ward_on_separated_blobs(spark):
    rng = np.random.default_rng(3)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    pts = np.vstack([c + rng.normal(0, 0.5, (40, 2)) for c in centres])
    df = spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)],
                               "id long, x double, y double")
    labelled, merges = C.ward_hierarchy(df, ["x", "y"], k=4, leaves=64)
    got = {r.id: r.cluster for r in labelled.collect()}
    for blob in range(4):
        assert len({got[i] for i in range(blob * 40, blob * 40 + 40)}) == 1
    assert len(set(got.values())) == 4


def test_ward_merges_exact_small():
    pts = np.array([[0.0], [1.0], [5.0], [6.0]])
    merges = C.ward_merges(pts, np.ones(4))
    assert [(a, b) for a, b, _, _ in merges] == [(0, 1), (2, 3), (4, 5)]
    assert merges[-1][3] == 4


def test_a_tiny_cluster_keeps_its_silhouette(spark):
    from pyspark.sql import functions as F

    from tablelens.operators.cluster import silhouette

    # Made-up points: a large cloud and two points far away.
    cloud = spark.range(25_000).select((F.rand(1)).alias("x"), F.rand(2).alias("y"), F.lit(0).alias("c"))
    far = spark.createDataFrame([(90.0, 90.0, 1), (90.0, 91.0, 1)], "x double, y double, c int")
    got = {r["c"]: r for r in silhouette(cloud.union(far), ["x", "y"], "c").collect()}
    assert set(got) == {0, 1, None} and got[1]["n_members"] == 2 and got[1]["silhouette"] > 0.95


def test_cluster_counts_match_brute_force(spark, base):
    rows = P.player_cluster_count(spark, base).collect()
    assert [r.k for r in rows] == list(range(2, 11)) and sum(r.chosen for r in rows) == 1
    points = P.complete_players(spark, base).select(*P.MEASURES).toPandas().to_numpy()
    z = (points - points.mean(0)) / points.std(0)
    for r in (rows[0], rows[5]):
        best = min(C.start_centres(z, r.k, np.random.default_rng(900 + i), 300)[0] for i in range(10))
        assert r.wcss <= 1.01 * best and r.smallest >= 1
    assert next(r for r in rows if r.chosen).silhouette == max(r.silhouette for r in rows)


def test_no_more_clusters_than_different_points(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (1.0, 5.0), (9.0, 9.0)], "x double, y double")
    fits = C.fit_kmeans_range(df, ["x", "y"], [2, 3, 4])
    assert sorted(fits) == [2, 3] and fits[3].cost == 0 and fits[3].counts.tolist() == [2, 1, 1]


def test_segment_profile_equals_its_segments(spark):
    base = data_dir("sf0.001")
    members = P.player_segments(spark, base).toPandas()
    got = {(r.cluster, r.field): tuple(r)[2:] for r in P.player_segment_profile(spark, base).collect()}
    assert len(got) == 2 * members.cluster.nunique()
    for (cluster, field), found in got.items():
        v = members[members.cluster == cluster][field]
        assert found == pytest.approx((len(v), v.mean(), v.min(), v.median(), v.max()))


def test_members_of_several_groupings_are_added_up_at_once(spark):
    points = np.random.default_rng(3).normal(size=(500, 2))
    df = spark.createDataFrame(points.tolist(), "x double, y double").repartition(5)
    centres = {k: points[:k] for k in (2, 5)}
    got = {(r.k, r.i): r for r in C.member_means(df, ["x", "y"], centres).collect()}
    assert len(got) == 7
    for k, c in centres.items():
        gaps = ((points[:, None] - c) ** 2).sum(2)
        for i in range(k):
            own = gaps.argmin(1) == i
            r = got[k, i]
            assert r["size"] == own.sum() and r.cost == pytest.approx(gaps[own, i].sum())
            assert [r.m_x, r.m_y] == pytest.approx(points[own].mean(0).tolist())
