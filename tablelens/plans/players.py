"""Player jobs: scaling, Tukey outliers, k-means segments, hulls, silhouette
and a Ward hierarchy over time spent and level reached.

Repeated deliveries of a player are exact copies, so every job starts
from one row per ``player_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import clean_label
from tablelens.operators import cluster as C
from tablelens.operators.profile import numeric_profile
from tablelens.operators.quantiles import exact_quantiles
from tablelens.operators.scaling import fit_scaler
from tablelens.operators.validation import run_parallel
from tablelens.session import cut_lineage
from tablelens.sources.tables import read_declared

MEASURES = ["time_spent", "game_level"]
K = 4
CLUSTER_COUNTS = list(range(2, 11))
SEED = 52
SCALINGS = ("raw", "zscore", "minmax")


def distinct_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, base_dir, "players").dropDuplicates(["player_id"])


def complete_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct players with both measures present (the clustering input)."""
    p = distinct_players(spark, base_dir)
    return p.where(F.col("time_spent").isNotNull() & F.col("game_level").isNotNull()
                   & ~F.isnan("time_spent") & ~F.isnan("game_level"))


def player_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    p = distinct_players(spark, base_dir)
    s = fit_scaler(p, MEASURES, "zscore")
    return p.select("player_id", *s.columns(MEASURES, "_z"))


def player_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    p = distinct_players(spark, base_dir)
    s = fit_scaler(p, MEASURES, "minmax")
    return p.select("player_id", *s.columns(MEASURES, "_mm"))


def player_tukey_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    prof = numeric_profile(distinct_players(spark, base_dir), MEASURES)
    return prof.select("field", "q1", "q3", "down", "up", "outlier_count", "outlier_rate")


def player_remove_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players inside the Tukey fences on both measures (a NULL never removes a row)."""
    p = distinct_players(spark, base_dir)
    fences = {r.field: (r.down, r.up) for r in
              numeric_profile(p, MEASURES).select("field", "down", "up").collect()}
    keep = F.lit(True)
    for m in MEASURES:
        down, up = fences[m]
        x = F.col(m)
        if down is not None:
            keep = keep & (x.isNull() | F.isnan(x) | ((x >= down) & (x <= up)))
    return p.where(keep).select("player_id", *MEASURES)


def segment_model(spark: SparkSession, base_dir: str, scaling: str = "zscore"):
    players = cut_lineage(complete_players(spark, base_dir).select("player_id", *MEASURES))
    scaler = fit_scaler(players, MEASURES, scaling)
    scaled = players.select("player_id", *MEASURES,
                            *[scaler.column(m).alias(f"s_{m}") for m in MEASURES])
    cols = [f"s_{m}" for m in MEASURES]
    # Fewer than K different points take the general fit.
    km = C.fit_kmeans_range(scaled, cols, [K], SEED).get(K) or C.fit_kmeans(scaled, cols, k=K, seed=SEED)
    return players, scaler, scaled, km


def player_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means segments on z-scored measures, numbered by ascending centre."""
    _, _, scaled, km = segment_model(spark, base_dir)
    return km.assign(scaled).select("player_id", "cluster", *MEASURES)


def player_kmeans_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = []
    for scaling in SCALINGS:
        _, scaler, _, km = segment_model(spark, base_dir, scaling)
        for i, centre in enumerate(km.centres):
            rows.append((scaling, i, float(centre[0]), float(centre[1]),
                         float(scaler.inverse("time_spent", centre[0])),
                         float(scaler.inverse("game_level", centre[1])), int(km.counts[i])))
    return spark.createDataFrame(
        rows, "scaling string, cluster int, time_spent_centre double, game_level_centre double, "
              "time_spent_orig double, game_level_orig double, n_members bigint")


def player_segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    seg = cut_lineage(player_segments(spark, base_dir))
    long = seg.select("cluster", F.explode(F.array(*[
        F.struct(F.lit(m).alias("field"), F.col(m).alias("v")) for m in MEASURES])).alias("kv")) \
        .select("cluster", "kv.field", "kv.v")
    stats = long.groupBy("cluster", "field").agg(
        F.count(F.lit(1)).alias("n_members"), F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"))
    clusters = [r["cluster"] for r in seg.select("cluster").distinct().collect()]  # as many as there are segments
    medians = exact_quantiles(seg, {f"{k} {m}": F.when(F.col("cluster") == k, F.col(m))
                                    for k in clusters for m in MEASURES}, [0.5])
    rows = [(k, m, (medians[f"{k} {m}"] or [None])[0]) for k in clusters for m in MEASURES]
    return stats.join(F.broadcast(spark.createDataFrame(rows, "cluster int, field string, median double")),
                      ["cluster", "field"]).select("cluster", "field", "n_members", "mean", "min", "median", "max")


def player_group_hulls(spark: SparkSession, base_dir: str) -> DataFrame:
    p = read_declared(spark, base_dir, "players").select(
        clean_label("platform").alias("platform"), *MEASURES)
    return C.group_hulls(p, "platform", "time_spent", "game_level")


def player_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, scaled, km = segment_model(spark, base_dir)
    assigned = km.assign(scaled)
    return C.silhouette(assigned, ["s_time_spent", "s_game_level"], "cluster")


def player_cluster_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread and silhouette of 2 to 10 player groups; the largest silhouette is chosen."""
    players = complete_players(spark, base_dir)
    scaler = fit_scaler(players, MEASURES, "zscore")
    cols = [f"s_{m}" for m in MEASURES]
    scaled = cut_lineage(players.select(*[scaler.column(m).alias(c) for m, c in zip(MEASURES, cols)]))
    fits = C.fit_kmeans_range(scaled, cols, CLUSTER_COUNTS, SEED)

    def overall(k):
        found = C.silhouette(fits[k].assign(scaled), cols, "cluster")
        return found.where("cluster is null").first()["silhouette"]

    scores = dict(zip(fits, run_parallel([lambda k=k: overall(k) for k in fits])))
    best = min(fits, key=lambda k: (-scores[k], k), default=None)
    return spark.createDataFrame(
        [(k, fits[k].cost, int(fits[k].counts.min()), scores[k], k == best) for k in sorted(fits)],
        "k int, wcss double, smallest bigint, silhouette double, chosen boolean")


def player_ward_hierarchy(spark: SparkSession, base_dir: str, k: int = K,
                          leaves: int = 256) -> DataFrame:
    """Ward groups of z-scored players, over at most ``leaves`` cells that summarise all rows."""
    players = complete_players(spark, base_dir)
    scaler = fit_scaler(players, MEASURES, "zscore")
    scaled = players.select("player_id", *MEASURES,
                            *[scaler.column(m).alias(f"s_{m}") for m in MEASURES])
    labelled, _ = C.ward_hierarchy(scaled, ["s_time_spent", "s_game_level"], k=k, leaves=leaves)
    return labelled.select("player_id", "leaf", "cluster", *MEASURES)


PLAYER_ZSCORE_SQL = """
WITH p AS (SELECT DISTINCT * FROM players),
s AS (SELECT avg(time_spent) AS mt, stddev_pop(time_spent) AS st,
             avg(game_level) AS ml, stddev_pop(game_level) AS sl FROM p)
SELECT player_id,
  CASE WHEN time_spent IS NULL THEN NULL WHEN st = 0 THEN 0 ELSE (time_spent - mt) / st END AS time_spent_z,
  CASE WHEN game_level IS NULL THEN NULL WHEN sl = 0 THEN 0 ELSE (game_level - ml) / sl END AS game_level_z
FROM p, s
"""

PLAYER_MINMAX_SQL = """
WITH p AS (SELECT DISTINCT * FROM players),
s AS (SELECT min(time_spent) AS a, max(time_spent) - min(time_spent) AS r,
             min(game_level) AS b, max(game_level) - min(game_level) AS q FROM p)
SELECT player_id,
  CASE WHEN time_spent IS NULL THEN NULL WHEN r = 0 THEN 0 ELSE (time_spent - a) / r END AS time_spent_mm,
  CASE WHEN game_level IS NULL THEN NULL WHEN q = 0 THEN 0 ELSE (game_level - b) / q END AS game_level_mm
FROM p, s
"""

_FENCES = """
p AS (SELECT DISTINCT * FROM players),
l AS (SELECT 'time_spent' AS field, time_spent AS v FROM p
      UNION ALL SELECT 'game_level', game_level FROM p),
q AS (SELECT field, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(*) AS n
      FROM l GROUP BY field),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS down, q3 + 1.5 * (q3 - q1) AS up FROM q)
"""

PLAYER_TUKEY_SQL = f"""
WITH {_FENCES}
SELECT f.field, q1, q3, down, up,
  count(*) FILTER (WHERE l.v < down OR l.v > up) AS outlier_count,
  count(*) FILTER (WHERE l.v < down OR l.v > up) * 100.0 / any_value(n) AS outlier_rate
FROM f JOIN l ON l.field = f.field GROUP BY f.field, q1, q3, down, up
"""

PLAYER_REMOVE_OUTLIERS_SQL = f"""
WITH {_FENCES}
SELECT player_id, time_spent, game_level FROM p
WHERE (time_spent IS NULL OR time_spent BETWEEN (SELECT down FROM f WHERE field = 'time_spent')
                                           AND (SELECT up FROM f WHERE field = 'time_spent'))
  AND (game_level IS NULL OR game_level BETWEEN (SELECT down FROM f WHERE field = 'game_level')
                                           AND (SELECT up FROM f WHERE field = 'game_level'))
"""
