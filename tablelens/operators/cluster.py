"""Clustering on Spark: k-means, convex hulls per group, silhouette, and an
approximate Ward hierarchy.

* ``fit_kmeans`` runs several seeded MLlib k-means|| fits concurrently,
  keeps the lowest cost, then polishes with Lloyd steps (one grouped
  aggregate each) until no centre moves, so centres are exactly the
  means of their members. Only the k x d centres reach the driver.
* ``group_hulls`` is a mergeable aggregate: each partition reduces its
  points to partial hulls per group (``mapInPandas``), and only those
  vertices are shuffled to build the final hull per group, so a group
  holding most rows never lands whole in one task.
* ``silhouette`` summarises every cluster by a bounded number of weighted
  cells and scores these, instead of emitting all pairs of points.
* ``ward_hierarchy`` summarises all rows the same way, merges the cells by
  Ward's criterion on the driver, and labels rows through a broadcast
  leaf-to-group map.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.cells import summarise
from tablelens.operators.relational import join_lookup
from tablelens.session import ship_package


def nearest_centre(cols: list[str], centres: np.ndarray) -> Column:
    """Index of the nearest centre (squared Euclidean), lowest index on ties."""
    best = None
    for i, c in enumerate(centres):
        d = None
        for j, name in enumerate(cols):
            t = (F.col(name) - float(c[j])) * (F.col(name) - float(c[j]))
            d = t if d is None else d + t
        cand = F.struct(d.alias("d"), F.lit(i).alias("i"))
        best = cand if best is None else F.least(best, cand)
    return best["i"]


@dataclass
class KMeansResult:
    cols: list[str]
    centres: np.ndarray       # k x d, rows numbered by ascending centre
    counts: np.ndarray
    cost: float
    iterations: int

    def assign(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        return df.withColumn(name, nearest_centre(self.cols, self.centres).cast("int"))


def _lloyd_step(df: DataFrame, cols: list[str], centres: np.ndarray):
    assigned = df.select(nearest_centre(cols, centres).alias("_c"), *cols)
    rows = assigned.groupBy("_c").agg(F.count(F.lit(1)).alias("n"),
                                      *[F.avg(c).alias(c) for c in cols]).collect()
    new = centres.copy()
    counts = np.zeros(len(centres), dtype=np.int64)
    for r in rows:
        new[r["_c"]] = [r[c] for c in cols]
        counts[r["_c"]] = r["n"]
    return new, counts


def _cost(df: DataFrame, cols: list[str], centres: np.ndarray) -> float:
    idx = nearest_centre(cols, centres)
    d = None
    for j, c in enumerate(cols):
        cj = F.element_at(F.array(*[F.lit(float(x)) for x in centres[:, j]]), idx + 1)
        t = (F.col(c) - cj) * (F.col(c) - cj)
        d = t if d is None else d + t
    return float(df.select(F.sum(d)).first()[0] or 0.0)


def fit_kmeans(df: DataFrame, cols: list[str], k: int = 4, seed: int = 52, n_init: int = 8,
               max_iter: int = 300, parallelism: int = 4) -> KMeansResult:
    """Best of ``n_init`` seeded k-means|| fits, polished to a Lloyd fixed point."""
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(df.select(*cols))
    vec = vec.select("_features").cache()

    def one(s):
        model = KMeans(k=k, seed=seed + 1009 * s, maxIter=max_iter, tol=0.0,
                       featuresCol="_features", initMode="k-means||").fit(vec)
        return model.summary.trainingCost, np.array([c for c in model.clusterCenters()])

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, n_init))) as pool:
        fits = list(pool.map(one, range(n_init)))
    vec.unpersist()
    centres = min(fits, key=lambda t: t[0])[1]
    data = df.select(*cols).cache()
    counts = None
    it = 0
    for it in range(1, max_iter + 1):
        new, counts = _lloyd_step(data, cols, centres)
        moved = not np.array_equal(new, centres)
        centres = new
        if not moved:
            break
    order = np.lexsort(tuple(centres[:, j] for j in reversed(range(centres.shape[1]))))
    centres, counts = centres[order], counts[order]
    cost = _cost(data, cols, centres)
    data.unpersist()
    return KMeansResult(list(cols), centres, counts, cost, it)


def start_centres(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 30) -> tuple[float, np.ndarray]:
    """One k-means++ start on a sample, improved by Lloyd steps: its cost and centres."""
    centres = points[[rng.integers(len(points))]]
    gap = ((points - centres[0]) ** 2).sum(1)
    for _ in range(k - 1):
        centres = np.vstack([centres, points[rng.choice(len(points), p=gap / gap.sum())]])
        gap = np.minimum(gap, ((points - centres[-1]) ** 2).sum(1))
    for _ in range(steps):
        distance = ((points[:, None, :] - centres) ** 2).sum(2)
        own = distance.argmin(1)
        size = np.bincount(own, minlength=k)
        if not size.all():
            return np.inf, centres
        new = np.stack([np.bincount(own, x, k) / size for x in points.T], 1)
        if np.array_equal(new, centres):
            break
        centres = new
    return float(((points[:, None, :] - centres) ** 2).sum(2).min(1).sum()), centres


def member_means(df: DataFrame, cols: list[str], centres: dict[int, np.ndarray]) -> DataFrame:
    """Size, squared distances and means ``m_...`` of the rows nearest to each centre ``i``, for every k in ``centres``.

    Each partition adds its rows up for all k at once; only these sums are shuffled.
    """
    ship_package(df.sparkSession)
    sums = ["size", "cost", *[f"m_{c}" for c in cols]]

    def add(batches):
        totals = {k: np.zeros((k, len(sums))) for k in centres}
        for batch in batches:
            x = batch.to_numpy(float)
            for k, c in centres.items():
                gaps = sum((x[:, j, None] - c[:, j]) ** 2 for j in range(len(cols)))
                own = gaps.argmin(1)
                for s, values in enumerate([None, gaps.min(1), *x.T]):
                    totals[k][:, s] += np.bincount(own, values, k)
        yield pd.concat([pd.DataFrame(total, columns=sums).assign(k=k, i=range(k)) for k, total in totals.items()])

    parts = df.select(*cols).mapInPandas(add, ", ".join(f"`{s}` double" for s in sums) + ", k int, i int")
    return parts.groupBy("k", "i").agg(F.sum("size").cast("long").alias("size"), F.sum("cost").alias("cost"), *[
        (F.sum(s) / F.sum("size")).alias(s) for s in sums[2:]]).where("size > 0")


def fit_kmeans_range(df: DataFrame, cols: list[str], ks: list[int], seed: int = 52, starts: int = 32,
                     sample_rows: int = 20_000, max_iter: int = 300) -> dict[int, KMeansResult]:
    """K-means for every number of clusters in ``ks``, in the same passes over all rows.

    Tasks try ``starts`` seeded starts for each k on a sample of at most
    ``sample_rows`` rows; the best one is then moved by Lloyd steps over all
    rows until no centre moves. A k above the number of different points is
    left out.
    """
    spark = df.sparkSession
    ship_package(spark)
    data = df.select(*cols).cache()
    different = data.distinct().limit(max(ks)).count()
    ks = [k for k in ks if k <= different]
    if not ks:
        return {}
    sample = data.orderBy(F.xxhash64(F.lit(seed), *cols)).limit(sample_rows).toPandas().to_numpy(float)
    shared = spark.sparkContext.broadcast(sample)

    def attempt(batches):
        for tries in batches:
            found = [start_centres(shared.value, k, np.random.default_rng([seed, k, i]))
                     for k, i in zip(tries["k"], tries["start"])]
            yield tries.assign(cost=[c for c, _ in found], centres=[c.ravel() for _, c in found])

    tries = spark.createDataFrame([(i, k) for i in range(starts) for k in ks], "start int, k int")
    best = (tries.repartition(spark.sparkContext.defaultParallelism)
            .mapInPandas(attempt, "start int, k int, cost double, centres array<double>")
            .groupBy("k").agg(F.min(F.struct("cost", "start", "centres")).alias("b")).collect())
    centres = {r["k"]: np.array(r["b"]["centres"]).reshape(r["k"], len(cols)) for r in best}
    results, moving = {}, set(ks)
    for step in range(1, max_iter + 1):
        rows = member_means(data, cols, {k: centres[k] for k in moving}).collect()
        for k in sorted(moving):
            new, counts = centres[k].copy(), np.zeros(k, np.int64)
            for r in (r for r in rows if r["k"] == k):
                new[r["i"]], counts[r["i"]] = [r[f"m_{c}"] for c in cols], r["size"]
            if np.allclose(new, centres[k], rtol=0, atol=1e-12) or step == max_iter:
                order = np.lexsort(centres[k].T[::-1])
                results[k] = KMeansResult(list(cols), centres[k][order], counts[order],
                                          sum(r["cost"] for r in rows if r["k"] == k), step)
                moving.discard(k)
            centres[k] = new
        if not moving:
            break
    data.unpersist()
    return results


# ---------------------------------------------------------------- convex hulls

def _cross(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def monotone_chain(points: np.ndarray) -> np.ndarray:
    """Counter-clockwise hull from the smallest (x, y); collinear points dropped."""
    pts = np.unique(points, axis=0)
    if len(pts) <= 2:
        return pts
    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and _cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in pts[::-1]:
        while len(upper) >= 2 and _cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1])


def group_hulls(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Closed hull ring (group, vertex_no, x, y) per group with >= 3 non-collinear points."""
    ship_package(df.sparkSession)
    pts = df.select(F.col(group).alias("g"), F.col(x).cast("double").alias("x"),
                    F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())

    def partial(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        for g, part in pdf.groupby("g", dropna=False, sort=False):
            hull = monotone_chain(part[["x", "y"]].to_numpy())
            yield pd.DataFrame({"g": pd.Series([g] * len(hull), dtype=object),
                                "x": hull[:, 0], "y": hull[:, 1]})

    partial_hulls = pts.mapInPandas(partial, "g string, x double, y double")

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        hull = monotone_chain(pdf[["x", "y"]].to_numpy())
        if len(hull) < 3:
            return pd.DataFrame({"g": pd.Series([], dtype=object),
                                 "vertex_no": pd.Series([], dtype="int32"),
                                 "x": pd.Series([], dtype=float), "y": pd.Series([], dtype=float)})
        ring = np.vstack([hull, hull[:1]])
        return pd.DataFrame({"g": pd.Series([pdf["g"].iloc[0]] * len(ring), dtype=object),
                             "vertex_no": np.arange(len(ring), dtype=np.int32),
                             "x": ring[:, 0], "y": ring[:, 1]})

    out = partial_hulls.groupBy("g").applyInPandas(
        final, "g string, vertex_no int, x double, y double")
    return out.withColumnRenamed("g", group)


# ---------------------------------------------------------------- silhouette

def silhouette(df: DataFrame, cols: list[str], cluster: str, cells: int = 1024) -> DataFrame:
    """Mean Euclidean silhouette per cluster and overall (cluster NULL).

    Each cluster is summarised by at most ``cells`` cells, and the score of
    each cell's centre counts for all its points. So every point counts, and
    the result is exact for clusters with no more different points than
    cells. A point alone in its cluster scores 0.
    """
    spark = df.sparkSession
    found = summarise(df, cols, cells, cluster)
    means, devs = ([f"{s}{j}" for j in range(len(cols))] for s in "md")
    clusters, own = np.unique(found["g"].to_numpy(), return_inverse=True)
    n, mean = found["n"].to_numpy(), found[means].to_numpy()
    # Points beside the line between two centres make distances longer.
    beside = found[devs].sum(axis=1).to_numpy() / n * (len(cols) - 1) / len(cols)
    size = np.bincount(own, n, len(clusters))

    def score(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                i = batch["cell"].to_numpy()[start:start + 256]
                row = np.arange(len(i))
                d = np.sqrt(((mean[i, None, :] - mean) ** 2).sum(2) + beside[i, None] + beside)
                total = np.stack([d[:, own == c] @ n[own == c] for c in range(len(clusters))], 1)
                a = (total[row, own[i]] - d[row, i]) / np.maximum(size[own[i]] - 1, 1)
                other = total / size
                other[row, own[i]] = np.inf
                b = other.min(1)
                scored = (size[own[i]] > 1) & np.isfinite(b) & (np.maximum(a, b) > 0)
                s = np.divide(b - a, np.maximum(a, b), out=np.zeros(len(i)), where=scored)
                yield pd.DataFrame({"c": clusters[own[i]], "n": n[i], "s": s})

    scored = spark.range(len(found)).toDF("cell").mapInPandas(score, "c int, n double, s double")
    return scored.rollup(F.col("c").alias(cluster)).agg(
        F.sum("n").cast("long").alias("n_members"), (F.sum(F.col("n") * F.col("s")) / F.sum("n")).alias("silhouette"))


# ---------------------------------------------------------------- Ward hierarchy

def ward_merges(centres: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, float, int]]:
    """Ward agglomeration of weighted points: (left, right, distance, size) per merge.

    Ids below L are the points; merge i creates id L + i. The distance is
    sqrt(2 * increase in within-cluster sum of squares), as in the usual
    Ward linkage.
    """
    L = len(centres)
    active = {i: (centres[i].astype(float), float(weights[i])) for i in range(L)}
    merges = []
    next_id = L
    while len(active) > 1:
        ids = list(active)
        c = np.array([active[i][0] for i in ids])
        w = np.array([active[i][1] for i in ids])
        d2 = ((c[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        cost = (w[:, None] * w[None, :]) / (w[:, None] + w[None, :]) * d2
        np.fill_diagonal(cost, np.inf)
        a, b = np.unravel_index(np.argmin(cost), cost.shape)
        ia, ib = ids[a], ids[b]
        (ca, wa), (cb, wb) = active.pop(ia), active.pop(ib)
        merged = ((ca * wa + cb * wb) / (wa + wb), wa + wb)
        merges.append((min(ia, ib), max(ia, ib), float(math.sqrt(2 * cost[a, b])),
                       int(round(wa + wb))))
        active[next_id] = merged
        next_id += 1
    return merges


def cut_tree(n_leaves: int, merges: list[tuple[int, int, float, int]], k: int) -> np.ndarray:
    """Group id of each leaf when the hierarchy is cut into k groups."""
    parent = list(range(n_leaves + len(merges)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for step, (a, b, _, _) in enumerate(merges[: max(0, n_leaves - k)]):
        node = n_leaves + step
        parent[find(a)] = node
        parent[find(b)] = node
    roots = [find(i) for i in range(n_leaves)]
    labels = {r: j for j, r in enumerate(dict.fromkeys(roots))}
    return np.array([labels[r] for r in roots])


def ward_hierarchy(df: DataFrame, cols: list[str], k: int = 4, leaves: int = 256) -> tuple[DataFrame, list]:
    """Label rows with a Ward cut into k groups, and list the merges.

    The hierarchy is built over at most ``leaves`` cells that summarise all
    rows. It is exact if there are no more different points than that.
    """
    found = summarise(df, cols, leaves)
    leaf_centres = found[[f"m{j}" for j in range(len(cols))]].to_numpy()
    leafed = df.withColumn("leaf", nearest_centre(cols, leaf_centres).cast("int"))
    weights = np.zeros(len(leaf_centres))
    for r in leafed.groupBy("leaf").count().collect():
        weights[r["leaf"]] = r["count"]
    keep = weights > 0
    index = np.cumsum(keep) - 1
    merges = ward_merges(leaf_centres[keep], weights[keep])
    groups = cut_tree(int(keep.sum()), merges, k)
    # Number groups by ascending weighted centre.
    gc = []
    for g in range(groups.max() + 1):
        members = np.nonzero(groups == g)[0]
        w = weights[keep][members]
        gc.append(tuple((leaf_centres[keep][members] * w[:, None]).sum(0) / w.sum()))
    order = sorted(range(len(gc)), key=lambda g: gc[g])
    rename = {g: j for j, g in enumerate(order)}
    leaf_to_group = [(int(i), int(rename[groups[index[i]]])) for i in range(len(leaf_centres))
                     if keep[i]]
    spark = df.sparkSession
    mapping = spark.createDataFrame(leaf_to_group, "leaf int, cluster int")
    return join_lookup(leafed, mapping, "leaf"), merges
