"""Store-sales modelling jobs: fits, leaderboard, tuning, blends, learning
curves, diagnosis, importances, Shapley attributions and scoring.

Modelling rows are the current reports with sales present. A seeded,
partitioning-independent split sends 75% to training; training rows are
cut into five contiguous folds in date order. That frame is checkpointed
once per input folder, so every fit reads a small persisted table
instead of re-merging the deliveries. Preparation (imputation, 0/1
encoding, z-scoring) is always fitted on the rows a model trains on.
"""

from __future__ import annotations

import hashlib
import json
import math
import random
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import models as MD
from tablelens.operators import validation as V
from tablelens.operators.boosting import BoostingHistory, boost_cells, boosted_predictions
from tablelens.operators.encode import Encoder
from tablelens.operators.forest import CellForest, attribute, forest_attributions
from tablelens.operators.relational import ranked_shares
from tablelens.operators.samples import forest_errors, gather_samples
from tablelens.operators.sampling import contiguous_folds, seeded_split
from tablelens.operators.trimming import mark_outlying
from tablelens.plans.spending import _run_dir
from tablelens.plans.store_days import (KEYS, SEED, TRAIN_SIZE, current_reports, day_bucket, fit_yeo_johnson,
                                        inverse_yeo_johnson, labelled_reports, yeo_johnson)
from tablelens.session import cut_lineage, ship_package
from tablelens.sources.tables import load_table, table_version, write_table

NUMERIC = ["temperature", "rain_mm", "covers"]
CATEGORICAL = ["weekend", "holiday"]
LABEL = "sales"
FOLDS = 5
LEADERBOARD_MODELS = ["lr", "ridge", "lasso", "en", "knn", "dt", "rf", "gbt"]
TOP_MEMBERS = 5
IMPORTANCE_REPEATS = 30
IMPORTANCE_SEED = 42
PERMUTED_ROWS = 20_000
CUTOFF = 0.9

# The random-forest grid searched by the tuning job (16 combinations).
RF_GRID = {"n_trees": [300, 500], "max_depth": [None, 10], "min_leaf": [5, 10],
           "max_features": ["sqrt", "all"]}

# Member grids of the blend search, addressed as member__param.
BLEND_GRID = {
    "ridge__alpha": [0.01, 0.1, 1, 10, 100],
    "gbt__n_iter": [200, 300, 500],
    "gbt__learning_rate": [0.01, 0.03, 0.05, 0.1],
    "gbt__max_depth": [-1, 4, 5, 6, 8],
    "gbt__min_leaf": [20, 50],
    "gbt__subsample": [0.8, 1.0],
    "svr__c": [0.1, 1, 10, 100],
    "svr__epsilon": [0.01, 0.05, 0.1, 0.2],
    "svr__gamma": ["scale", "auto", 0.01, 0.1, 1],
}
BLEND_DRAWS = 30
PARALLEL_FORESTS = 8
TRIMMED_SHARE = 0.05

_MEMO: dict = {}


def _memo(spark: SparkSession, base_dir: str, name: str, make):
    """Remember a result for as long as the session and the delivered reports stay the same."""
    version = table_version(spark, base_dir, "store_days")
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), version, name)
    if key not in _MEMO:
        _MEMO[key] = make()
    return _MEMO[key]


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows with ``split`` and, for training rows, ``position`` and ``fold``."""
    def make():
        # Both are saved, as splitting and numbering read them several times.
        rows = cut_lineage(labelled_reports(spark, base_dir).select(*KEYS, LABEL, *NUMERIC, *CATEGORICAL))
        split = cut_lineage(seeded_split(rows, KEYS, TRAIN_SIZE, SEED))
        train = split.where(F.col("split") == "train").select(*KEYS)
        folds = contiguous_folds(train, ["sale_date", "store_id"], day_bucket(), FOLDS)
        out = split.join(folds.select(*KEYS, "position", "fold"), KEYS, "left")
        return cut_lineage(out)
    return _memo(spark, base_dir, "model_rows", make)


def experiment(spark: SparkSession, base_dir: str) -> V.Experiment:
    rows = model_rows(spark, base_dir).where(F.col("split") == "train")
    return V.Experiment(rows, NUMERIC, CATEGORICAL, LABEL, KEYS)


def fitter(name: str, **params):
    def fit(df, features, label, keys):
        return MD.fit_model(name, df, features, label, keys, **params)
    return fit


def fit_on_training(spark, base_dir, name, **params):
    key = f"fit:{name}:{json.dumps(params, sort_keys=True, default=str)}"

    def make():
        exp = experiment(spark, base_dir)
        prep, model, _ = exp.fit(exp.rows, fitter(name, **params))
        return exp, prep, model
    return _memo(spark, base_dir, key, make)


def _test_rows(spark, base_dir) -> DataFrame:
    return model_rows(spark, base_dir).where(F.col("split") == "test")


def _test_predictions(spark, base_dir, name, **params) -> DataFrame:
    exp, prep, model = fit_on_training(spark, base_dir, name, **params)
    pred = exp.predict(prep, model, _test_rows(spark, base_dir))
    return pred.select(*KEYS, LABEL, "prediction")


# ---------------------------------------------------------------- single fits

def store_sales_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, model = fit_on_training(spark, base_dir, "lr")
    rows = [("intercept", model.intercept)] + [(f, float(b)) for f, b in
                                               zip(model.features, model.coef)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def store_sales_penalized_fit(spark: SparkSession, base_dir: str, alpha: float = 1.0,
                              l1_ratio: float = 0.5) -> DataFrame:
    rows = []
    for penalty in ("ridge", "lasso", "en"):
        params = {"alpha": alpha} if penalty != "en" else {"alpha": alpha, "l1_ratio": l1_ratio}
        _, _, model = fit_on_training(spark, base_dir, penalty, **params)
        rows.append((penalty, "intercept", model.intercept))
        rows += [(penalty, f, float(b)) for f, b in zip(model.features, model.coef)]
    return spark.createDataFrame(rows, "penalty string, term string, coefficient double")


def store_sales_trimmed_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of two linear fits, one to all training rows and one without the furthest-out 5%.

    Also writes a table with the test scores of both, to show whether trimming helps.
    """
    rows = model_rows(spark, base_dir)
    marked = mark_outlying(rows.where("split = 'train'").select(*KEYS, *NUMERIC), NUMERIC, TRIMMED_SHARE, KEYS)
    all_rows = cut_lineage(rows.join(marked.select(*KEYS, "removed"), KEYS, "left")
                           .withColumn("removed", F.coalesce("removed", F.lit(False))))
    train = all_rows.where("split = 'train'")
    out = all_rows.select(*KEYS, "split", LABEL, "removed")
    scores = None
    for name, used in (("base", train), ("trimmed", train.where("not removed"))):
        exp = V.Experiment(used, NUMERIC, CATEGORICAL, LABEL, KEYS)
        prep, model, prepared = exp.fit(used, fitter("lr"))
        prepared.unpersist()
        found = exp.predict(prep, model, all_rows)
        tested = found.join(all_rows.where("split = 'test'").select(*KEYS), KEYS, "left_semi")
        score = V.score_frame(tested, LABEL).select(F.lit(name).alias("fit"), "r2", "mae", "rmse")
        scores = scores.union(score) if scores else score
        out = out.join(found.select(*KEYS, F.col("prediction").alias(f"prediction_{name}")), KEYS)
    write_table(scores, f"{_run_dir(spark, base_dir, 'store_sales_trimmed_fit')}/scores")
    return out


def store_sales_tree_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir, "dt")


def store_sales_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir, "rf")


def store_sales_knn_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir, "knn")


def store_sales_svr_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir, "svr")


HISTORY_PARAMS = {"n_iter": 300, "learning_rate": 0.1, "max_depth": 6, "subsample": 0.8, "first_rate": 1.0}


def boosting_record(spark: SparkSession, base_dir: str) -> BoostingHistory:
    """Losses and gains of boosted trees; the first tree counts in full, later ones by the learning rate."""
    def make():
        exp = experiment(spark, base_dir)
        _, (_, history), prepared = exp.fit(exp.rows, lambda df, features, label, keys: boost_cells(
            df, features, label, **HISTORY_PARAMS))
        prepared.unpersist()
        return history
    return _memo(spark, base_dir, "boosting_record", make)


def store_sales_boosting_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.createDataFrame(list(enumerate(boosting_record(spark, base_dir).losses)), "iter int, rmse double")


def store_sales_gain_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.createDataFrame(boosting_record(spark, base_dir).gains, "feature string, gain double, n_splits bigint")


# ---------------------------------------------------------------- selection

def cross_validated(spark, base_dir, name, **params) -> list[dict]:
    key = f"cv:{name}:{json.dumps(params, sort_keys=True, default=str)}"
    return _memo(spark, base_dir, key,
                 lambda: experiment(spark, base_dir).fold_scores(fitter(name, **params),
                                                                list(range(FOLDS))))


METRICS = ["mae", "mse", "rmse", "r2", "rmsle", "mape"]


def store_sales_cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    per_fold = cross_validated(spark, base_dir, "rf")
    rows = [(f["fold"], "value", *[f[m] for m in METRICS]) for f in per_fold]
    stats = {m: V.mean_std([f[m] for f in per_fold]) for m in METRICS}
    rows.append((None, "mean", *[stats[m][0] for m in METRICS]))
    rows.append((None, "std", *[stats[m][1] for m in METRICS]))
    return spark.createDataFrame(rows, "fold int, stat string, " +
                                 ", ".join(f"{m} double" for m in METRICS))


def leaderboard_rows(spark, base_dir) -> list[tuple]:
    def make():
        experiment(spark, base_dir)  # built once, before the fits share it
        results = V.run_parallel([lambda m=m: (m, cross_validated(spark, base_dir, m))
                                  for m in LEADERBOARD_MODELS], parallelism=2)
        rows = []
        for m, per_fold in results:
            rows.append((m, *[V.mean_std([f[x] for f in per_fold])[0] for x in METRICS]))
        rows.sort(key=lambda r: (r[3] if r[3] is not None else math.inf, r[0]))
        return [(*r, i + 1) for i, r in enumerate(rows)]
    return _memo(spark, base_dir, "leaderboard", make)


def store_sales_model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold leaderboard of the regression models, persisted then read back."""
    df = spark.createDataFrame(leaderboard_rows(spark, base_dir),
                               "model string, " + ", ".join(f"{m} double" for m in METRICS) +
                               ", rank int")
    path = _run_dir(spark, base_dir, "store_sales_leaderboard") + "/leaderboard"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def saved_scores(spark: SparkSession, base_dir: str, search: str, jobs: dict[str, Callable[..., list[float]]],
                 start: Callable | None = None) -> dict[str, list[float]]:
    """Run jobs side by side and save the scores of each as soon as it ends.

    Scores saved for the same reports are read back instead, so later
    sessions reuse a search, and one that was interrupted goes on where it stopped.
    ``start`` prepares what all jobs share, if any is left to run; each job is called with it.
    """
    folder = f"{_run_dir(spark, base_dir, 'store_sales_trials')}/{table_version(spark, base_dir, 'store_days')}/{search}"
    schema = "job string, scores array<double>"
    try:
        done = {r["job"]: r["scores"] for r in spark.read.schema(schema).json(f"{folder}/*").collect()}
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        done = {}

    left = [j for j in jobs if j not in done]
    if not left:
        return done
    shared = [start()] if start else []

    def run(job):
        scores = jobs[job](*shared)
        spark.createDataFrame([(job, scores)], schema).write.mode("overwrite").json(f"{folder}/{job}")
        return job, scores

    return done | dict(V.run_parallel([lambda j=j: run(j) for j in left], PARALLEL_FORESTS))


def grid_results(spark, base_dir) -> list[tuple]:
    """Fold-mean RMSE of the untuned forest and of the whole grid, and the chosen parameters.

    For each leaf size and feature choice, one forest of the largest size is
    fitted per fold; all numbers of trees and depths are read from it.
    """
    def make():
        untuned = dict(MD.DEFAULTS["rf"])
        sizes = [(t, d) for t in RF_GRID["n_trees"] for d in RF_GRID["max_depth"]]
        deepest = None if None in RF_GRID["max_depth"] else max(RF_GRID["max_depth"])
        fits = [(untuned, [(untuned["n_trees"], untuned["max_depth"])])] + [
            ({"n_trees": max(RF_GRID["n_trees"]), "max_depth": deepest, "min_leaf": leaf, "max_features": f}, sizes)
            for leaf in RF_GRID["min_leaf"] for f in RF_GRID["max_features"]]
        jobs = {f"trees-{p['n_trees']}-leaf-{p['min_leaf']}-{p['max_features']}": (p, parts) for p, parts in fits}

        def start():
            folds = [(F.col("fold") != i, F.col("fold") == i) for i in range(FOLDS)]
            cells = gather_samples(experiment(spark, base_dir).rows, folds, NUMERIC, CATEGORICAL, LABEL)

            def held_out(job):
                p, parts = jobs[job]
                errors = forest_errors(cells, list(range(FOLDS)), parts, p["min_leaf"], p["max_features"])
                return [held for fold in errors for _, held in fold]
            return held_out

        scores = saved_scores(spark, base_dir, "forest_grid_folds", {j: lambda score, j=j: score(j) for j in jobs}, start)
        combos, rows = [], []
        for job, (p, parts) in jobs.items():
            for i, (trees, depth) in enumerate(parts):
                combos.append({**p, "n_trees": trees, "max_depth": depth})
                rows.append([trees, depth, p["min_leaf"], p["max_features"], *V.mean_std(scores[job][i::len(parts)])])
        best = min(range(len(rows)), key=lambda i: (rows[i][4], i))   # untuned (i=0) wins ties
        return [(*r, i == best) for i, r in enumerate(rows)], combos[best]
    return _memo(spark, base_dir, "rf_grid", make)


def store_sales_rf_grid_tune(spark: SparkSession, base_dir: str) -> DataFrame:
    rows, _ = grid_results(spark, base_dir)
    return spark.createDataFrame(rows, "n_trees int, max_depth int, min_leaf int, "
                                       "max_features string, cv_rmse_mean double, "
                                       "cv_rmse_std double, chosen boolean")


def chosen_params(spark, base_dir) -> dict:
    return grid_results(spark, base_dir)[1]


# ---------------------------------------------------------------- blends

def top_members(spark, base_dir, n: int = TOP_MEMBERS) -> list[str]:
    return [r[0] for r in leaderboard_rows(spark, base_dir)[:n]]


def blend_fitter(members: list[str], params: dict[str, dict]):
    def fit(df, features, label, keys):
        fitted = [MD.fit_model(m, df, features, label, keys, **params.get(m, {}))
                  for m in members]
        return MD.BlendModel(fitted, list(features))
    return fit


def store_sales_blend_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    members = top_members(spark, base_dir)
    exp = experiment(spark, base_dir)
    prep, model, _ = exp.fit(exp.rows, blend_fitter(members, {}))
    pred = exp.predict(prep, model, _test_rows(spark, base_dir))
    return pred.select(*KEYS, LABEL, "prediction")


def draw_params(grid: dict[str, list], members: list[str], draws: int, seed: int = SEED):
    """Seeded random draws over the members' grids; keys naming no member are rejected."""
    usable = {k: v for k, v in grid.items() if k.split("__", 1)[0] in members}
    rnd = random.Random(seed)
    out = []
    for _ in range(draws):
        out.append({k: rnd.choice(v) for k, v in sorted(usable.items())})
    return out, sorted(set(grid) - set(usable))


def _member_params(flat: dict) -> dict[str, dict]:
    out: dict[str, dict] = {}
    for k, v in flat.items():
        member, param = k.split("__", 1)
        out.setdefault(member, {})[param] = v
    return out


def store_sales_blend_search(spark: SparkSession, base_dir: str,
                             draws: int = BLEND_DRAWS) -> DataFrame:
    """Random search over the blend members' parameters (fold-mean RMSE per draw).

    Draw 0 is the untuned blend; it stays chosen unless a draw beats it.
    Each fold fits a member once for each different choice of its parameters
    and scores all draws in one pass over the held-out rows.
    """
    members = top_members(spark, base_dir)
    sets, _rejected = draw_params(BLEND_GRID, members, draws)
    candidates = [{}] + sets
    wanted = [{m: {**MD.DEFAULTS[m], **_member_params(p).get(m, {})} for m in members} for p in candidates]
    choices = {m: [] for m in members}
    for m in members:
        for w in wanted:
            if w[m] not in choices[m]:
                choices[m].append(w[m])
    exp = experiment(spark, base_dir)

    def fold_rmse(i):
        prep, _, prepared = exp.fit(exp.rows.where(F.col("fold") != i), lambda *a: None)
        rows = prep.transform(exp.rows.withColumn("held_out", F.col("fold") == i), [*KEYS, LABEL, "held_out"])
        held = rows.where("held_out")
        if "gbt" in members:
            held = boosted_predictions(rows, prep.features, LABEL, "held_out", choices["gbt"])
        at = {("gbt", n): F.col("boosted")[n] for n in range(len(choices.get("gbt", ())))}
        for m in members:
            for n, params in enumerate(choices[m] if m != "gbt" else ()):
                model = MD.fit_model(m, prepared, prep.features, LABEL, KEYS, **params)
                held = model.predict(held).withColumnRenamed("prediction", f"{m}_{n}")
                at[m, n] = F.col(f"{m}_{n}")
        blends = [sum((at[m, choices[m].index(w[m])] for m in members), F.lit(0.0)) / len(members) for w in wanted]
        errors = held.agg(*[F.sqrt(F.avg((F.col(LABEL) - b) ** 2)) for b in blends]).first()
        prepared.unpersist()
        return list(errors)

    by_draw = zip(*V.run_parallel([lambda i=i: fold_rmse(i) for i in range(FOLDS)]))
    rows = [(c, {k: str(v) for k, v in p.items()}, *V.mean_std(rmse))
            for c, (p, rmse) in enumerate(zip(candidates, by_draw))]
    best = min(range(len(rows)), key=lambda i: (rows[i][2], i))
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "draw int, params map<string,string>, cv_rmse_mean double, "
                                 "cv_rmse_std double, chosen boolean")


# ---------------------------------------------------------------- learning curves

def curve_frame(spark, base_dir, all_rows: bool = False) -> DataFrame:
    """Training rows, or all labelled rows, in five contiguous date-ordered folds."""
    if not all_rows:
        return experiment(spark, base_dir).rows

    def make():
        rows = cut_lineage(labelled_reports(spark, base_dir).select(*KEYS, LABEL, *NUMERIC, *CATEGORICAL))
        return cut_lineage(contiguous_folds(rows, ["sale_date", "store_id"], day_bucket(), FOLDS))
    return _memo(spark, base_dir, "curve_rows", make)


def learning_curve(spark, base_dir, params: dict, all_rows: bool = False) -> list[tuple]:
    """(size, mean training RMSE, mean and spread of held-out RMSE) of a forest at each training size."""
    key = f"curve:{all_rows}:{json.dumps(params, sort_keys=True, default=str)}"

    def make():
        rows = curve_frame(spark, base_dir, all_rows)
        sizes_by_fold = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
        n = sum(sizes_by_fold.values())
        sizes = V.curve_sizes(n - sizes_by_fold[0])

        def sample(size, fold):
            # Rank among the other folds' rows: skip the held-out run.
            rank = F.when(F.col("fold") < fold, F.col("position")).otherwise(F.col("position") - sizes_by_fold[fold])
            return (F.col("fold") != fold) & (rank < size), F.col("fold") == fold

        def start():
            cells = gather_samples(rows, [sample(s, f) for s in sizes for f in range(FOLDS)], NUMERIC, CATEGORICAL, LABEL)

            def one_size(job):
                first = FOLDS * sizes.index(int(job))
                errors = forest_errors(cells, list(range(first, first + FOLDS)), [(params["n_trees"], params["max_depth"])],
                                       params["min_leaf"], params["max_features"])
                return [e for fold in errors for e in fold[0]]
            return one_size

        search = f"curve-by-size-{hashlib.sha1(key.encode()).hexdigest()[:12]}"
        scores = saved_scores(spark, base_dir, search, {str(s): lambda score, s=s: score(str(s)) for s in sizes}, start)
        curve = []
        for s in sizes:
            cm, cs = V.mean_std(scores[str(s)][1::2])
            curve.append((s, V.mean_std(scores[str(s)][::2])[0], cm, cs))
        return curve
    return _memo(spark, base_dir, key, make)


def store_sales_learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    curve = learning_curve(spark, base_dir, dict(MD.DEFAULTS["rf"]))
    return spark.createDataFrame(curve, "size bigint, train_mean double, cv_mean double, "
                                        "cv_std double")


def _diagnose(spark, base_dir, curve, all_rows: bool = False) -> tuple:
    var = curve_frame(spark, base_dir, all_rows).agg(F.var_pop(LABEL)).first()[0]
    baseline = math.sqrt(0.9 * var)
    last, prev = curve[-1], curve[-2] if len(curve) > 1 else curve[-1]
    gap, variability, verdict = V.regression_verdict(
        last[1], last[2], last[3], last[1] - prev[1], last[2] - prev[2], baseline)
    return last[1], last[2], last[3], gap, variability, verdict


def store_sales_fit_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    curve = learning_curve(spark, base_dir, dict(MD.DEFAULTS["rf"]))
    tr, cv, cs, gap, var, verdict = _diagnose(spark, base_dir, curve)
    return spark.createDataFrame([("rf", "rmse", tr, cv, cs, gap, var, verdict)],
                                 "model string, metric string, train_score double, "
                                 "cv_mean double, cv_std double, gap double, variability double, "
                                 "verdict string")


def store_sales_score_report(spark: SparkSession, base_dir: str) -> DataFrame:
    params = chosen_params(spark, base_dir)
    exp, prep, model = fit_on_training(spark, base_dir, "rf", **params)
    pred = exp.predict(prep, model, _test_rows(spark, base_dir))
    s = V.scores(pred, LABEL)
    curve = learning_curve(spark, base_dir, params, all_rows=True)
    tr, cv, cs, gap, var, verdict = _diagnose(spark, base_dir, curve, all_rows=True)
    return spark.createDataFrame(
        [("rf", s["r2"], s["mae"], s["mse"], s["rmse"], s["mape"], s["mpe"], tr, cv, cs, gap,
          var, verdict)],
        "model string, r2 double, mae double, mse double, rmse double, mape double, mpe double, "
        "train_score double, cv_mean double, cv_std double, gap double, variability double, "
        "verdict string")


# ---------------------------------------------------------------- importances

def permutation_importance(spark, base_dir, params: dict) -> list[tuple]:
    key = f"perm:{json.dumps(params, sort_keys=True, default=str)}"

    def make():
        exp, prep, model = fit_on_training(spark, base_dir, "rf", **params)
        prepared = prep.transform(exp.rows, [*KEYS, LABEL])
        return permuted_r2_drop(prepared, model, prep.features, LABEL, KEYS,
                                IMPORTANCE_REPEATS, IMPORTANCE_SEED)
    return _memo(spark, base_dir, key, make)


def permuted_r2_drop(prepared: DataFrame, model, features: list[str], label: str,
                     keys: list[str], repeats: int, seed: int) -> list[tuple]:
    """(feature, mean drop in R2, population std) over seeded permutations.

    Rows are dealt at random into groups of about ``PERMUTED_ROWS``, and a
    feature's values change places within each group. Groups are random, so
    values still meet rows of the whole table, and only sums leave a group.
    """
    ship_package(prepared.sparkSession)
    n, variance = prepared.agg(F.count(label), F.var_pop(label)).first()
    order = F.xxhash64(F.lit(seed), *keys)
    dealt = prepared.select(F.pmod(order, F.lit(math.ceil(n / PERMUTED_ROWS))).alias("_group"), order.alias("_order"),
                            F.col(label).cast("double").alias("_y"), *features)

    def permute(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_order", "_y", *features])
        rng = np.random.default_rng([seed, int(rows["_group"].iloc[0])])
        x, y = rows[features].to_numpy(float), rows["_y"].to_numpy()
        out = [(-1, 0, float(((y - model.values(x)) ** 2).sum()))]
        for j in range(len(features)):
            swapped = x.copy()
            for repeat in range(repeats):
                swapped[:, j] = rng.permutation(x[:, j])
                out.append((j, repeat, float(((y - model.values(swapped)) ** 2).sum())))
        return pd.DataFrame(out, columns=["feature", "repeat", "error"])

    errors = (dealt.groupBy("_group").applyInPandas(permute, "feature int, repeat int, error double")
              .groupBy("feature", "repeat").agg(F.sum("error").alias("error")).collect())
    whole = next(r["error"] for r in errors if r["feature"] < 0)
    drops = [[(r["error"] - whole) / n / variance for r in errors if r["feature"] == j] for j in range(len(features))]
    return sorted(((f, *V.mean_std(d)) for f, d in zip(features, drops)), key=lambda t: (-t[1], t[0]))


def store_sales_permutation_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = permutation_importance(spark, base_dir, dict(MD.DEFAULTS["rf"]))
    cum, out = 0.0, []
    for f, m, s in rows:
        cum += m
        out.append((f, m, s, cum))
    return spark.createDataFrame(out, "feature string, importance_mean double, "
                                      "importance_std double, importance_cumsum double")


def _importance_table(spark, rows: list[tuple]) -> DataFrame:
    df = spark.createDataFrame([(f, m) for f, m, _ in rows], "feature string, importance double")
    out = ranked_shares(df, "feature", "importance", CUTOFF)
    return out.select("feature", "importance", F.col("share").alias("ratio"),
                      F.col("cum_share").alias("cumsum"), "within_cutoff")


def store_sales_importance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _importance_table(spark, permutation_importance(spark, base_dir,
                                                           chosen_params(spark, base_dir)))


def store_sales_top_features(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    params = dict(MD.DEFAULTS["rf"])
    top = [f for f, _, _ in permutation_importance(spark, base_dir, params)[:n]]
    exp, prep, _ = fit_on_training(spark, base_dir, "rf", **params)
    cur = current_reports(spark, base_dir)
    prepared = prep.transform(cur, [*KEYS, LABEL])
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                for f in top])).alias("kv")
    return prepared.select(*KEYS, LABEL, cells).select(*KEYS, LABEL, "kv.feature", "kv.value")


def store_sales_tree_shap(spark: SparkSession, base_dir: str) -> DataFrame:
    exp = experiment(spark, base_dir)
    prep, (table, base), prepared = exp.fit(exp.rows, lambda df, features, label, keys: forest_attributions(
        df, features, label, **MD.DEFAULTS["rf"]))
    prepared.unpersist()
    return attribute(prep.transform(labelled_reports(spark, base_dir), [*KEYS]), table, base, KEYS)


# ---------------------------------------------------------------- scoring

def _save_chosen_model(spark: SparkSession, base_dir: str, path: str) -> None:
    """Fit the chosen forest to the training rows; save it with its preparation."""
    params = chosen_params(spark, base_dir)
    _, prep, model = fit_on_training(spark, base_dir, "rf", **params)
    model.save(spark, f"{path}/model")
    spec = {"numeric": prep.numeric, "categorical": prep.categorical, "fill": prep.fill,
            "levels": prep.encoder.levels, "modes": prep.encoder.fill, "mean": prep.mean,
            "std": prep.std, "features": prep.features}
    # Written last: a model with a preparation is complete.
    spark.createDataFrame([(json.dumps(spec),)], "spec string").write.mode("overwrite").json(f"{path}/preparation")


def saved_model(spark: SparkSession, base_dir: str) -> tuple[MD.Preparation, CellForest]:
    """Load the sales model for the reports in ``base_dir``; fit and save it first if there is none."""
    path = f"{_run_dir(spark, base_dir, 'store_sales_model')}/{table_version(spark, base_dir, 'store_days')}"
    try:
        spec = spark.read.schema("spec string").json(f"{path}/preparation").first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        spec = None
    if spec is None:
        _save_chosen_model(spark, base_dir, path)
        spec = spark.read.schema("spec string").json(f"{path}/preparation").first()
    s = json.loads(spec[0])
    prep = MD.Preparation(s["numeric"], s["categorical"], s["fill"], Encoder(s["levels"], s["modes"]),
                          s["mean"], s["std"], s["features"])
    return prep, CellForest.load(spark, f"{path}/model")


def store_sales_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every current report with the saved chosen model; write the predictions."""
    prep, model = saved_model(spark, base_dir)
    splits = model_rows(spark, base_dir).select(*KEYS, "split")
    scored = model.predict(prep.transform(current_reports(spark, base_dir), [*KEYS, LABEL]))
    path = f"{_run_dir(spark, base_dir, 'store_sales_model')}/predictions"
    scored.join(splits, KEYS, "left").select(*KEYS, "split", LABEL, "prediction").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_sales_predict_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the latest reports of a new delivery with the saved model; write the predictions.

    Nothing is estimated from the delivery, so a prediction depends only on its own report.
    """
    prep, model = saved_model(spark, base_dir)
    reports = load_table(spark, base_dir, "new_store_days")
    latest = reports.groupBy(*KEYS).agg(F.max_by(F.struct(*NUMERIC, *CATEGORICAL, "loaded_at"), "loaded_at")
                                        .alias("report")).select(*KEYS, "report.*")
    path = f"{_run_dir(spark, base_dir, 'store_sales_model')}/new_predictions"
    model.predict(prep.transform(latest, [*KEYS, "loaded_at"])).select(*KEYS, "loaded_at", "prediction") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_sales_transformed_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test predictions of a forest that learns power-transformed sales, in sales units."""
    rows = model_rows(spark, base_dir)
    train = rows.where("split = 'train'")
    lam = fit_yeo_johnson(train, LABEL)
    low, high = train.agg(F.min(LABEL), F.max(LABEL)).first()
    exp = V.Experiment(train.withColumn("target", yeo_johnson(F.col(LABEL), lam)), NUMERIC, CATEGORICAL, "target", KEYS)
    prep, model, prepared = exp.fit(exp.rows, fitter("rf"))
    prepared.unpersist()
    found = model.predict(prep.transform(rows.where("split = 'test'"), [*KEYS, LABEL]))
    # The bounds only catch rounding: a forest predicts means of what it has seen.
    sales = F.least(F.greatest(inverse_yeo_johnson(F.col("prediction"), lam), F.lit(low)), F.lit(high))
    return found.select(*KEYS, LABEL, sales.alias("prediction"), F.lit(lam).alias("lambda"))
