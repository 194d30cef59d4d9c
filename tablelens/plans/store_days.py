"""Store daily-report jobs: latest-wins upsert of deliveries, missing-value
and skew profiles, categorical encoding, imputation, seeded split,
contiguous folds and the Yeo-Johnson transform of sales."""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import nan_to_null
from tablelens.operators.encode import fit_encoder, modes
from tablelens.operators.merge import as_current, merge_latest, with_version_count
from tablelens.operators.profile import missing_summary, skew_profile
from tablelens.operators.sampling import contiguous_folds, seeded_split
from tablelens.plans.spending import _run_dir
from tablelens.session import ship_package
from tablelens.sources.tables import read_declared

KEYS = ["store_id", "sale_date"]
REPORT_COLUMNS = ["store_id", "sale_date", "sales", "temperature", "rain_mm", "weekend",
                  "holiday", "covers", "loaded_at"]
SKEW_FIELDS = ["sales", "temperature", "rain_mm", "covers"]
TRAIN_SIZE = 0.75
SEED = 52
FOLDS = 5


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, base_dir, "store_days")


def current_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (store_id, sale_date): the latest delivered report."""
    merged = merge_latest(None, as_current(deliveries(spark, base_dir)), KEYS)
    return with_version_count(merged)


def labelled_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current reports with sales present (the modelling rows)."""
    return current_reports(spark, base_dir).where(
        F.col("sales").isNotNull() & ~F.isnan("sales"))


def upsert(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a delivery batch into the current table stored under ``table_dir``.

    Each merge writes a new numbered version folder and returns it; the
    previous version stays readable until the new one is complete, so a
    stopped merge leaves the table as it was.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(conf)
    versions = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
    current = spark.read.parquet(f"{table_dir}/v={max(versions)}") if versions else None
    merged = merge_latest(current, as_current(batch.select(*REPORT_COLUMNS)), KEYS)
    target = f"{table_dir}/v={(max(versions) + 1) if versions else 1}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def store_days_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    table = _run_dir(spark, base_dir, "store_days_current")
    merged = upsert(spark, table, deliveries(spark, base_dir))
    return with_version_count(merged)


def store_days_missing_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_summary(deliveries(spark, base_dir))


def store_days_skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return skew_profile(current_reports(spark, base_dir), SKEW_FIELDS)


FLAG_LEVELS = {"weekend": ["N", "Y"], "holiday": ["N", "Y"]}


def store_days_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_reports(spark, base_dir)
    enc = fit_encoder(cur, list(FLAG_LEVELS), FLAG_LEVELS)
    return cur.select(*KEYS, *enc.all_columns())


def store_days_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = labelled_reports(spark, base_dir)
    mean_t = rows.agg(F.avg(nan_to_null("temperature"))).first()[0]
    mode_h = modes(rows, ["holiday"])["holiday"]
    return rows.select(
        *KEYS, "sales", F.coalesce(nan_to_null("temperature"), F.lit(mean_t)).alias("temperature"),
        "rain_mm", "weekend", F.coalesce(F.col("holiday"), F.lit(mode_h)).alias("holiday"),
        "covers")


def store_days_split(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_reports(spark, base_dir).select(*KEYS)
    return seeded_split(cur, KEYS, TRAIN_SIZE, SEED)


def day_bucket():
    return F.datediff(F.col("sale_date"), F.lit("1970-01-01").cast("date"))


def store_days_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = labelled_reports(spark, base_dir).select(*KEYS)
    return contiguous_folds(rows, ["sale_date", "store_id"], day_bucket(), FOLDS)


# ---------------------------------------------------------------- Yeo-Johnson

def yeo_johnson(x, lam: float):
    """Yeo-Johnson transform as a Spark column expression."""
    pos = x >= 0
    if abs(lam) < 1e-12:
        p = F.log1p(x)
    else:
        p = (F.pow(x + 1, F.lit(lam)) - 1) / lam
    if abs(lam - 2) < 1e-12:
        n = -F.log1p(-x)
    else:
        n = -(F.pow(1 - x, F.lit(2 - lam)) - 1) / (2 - lam)
    return F.when(pos, p).otherwise(n)


def inverse_yeo_johnson(y, lam: float):
    """The value whose Yeo-Johnson transform is ``y``."""
    p = F.expm1(y) if abs(lam) < 1e-12 else F.pow(F.greatest(y * lam + 1, F.lit(0.0)), F.lit(1 / lam)) - 1
    m = 2 - lam
    n = -F.expm1(-y) if abs(m) < 1e-12 else 1 - F.pow(F.greatest(1 - y * m, F.lit(0.0)), F.lit(1 / m))
    return F.when(y >= 0, p).otherwise(n)


def _moments(df: DataFrame, col: str, lams: list[float]) -> tuple[int, float, np.ndarray]:
    """Rows, their summed log scale, and the variance of the transformed values under each lambda.

    Partitions return one row each: a count, means and squared deviations, which can be added up.
    """
    ship_package(df.sparkSession)

    def merge(a, b):
        n = a[0] + b[0]
        gap = b[2] - a[2]
        return n, a[1] + b[1], a[2] + gap * (b[0] / n), a[3] + b[3] + gap ** 2 * (a[0] * b[0] / n)

    def part(batches):
        found = None
        for x in (batch["x"].to_numpy() for batch in batches if len(batch)):
            scale = np.log1p(np.abs(x))
            means, offs = np.empty(len(lams)), np.empty(len(lams))
            with np.errstate(over="ignore", invalid="ignore"):
                for i, lam in enumerate(lams):
                    # Negative values mirror positive ones, with 2 - lambda.
                    power = np.where(x >= 0, lam, 2 - lam)
                    y = np.where(np.abs(power) < 1e-12, scale,
                                 np.expm1(power * scale) / np.where(np.abs(power) < 1e-12, 1.0, power))
                    y = np.copysign(y, x)
                    means[i] = y.mean()
                    offs[i] = ((y - means[i]) ** 2).sum()
                own = len(x), float(np.copysign(scale, x).sum()), means, offs
                found = own if found is None else merge(found, own)
        if found:
            yield pd.DataFrame({"n": [found[0]], "s": [found[1]], "means": [found[2]], "offs": [found[3]]})

    rows = df.select(F.col(col).cast("double").alias("x")).dropna().mapInPandas(
        part, "n long, s double, means array<double>, offs array<double>").collect()
    if not rows:
        return 0, 0.0, np.zeros(len(lams))
    with np.errstate(over="ignore", invalid="ignore"):
        n, s, _, offs = functools.reduce(merge, [(r["n"], r["s"], np.array(r["means"]), np.array(r["offs"])) for r in rows])
        return n, s, offs / n


def _loglik(df: DataFrame, col: str, lams: list[float]) -> list[float]:
    n, s, variances = _moments(df, col, lams)
    return [-math.inf if not v > 0 or not math.isfinite(v) else -n / 2 * math.log(v) + (lam - 1) * s
            for lam, v in zip(lams, variances)]


def fit_yeo_johnson(df: DataFrame, col: str, lo: float = -5.0, hi: float = 5.0,
                    tol: float = 1e-5) -> float:
    """Lambda maximising the Yeo-Johnson profile log-likelihood.

    Each refinement evaluates a grid of lambdas in one aggregate pass and
    narrows the bracket around the best; the search widens until the best
    lies inside. Values without spread fit every lambda alike and give 1,
    which changes nothing.
    """
    points = 41
    for _ in range(200):  # each pass doubles the range or narrows it twentyfold
        lams = list(np.linspace(lo, hi, points))
        ll = _loglik(df, col, lams)
        best = int(np.argmax(ll))
        if ll[best] == -math.inf:
            return 1.0
        step = (hi - lo) / (points - 1)
        if best == 0:
            lo, hi = lo - (hi - lo), lo + step
            continue
        if best == points - 1:
            lo, hi = hi - step, hi + (hi - lo)
            continue
        if step < tol:
            return float(lams[best])
        lo, hi = lams[best] - step, lams[best] + step
    return float(lams[best])


def store_sales_yeo_johnson(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = labelled_reports(spark, base_dir).select(*KEYS, "sales")
    lam = fit_yeo_johnson(rows, "sales")
    return rows.select(*KEYS, "sales", yeo_johnson(F.col("sales"), lam).alias("sales_yj"),
                       F.lit(lam).alias("lambda"))


_CURRENT = """
WITH d AS (SELECT DISTINCT * FROM store_days),
c AS (SELECT store_id, sale_date, arg_max(sales, loaded_at) AS sales,
        arg_max(temperature, loaded_at) AS temperature, arg_max(rain_mm, loaded_at) AS rain_mm,
        arg_max(weekend, loaded_at) AS weekend, arg_max(holiday, loaded_at) AS holiday,
        arg_max(covers, loaded_at) AS covers, max(loaded_at) AS loaded_at,
        CAST(count(DISTINCT loaded_at) AS INTEGER) AS n_versions
      FROM d GROUP BY store_id, sale_date)
"""

STORE_DAYS_CURRENT_SQL = _CURRENT + "SELECT * FROM c"

STORE_DAYS_MISSING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('sales', 'temperature', 'rain_mm') else ''}) AS na_count, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('sales', 'temperature', 'rain_mm') else ''}) * 100.0 / count(*) AS na_rate FROM store_days"
    for c in REPORT_COLUMNS)

STORE_DAYS_IMPUTE_SQL = _CURRENT + """,
l AS (SELECT * FROM c WHERE sales IS NOT NULL),
m AS (SELECT avg(temperature) AS t FROM l),
h AS (SELECT holiday FROM l WHERE holiday IS NOT NULL GROUP BY holiday
      ORDER BY count(*) DESC, holiday LIMIT 1)
SELECT store_id, sale_date, sales, coalesce(temperature, (SELECT t FROM m)) AS temperature,
  rain_mm, weekend, coalesce(holiday, (SELECT holiday FROM h)) AS holiday, covers FROM l
"""

STORE_DAYS_ENCODE_SQL = _CURRENT + """,
w AS (SELECT weekend FROM c WHERE weekend IS NOT NULL GROUP BY weekend ORDER BY count(*) DESC, weekend LIMIT 1),
h AS (SELECT holiday FROM c WHERE holiday IS NOT NULL GROUP BY holiday ORDER BY count(*) DESC, holiday LIMIT 1)
SELECT store_id, sale_date,
  CAST(coalesce(weekend, (SELECT weekend FROM w)) = 'Y' AS INTEGER) AS weekend_y,
  CAST(coalesce(holiday, (SELECT holiday FROM h)) = 'Y' AS INTEGER) AS holiday_y
FROM c
"""

STORE_DAYS_FOLDS_SQL = _CURRENT + """,
o AS (SELECT store_id, sale_date, row_number() OVER (ORDER BY sale_date, store_id) - 1 AS position,
        count(*) OVER () AS n FROM c WHERE sales IS NOT NULL),
q AS (SELECT *, n // 5 AS q, n % 5 AS r FROM o)
SELECT store_id, sale_date, position,
  CAST(CASE WHEN position < r * (q + 1) THEN position // (q + 1)
            ELSE r + (position - r * (q + 1)) // q END AS INTEGER) AS fold
FROM q
"""
