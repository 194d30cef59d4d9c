import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators.merge import as_current, merge_latest, with_version_count
from tablelens.plans import store_days as SD
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.mark.parametrize("job,sql", [
    ("store_days_upsert", "STORE_DAYS_CURRENT_SQL"),
    ("store_days_missing_summary", "STORE_DAYS_MISSING_SQL"),
    ("store_days_encode", "STORE_DAYS_ENCODE_SQL"),
    ("store_days_impute", "STORE_DAYS_IMPUTE_SQL"),
    ("store_days_folds", "STORE_DAYS_FOLDS_SQL"),
])
def test_matches_sql(spark, base, job, sql):
    assert_same_rows(getattr(SD, job)(spark, base), getattr(SD, sql), base)


def test_upsert_order_and_batches_do_not_matter(spark, base):
    deliveries = SD.deliveries(spark, base).select(*SD.REPORT_COLUMNS)
    a = deliveries.where(F.col("store_id") % 2 == 0)
    b = deliveries.where(F.col("store_id") % 2 == 1)
    late = deliveries.where(F.col("loaded_at") > F.lit("2024-06-01").cast("timestamp_ntz"))
    once = merge_latest(None, as_current(deliveries), SD.KEYS)
    stepwise = merge_latest(merge_latest(None, as_current(late), SD.KEYS),
                            as_current(deliveries), SD.KEYS)
    stepwise = merge_latest(stepwise, as_current(a), SD.KEYS)
    stepwise = merge_latest(stepwise, as_current(b), SD.KEYS)
    x = with_version_count(once)
    y = with_version_count(stepwise)
    assert x.count() == y.count()
    assert x.exceptAll(y).count() == 0


def test_upsert_reapplied_batch_is_idempotent(spark, tmp_path):
    rows = [(1, "2024-01-01", 10.0, "2024-01-02 00:00:00"),
            (1, "2024-01-01", 12.0, "2024-01-05 00:00:00"),
            (1, "2024-01-01", 12.0, "2024-01-05 00:00:00"),
            (2, "2024-01-01", None, "2024-01-02 00:00:00")]
    batch = spark.createDataFrame(rows, "store_id long, d string, sales double, t string").select(
        "store_id", F.to_date("d").alias("sale_date"), "sales", F.lit(1.0).alias("temperature"),
        F.lit(0.0).alias("rain_mm"), F.lit("N").alias("weekend"), F.lit("N").alias("holiday"),
        F.lit(3).alias("covers"), F.to_timestamp_ntz("t").alias("loaded_at"))
    table = str(tmp_path / "current")
    first = with_version_count(SD.upsert(spark, table, batch)).orderBy("store_id").collect()
    again = with_version_count(SD.upsert(spark, table, batch)).orderBy("store_id").collect()
    assert first == again
    assert [(r.store_id, r.sales, r.n_versions) for r in first] == [(1, 12.0, 2), (2, None, 1)]


def test_split_exact_size_and_partition_free(spark, base):
    out = SD.store_days_split(spark, base)
    n = out.count()
    assert out.where(F.col("split") == "train").count() == math.floor(0.75 * n + 0.5)
    from tablelens.operators.sampling import seeded_split
    cur = SD.current_reports(spark, base).select(*SD.KEYS)
    other = seeded_split(cur.repartition(13), SD.KEYS, 0.75, 52)
    assert out.exceptAll(other).count() == 0


def test_skew_profile_matches_numpy(spark, base):
    got = {r.field: r for r in SD.store_days_skew_profile(spark, base).collect()}
    pdf = duck(base).sql(SD.STORE_DAYS_CURRENT_SQL).df()
    for f in SD.SKEW_FIELDS:
        x = pdf[f].dropna().to_numpy(float)
        n = len(x)
        m2 = ((x - x.mean()) ** 2).mean()
        m3 = ((x - x.mean()) ** 3).mean()
        g = m3 / m2 ** 1.5 * math.sqrt(n * (n - 1)) / (n - 2)
        assert got[f].skew == pytest.approx(g, rel=1e-9)


def test_yeo_johnson_maximises_likelihood(spark, base):
    out = SD.store_sales_yeo_johnson(spark, base)
    lam = out.first()["lambda"]
    x = np.array([r.sales for r in out.select("sales").collect()])

    def yj(v, lm):
        pos = v >= 0
        r = np.empty_like(v)
        r[pos] = np.log1p(v[pos]) if abs(lm) < 1e-12 else ((v[pos] + 1) ** lm - 1) / lm
        r[~pos] = (-np.log1p(-v[~pos]) if abs(lm - 2) < 1e-12
                   else -((1 - v[~pos]) ** (2 - lm) - 1) / (2 - lm))
        return r

    def ll(lm):
        return -len(x) / 2 * np.log(yj(x, lm).var()) + (lm - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))

    grid = np.linspace(lam - 0.05, lam + 0.05, 201)
    best = grid[int(np.argmax([ll(g) for g in grid]))]
    assert abs(best - lam) <= 1e-3
    got = np.array([r.sales_yj for r in out.select("sales_yj").collect()])
    assert np.allclose(got, yj(x, lam), rtol=1e-9)


def test_declared_flag_levels_exist_without_rows(spark):
    from tablelens.operators.encode import fit_encoder
    from tablelens.plans.store_days import FLAG_LEVELS

    # Made-up reports from a week without weekends or holidays.
    df = spark.createDataFrame([("N", None), ("N", "N")], "weekend string, holiday string")
    encoded = df.select(*fit_encoder(df, list(FLAG_LEVELS), FLAG_LEVELS).all_columns())
    assert encoded.columns == ["weekend_y", "holiday_y"] and set(encoded.collect()) == {(0, 0)}


def test_variance_under_each_power_is_added_up_over_partitions(spark):
    x = np.random.default_rng(4).normal(2, 3, 400)
    df = spark.createDataFrame([(float(v),) for v in x], "v double").repartition(7)
    lams = [-1.0, 0.0, 0.5, 2.0, 3.0]
    n, s, found = SD._moments(df, "v", lams)
    shown = df.select(*[SD.yeo_johnson(F.col("v"), lam).alias(f"y{i}") for i, lam in enumerate(lams)]).toPandas()
    assert n == 400 and s == pytest.approx((np.sign(x) * np.log1p(np.abs(x))).sum())
    assert found == pytest.approx(shown.var(ddof=0).to_numpy())
