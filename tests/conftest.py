"""Shared fixtures: one local Spark session and DuckDB comparisons.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("districts", "card_spend", "players", "wine_samples", "store_days", "scored_rows",
          "train_log", "merge_steps", "attributions", "new_store_days", "area_spend")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tablelens-test-ckpt-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tablelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .config("spark.checkpoint.dir", ckpt)
               .config("tablelens.work.dir", tempfile.mkdtemp(prefix="tablelens-test-work-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def assert_same_rows(spark_df, sql, base_dir, digits=6, rel=1e-9):
    con = duck(base_dir)
    expected = con.sql(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = rows_of(got, 12), rows_of(expected, 12)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=10 ** -digits), (x, y)
            else:
                assert u == v, (x, y)
