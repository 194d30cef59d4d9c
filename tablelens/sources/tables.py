"""Table access: named Parquet tables, declared schemas and result sinks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw tables. Reading with a declared schema skips
# inference and fails loudly when a delivery changes shape.
SCHEMAS: dict[str, T.StructType] = {
    "districts": T.StructType([
        T.StructField("district_id", T.IntegerType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("area_km2", T.DoubleType()),
    ]),
    "card_spend": T.StructType([
        T.StructField("txn_id", T.LongType()),
        T.StructField("txn_ts", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("district", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("card_kind", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("n_uses", T.IntegerType()),
        T.StructField("note", T.StringType()),
    ]),
    "players": T.StructType([
        T.StructField("player_id", T.LongType()),
        T.StructField("time_spent", T.DoubleType()),
        T.StructField("game_level", T.DoubleType()),
        T.StructField("platform", T.StringType()),
        T.StructField("signup_ts", T.TimestampNTZType()),
    ]),
    "store_days": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("rain_mm", T.DoubleType()),
        T.StructField("weekend", T.StringType()),
        T.StructField("holiday", T.StringType()),
        T.StructField("covers", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` from ``base_dir`` (lazy scan)."""
    return spark.read.parquet(table_path(base_dir, name))


def table_version(spark: SparkSession, base_dir: str, name: str) -> str:
    """A short name for the table's current files: it changes when one is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").load(table_path(base_dir, name))
             .select("path", "length", "modificationTime").collect())  # the content isn't read
    return hashlib.sha1(repr(sorted(map(tuple, files))).encode()).hexdigest()[:12]


def read_declared(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load a raw table with its declared schema instead of an inferred one."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", *,
                partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a result table as Parquet, JSON or tab-separated text with header."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "tsv":
        writer.option("sep", "\t").option("header", True).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
