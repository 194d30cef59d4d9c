"""Catalogue jobs: schema, non-null counts, row counts and categories of raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import pct_half_even
from tablelens.operators.linkage import linkage_table
from tablelens.operators.profile import category_counts
from tablelens.operators.profile import table_info as one_table_info
from tablelens.operators.relational import ranked_sums
from tablelens.sources.tables import load_table

RAW_TABLES = ("card_spend", "players", "wine_samples", "store_days", "scored_rows",
              "train_log", "merge_steps", "attributions", "districts")
DELIVERED_TABLES = (*RAW_TABLES, "new_store_days", "area_spend")


def table_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-null count of every column, with the row count, per raw table."""
    parts = [one_table_info(load_table(spark, base_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def merge_tree_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linkage table of every merge tree: each merge with its leaf count."""
    return linkage_table(load_table(spark, base_dir, "merge_steps"))


def table_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category of every text or boolean column, ranked by frequency, with a ready-made label.

    The label reads ``1860 (62.0%)``: the category's rows, and the percent
    of all rows that it and more frequent ones hold.
    """
    parts = [category_counts(load_table(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "*")
             for t in DELIVERED_TABLES]
    counts = reduce(DataFrame.unionByName, parts)
    ranked = ranked_sums(counts, ["table_name", "field"],
                         [F.col("count").desc(), F.col("category").asc_nulls_first()], "count")
    totals = counts.groupBy("table_name", "field").agg(F.sum("count").alias("total"))  # a row per column
    percent = pct_half_even(F.col("cum"), F.col("total"), 1).cast("decimal(4,1)").cast("string")
    return ranked.join(F.broadcast(totals), ["table_name", "field"]).select(
        "table_name", "field", "category", "count", F.col("rank").cast("int").alias("rank"),
        (F.col("cum") * 100 / F.col("total")).alias("cum_pct"),
        F.concat("count", F.lit(" ("), percent, F.lit("%)")).alias("label"))


CATEGORY_REPORT_SQL = """
WITH s AS (
  {stacked}
), c AS (SELECT table_name, field, category, count(*) AS count FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER w AS rank, sum(count) OVER w AS cum,
             sum(count) OVER (PARTITION BY table_name, field) AS total
      FROM c WINDOW w AS (PARTITION BY table_name, field ORDER BY count DESC, category ASC NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT table_name, field, category, count, CAST(rank AS INTEGER) AS rank, cum * 100.0 / total AS cum_pct,
       count || ' (' || CAST(round_even(cum * 100.0 / total, 1) AS DECIMAL(4, 1)) || '%)' AS label
FROM r
""".format(stacked=" UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{field}' AS field, {field} AS category FROM {table}"
    for table, fields in {
        "card_spend": ("district", "industry", "card_kind", "note"), "players": ("platform",),
        "wine_samples": ("color",), "scored_rows": ("model", "task", "split"), "attributions": ("feature",),
        "store_days": ("weekend", "holiday"), "new_store_days": ("weekend", "holiday"),
        "districts": ("district_name", "city"), "area_spend": ("industry",)}.items()
    for field in fields))
