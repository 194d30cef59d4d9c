"""Relational building blocks that stay safe under skew and at scale.

* ``join_lookup`` broadcasts a side only after proving its row count is
  bounded (``limit(n + 1).count()``) and falls back to a shuffle join.
* ``positions`` numbers rows 0..n-1 in a global order without a
  single-partition window: rows are cut into coarse buckets that are
  monotone in the order, bucket sizes become offsets on a tiny table,
  and rows are numbered inside each bucket.
* ``running_sums`` uses the same two-phase scheme for cumulative sums
  inside groups, so a group holding a third of the rows is still spread
  over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import cut_lineage

BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` to ``small``; broadcast ``small`` only if its size is proven small."""
    if has_at_most(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)


def hash_bucket(hash_col: Column, n_rows: int, rows_per_bucket: int = 1_000_000) -> Column:
    """Bucket from the top bits of a 64-bit hash; monotone in the unsigned hash."""
    bits = max(4, min(20, math.ceil(math.log2(max(2, n_rows / rows_per_bucket))) + 4))
    return F.shiftrightunsigned(hash_col, 64 - bits)


def positions(df: DataFrame, order: list[Column], bucket: Column,
              name: str = "position") -> DataFrame:
    """Append the 0-based global position of each row in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (a coarse prefix of
    it). Ties in ``order`` are numbered arbitrarily, so give a total order.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = join_lookup(b, offsets, "_bucket")
    inside = Window.partitionBy("_bucket").orderBy(*order)
    return (joined
            .withColumn(name, (F.row_number().over(inside) - 1 + F.col("_offset")).cast("long"))
            .drop("_bucket", "_offset"))


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, bucket: Column,
                 value_cols: list[str], descending: bool = False,
                 prefix: str = "cum_") -> DataFrame:
    """Cumulative sums of ``value_cols`` within each group along ``order_col``.

    Each row's sum includes itself and every row before it. ``bucket``
    must be monotone in ``order_col`` (non-decreasing); rows with equal
    order values should be pre-aggregated so the frame is unambiguous.
    """
    b = df.withColumn("_bucket", bucket)
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    row_order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    totals = b.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = (Window.partitionBy(*group_cols).orderBy(bucket_order)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
          for v in value_cols])
    joined = join_lookup(b, offsets, [*group_cols, "_bucket"])
    upto = (Window.partitionBy(*group_cols, "_bucket").orderBy(row_order)
            .rowsBetween(Window.unboundedPreceding, 0))
    for v in value_cols:
        joined = joined.withColumn(prefix + v, F.sum(v).over(upto) + F.col(f"_o_{v}"))
    return joined.drop("_bucket", *[f"_o_{v}" for v in value_cols])


def ranked_shares(totals: DataFrame, label: str, value: str, threshold: float = 0.9,
                  group_cols: list[str] | None = None) -> DataFrame:
    """Rank aggregated rows by ``value`` (descending, ties by label) with share,
    running share and a flag up to the first rank reaching ``threshold``.

    Input rows are already aggregated (one per label), so the window sees
    a small table.
    """
    g = group_cols or []
    order = [F.col(value).desc(), F.col(label).asc()]
    w_rank = Window.partitionBy(*g).orderBy(*order)
    w_all = Window.partitionBy(*g)
    w_cum = w_rank.rowsBetween(Window.unboundedPreceding, 0)
    out = (totals
           .withColumn("rank", F.row_number().over(w_rank))
           .withColumn("share", F.try_divide(F.col(value), F.sum(value).over(w_all)))
           .withColumn("cum_share", F.sum("share").over(w_cum)))
    first_hit = F.min(F.when(F.col("cum_share") >= threshold, F.col("rank"))).over(w_all)
    return out.withColumn("within_cutoff",
                          F.coalesce(F.col("rank") <= first_hit, F.lit(False)))


def ranked_sums(df: DataFrame, group_cols: list[str], order: list[Column], value: str,
                rank_name: str = "rank", sum_name: str = "cum") -> DataFrame:
    """Append each row's place (from 1) in its group along ``order`` and the sum of ``value`` up to it.

    Rows are range-partitioned by group and order, so many tasks number a
    large group, whatever the types of its columns. Give a total order.
    """
    placed = cut_lineage(df.repartitionByRange(*[F.col(c) for c in group_cols], *order)
                         .withColumn("_part", F.spark_partition_id()))
    # One row per group and partition.
    sizes = placed.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows"),
                           F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum"))
    inside = Window.partitionBy(*group_cols, "_part").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(offsets, [*group_cols, "_part"])
            .withColumn(rank_name, F.row_number().over(inside) + F.col("_rows"))
            .withColumn(sum_name, F.sum(value).over(upto) + F.col("_sum"))
            .drop("_part", "_rows", "_sum"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (Catalyst adds a group limit)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def group_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                    name: str = "position", n_buckets: int = 64) -> DataFrame:
    """0-based position of each row inside its group, ordered by ``order_cols``.

    A large group is cut into value ranges of its first order column
    (approximate quantile cuts, at most ``n_buckets`` per group), each
    range is numbered in its own task, and range sizes become offsets.
    """
    lead = order_cols[0]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(lead).cast("double"), F.array(*[F.lit(p) for p in probs]),
                            10_000).alias("_cuts"))
    joined = join_lookup(df, cuts, group_cols)
    b = joined.withColumn(
        "_bucket", F.size(F.array_distinct(F.filter("_cuts", lambda c: c < F.col(lead)))))
    b = b.drop("_cuts")
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group_cols).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = join_lookup(b, offsets, [*group_cols, "_bucket"])
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    return (numbered
            .withColumn(name, (F.row_number().over(inside) - 1 + F.col("_offset")).cast("long"))
            .drop("_bucket", "_offset"))
