"""Seeded train/test splits and contiguous folds that ignore partitioning.

A split ranks rows by a 64-bit hash of (key, seed) inside each stratum
and sends the first floor(train_size * n + 0.5) to training, so it
depends only on the keys, the seed and n -- never on row order, file
layout or the number of partitions. Folds number rows in a caller-given
order and cut that order into k contiguous runs, the first n mod k one
row longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.relational import group_positions, join_lookup, positions


def key_hash(keys: list[str], seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])


def seeded_split(df: DataFrame, keys: list[str], train_size: float = 0.75, seed: int = 52,
                 strata: list[str] | None = None, name: str = "split") -> DataFrame:
    """Append ``name`` = 'train' or 'test' (exact counts per stratum)."""
    strata = list(strata or [])
    work = df.withColumn("_h", key_hash(keys, seed))
    if not strata:
        work = work.withColumn("_stratum", F.lit(0))
        strata = ["_stratum"]
    counts = work.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    ranked = group_positions(work, strata, ["_h", *keys], name="_pos")
    ranked = join_lookup(ranked, counts, strata)
    n_train = F.floor(F.col("_n") * F.lit(float(train_size)) + F.lit(0.5))
    out = ranked.withColumn(name, F.when(F.col("_pos") < n_train, F.lit("train"))
                            .otherwise(F.lit("test")))
    return out.drop("_h", "_n", "_pos", "_stratum")


def fold_of(position: Column, n: int, k: int) -> Column:
    """Fold number of a 0-based position when n rows are cut into k runs."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    if q == 0:
        return position.cast("int")
    return F.when(position < big, F.floor(position / (q + 1))) \
        .otherwise(F.lit(r) + F.floor((position - big) / q)).cast("int")


def contiguous_folds(df: DataFrame, order: list[str], bucket: Column, k: int = 5,
                     position_name: str = "position", fold_name: str = "fold") -> DataFrame:
    """Position 0..n-1 in ``order`` and fold 0..k-1 by contiguous runs.

    ``bucket`` is a coarse, order-monotone key (for a date order, the
    date) used to number rows without a single-partition window.
    """
    n = df.count()
    pos = positions(df, [F.col(c) for c in order], bucket, name=position_name)
    return pos.withColumn(fold_name, fold_of(F.col(position_name), n, k))
