"""Latest-wins merge of keyed reports, idempotent and order-independent.

The current table keeps, per key, the report with the latest load time
and the set of distinct load times seen. Merging a batch unions it with
the current table and re-reduces by key; because "latest" and "set
union" are commutative and idempotent, applying batches in any order,
in any split, or twice yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_current(batch: DataFrame, version_col: str = "loaded_at") -> DataFrame:
    """Lift delivered rows into the shape of the current table."""
    return batch.withColumn("_versions", F.array(F.col(version_col)))


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: list[str],
                 version_col: str = "loaded_at") -> DataFrame:
    """Merge ``batch`` into ``current`` (both in current-table shape)."""
    rows = batch if current is None else current.unionByName(batch)
    value_cols = [c for c in rows.columns if c not in keys and c != "_versions"]
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(version_col))
    merged = rows.groupBy(*keys).agg(
        latest.alias("_row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_versions")))).alias("_versions"))
    return merged.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols], "_versions")


def with_version_count(current: DataFrame, name: str = "n_versions") -> DataFrame:
    return current.withColumn(name, F.size("_versions").cast("int")).drop("_versions")
