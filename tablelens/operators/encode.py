"""Categorical preparation: most-frequent imputation and level encoding.

A two-level column becomes one 0/1 indicator of the alphabetically later
level, more levels one indicator per level. ``fit_encoder`` makes a column
per indicator, so it takes columns with few levels. ``fit_level_slots``
numbers the indicators of any number of levels and lists those that are 1,
which is the same encoding as a sparse vector.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablelens.operators.relational import join_lookup, ranked_sums
from tablelens.session import cut_lineage

MAX_LEVELS = 1000


def level_counts(df: DataFrame, cols: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``n`` with each non-null value ``v`` of each column ``field``, for each group of ``by``."""
    stacked = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("v")) for c in cols
    ])).alias("kv")).select(*by, "kv.*").where(F.col("v").isNotNull())
    return stacked.groupBy(*by, "field", "v").agg(F.count(F.lit(1)).alias("n"))


def modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; ties go to the smaller value."""
    return most_frequent(level_counts(df, cols), cols)


def most_frequent(counts: DataFrame, cols: list[str]) -> dict[str, str | None]:
    best = counts.groupBy("field").agg(F.min(F.struct(-F.col("n"), F.col("v"))).alias("b"))
    found = {r.field: r.b["v"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


@dataclass
class Encoder:
    levels: dict[str, list[str]]
    fill: dict[str, str | None]

    def filled(self, c: str) -> Column:
        """The value, or the fill value where it is null or no level."""
        x = F.col(c).cast("string")
        return F.when(x.isin(*self.levels[c]), x).otherwise(F.lit(self.fill[c]))

    def indicator_names(self, c: str) -> list[str]:
        lv = self.levels[c]
        if len(lv) == 2:
            return [f"{c}_{lv[1].lower()}"]
        return [f"{c}_{v.lower()}" for v in lv]

    def columns(self, c: str) -> list[Column]:
        lv = self.levels[c]
        x = self.filled(c)
        chosen = lv[1:] if len(lv) == 2 else lv
        return [F.when(x.isNull(), F.lit(None)).otherwise((x == F.lit(v)).cast("int"))
                .alias(n) for v, n in zip(chosen, self.indicator_names(c))]

    def all_columns(self) -> list[Column]:
        return [e for c in self.levels for e in self.columns(c)]


def fit_encoder(df: DataFrame, cols: list[str],
                declared: dict[str, list[str]] | None = None) -> Encoder:
    """Learn fill values and levels; ``declared`` levels exist even if no row has them."""
    # One more row than the columns may have levels shows that one of them has too many.
    return encoder_of(level_counts(df, cols).limit(MAX_LEVELS * len(cols) + 1).collect(), cols, declared)


def encoder_of(counts: list[Row], cols: list[str], declared: dict[str, list[str]] | None = None) -> Encoder:
    """The encoder that follows from ``level_counts``."""
    fill, levels = {}, {}
    for c in cols:
        got = {r.v: r.n for r in counts if r.field == c}
        if len(got) > MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} levels, too many for a column each; "
                             "use fit_level_slots")
        fill[c] = min(got, key=lambda v: (-got[v], v), default=None)
        levels[c] = sorted(set(got) | set((declared or {}).get(c, ())))
    return Encoder(levels, fill)


@dataclass
class LevelSlots:
    """Numbered indicators of categorical columns with any number of levels.

    ``levels`` has one row per column and level: ``field``, ``v`` and
    ``slot`` (from 0 to ``size`` - 1), which is null for the alphabetically
    first of two levels.
    """
    levels: DataFrame
    size: int
    fill: dict[str, str | None]

    def encode(self, df: DataFrame, name: str = "slots") -> DataFrame:
        """Append the ascending slots whose indicator is 1. A null or unseen value counts as the most frequent one."""
        usual = {r["field"]: r["slot"] for r in self.levels.where(_is_level(self.fill)).collect()}
        kept, slots = df.columns, []
        for i, (c, fill) in enumerate(self.fill.items()):
            own = self.levels.where(F.col("field") == c).select(
                F.col("v").alias(f"_v{i}"), F.struct("slot").alias(f"_s{i}"))
            df = join_lookup(df, own, F.coalesce(F.col(c).cast("string"), F.lit(fill)) == F.col(f"_v{i}"), "left")
            slots.append(F.when(F.col(f"_s{i}").isNull(), F.lit(usual.get(c))).otherwise(F.col(f"_s{i}.slot")))
        return df.select(*kept, F.array_sort(F.array_compact(F.array(*slots))).cast("array<long>").alias(name))


def _is_level(values: dict[str, str | None]) -> Column:
    """Whether a row of ``field`` and ``v`` names one of the given values, one for each column."""
    found = F.lit(False)
    for field, value in values.items():
        found |= (F.col("field") == field) & F.col("v").eqNullSafe(F.lit(value))
    return found


def fit_level_slots(df: DataFrame, cols: list[str]) -> LevelSlots:
    """Number the levels of all columns together; they stay a table and never reach the Spark driver."""
    counts = cut_lineage(level_counts(df, cols))
    pairs = {r["field"]: r["first"] for r in counts.groupBy("field").agg(
        F.count(F.lit(1)).alias("levels"), F.min("v").alias("first")).where("levels = 2").collect()}
    needless = _is_level(pairs)
    numbered = ranked_sums(counts.where(~needless), [], [F.col("field"), F.col("v")], "n")
    levels = cut_lineage(numbered.select("field", "v", (F.col("rank") - 1).cast("long").alias("slot")).unionByName(
        counts.where(needless).select("field", "v", F.lit(None).cast("long").alias("slot"))))
    return LevelSlots(levels, levels.where("slot is not null").count(), most_frequent(counts, cols))
