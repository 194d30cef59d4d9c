"""Scalar column expressions: cleaning, safe arithmetic, report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN compares above every number in Spark; treat it as missing."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def is_missing(c: str | Column, numeric: bool) -> Column:
    c = col_(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def clean_label(c: str | Column) -> Column:
    """Trim white space and lower-case a categorical label; NULL stays NULL."""
    return F.lower(F.trim(col_(c)))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor (ANSI safe)."""
    return F.try_divide(num, den)


def div_or_zero(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 (constant column scaling)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num, den))


def pct_half_even(count: Column, total: Column, scale: int = 2) -> Column:
    """count / total * 100 rounded half-even, from the integer quotient and remainder."""
    unit = 10 ** scale
    scaled, total = count.cast("long") * (100 * unit), total.cast("long")
    rest = scaled % total
    whole = ((scaled - rest) / total).cast("long")
    up = (2 * rest > total) | ((2 * rest == total) & (whole % 2 == 1))
    return (whole + up.cast("int")) / unit


def skew_bias_corrected(n: Column, pop_skew: Column) -> Column:
    """Adjusted Fisher-Pearson skewness from Spark's population skewness.

    NULL under three values; 0 for a constant column (Spark yields NULL).
    """
    nd = n.cast("double")
    factor = F.sqrt(nd * (nd - 1)) / (nd - 2)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(pop_skew.isNull(), F.lit(0.0))
            .otherwise(pop_skew * factor))


def skew_dist(skew: Column) -> Column:
    """Shape label from skewness: symmetric, slight_, moderate_ or extreme_ + side."""
    a = F.abs(skew)
    side = F.when(skew > 0, F.lit("right")).otherwise(F.lit("left"))
    return (F.when(skew.isNull(), F.lit(None).cast("string"))
            .when(a < 0.5, F.lit("symmetric"))
            .when(a < 1, F.concat(F.lit("slight_"), side))
            .when(a < 2, F.concat(F.lit("moderate_"), side))
            .otherwise(F.concat(F.lit("extreme_"), side)))


def log_need(skew: Column) -> Column:
    """Need for a log transform from skewness: low, medium or high."""
    a = F.abs(skew)
    return (F.when(skew.isNull(), F.lit(None).cast("string"))
            .when(a < 0.5, F.lit("low"))
            .when(a < 1, F.lit("medium"))
            .otherwise(F.lit("high")))


def dot(left: list[Column], right: list[Column]) -> Column:
    """Inner product of two equally long lists of columns or literals."""
    terms = [a * b for a, b in zip(left, right)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out
