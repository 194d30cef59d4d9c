"""Exact quantiles of large columns by distributed selection.

A sketch first says between which two values each wanted rank must lie.
Only values inside these narrow windows keep their own count; all others
are counted at the edge of a window, which changes no rank inside one. The
counts, added up in value order, lead to the exact values, so no task ever
holds the values of a column.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import nan_to_null
from tablelens.operators.relational import has_at_most, ranked_sums
from tablelens.session import cut_lineage

ACCURACY = 10_000           # ranks of the sketch are at most one part in so many off
DRIVER_ROWS = 100_000       # value counts that may be added up on the driver


def _condense(x: Column, windows: list[tuple[float, float]]) -> Column:
    """``x`` inside a window, else the upper edge of the window before it, marked as outside."""
    point = lambda value, outside: F.struct(value.cast("double").alias("x"), F.lit(outside).alias("outside"))
    out, before = None, -math.inf
    for low, high in windows:
        gap = x < low
        out = F.when(gap, point(F.lit(before), True)) if out is None else out.when(gap, point(F.lit(before), True))
        out, before = out.when(x <= high, point(x, False)), high
    return out.otherwise(point(F.lit(before), True))


def _select(counts: DataFrame, wanted: dict[str, set[int]]) -> dict[tuple[str, int], tuple[float, bool]]:
    """The (value, outside) at each wanted rank, from 0, of each column."""
    if has_at_most(counts, DRIVER_ROWS):
        found, rows = {}, sorted(tuple(r) for r in counts.select("name", "x", "outside", "n").collect())
        for name, ranks in wanted.items():
            own = [r for r in rows if r[0] == name]
            last = list(accumulate(r[3] for r in own))
            for rank in ranks:
                at = next(i for i, total in enumerate(last) if total > rank)
                found[name, rank] = own[at][1:3]
        return found
    ranks = counts.sparkSession.createDataFrame(
        [(name, rank) for name, all_ranks in wanted.items() for rank in all_ranks], "name string, wanted long")
    summed = ranked_sums(counts, ["name"], [F.col("x"), F.col("outside")], "n", sum_name="upto")
    at = summed.join(F.broadcast(ranks), "name").where("wanted < upto and wanted >= upto - n")
    return {(r["name"], r["wanted"]): (r["x"], r["outside"]) for r in at.collect()}


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probabilities: list[float]
                    ) -> dict[str, list[float] | None]:
    """Quantiles with linear interpolation of each named column; null and NaN don't count.

    A column without values gives None.
    """
    names = list(columns)
    values = df.select(*[nan_to_null(columns[c]).alias(f"v{i}") for i, c in enumerate(names)])
    margin = 2 / ACCURACY
    while True:
        edges = [min(max(p + side, 0.0), 1.0) for p in probabilities for side in (-margin, margin)]
        row = values.agg(*[a for i in range(len(names)) for a in (
            F.count(f"v{i}").alias(f"n{i}"), F.percentile_approx(f"v{i}", edges, ACCURACY).alias(f"e{i}"))]).first()
        sizes = {c: row[f"n{i}"] for i, c in enumerate(names)}
        cells = []
        for i, c in enumerate(names):
            if sizes[c]:
                e = row[f"e{i}"]
                windows = sorted(zip(e[::2], e[1::2]))
                cells.append(F.struct(F.lit(c).alias("name"), F.when(
                    F.col(f"v{i}").isNotNull(), _condense(F.col(f"v{i}"), windows)).alias("at")))
        if not cells:
            return dict.fromkeys(names)
        counts = cut_lineage(values.select(F.inline(F.array(*cells))).where("at is not null")
                             .groupBy("name", "at.x", "at.outside").agg(F.count(F.lit(1)).alias("n")))
        places = {c: [(sizes[c] - 1) * p for p in probabilities] for c in names if sizes[c]}
        found = _select(counts, {c: {r for h in hs for r in (math.floor(h), math.ceil(h))} for c, hs in places.items()})
        if not any(outside for _, outside in found.values()):
            break
        margin *= 10  # a window missed its rank

    def between(c: str, place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        a, b = found[c, low][0], found[c, high][0]
        return a if low == high else (high - place) * a + (place - low) * b

    return {c: [between(c, h) for h in places[c]] if sizes[c] else None for c in names}
