"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest known neighbours. In each
round all vectors that meet around a common neighbour are compared, and
whatever is nearer than the end of a list enters it: neighbours of
neighbours are likely neighbours. Pairs that may reach the threshold are
never pushed out, so a list that is full of them grows. A random sample is
compared with all vectors to measure how many links are still missing, and
rounds go on until enough are found.

The search reads one byte per coordinate; exact cosines decide at the end.
Angles obey the triangle inequality, which gives two safe short cuts. The
rounding of each vector is measured, so no link is missed by it. And dense
groups, which would fill every list with links, are folded: vectors within
half the threshold angle of a centre are all linked to each other, so the
centre stands for them and their links are counted, not listed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components
from tablelens.operators.relational import join_lookup
from tablelens.session import cut_lineage, ship_package

RUN = 256           # vectors compared with each other where they lie side by side in an order
MEETING = 64        # most vectors that meet around a neighbour at once; larger meetings are split at random
BLOCK = 256         # members of a folded group compared at once
AUDIT = 2000        # vectors whose links are counted in full to measure what is missing
FOLDING = 1 << 20   # orders from this number on serve to fold dense groups
SLACK = 1e-3        # radians; more than single precision loses near the threshold


def _by_slices(compare: Callable[..., dict], rows: int) -> Callable:
    """Turn a function of a record batch into one of many batches, cut into slices of ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield pa.RecordBatch.from_pydict(compare(batch.slice(at, rows)))
    return run


def _floats(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A matrix from a binary column whose values all hold as many numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _directions(sketches: pa.Array) -> np.ndarray:
    rough = _floats(sketches, np.int8).astype(np.float32)
    return rough / np.linalg.norm(rough, axis=1, keepdims=True)


def _angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(left @ right.T, -1, 1))


def _sketch(batch: pa.RecordBatch) -> dict:
    """Unit vectors, their one-byte coordinates and the angle between both."""
    x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    rough = np.rint(x * 127).astype(np.int8)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    sketches = pa.array([r.tobytes() for r in rough], pa.binary())
    blur = np.arccos(np.clip((x * _directions(sketches)).sum(axis=1), -1, 1))
    return {"node": batch.column(0), "unit": pa.array([r.tobytes() for r in x], pa.binary()),
            "sketch": sketches, "blur": blur + SLACK}


def _side_by_side(points: DataFrame, turn: int) -> DataFrame:
    """Order vectors by the sides of random planes they lie on, so that near ones come together."""
    def place(batch: pa.RecordBatch) -> dict:
        x = _directions(batch.column(1))
        planes = np.random.default_rng(turn).standard_normal((x.shape[1], 62), np.float32)
        sides = (x @ planes > 0) @ (1 << np.arange(61, -1, -1))
        return {"node": batch.column(0), "sketch": batch.column(1), "reach": batch.column(2), "place": sides}

    placed = points.select("node", "sketch", "reach").mapInArrow(
        _by_slices(place, 4096), "node long, sketch binary, reach double, place long")
    order = ["place", F.xxhash64(F.lit(turn), "node")]  # equal places are cut at random
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


def _fold(points: DataFrame, radius: float, least: int) -> DataFrame:
    """Find centres with over ``least`` vectors within ``radius``; return (node, ball), ball being the centre."""
    def absorb(batch: pa.RecordBatch) -> dict:
        nodes, x = batch.column(0).to_numpy(), _directions(batch.column(1))
        near, folded, balls = _angles(x, x) <= radius, [], []
        while near.sum(axis=1).max() > least + 1:
            centre = near.sum(axis=1).argmax()
            members = np.flatnonzero(near[centre])
            near[members] = near[:, members] = False
            folded.append(nodes[members[members != centre]])
            balls.append(np.full(len(members) - 1, nodes[centre]))
        none = np.zeros(0, np.int64)
        return {"node": np.concatenate([none, *folded]), "ball": np.concatenate([none, *balls])}

    into, turn, left = None, 0, points
    while True:
        found = cut_lineage(_side_by_side(left, FOLDING + turn).mapInArrow(
            _by_slices(absorb, 2 * RUN), "node long, ball long"))
        if into is None:
            into = found
        else:  # centres that were folded in turn take their members along
            moved = found.select(F.col("node").alias("ball"), F.col("ball").alias("next"))
            into = cut_lineage(into.join(moved, "ball", "left")
                               .select("node", F.coalesce("next", "ball").alias("ball")).union(found))
        if found.count() * 50 <= left.count():
            return into
        left, turn = left.join(found, "node", "left_anti"), turn + 1


def _exact_cosines(pairs: DataFrame, units: DataFrame, left: str, right: str) -> DataFrame:
    """Append ``cosine``, in double precision, of the vectors that two columns name."""
    a = units.select(F.col("node").alias(left), F.col("unit").alias("_a"))
    b = units.select(F.col("node").alias(right), F.col("unit").alias("_b"))
    joined = pairs.join(a, left).join(b, right).select("_a", "_b", F.struct(*pairs.columns).alias("pair"))

    def cosine(batch: pa.RecordBatch) -> dict:
        return {"pair": batch.column(2),
                "cosine": (_floats(batch.column(0)) * _floats(batch.column(1))).sum(axis=1)}

    kind = joined.schema["pair"].dataType.simpleString()
    return joined.mapInArrow(_by_slices(cosine, 4096), f"pair {kind}, cosine double").select("pair.*", "cosine")


EDGE = "node long, other long, angle float, linked boolean"


def _edges(nodes: np.ndarray, angle: np.ndarray, linked: np.ndarray, keep: np.ndarray) -> dict:
    a, b = np.nonzero(keep & (nodes[:, None] != nodes))
    return {"node": nodes[a], "other": nodes[b], "angle": angle[a, b].astype(np.float32), "linked": linked[a, b]}


def _first_lists(points: DataFrame, turn: int, size: int) -> DataFrame:
    """Each vector's nearest ones among those beside it in one order."""
    def lists(batch: pa.RecordBatch) -> dict:
        x, reach = _directions(batch.column(1)), batch.column(2).to_numpy()
        angle = _angles(x, x)
        np.fill_diagonal(angle, 4)
        linked = angle <= reach[:, None] + reach
        last = np.partition(angle, min(size, len(x)) - 1, axis=1)[:, min(size, len(x)) - 1]
        return _edges(batch.column(0).to_numpy(), angle, linked, linked | (angle <= last[:, None]))

    return _side_by_side(points, turn).mapInArrow(_by_slices(lists, RUN), EDGE)


def _meet(graph: DataFrame, points: DataFrame, size: int, turn: int) -> DataFrame:
    """Compare vectors that share a neighbour, unless both were there before; return what improves a list."""
    ends = graph.select(F.explode(F.array(
        F.struct(F.col("node").alias("centre"), F.col("other").alias("member"), "fresh"),
        F.struct(F.col("other").alias("centre"), F.col("node").alias("member"), "fresh"))).alias("e")).select("e.*")
    # Saved, so that a join can split a centre that very many lists hold.
    crowds = cut_lineage(ends.groupBy("centre").agg(
        F.ceil(F.count(F.lit(1)) / MEETING).alias("tables"), F.max("fresh").alias("any")).where("any").drop("any"))
    last = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= size, F.max("angle")).otherwise(4.0).alias("last"))
    known = points.join(last, "node", "left").select(
        F.col("node").alias("member"), "sketch", "reach", F.coalesce("last", F.lit(4.0)).alias("last"))
    seated = ends.join(crowds, "centre").withColumn(
        "table", F.pmod(F.xxhash64(F.lit(turn), "member"), F.col("tables")))
    tables = seated.join(known, "member").groupBy("centre", "table").agg(
        F.collect_list(F.struct("member", "fresh", "sketch", "reach", "last")).alias("members"))

    def compare(batch: pa.RecordBatch) -> dict:
        lists = batch.column(0)
        node, fresh, sketch, reach, last = lists.flatten().flatten()
        node, fresh, reach, last = (c.to_numpy(zero_copy_only=False) for c in (node, fresh, reach, last))
        x, out = _directions(sketch), []
        bounds = np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
        for s in map(slice, bounds[:-1], bounds[1:]):
            angle = _angles(x[s], x[s])
            linked = angle <= reach[s, None] + reach[s]
            new = fresh[s, None] | fresh[s]
            out.append(_edges(node[s], angle, linked, new & (linked | (angle < last[s, None]))))
        return {c: np.concatenate([o[c] for o in out]) for c in out[0]}

    return tables.select("members").mapInArrow(_by_slices(compare, 1024), EDGE)


def _shorten(edges: DataFrame, size: int) -> DataFrame:
    """Keep each vector's nearest ``size`` neighbours and all that may be linked to it."""
    once = edges.repartition("node").groupBy("node", "other").agg(
        F.min("angle").alias("angle"), F.max("linked").alias("linked"), F.min("fresh").alias("fresh"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("angle", "other"))
    return cut_lineage(once.withColumn("place", place).where(F.col("linked") | (F.col("place") <= size)).drop("place"))


def _sampled_links(points: DataFrame, turn: int) -> DataFrame:
    """All possible links of a random sample of at most ``AUDIT`` vectors."""
    sample = points.select("node", "sketch", "reach").orderBy(F.xxhash64(F.lit(-turn), "node")).limit(AUDIT).toArrow()
    if not sample.num_rows:
        return points.sparkSession.createDataFrame([], EDGE)
    nodes, sketches, reaches = (c.combine_chunks() for c in sample.columns)
    nodes, x, reaches = nodes.to_numpy(), _directions(sketches), reaches.to_numpy()

    def compare(batch: pa.RecordBatch) -> dict:
        others = batch.column(0).to_numpy()
        angle = _angles(x, _directions(batch.column(1)))
        a, b = np.nonzero((angle <= reaches[:, None] + batch.column(2).to_numpy()) & (nodes[:, None] != others))
        return {"node": nodes[a], "other": others[b], "angle": angle[a, b], "linked": np.ones(len(a), bool)}

    return cut_lineage(points.select("node", "sketch", "reach").mapInArrow(_by_slices(compare, 4096), EDGE))


def neighbour_graph(points: DataFrame, size: int, orders: int, recall: float) -> DataFrame:
    """NN-descent over ``points`` (node, sketch, reach) until ``recall`` of the possible links is known.

    Two vectors may be linked if their angle is at most the sum of their
    reaches. Returns (node, other) for all possible links found.
    """
    start = _first_lists(points, 1, size)
    for turn in range(2, orders + 1):
        start = start.union(_first_lists(points, turn, size))
    graph, turn = _shorten(start.withColumn("fresh", F.lit(True)), size), orders
    while True:
        turn += 1
        found = _meet(graph, points, size, turn).union(_first_lists(points, turn, size))
        graph = _shorten(graph.withColumn("fresh", F.lit(False)).union(found.withColumn("fresh", F.lit(True))), size)
        links, fresh = graph.where("linked").agg(F.count(F.lit(1)), F.count_if("fresh")).first()
        if fresh * 100 > links:
            continue
        audit = _sampled_links(points, turn)
        missed = audit.join(graph.where("linked").select("node", "other"), ["node", "other"], "left_anti")
        enough = missed.count() <= (1 - recall) * audit.count()
        graph = graph.union(missed.withColumn("fresh", F.lit(True)))
        if enough:
            return graph.where("linked").select("node", "other")


def _count_between(open_pairs: DataFrame, balls: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """Links between members of folded groups that lie neither surely within nor surely beyond the threshold.

    Members are compared in blocks; each gets the number of its links, so no pair is listed.
    """
    members = balls.select("node", "ball").union(balls.select("ball", "ball")).distinct()
    members = members.union(open_pairs.select(F.explode(F.array("a", "b")).alias("ball")).distinct()
                            .join(balls, "ball", "left_anti").select("ball", "ball"))
    wanted = open_pairs.select(F.explode(F.array("a", "b")).alias("ball")).distinct()
    sizes = members.groupBy("ball").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).join(wanted, "ball")
    blocks = cut_lineage(
        members.join(cut_lineage(sizes), "ball").join(units.select("node", "unit"), "node")
        .groupBy("ball", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
        .agg(F.collect_list("node").alias("nodes"), F.collect_list("unit").alias("units")))
    left = blocks.select(F.col("ball").alias("a"), F.struct("nodes", "units").alias("left"))
    right = blocks.select(F.col("ball").alias("b"), F.struct("nodes", "units").alias("right"))

    def compare(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"node": [], "ball": [], "n": []}
        for row in batch.to_pylist():
            sides = [np.frombuffer(b"".join(row[s]["units"])).reshape(len(row[s]["nodes"]), -1) for s in ("left", "right")]
            linked = sides[0] @ sides[1].T >= threshold
            for side, other, n in (("left", "b", linked.sum(axis=1)), ("right", "a", linked.sum(axis=0))):
                out["node"] += row[side]["nodes"]
                out["ball"] += [row[other]] * len(n)
                out["n"] += n.tolist()
        return out

    return open_pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(
        _by_slices(compare, 16), "node long, ball long, n long").where("n > 0")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *,
                           threshold: float = 0.9, neighbours: int = 8, orders: int = 4,
                           recall: float = 0.98) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` (above 0) and group those linked.

    ``neighbours`` is the length of the lists at the start, ``orders`` the
    number of random orders that fill them, ``recall`` the share of links
    that a random sample must show before the search ends. No pair below
    the threshold is ever linked.

    Returns one row per input row: ``id_col``, ``n_links`` (vectors linked
    directly), ``component_id`` (the smallest id reachable, its own
    included) and ``kept``, true where both ids agree.

    * Null, empty and zero vectors and those with a null, NaN or infinite
      coordinate are linked to nothing. A shorter vector counts as padded with zeros.
    * Rows that repeat an id are vectors of their own. A null id never names a
      group; a group of such rows alone has a null ``component_id`` and is kept.
    * An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = cut_lineage(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                       .withColumn("node", F.monotonically_increasing_id()))
    sound = rows.where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
                       & F.exists("vector", lambda x: x != 0))
    width = sound.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    units = cut_lineage(sound.select("node", padded.alias("vector")).mapInArrow(
        _by_slices(_sketch, 4096), "node long, unit binary, sketch binary, blur double"))

    limit = math.acos(threshold)
    half = limit / 2 - 1e-9
    dense = _fold(units.select("node", "sketch", F.col("blur").alias("reach")), half, neighbours)
    balls = cut_lineage(_exact_cosines(dense, units, "node", "ball").withColumn(
        "angle", F.acos(F.least("cosine", F.lit(1.0)))).where(F.col("angle") <= half))
    extents = balls.groupBy("ball").agg(F.max("angle").alias("radius"), F.count(F.lit(1)).alias("more"))
    points = cut_lineage(
        units.drop("unit").join(balls.select("node"), "node", "left_anti")
        .join(extents.withColumnRenamed("ball", "node"), "node", "left")
        .select("node", "sketch", F.coalesce("radius", F.lit(0.0)).alias("radius"),
                (F.coalesce("more", F.lit(0)) + 1).alias("members"),
                (limit / 2 + F.coalesce("radius", F.lit(0.0)) + F.col("blur")).alias("reach")))

    near = neighbour_graph(points, neighbours, orders, recall).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    side = lambda c: points.select(F.col("node").alias(c), F.col("radius").alias(f"radius_{c}"),
                                   F.col("members").alias(f"members_{c}"))
    pairs = cut_lineage(_exact_cosines(near, units, "a", "b").join(side("a"), "a").join(side("b"), "b")
                        .withColumn("angle", F.acos(F.greatest(F.lit(-1.0), F.least("cosine", F.lit(1.0)))))
                        .withColumn("spread", F.col("radius_a") + F.col("radius_b")))
    alone = F.col("members_a") + F.col("members_b") == 2
    sure = F.when(alone, F.col("cosine") >= threshold).otherwise(F.col("angle") + F.col("spread") <= limit - 1e-9)
    linked = pairs.where(sure)
    open_pairs = cut_lineage(pairs.where(~sure & ~alone & (F.col("angle") - F.col("spread") <= limit + 1e-9)).select("a", "b"))
    between = cut_lineage(_count_between(open_pairs, balls, units, threshold)) if not open_pairs.isEmpty() else None

    around = linked.select(F.col("a").alias("ball"), F.col("members_b").alias("n")).union(
        linked.select("b", "members_a")).groupBy("ball").agg(F.sum("n").alias("around"))
    edges = linked.select("a", "b")
    home = balls.select("node", "ball").union(points.select("node", "node"))
    counted = home.join(cut_lineage(points.select(F.col("node").alias("ball"), "members").join(around, "ball", "left")), "ball") \
        .select("node", "ball", (F.col("members") - 1 + F.coalesce("around", F.lit(0))).alias("n_links"))
    if between is not None:
        edges = edges.union(between.join(home.withColumnRenamed("ball", "own"), "node")
                            .select("own", "ball").distinct())
        extra = between.groupBy("node").agg(F.sum("n").alias("extra"))
        counted = counted.join(extra, "node", "left").withColumn(
            "n_links", F.col("n_links") + F.coalesce("extra", F.lit(0))).drop("extra")
    groups = connected_components(edges).withColumnRenamed("node", "ball")
    placed = cut_lineage(
        rows.select("id", "node").join(join_lookup(counted, groups, "ball", "left"), "node", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "ball", "node").alias("component")))
    names = cut_lineage(placed.groupBy("component").agg(F.min("id").alias("component_id")))
    return placed.join(names, "component").select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
