"""Near-duplicate vectors, hard negatives and the dataset manifest against brute force.

All vectors and rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.llm.embedding_dedup import near_duplicate_vectors
from tablelens.llm.hard_negatives import LEAF, mine_hard_negatives, tile
from tablelens.llm.manifest import manifest_proofs

VECTORS = "vec_id long, embedding array<double>, label int, node string, ball int, page int, `a.b` int"
ODD = [None, [], [0.0] * 6, [1.0, None, 0.0], [math.nan] * 6, [1.0, math.inf], [1e200] * 6, [1e-200] * 6, [3.0], [-2.0]]


def table(spark, rows):
    return spark.createDataFrame([(i, v, y, "x", 1, 2, 3) for i, v, y in rows], VECTORS).repartition(3)


def sound(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def groups_around(rng, spreads, members, width):
    """Vectors around random centres; a spread of 0.33 puts most pairs near a cosine of 0.9."""
    for spread in spreads:
        centre = rng.standard_normal(width)
        centre /= np.linalg.norm(centre)
        for _ in range(members):
            yield (centre + rng.standard_normal(width) * spread / math.sqrt(width)) * rng.uniform(0.1, 9)


@pytest.mark.parametrize("neighbours", [3, 200])
def test_links_and_groups_of_vectors(spark, neighbours):
    # Lists of three are soon full of links, so dense groups are folded; lists of 200 never are.
    rng = np.random.default_rng(3)
    found = [*groups_around(rng, (0.05, 0.2, 0.3, 0.34), 60, 24), *rng.standard_normal((150, 24))]
    rows = [(1000 - i, v.tolist(), 0) for i, v in enumerate(found)]
    rows += [(i + 1, v, 0) for i, v in enumerate(ODD)] + [rows[5], rows[5], (None, rows[7][1], 0)]
    x = np.array([(v if sound(v) else []) + [0.0] * (24 - len(v if sound(v) else [])) for _, v, _ in rows])
    x /= np.abs(x).max(axis=1, keepdims=True).clip(1e-300)
    x /= np.linalg.norm(x, axis=1, keepdims=True).clip(1e-300)
    linked = x @ x.T >= 0.9
    np.fill_diagonal(linked, False)
    names = np.array([math.inf if i is None else i for i, _, _ in rows])
    while True:
        reached = np.minimum(names, np.where(linked, names, math.inf).min(axis=1))
        if (reached == names).all():
            break
        names = reached
    expected = Counter((i, int(n), int(c), i == c) for (i, _, _), n, c in zip(rows, linked.sum(axis=1), names))
    got = near_duplicate_vectors(table(spark, rows), neighbours=neighbours)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert Counter(map(tuple, got.collect())) == expected
    assert near_duplicate_vectors(table(spark, rows).where("false")).collect() == []


def test_boxes_cover_all_vectors_once():
    x = np.random.default_rng(1).integers(-5, 5, (1000, 3))
    boxes = list(tile(x, np.arange(1000)))
    assert max(map(len, boxes)) <= LEAF
    assert sorted(np.concatenate(boxes)) == list(range(1000))
    # Boxes are tighter than the whole along every coordinate, on average.
    assert (np.mean([np.ptp(x[b], axis=0) for b in boxes], axis=0) < np.ptp(x, axis=0)).all()


@pytest.mark.parametrize("page", [10_000, 50])
def test_hard_negatives(spark, page, monkeypatch):
    monkeypatch.setattr("tablelens.llm.hard_negatives.PAGE", page)
    rng = np.random.default_rng(5)
    # Few different coordinates, so that many scores are equal.
    rows = [(i, (rng.integers(0, 4, 5) / 4).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    rows += [rows[0], rows[10], (None, [1.0] * 5, 0), (500, [1.0] * 5, None), (510, [-1.0] * 5, 1), (520, [9.0], 2)]
    rows += [(600 + 10 * i, v, 1) for i, v in enumerate(ODD) if not sound(v) or not v or max(map(abs, v)) < 1e9]
    used = [(i, np.floor(np.array(v + [0.0] * (6 - len(v))) * 8).astype(int), y) for i, v, y in rows
            if i is not None and y is not None and sound(v)]
    expected = Counter()
    for a, (anchor, v, label) in enumerate(used):
        if anchor % 10:
            continue
        scored = sorted((-int(v @ w), i, n, y) for n, (i, w, y) in enumerate(used) if n != a)
        for s, positive, *_ in [r for r in scored if r[3] == label][:4]:
            window = [r for r in scored if r[3] != label and 60 * -s <= 100 * -r[0] <= 90 * -s][:2]
            for rank, (t, negative, *_) in enumerate(window, 1):
                expected[anchor, positive, rank, negative, -s, -t] += 1
    options = dict(scale=8, positives=4, negatives=2, lowest=60, highest=90)
    got = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0, **options)
    assert Counter(map(tuple, got.collect())) == expected
    assert mine_hard_negatives(table(spark, rows).where("false"), F.col("vec_id") % 10 == 0).collect() == []


def test_a_huge_coordinate_is_an_error(spark):
    with pytest.raises(Exception, match="scaled coordinate"):
        mine_hard_negatives(table(spark, [(0, [1e200], 1)]), F.lit(True)).collect()


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle(leaves, arity):
    """The root and, for each leaf, the (before, after) digests of every level."""
    nodes, at, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, n in enumerate(at):
            first = n - n % arity
            proofs[i].append((nodes[first:n], nodes[n + 1:first + arity]))
            at[i] = n // arity
        nodes = [sha(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], proofs


@pytest.mark.parametrize("arity,block", [(2, 8), (3, 9), (2, 4096)])
def test_manifest_proofs(spark, arity, block):
    rows = [(i, t, lang) for lang, n in ((None, 1), ("", 9), ("de", 100), ("é", 64), ("z", 2))
            for i, t in [(i * 7 % n + len(lang or ""), "ä\n" * (i % 4)) for i in range(n)]]
    rows += [(None, None, "de"), (None, "x", "de"), (3, "twice", "de"), (3, "twice", "de")]
    groups = defaultdict(list)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for i, t, lang in rows:
        seen = t if i is None or i % 5 else "changed"
        groups[lang].append((i is not None, i or 0, sha(field(i), field(t)), sha(field(i), field(seen)), i))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: merkle([r[2] for r in sorted(groups[g])], arity) for g in names}
    root, trunk = merkle([trees[g][0] for g in names], arity)
    expected = Counter()
    for g, outer in zip(names, trunk):
        for (*_, leaf, node, i), inner in zip(sorted(groups[g]), trees[g][1]):
            steps = inner + outer
            for before, after in steps:
                node = sha(*before, node, *after)
            expected[i, leaf, trees[g][0], root, sha(*[d for b, a in steps for d in b + a]), node, node == root] += 1
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, lang string, tree int, position int")
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("changed")).otherwise(F.col("text"))
    fields = [F.col("doc_id"), F.col("text")]
    got = manifest_proofs(docs.repartition(3), fields, [F.col("doc_id"), changed], arity=arity, block=block)
    assert Counter(map(tuple, got.collect())) == expected
    assert manifest_proofs(docs.where("false"), fields).collect() == []
