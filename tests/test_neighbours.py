import numpy as np
import pandas as pd
import pytest

from tablelens.operators.neighbours import SpaceCuts, box_count, box_gaps, nearest_rows


def _nearest(spark, queries, rows, k, box_rows):
    cols = [c for c in queries if c != "q"]
    found = nearest_rows(spark.createDataFrame(queries), "q", spark.createDataFrame(rows), cols, ["id"], k, box_rows)
    return {q: list(zip(part["rank"], part["id"], part["distance2"]))
            for q, part in found.toPandas().sort_values(["q", "rank"]).groupby("q")}


@pytest.mark.parametrize("columns", [1, 3])
def test_nearest_rows_equal_brute_force(spark, columns):
    # Made-up points: a cloud, far outliers, and a third of all rows in one place.
    rng = np.random.default_rng(columns)
    x = np.vstack([rng.normal(size=(500, columns)), rng.normal(scale=1e4, size=(10, columns)),
                   np.full((255, columns), 0.5)]).round(2)
    asked = np.vstack([x[::40], rng.normal(scale=3, size=(20, columns))])
    names = [f"x{j}" for j in range(columns)]
    rows = pd.DataFrame(x, columns=names).assign(id=rng.permutation(len(x)))
    queries = pd.DataFrame(asked, columns=names).assign(q=np.arange(len(asked)))
    got = _nearest(spark, queries, rows, 5, 20)
    for q, point in enumerate(asked):
        d = sum((point[j] - x[:, j]) ** 2 for j in range(columns))
        want = rows.assign(d=d).sort_values(["d", "id"]).head(5)
        assert got[q] == list(zip(range(1, 6), want["id"], want["d"]))


def test_fewer_rows_than_asked_for_and_none(spark):
    queries = pd.DataFrame({"x": [0.0, 9.0], "q": [1, 2]})
    assert _nearest(spark, queries, pd.DataFrame({"x": [1.0, 3.0], "id": [7, 8]}), 5, 1) == {
        1: [(1, 7, 1.0), (2, 8, 9.0)], 2: [(1, 8, 36.0), (2, 7, 64.0)]}
    none = nearest_rows(spark.createDataFrame(queries), "q", spark.createDataFrame([], "x double, id long"),
                        ["x"], ["id"], 5)
    assert none.count() == 0


def test_a_query_far_from_other_boxes_leaves_them_unread():
    points = np.concatenate([np.arange(100.0), np.arange(100.0) + 1e6])[:, None]
    cuts = SpaceCuts(points, 8)
    box = cuts.place(points)
    assert len(set(box)) == 8 and np.bincount(box)[box].tolist() == [25] * 200
    low, high = (np.array([[f(points[box == b])] for b in sorted(set(box))]) for f in (np.min, np.max))
    assert (box_gaps(np.array([[3.0]]), low, high) <= 4.0).sum() == 1


def test_boxes_and_their_rows_grow_alike():
    # Four times the rows: twice the boxes, of twice the rows.
    assert [box_count(n) for n in (0, 500, 1_000_000, 4_000_000)] == [0, 1, 1000, 2000]
    assert box_count(1_000_000, 100) == 4096
