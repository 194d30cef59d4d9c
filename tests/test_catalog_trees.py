import pytest

from tablelens.operators.linkage import linkage_table
from tablelens.plans import catalog as C
from tests.conftest import data_dir, duck


def test_linkage_hand_case(spark):
    steps = spark.createDataFrame([(1, 0, 0, 1, 0.5), (1, 1, 2, 3, 0.7), (1, 2, 4, 5, 1.0)],
                                  "tree_id long, step long, left long, right long, distance double")
    got = sorted((r.step, r.size) for r in linkage_table(steps).collect())
    assert got == [(0, 2), (1, 2), (2, 4)]


def test_linkage_long_chain(spark):
    n = 300
    rows = [(7, 0, 0, 1, 0.0)] + [(7, i, n + i - 1, i + 1, float(i)) for i in range(1, n - 1)]
    steps = spark.createDataFrame(rows, "tree_id long, step long, left long, right long, distance double")
    got = sorted((r.step, r.size) for r in linkage_table(steps).collect())
    assert got == [(i, i + 2) for i in range(n - 1)]


def _brute_sizes(rows):
    by_tree = {}
    for t, s, l, r, _ in rows:
        by_tree.setdefault(t, []).append((s, l, r))
    out = {}
    for t, steps in by_tree.items():
        n = len(steps) + 1
        size = {i: 1 for i in range(n)}
        for s, l, r in sorted(steps):
            size[n + s] = size[l] + size[r]
            out[(t, s)] = size[n + s]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_linkage_matches_brute_force(spark, scale):
    base = data_dir(scale)
    rows = duck(base).sql("SELECT tree_id, step, \"left\", \"right\", distance FROM merge_steps").fetchall()
    got = {(r.tree_id, r.step): r.size for r in C.merge_tree_linkage(spark, base).collect()}
    assert got == _brute_sizes(rows)


def test_table_info(spark):
    base = data_dir("sf0.01")
    rows = C.table_info(spark, base).collect()
    con = duck(base)
    for r in rows:
        n, nn = con.sql(f'SELECT count(*), count("{r.column_name}") FROM {r.table_name}').fetchall()[0]
        assert (r.n_rows, r.non_null) == (n, nn)
    first = [r for r in rows if r.table_name == "store_days" and r.column_no == 2][0]
    assert (first.column_name, first.data_type) == ("sale_date", "date")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_category_report_matches_sql(spark, scale):
    base = data_dir(scale)
    order = lambda r: (r[0], r[1], r[4])
    got = sorted(map(tuple, C.table_category_report(spark, base).collect()), key=order)
    want = sorted(duck(base).execute(C.CATEGORY_REPORT_SQL).fetchall(), key=order)
    assert [r[:5] + r[6:] for r in got] == [r[:5] + r[6:] for r in want]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in want])
