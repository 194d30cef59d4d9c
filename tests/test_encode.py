from tablelens.operators.encode import fit_level_slots
from tablelens.plans.spending import card_spend_level_slots, load_classified, valid_spend
from tests.conftest import data_dir


def test_slots_equal_indicator_columns(spark):
    # Made-up rows: three, two and one levels; nulls take the most frequent value.
    rows = [("b", "N", 7), ("a", "Y", 7), ("b", None, 7), ("c", "N", None), (None, "Y", 7), ("b", "N", 7)]
    df = spark.createDataFrame(rows, "kind string, flag string, code int")
    fitted = fit_level_slots(df, ["kind", "flag", "code"])
    levels = {(r.field, r.v): r.slot for r in fitted.levels.collect()}
    assert levels == {("code", "7"): 0, ("flag", "N"): None, ("flag", "Y"): 1,
                      ("kind", "a"): 2, ("kind", "b"): 3, ("kind", "c"): 4} and fitted.size == 5
    new = spark.createDataFrame([("a", "Y", 7), (None, None, None), ("unseen", "unseen", 8), ("c", "N", 7)], df.schema)
    assert [r.slots for r in fitted.encode(new).collect()] == [[0, 1, 2], [0, 3], [0, 3], [0, 4]]


def test_more_levels_than_columns_could_hold(spark):
    df = spark.range(30_000).selectExpr("id", "concat('v', id % 15000) AS v")
    fitted = fit_level_slots(df, ["v"])
    slots = fitted.encode(df).selectExpr("v", "slots[0] AS s").distinct().toPandas().sort_values("v")
    assert fitted.size == 15_000 and slots["s"].tolist() == list(range(15_000))


def test_a_column_without_values_has_no_slot(spark):
    df = spark.createDataFrame([(None, "x"), (None, "y")], "a string, b string")
    fitted = fit_level_slots(df, ["a", "b"])
    assert fitted.size == 1 and [r.slots for r in fitted.encode(df).orderBy("b").collect()] == [[], [0]]


def test_every_valid_record_names_its_levels(spark):
    base = data_dir("sf0.001")
    got = {r.txn_id: r.slots for r in card_spend_level_slots(spark, base).collect()}
    fields = ["merchant_id", "district", "industry", "card_kind"]
    valid = valid_spend(load_classified(spark, base), ["txn_id", *fields]).toPandas().astype({"merchant_id": str})
    levels = sorted((f, v) for f in fields for v in valid[f].dropna().unique())
    slot = {level: i for i, level in enumerate(levels)}
    assert len(got) == len(valid)
    for r in valid[valid[fields].notna().all(axis=1)].itertuples():
        assert got[r.txn_id] == sorted(slot[f, getattr(r, f)] for f in fields)
