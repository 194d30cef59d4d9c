"""Prediction of spending amounts with and without latent structure."""

import numpy as np
import pytest

from tablelens.plans import spend_model as M
from tests.conftest import data_dir


def test_both_fits_match_numpy_on_the_same_records(spark):
    base = data_dir("sf0.001")
    got = M.card_spend_structure_model(spark, base).toPandas().set_index("txn_id").sort_index()
    rows = M.split_records(spark, base)
    featured, structure = M.with_structure(rows, rows.where("split = 'train'"))
    pdf = featured.toPandas().set_index("txn_id").sort_index()
    test = (pdf["split"] == "test").to_numpy()
    assert list(got.index) == list(pdf.index[test])
    assert (~test).sum() == int(0.75 * len(pdf) + 0.5)
    kinds = [(pdf["card_kind"] == k).astype(float) for k in ("credit", "debit", "prepaid")]
    common = np.column_stack([np.ones(len(pdf)), pdf["n_uses"], *kinds])
    for name, x in (("base", common), ("structure", np.column_stack([common, pdf[structure]]))):
        coef = np.linalg.lstsq(x[~test], np.log1p(pdf["amount"][~test]), rcond=None)[0]
        assert got[f"prediction_{name}"].to_numpy() == pytest.approx(np.expm1(x[test] @ coef), rel=1e-5, abs=1e-5)
