"""Logistic regression handles a few rare category levels without extra passes or a row shuffle."""

import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose

from riskloom.models.logistic import fit_logistic
from riskloom.runtime.blocks import RowBlocks, to_arrow


def test_few_sparse_features_match_dense_weights_and_scores(spark, monkeypatch):
    rng = np.random.default_rng(0)
    passes = []
    original_summarise = RowBlocks.summarise
    level = rng.integers(0, 12, 5000)
    x = np.c_[level[:, None] == np.arange(10), level + rng.normal(size=5000), level % 2]
    y = (rng.random(5000) < 0.1 + level / 20) * 1
    table = pa.table(
        {"id": np.arange(5000), "level": level, "label": y, "features": to_arrow(x)}
    )
    dense_df = spark.createDataFrame(table).coalesce(2)
    rare_expr = (
        "filter(array((int(level) as slot, 1D as value)), one -> one.slot < 10) as rare"
    )
    sparse_df = dense_df.selectExpr(
        "id", "label", "slice(features, 11, 2) as features", rare_expr
    )
    monkeypatch.setattr(
        RowBlocks,
        "summarise",
        lambda *args: passes.append(1) or original_summarise(*args),
    )

    model = fit_logistic(sparse_df, 2, sparse=10)
    assert len(passes) <= 7
    assert_allclose(model.weights, fit_logistic(dense_df, 12).weights, atol=1e-8)
    scored_df = model.with_levels(sparse_df).select(
        "id", model.column().alias("chance")
    )
    assert "Join" not in scored_df._jdf.queryExecution().optimizedPlan().toString()
    expected = 1 / (1 + np.exp(-x @ model.weights[:-1] - model.weights[-1]))
    assert_allclose(scored_df.toArrow().sort_by("id")["chance"], expected)
