"""Model tests on small edge-case datasets."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from riskloom.models import hazards, newton
from riskloom.models.hazards import fit_hazards
from riskloom.models.linear import fit_least_squares
from riskloom.models.logistic import LogisticModel, fit_logistic
from riskloom.models.prototypes import fit_k_prototypes
from riskloom.models.search import select_best_classifier
from riskloom.models.validation import Folds, mean_fold_auc
from riskloom.operators.encoding import fit_encoder
from riskloom.runtime import blocks
from riskloom.sources.output import JobOutput
from tests import textbook


def test_least_squares_with_large_offset_and_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MOST_SUMMARIES_COLLECTED", 2)
    df = spark.range(0, 5000, numPartitions=11).selectExpr(
        "1e9 + id % 17 as a",
        "id % 5 as b",
        "0.1D as flat",
        "3 * (id % 17) - 2 * (id % 5) as y",
    )
    model = fit_least_squares(df, ["a", "b", "flat"], "y")
    assert_allclose(model.coefficients, [3, -2, 0], atol=1e-7)


def test_hazards_with_many_ties_and_constant_covariate(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 2))
    days = np.minimum(rng.exponential(np.exp(-x @ [0.7, -0.3])) * 2, 3).astype(int)
    events = (rng.random(len(x)) < 0.8).astype(int)
    pdf = pd.DataFrame(
        {"a": x[:, 0], "flat": 3, "b": x[:, 1], "days": days, "left": events}
    )
    model = fit_hazards(spark.createDataFrame(pdf), ["a", "flat", "b"], "days", "left")
    beta, covariance = textbook.fit_cox(x, days, events)
    assert_allclose(model.coefficients, np.insert(beta, 1, 0), atol=1e-8)
    assert_allclose(
        model.std_errors, np.insert(np.sqrt(covariance.diagonal()), 1, np.nan)
    )


def test_mean_fold_auc_is_exact_for_nearly_equal_scores(spark):
    x = np.random.default_rng(0).integers(0, 30, (900, 2)) * 1.0
    y = (x @ [1, 1] + np.arange(900) % 17 > 38) * 1
    fold_ids = np.arange(900) % 3
    folds = Folds(3)
    table = pa.table(
        {"features": x.tolist(), "label": y, "folds": fold_ids[:, None].tolist()}
    )
    candidates = {axis: [LogisticModel(1e-9 * np.eye(3)[axis])] * 3 for axis in (0, 1)}
    with blocks.RowBlocks(spark.createDataFrame(table), folds.collapsed) as row_blocks:
        mean_aucs = mean_fold_auc(row_blocks, folds, candidates)
    for axis, auc in mean_aucs.items():
        expected = [
            textbook.auc(y[fold_ids == i], x[fold_ids == i, axis]) for i in range(3)
        ]
        assert auc == pytest.approx(np.mean(expected), abs=1e-12)


def test_fit_raises_convergence_error_at_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(newton, "MOST_PASSES", 2)
    monkeypatch.setattr(hazards, "MOST_STEPS", 1)
    df = spark.range(200).selectExpr(
        "id % 7 as x",
        "array(double(x)) as features",
        "int(x + id % 5 > 5) as label",
        "id % 9 days",
    )
    pytest.raises(newton.ConvergenceError, fit_logistic, df, 1)
    pytest.raises(newton.ConvergenceError, fit_hazards, df, ["x"], "days", "label")


def test_model_selection_picks_trees_for_nonlinear_non_gaussian_data(spark, tmp_path):
    train_df = spark.range(3000).selectExpr(
        "id",
        "array(id % 101 / 101, id % 37 / 37) as features",
        "int(id % 101 div 26 % 2) as label",
        "array(id % 3) as folds",
        "false as synthetic",
    )
    name, model, accuracies = select_best_classifier(train_df, Folds(3))
    assert name.startswith("bagged_trees") and accuracies[name] > 0.95
    reloaded = JobOutput(spark, "search", str(tmp_path)).model(model)
    scored_df = train_df.withColumn("chance", reloaded.column())
    assert scored_df.selectExpr("avg(abs(chance - label))").first()[0] < 0.1


def test_k_prototypes_clusters_on_categorical_feature_alone(spark):
    df = spark.range(12).selectExpr(
        "id", "1D as x", "array('a', 'A', null)[id % 3] as kind"
    )
    clustered_df = fit_k_prototypes(df, "id", ["x"], ["kind"], k=3).transform(df)
    actual = clustered_df.drop("id").distinct().collect()
    assert sorted((row.cluster, row.distance) for row in actual) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


@pytest.mark.parametrize(
    "book, second",
    [
        ("one_hot", [0, 1, 0]),
        ("dummies", [1, 0]),
        ("binary_digits", [1, 0]),
        ("backward_difference", [1 / 3, -1 / 3]),
    ],
)
def test_encoders_return_zeros_for_null_and_unseen_values(spark, book, second):
    df = spark.createDataFrame(
        [("A",), ("a",), ("it's",), (None,), ("new",)], "kind string"
    )
    encoder = fit_encoder(df.where("kind != 'new'"), ["kind"], book)
    encoded = {kind: values for kind, *values in encoder.transform(df).collect()}
    assert encoded["a"] == second and encoded[None] == encoded["new"] == [0] * len(
        second
    )
