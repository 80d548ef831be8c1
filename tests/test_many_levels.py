"""Test models on categories and vocabularies with far higher cardinality than the test tables."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from riskloom.models import search
from riskloom.models.hazards import fit_hazards
from riskloom.models.prototypes import fit_k_prototypes
from riskloom.models.validation import Folds, evaluate
from riskloom.operators.encoding import fit_ordinal_encoder
from riskloom.operators.evidence import fit_level_evidence
from riskloom.plans.insurance.agents import AGENT_CHURN, score_agent_file
from riskloom.plans.insurance.scoring import score_with_best_model
from riskloom.sources.output import JobOutput
from tests import textbook
from tests.support import report

NUM_BRANCHES = 15_000


@pytest.fixture(scope="module")
def agents() -> pd.DataFrame:
    """Generate three agents per branch, with churn determined mostly by branch."""
    rng = np.random.default_rng(0)
    branch_ids = rng.permutation(3 * NUM_BRANCHES) % NUM_BRANCHES
    age = rng.normal(size=len(branch_ids))
    logits = 8 * (branch_ids % 3 == 0) - 4 + age / 2
    return pd.DataFrame(
        {
            "agent_no": np.arange(len(branch_ids)),
            "churned": (rng.logistic(size=len(branch_ids)) < logits).astype("int32"),
            "branch": [f"{branch_id:05d}" for branch_id in branch_ids],
            "sex": rng.choice(["F", "M"], len(branch_ids)),
            "age": age,
        }
    )


def test_churn_model_weights_are_optimal_for_every_branch(spark, agents, tmp_path):
    output = JobOutput(spark, "churn", str(tmp_path))
    scores = score_agent_file(spark.createDataFrame(agents), output).toPandas()
    training = agents.merge(scores[~scores.is_test])
    residual_sums = (training.churned - training.p_churn).groupby(training.branch).sum()
    model = output.saved_model().model
    assert model.sparse == len(residual_sums) > 14_000
    assert_allclose(model.weights[: model.sparse], residual_sums, atol=1e-7)
    assert residual_sums.sum() == pytest.approx(0, abs=1e-5)


def test_model_search_learns_from_rare_branches(spark, agents, tmp_path):
    output = JobOutput(spark, "churn", str(tmp_path))
    scores = score_with_best_model(
        spark.createDataFrame(agents), AGENT_CHURN, output
    ).toPandas()
    test_scores = scores[scores.is_test][:4000]
    assert (
        len(scores) == len(agents)
        and textbook.auc(test_scores.churned, test_scores.p_churn) > 0.9
    )


def test_every_model_family_learns_from_high_cardinality_feature(spark, tmp_path):
    agents_df = spark.range(12_000).selectExpr(
        "id as agent_no",
        "string(id % 1000) as branch",
        "int((pmod(hash(branch), 3) = 0) != (pmod(hash(id), 20) = 0)) as churned",
        "if(id % 9 = 0, null, string(id)) as badge",
        "double(id % 7) as age",
    )
    output = JobOutput(spark, "churn", str(tmp_path))
    scores = (
        score_with_best_model(agents_df, AGENT_CHURN, output)
        .where("is_test")
        .toPandas()
    )
    accuracies = report(tmp_path, "churn", "selection")["accuracy_by_model"]
    best_by_family = (
        pd.Series(accuracies).groupby(lambda name: name.partition("(")[0]).max()
    )
    assert len(best_by_family) == 4 and best_by_family.min() > 0.9
    assert (scores.predicted == scores.churned).mean() > 0.9


def test_trees_and_naive_bayes_score_with_saved_level_encodings(
    spark, tmp_path, monkeypatch
):
    def evaluate_spy(blocks, folds, candidates, classes):
        fitted_models.update(candidates)
        return evaluate(blocks, folds, candidates, classes)

    monkeypatch.setattr(search, "evaluate", evaluate_spy)
    df = spark.range(0, 1200, numPartitions=2).selectExpr(
        *(
            "id",
            "string(id % 50) as kind",
            "int(id % 50 < 20) as label",
            "false as synthetic",
        ),
        *("array(id % 7 / 7) as features", "array(int(id % 3)) as folds"),
    )
    fitted_models, fold = {}, col("folds")[0]
    encoder = fit_level_evidence(df, ["kind"], "label", fold, 3)
    search.select_best_classifier(encoder.per_split(df, fold), Folds(3), encoder)
    for name in ("naive_bayes", "bagged_trees(depth=3)"):
        refit_model = replace(fitted_models[name][-1], levels=encoder)
        model = JobOutput(spark, "search", str(tmp_path)).model(refit_model)
        scored_df = model.with_levels(df).withColumn("chance", model.column())
        assert scored_df.selectExpr("max(abs(chance - label))").first()[0] < 0.1


def test_evidence_encoding_excludes_row_fold_and_validation_fold(spark):
    rows = [("a", 1, 0), ("a", 1, 1), ("b", 0, 1), (None, 0, 1), ("a", 0, 2)]
    df = spark.createDataFrame(rows, "kind string, label int, fold int")
    fold = col("fold")
    encoder = fit_level_evidence(df, ["kind"], "label", fold, 3)
    (first_row,) = encoder.per_split(df, fold).where("fold = 0").collect()
    out_of_fold = np.log((1 / 2 + 1 / 3) / (1 / 4 + 1 / 3))
    nested_out_of_fold = np.log([(2 / 3) / (1 / 2 + 2 / 3), (1 / 2 + 2 / 5) / (2 / 5)])
    assert_allclose(first_row.evidence, [out_of_fold, *nested_out_of_fold, out_of_fold])
    inference_df = spark.createDataFrame([("a",), ("new",), (None,)], "kind string")
    actual = {
        kind: evidence
        for kind, (evidence,) in encoder.transform(inference_df).collect()
    }
    all_folds_evidence = np.log((2 / 3 + 2 / 7) / (1 / 4 + 2 / 7))
    assert actual == pytest.approx({"a": all_folds_evidence, "new": 0, None: 0})


def test_hazards_and_k_prototypes_support_high_cardinality(spark, agents):
    df = spark.createDataFrame(agents).selectExpr("*", "int(agent_no % 50) as days")
    encoded_df = fit_ordinal_encoder(df, ["branch", "sex"]).transform(df)
    assert encoded_df.toArrow().sort_by("agent_no")["branch"].to_pylist() == list(
        map(int, agents.branch)
    )
    assert fit_hazards(encoded_df, ["branch", "sex", "age"], "days", "churned").means[
        0
    ] == pytest.approx(7499.5)
    segments = fit_k_prototypes(
        df, "agent_no", ["age"], ["branch"], k=2, iterations=2
    ).describe()
    assert sum(segment["size"] for segment in segments) == len(agents)
