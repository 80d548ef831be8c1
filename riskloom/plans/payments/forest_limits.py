"""Compare random forests trained on card payments with and without leaf limits."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, get, lit

from riskloom.functions.draws import held_out
from riskloom.functions.expressions import vector
from riskloom.models.ensembles import Forest, fit_forest, fit_regression_forest
from riskloom.models.splits import Growth
from riskloom.operators.evaluation import binary_summary, regression_scores
from riskloom.plans.payments.examples import FEATURES, read_payments
from riskloom.runtime.workspace import (
    run_concurrently,
    materialize,
    materialize_and_release_shuffles,
    spread,
)
from riskloom.sources.output import JobOutput

__all__ = ["fraud_forest_limits", "amount_forest_limits"]

FRAUD_FORESTS = {
    "full": Growth(max_features=5),
    "limited": Growth(
        "entropy", max_leaves=10, min_split_rows=5, min_leaf_rows=4, max_features=5
    ),
}
AMOUNT_FORESTS = {
    "full": Growth(max_features=1 / 3),
    "limited": Growth(max_leaves=32, min_leaf_rows=20, max_features=1 / 3),
}


def fraud_forest_limits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_trees: int = 10
) -> DataFrame:
    """Score every payment with a fully grown forest and one limited to ten leaves per tree.

    Both are trained on the labelled payments outside a random 25% test split. Saves the models
    and reports their test metrics, tree shapes and feature importances. Scores are null if the
    training set is empty.
    """
    output = JobOutput(spark, "fraud_forest_limits", out_dir)
    examples = _prepare_examples(read_payments(spark, data_dir), "is_fraud")

    def fit_and_score(name: str, tree_params: Growth) -> DataFrame:
        forest = fit_forest(
            examples.filter("not is_test and label in (0, 1)"),
            2,
            num_trees,
            tree_params,
        )
        forest = output.model(forest, f"model_{name}")
        probabilities = forest.transform(examples).selectExpr(
            "id as payment_id", "label as is_fraud", "is_test", "shares[1] as p_fraud"
        )
        scored = materialize(
            probabilities.withColumn("predicted", expr("int(p_fraud > 0.5)"))
        )
        metrics = binary_summary(scored.filter("is_test"), "is_fraud", "p_fraud")
        _report_forest(output, name, forest, metrics)
        return scored

    return _compare_forests(spark, fit_and_score, FRAUD_FORESTS)


def amount_forest_limits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_trees: int = 10
) -> DataFrame:
    """Predict log amounts with a fully grown forest and one limited to 32 leaves per tree.

    The ``target`` is ln(1 + amount), for payments with a non-negative amount. The test split,
    saved models and reports are as in ``fraud_forest_limits``.
    """
    output = JobOutput(spark, "amount_forest_limits", out_dir)
    examples = _prepare_examples(
        read_payments(spark, data_dir).filter("amount >= 0"), "log1p(amount)"
    )

    def fit_and_score(name: str, tree_params: Growth) -> DataFrame:
        forest = fit_regression_forest(
            examples.filter("not is_test"), num_trees, tree_params
        )
        forest = output.model(forest, f"model_{name}")
        columns = "id as payment_id", "label as target", "is_test", "estimate"
        scored = materialize(forest.transform(examples).selectExpr(*columns))
        metrics = regression_scores(
            scored.filter("is_test"), "target", "estimate", len(FEATURES)
        )
        _report_forest(output, name, forest.trees, metrics)
        return scored

    return _compare_forests(spark, fit_and_score, AMOUNT_FORESTS)


def _prepare_examples(payments: DataFrame, label_expr: str) -> DataFrame:
    examples = spread(payments).select(
        col("payment_id").alias("id"),
        expr(label_expr).alias("label"),
        held_out(0.25, "payment_id").alias("is_test"),
        vector(FEATURES).alias("features"),
    )
    return materialize_and_release_shuffles(examples)


def _compare_forests(
    spark: SparkSession,
    fit_and_score: Callable[[str, Growth], DataFrame],
    configs: Mapping[str, Growth],
) -> DataFrame:
    results = run_concurrently(
        spark, *[partial(fit_and_score, *item) for item in configs.items()]
    )
    tagged_results = [
        df.select(lit(name).alias("model"), "*") for name, df in zip(configs, results)
    ]
    return reduce(DataFrame.union, tagged_results)


def _report_forest(output: JobOutput, name: str, forest: Forest, metrics) -> None:
    importances = forest.importances().withColumn(
        "feature", get(lit(FEATURES), "feature")
    )
    output.report(f"test_{name}", metrics)
    output.report(f"trees_{name}", forest.shapes().orderBy("tree"))
    output.report(
        f"importance_{name}", importances.orderBy(desc("importance"), "feature")
    )
