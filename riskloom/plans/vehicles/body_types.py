"""Vehicle body type classification from numeric measures."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, lit, zeroifnull

from riskloom.functions.expressions import vector
from riskloom.models.deep_trees import unlimited_tree_outcome
from riskloom.models.gaussian import (
    compute_class_moments_per_split,
    discriminant,
    naive_bayes,
)
from riskloom.models.logistic import fit_logistic_per_split
from riskloom.models.search import tune_tree
from riskloom.models.splits import CRITERIA, Growth
from riskloom.models.support_vectors import Kernel, draw_landmarks, kernel_classifiers
from riskloom.models.validation import TEST_FOLD, ValidationResult, evaluate
from riskloom.operators.encoding import get_column_levels, encode_level, decode_level
from riskloom.operators.evaluation import class_scores
from riskloom.operators.moments import grouped_moments
from riskloom.operators.neighbours import NeighbourIndex, apart_by_fold, majority_vote
from riskloom.operators.profile import get_mode_per_group
from riskloom.plans.vehicles.listings import (
    TEST_SPLIT_20_PCT_EXPR,
    MEASURES,
    TEN_FOLDS,
    as_points,
    read_listings,
    read_labelled_listings,
    assign_random_folds,
)
from riskloom.runtime.blocks import RowBlocks
from riskloom.runtime.workspace import run_concurrently, create_local_dataframe, spread
from riskloom.sources.output import JobOutput

__all__ = [
    "classification_report",
    "linear_discriminant",
    "decision_tree_search",
    "classifier_comparison",
]

DEPTHS = range(2, 60)


def _get_body_types(listings: DataFrame) -> list[str]:
    if body_types := get_column_levels(listings, ["body_type"])["body_type"]:
        return body_types
    raise ValueError("no listing has a body type and all measures")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics for a baseline that predicts each maker's most common body type."""
    listings = read_listings(spark, data_dir).filter(
        "maker is not null and body_type is not null"
    )
    counts = listings.groupBy("maker", col("body_type").alias("actual")).count()
    predictions = get_mode_per_group(counts, ["maker"], "actual").withColumnRenamed(
        "actual", "predicted"
    )
    return class_scores(counts.join(predictions, "maker"))


def linear_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict body type by linear discriminant analysis for listings with no missing measures."""
    listings = read_listings(spark, data_dir, MEASURES).selectExpr(
        "*", TEST_SPLIT_20_PCT_EXPR
    )
    model = discriminant(
        grouped_moments(listings.filter("not is_test"), vector(MEASURES), "body_type")
    )
    predictions = model.classify(listings, MEASURES)
    return predictions.select(
        "listing_id", "body_type", "is_test", "predicted", "probability"
    )


def decision_tree_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_leaves: int | None = None,
    min_leaf_rows: int = 1,
    min_features: int = len(MEASURES),
    max_features: int = len(MEASURES),
) -> DataFrame:
    """Tune a decision tree's criterion and depth by cross-validation, then classify the listings.

    The grid search also covers the number of features per split, from ``min_features`` to
    ``max_features`` inclusive.
    """
    output = JobOutput(spark, "decision_tree_search", out_dir)
    listings = read_labelled_listings(spark, data_dir)
    classes = _get_body_types(listings)
    columns = {
        "id": col("listing_id"),
        "features": vector(MEASURES),
        "label": encode_level("body_type", classes),
    }
    examples = assign_random_folds(listings.withColumns(columns))
    base_params = Growth(max_leaves=max_leaves, min_leaf_rows=min_leaf_rows)
    param_grid = [
        replace(base_params, criterion=criterion, max_features=num_features)
        for criterion in CRITERIA
        for num_features in range(max_features, min(min_features, max_features) - 1, -1)
    ]
    best_params, tree, results = tune_tree(
        spread(examples), TEN_FOLDS, len(classes), param_grid, DEPTHS
    )
    accuracies = {
        f"{params.criterion}, depth {params.max_depth}, {params.max_features} features": result.accuracy
        for params, result in results.items()
    }
    output.report("accuracy", accuracies)
    output.report(
        "test", {"classes": classes, "confusion": results[best_params].confusions[-1]}
    )
    predicted_label = expr("int(array_position(shares, array_max(shares))) - 1")
    return (
        output.model(tree)
        .transform(examples)
        .select(
            "listing_id",
            "body_type",
            "is_test",
            lit(best_params.criterion).alias("criterion"),
            lit(best_params.max_depth).alias("max_depth"),
            lit(results[best_params].accuracy).alias("cv_accuracy"),
            col("leaves")[0].alias("leaf"),
            decode_level(predicted_label, classes).alias("predicted"),
            array_max("shares").alias("probability"),
        )
    )


def classifier_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare six classifiers on the same ten cross-validation folds and 20% test split."""
    output = JobOutput(spark, "classifier_comparison", out_dir)
    listings = read_labelled_listings(spark, data_dir)
    classes = _get_body_types(listings)
    fold = expr(f"if(id % 5 = 0, {TEST_FOLD}, int(abs(id div 10 % 10))) as fold")
    examples = as_points(listings).select(
        "id", "features", encode_level("body_type", classes).alias("label"), fold
    )
    model_results, knn_result = run_concurrently(
        spark,
        lambda: _cross_validate_models(examples, len(classes)),
        lambda: _cross_validate_knn(examples, len(classes)),
    )
    results = dict(sorted((model_results | {"neighbours": knn_result}).items()))
    best_name = max(results, key=lambda name: results[name].accuracy)

    test_counts = np.ndenumerate(results[best_name].confusions[TEN_FOLDS.refit])
    confusion_rows = [
        (classes[actual], classes[predicted], n)
        for (actual, predicted), n in test_counts
    ]
    confusion_df = create_local_dataframe(
        spark, confusion_rows, "actual string, predicted string, count bigint"
    )
    output.report("test_confusion", confusion_df)
    output.report("test_classes", class_scores(confusion_df))
    train_count = results[best_name].confusions[: TEN_FOLDS.refit].sum()
    rows = [
        (
            name,
            train_count,
            result.accuracy,
            result.fold_accuracies.std(),
            result.test_accuracy,
            name == best_name,
        )
        for name, result in results.items()
    ]
    schema = """model string, train_rows bigint, mean_accuracy double, std_accuracy double,
                test_accuracy double, is_best boolean"""
    return create_local_dataframe(spark, rows, schema)


def _cross_validate_models(
    examples: DataFrame, num_classes: int
) -> dict[str, ValidationResult]:
    spark = examples.sparkSession
    train_df = examples.filter(f"fold != {TEST_FOLD}")
    input_df = spread(examples.selectExpr("features", "label", "array(fold) as folds"))
    rbf_params = [(Kernel("rbf", gamma=1 / len(MEASURES)), 1.0)]
    landmarks = draw_landmarks(train_df)
    with RowBlocks(input_df) as blocks:
        moments = compute_class_moments_per_split(blocks, TEN_FOLDS)
        logistic_models, tree_result, svm_models = run_concurrently(
            spark,
            lambda: fit_logistic_per_split(
                blocks, TEN_FOLDS, len(MEASURES), [1.0], num_classes
            )[1.0],
            lambda: unlimited_tree_outcome(input_df, TEN_FOLDS, num_classes),
            lambda: kernel_classifiers(
                blocks, TEN_FOLDS, rbf_params, landmarks, num_classes
            )[0],
        )
        candidates = {
            "logistic": logistic_models,
            "discriminant": [discriminant(split_moments) for split_moments in moments],
            "bayes": [naive_bayes(split_moments) for split_moments in moments],
            "svm": svm_models,
        }
        return evaluate(blocks, TEN_FOLDS, candidates, num_classes) | {
            "tree": tree_result
        }


def _cross_validate_knn(
    examples: DataFrame, num_classes: int, k: int = 5
) -> ValidationResult:
    points = apart_by_fold(examples)
    neighbours_df = NeighbourIndex(
        points.filter(f"fold != {TEST_FOLD}"), k, carry=["label"]
    ).search(points)
    counts = neighbours_df.groupBy(
        "fold", "label", zeroifnull(majority_vote("neighbours.label"))
    ).count()
    confusion_matrices = np.zeros(
        (len(TEN_FOLDS.splits), num_classes, num_classes), np.int64
    )
    for fold, actual, predicted, count in counts.collect():
        confusion_matrices[
            TEN_FOLDS.refit if fold == TEST_FOLD else fold, actual, predicted
        ] = count
    return ValidationResult(confusion_matrices)
