"""Scaling, feature selection, PCA and clustering for the anonymised payment features."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, log1p, posexplode

from riskloom.functions.draws import held_out
from riskloom.functions.expressions import typed_literal, vector
from riskloom.models.components import fit_components
from riskloom.models.ensembles import Forest, fit_forest
from riskloom.models.forests import fit_forest_regressor, with_estimate
from riskloom.models.kmeans import fit_kmeans
from riskloom.models.logistic import compute_elimination_order
from riskloom.models.splits import Growth
from riskloom.operators.evaluation import curve_areas, regression_scores, score_curves
from riskloom.operators.profile import constant_columns
from riskloom.operators.scaling import (
    compute_column_stats,
    fit_scaler,
    row_l2_norm,
    build_scaler_from_stats,
)
from riskloom.operators.selection import anova_scores
from riskloom.plans.payments.examples import (
    FEATURES,
    LABELLED_CONDITION,
    as_examples,
    as_points,
    read_payments,
)
from riskloom.runtime.workspace import (
    run_concurrently,
    materialize,
    create_local_dataframe,
    spread,
)
from riskloom.sources.output import JobOutput

__all__ = [
    "scaled_features",
    "anova_feature_scores",
    "recursive_feature_elimination",
    "tree_feature_importance",
    "extra_trees_ensemble",
    "principal_components",
    "amount_forest_on_components",
    "kmeans_elbow",
    "roc_and_precision_curves",
]

EXPLAINED_VARIANCE_THRESHOLD = 0.95


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply five scaling methods, returning one row per payment and numeric feature."""
    columns = ["elapsed_seconds", "amount", *FEATURES]
    payments = read_payments(spark, data_dir)
    column_stats, robust_scaler = run_concurrently(
        spark,
        lambda: compute_column_stats(payments, columns),
        lambda: fit_scaler(payments, columns, "robust"),
    )
    scalers = {
        method: (
            robust_scaler
            if method == "robust"
            else build_scaler_from_stats(column_stats, method)
        )
        for method in ("standard", "min_max", "robust", "max_abs")
    }
    with_norm = payments.withColumn("length", row_l2_norm(columns))
    exploded = with_norm.select(
        "payment_id", "length", posexplode(vector(columns)).alias("place", "x")
    )
    return exploded.select(
        "payment_id",
        typed_literal(columns, "array<string>")[col("place")].alias("feature"),
        *[
            scaler.cell("place", "x").alias(method)
            for method, scaler in scalers.items()
        ],
        expr("x / length as unit_row"),
    )


def anova_feature_scores(
    spark: SparkSession, data_dir: str, top_k: int = 4
) -> DataFrame:
    """Rank the features by ANOVA F-score and flag the ``top_k`` as selected."""
    scores = anova_scores(
        read_payments(spark, data_dir).filter(LABELLED_CONDITION), FEATURES, "is_fraud"
    )
    return scores.withColumn("selected", col("position") <= top_k)


def recursive_feature_elimination(
    spark: SparkSession, data_dir: str, top_k: int = 3
) -> DataFrame:
    """Rank the features by recursive feature elimination (RFE) with logistic regression."""
    eliminated = compute_elimination_order(
        as_examples(read_payments(spark, data_dir)), len(FEATURES), top_k
    )
    rankings = {feature: rank for rank, feature in enumerate(reversed(eliminated), 2)}
    rows = [
        (name, rankings.get(i, 1), i not in rankings) for i, name in enumerate(FEATURES)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, ranking int, selected boolean"
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by normalised impurity decrease across ten extremely randomised trees."""
    return _rank_features(_fit_extra_trees(spark, data_dir))


def extra_trees_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an extra-trees fraud classifier and return every node with its impurity decrease.

    All ten trees are fully grown on all labelled payments. Each node samples five features that
    are not constant within it, draws one random threshold for each, and picks the best split.
    The report ranks the features by impurity decrease.
    """
    output = JobOutput(spark, "extra_trees_ensemble", out_dir)
    forest = output.model(_fit_extra_trees(spark, data_dir))
    output.report("importance", _rank_features(forest))
    return forest.nodes.withColumn("feature", get(lit(FEATURES), "feature")).selectExpr(
        *("tree + 1 as tree", "path", "feature", "threshold"),
        "training[0] + training[1] as node_rows",
        "training[1] as frauds",
        "gain",
    )


def _fit_extra_trees(spark: SparkSession, data_dir: str) -> Forest:
    examples = as_examples(read_payments(spark, data_dir))
    tree_params = Growth(max_features=5, random_thresholds=True)
    return fit_forest(
        examples, classes=2, trees=10, growth=tree_params, bootstrap=False
    )


def _rank_features(forest: Forest) -> DataFrame:
    importances = np.zeros(len(FEATURES))
    for feature, importance in forest.importances().collect():
        importances[feature] = importance
    order = np.argsort(-importances, kind="stable")
    rows = [(FEATURES[i], importances[i], rank) for rank, i in enumerate(order, 1)]
    spark = forest.nodes.sparkSession
    return create_local_dataframe(
        spark, rows, "feature string, importance double, position int"
    )


def principal_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit PCA on the features and flag the components needed to explain 95% of the variance.

    Also writes each payment's projection onto the first three components as Parquet.
    """
    output = JobOutput(spark, "principal_components", out_dir)
    payments = read_payments(spark, data_dir)
    model = output.model(fit_components(payments, FEATURES))
    top_components = model.leading(3)
    output.parquet(
        top_components.transform(payments).select(
            "payment_id", *top_components.columns
        ),
        "projections",
    )
    component_ids = np.arange(1, len(FEATURES) + 1)
    is_needed = component_ids <= model.needed(EXPLAINED_VARIANCE_THRESHOLD)
    rows = zip(
        component_ids,
        model.variances,
        model.ratios,
        model.ratios.cumsum(),
        is_needed,
        model.axes.tolist(),
    )
    schema = """component int, variance double, ratio double, cumulative_ratio double,
                needed boolean, loadings array<double>"""
    return create_local_dataframe(spark, rows, schema)


def amount_forest_on_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare log-amount random forests fitted on all features and on the top PCA components."""
    output = JobOutput(spark, "amount_forest_on_components", out_dir)
    payments = read_payments(spark, data_dir).filter("amount >= 0")
    constant_features = constant_columns(payments, FEATURES)
    features = [name for name in FEATURES if name not in constant_features]
    if not features:
        raise ValueError("no feature varies among the payments that have an amount")
    pca = fit_components(payments, features)
    pca = pca.leading(pca.needed(EXPLAINED_VARIANCE_THRESHOLD))
    feature_sets = {"predicted_full": features, "predicted_reduced": pca.columns}
    prepared = pca.transform(spread(payments)).select(
        "payment_id",
        log1p("amount").alias("label"),
        held_out(0.25, "payment_id").alias("is_test"),
        *[
            vector(columns).alias(f"{name}_inputs")
            for name, columns in feature_sets.items()
        ],
    )
    scored = prepared = materialize(prepared)

    def fit(name: str):
        train_df = prepared.filter("not is_test").withColumnRenamed(
            f"{name}_inputs", "features"
        )
        return fit_forest_regressor(
            train_df, numTrees=20, maxDepth=7, minInstancesPerNode=5
        )

    for name, forest in zip(
        feature_sets,
        run_concurrently(spark, *[partial(fit, name) for name in feature_sets]),
    ):
        scored = with_estimate(
            scored.withColumnRenamed(f"{name}_inputs", "features"), forest, name
        )
    scored = materialize(scored)
    output.report("constant_columns", constant_features)
    for name, columns in feature_sets.items():
        output.report(
            f"test_{name}",
            regression_scores(scored.filter("is_test"), "label", name, len(columns)),
        )
    return scored.selectExpr(
        "payment_id",
        "label as target",
        f"{len(pca.columns)} as components",
        "is_test",
        *feature_sets,
        "expm1(predicted_reduced) as predicted_amount",
    )


def kmeans_elbow(
    spark: SparkSession, data_dir: str, max_clusters: int = 19
) -> DataFrame:
    """Fit k-means on the first three features for each k, for use with the elbow method."""
    points = as_points(read_payments(spark, data_dir), FEATURES[:3])
    clusterings = fit_kmeans(points, range(1, max_clusters + 1), restarts=4)
    rows = [
        (len(c.sizes), c.centres.tolist(), c.sizes.tolist(), c.inertia)
        for c in clusterings
    ]
    return create_local_dataframe(
        spark,
        rows,
        "k int, centres array<array<double>>, sizes array<bigint>, inertia double",
    )


def roc_and_precision_curves(
    spark: SparkSession, data_dir: str, score_column: str = "v4"
) -> DataFrame:
    """Compute the full ROC and precision-recall curves using one feature as the fraud score."""
    curves = score_curves(read_payments(spark, data_dir), "is_fraud", score_column)
    auc_columns = [
        lit(area).cast("double").alias(name)
        for name, area in curve_areas(curves).items()
    ]
    return curves.select(
        "threshold", "tp", "fp", "tpr", "fpr", "precision", *auc_columns
    )
