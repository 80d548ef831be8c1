"""Shared model training, scoring and publishing for the lapse, propensity and churn jobs."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, isnull, lit

from riskloom.functions.draws import held_out
from riskloom.models.logistic import tune_logistic
from riskloom.models.scorer import FeaturePipeline, Scorer
from riskloom.models.search import select_best_classifier
from riskloom.models.validation import Folds
from riskloom.operators.balancing import class_balance, synthetic_rows
from riskloom.operators.encoding import CategoryEncoder, fit_indicator_encoder
from riskloom.operators.evaluation import binary_summary
from riskloom.operators.evidence import fit_level_evidence
from riskloom.operators.impute import fit_imputer
from riskloom.operators.reshape import numeric_columns, text_columns
from riskloom.operators.sampling import stratified_folds
from riskloom.operators.scaling import ColumnStats, fit_scaler, build_scaler_from_stats
from riskloom.operators.selection import chi_squared_sort_order, chi_squared_scores
from riskloom.runtime.blocks import RowBlocks
from riskloom.runtime.workspace import (
    run_concurrently,
    materialize,
    estimate_task_count,
)
from riskloom.sources.output import JobOutput

TEST_FRACTION = 0.3
NUM_SELECTED_FEATURES = 10
LOGISTIC_COSTS = np.logspace(0, 5, 10).tolist()


@dataclass(frozen=True)
class Target:
    """Binary classification target: a 0/1 ``label`` column, scored as ``p_<event>``.

    ``ids`` are identifier columns, the first of which is a unique key. ``leaks`` are columns that
    would cause target leakage. Both are excluded from the features.
    """

    ids: tuple[str, ...]
    label: str
    event: str
    leaks: tuple[str, ...] = ()

    def features(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.ids, *self.leaks, self.label, "is_test")

    def examples(
        self, df: DataFrame, pipeline: FeaturePipeline, *passthrough_cols: str
    ) -> DataFrame:
        """Return preprocessed training rows: ``id``, ``label``, inputs and ``passthrough_cols``."""
        train_df = pipeline.transform(df.filter("not is_test"))
        return train_df.selectExpr(
            f"{self.ids[0]} id",
            f"{self.label} label",
            *pipeline.inputs,
            *passthrough_cols,
        )

    def with_folds(self, df: DataFrame, folds: Folds) -> DataFrame:
        """Return the training rows with stratified fold assignments in a ``folds`` column."""
        train_df = df.filter("not is_test")
        key = self.ids[0]
        return train_df.join(
            stratified_folds(train_df, key, self.label, folds.count, folds.repeats), key
        )


def score_with_logistic(df: DataFrame, target: Target, output: JobOutput) -> DataFrame:
    """Score with a tuned logistic regression on the top ten features by chi-squared score."""
    split_df = _with_test_flag(df, target)
    feature_scores = chi_squared_scores(
        split_df, target.features(split_df).columns, target.label
    )
    selected_features = feature_scores.orderBy(*chi_squared_sort_order()).take(
        NUM_SELECTED_FEATURES
    )
    pipeline = _build_feature_pipeline(selected_features)
    folds = Folds(10, repeats=3)
    train_df = _oversample_minority_class(
        target.examples(target.with_folds(split_df, folds), pipeline, "folds")
    )
    with RowBlocks(train_df, folds.collapsed) as blocks:
        model, best_c, aucs = tune_logistic(
            blocks, folds, len(pipeline.columns), LOGISTIC_COSTS
        )
    selected_scores = {row.feature: row.score for row in selected_features}
    output.report(
        "selection", {"features": selected_scores, "C": best_c, "roc_auc_by_C": aucs}
    )
    return publish_scores(split_df, Scorer(pipeline, model), target, output)


def score_with_best_model(
    df: DataFrame, target: Target, output: JobOutput
) -> DataFrame:
    """Score with the candidate classifier that has the highest cross-validation accuracy."""
    split_df = _with_test_flag(df, target)
    train_features = target.features(split_df.filter("not is_test"))
    numeric_cols = numeric_columns(train_features)
    categorical_cols = text_columns(train_features)
    folds = Folds(5)
    imputer, scaler, encoder, folds_df = run_concurrently(
        output.spark,
        lambda: fit_imputer(train_features, numeric_cols, "median"),
        lambda: fit_scaler(train_features, numeric_cols, "min_max"),
        lambda: fit_indicator_encoder(train_features, categorical_cols),
        lambda: materialize(target.with_folds(split_df, folds)),
    )
    stages = [imputer.or_zero(), scaler, encoder]
    fold = col("folds")[0]
    pipeline = FeaturePipeline(stages, numeric_cols + encoder.columns, encoder.sparse)
    level_evidence = fit_level_evidence(
        folds_df, categorical_cols, target.label, fold, folds.count
    )
    train_df = target.examples(
        level_evidence.per_split(folds_df, fold), pipeline, "folds", "evidence"
    )
    model_name, model, accuracies = select_best_classifier(
        materialize(_oversample_minority_class(train_df)),
        folds,
        level_evidence,
        len(encoder.columns),
        encoder.sparse,
    )
    output.report("selection", {"model": model_name, "accuracy_by_model": accuracies})
    scoring_df = split_df.withColumn("model", lit(model_name))
    return publish_scores(scoring_df, Scorer(pipeline, model), target, output, "model")


def publish_scores(
    df: DataFrame,
    scorer: Scorer,
    target: Target,
    output: JobOutput,
    *passthrough_cols: str,
) -> DataFrame:
    """Save the model, score all rows with the saved copy, and publish scores and test metrics."""
    positive_prob_col = f"p_{target.event}"
    negative_prob_col = f"p_not_{target.event}"
    scored_df = output.model(scorer).transform(df, positive_prob_col)
    scored_df = scored_df.selectExpr(
        "*",
        f"1 - {positive_prob_col} as {negative_prob_col}",
        f"int({positive_prob_col} > 0.5) as predicted",
    )
    scored_df = materialize(scored_df)
    observation = Observation()
    observed_df = scored_df.observe(
        observation,
        array(*[count_if(col(target.label) == label) for label in (0, 1)]).alias(
            "classes"
        ),
        array(*[count_if(isnull(column)) for column in df.columns]).alias("nulls"),
    )
    run_concurrently(
        output.spark,
        lambda: output.csv(observed_df),
        lambda: output.report(
            "test",
            binary_summary(
                scored_df.filter("is_test"), target.label, positive_prob_col
            ),
        ),
    )
    class_counts = observation.get["classes"]
    null_counts = dict(zip(df.columns, observation.get["nulls"]))
    output.report("nulls", {"rows": sum(class_counts), "nulls": null_counts})
    output.report(
        "class_balance",
        [{target.label: k, "count": n} for k, n in enumerate(class_counts)],
    )
    return scored_df.select(
        *target.ids,
        target.label,
        "is_test",
        *passthrough_cols,
        positive_prob_col,
        negative_prob_col,
        "predicted",
    )


def _with_test_flag(df: DataFrame, target: Target) -> DataFrame:
    return materialize(df.withColumn("is_test", held_out(TEST_FRACTION, target.ids[0])))


def _build_feature_pipeline(selected_features: list) -> FeaturePipeline:
    """Build a pipeline to encode and scale the features selected from ``chi_squared_scores``."""
    levels_by_column, stats_by_column = {}, {}
    for row in selected_features:
        if row.level is None:
            stats_by_column[row.column] = ColumnStats(row.low, row.high, None, None)
        else:
            levels_by_column.setdefault(row.column, []).append(row.level)
    encoder = CategoryEncoder(levels_by_column)
    return FeaturePipeline(
        [build_scaler_from_stats(stats_by_column, "min_max"), encoder],
        [*stats_by_column, *encoder.columns],
    )


def _oversample_minority_class(train_df: DataFrame) -> DataFrame:
    """Add synthetic minority-class rows to the training data, preserving fold assignments.

    Each synthetic row carries the folds of both source rows, so it is excluded from training
    whenever either is held out.
    """
    train_df = materialize(train_df)
    synthetic_df = synthetic_rows(
        train_df, class_balance(train_df), carry=["folds"]
    ).selectExpr(*train_df.columns, "neighbour_folds", "true as synthetic")
    return synthetic_df.union(train_df.selectExpr("*", "folds", "false")).repartition(
        estimate_task_count(train_df)
    )
