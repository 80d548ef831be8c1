"""Wrappers for Spark ML random forests that use array columns instead of ML vectors."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

SEED = 20240630


def fit_forest_classifier(
    train_df: DataFrame, classes: int, **settings
) -> RandomForestClassificationModel:
    """Fit on ``features`` and a zero-based ``label``, passing ``settings`` to Spark ML."""
    annotated_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": classes}}
    )
    return RandomForestClassifier(seed=SEED, **settings).fit(
        _with_feature_vector(annotated_df)
    )


def fit_forest_regressor(
    train_df: DataFrame, **settings
) -> RandomForestRegressionModel:
    return RandomForestRegressor(seed=SEED, **settings).fit(
        _with_feature_vector(train_df)
    )


def with_probabilities(
    df: DataFrame, model: RandomForestClassificationModel, output_cols: dict[int, str]
) -> DataFrame:
    """Add a probability column per class; ``output_cols`` maps labels to column names."""
    disabled_outputs = {model.predictionCol: "", model.rawPredictionCol: ""}
    scored_df = model.transform(_with_feature_vector(df), disabled_outputs)
    probabilities_df = scored_df.withColumn(
        "probability", vector_to_array("probability")
    )
    columns = {name: get("probability", label) for label, name in output_cols.items()}
    return probabilities_df.withColumns(columns).drop("features", "probability")


def with_estimate(
    df: DataFrame, model: RandomForestRegressionModel, output_col: str
) -> DataFrame:
    return model.transform(
        _with_feature_vector(df), {model.predictionCol: output_col}
    ).drop("features")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
