"""Regression models for vehicle prices and unit sales."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.components import fit_components
from riskloom.models.linear import fit_least_squares, fit_least_squares_subsets
from riskloom.models.scorer import FeaturePipeline, Scorer
from riskloom.models.support_vectors import Kernel, fit_kernel_regression
from riskloom.operators.encoding import fit_encoder
from riskloom.operators.evaluation import regression_scores
from riskloom.operators.impute import (
    PlaceholderNullifier,
    impute_group_median,
    fit_imputer,
)
from riskloom.operators.outliers import drop_outliers, fit_fences
from riskloom.operators.scaling import fit_scaler
from riskloom.plans.vehicles.listings import (
    TEST_SPLIT_20_PCT_EXPR,
    MEASURES,
    TEST_SPLIT_30_PCT_EXPR,
    read_listings,
)
from riskloom.runtime.workspace import (
    run_concurrently,
    materialize,
    create_local_dataframe,
    spread,
)
from riskloom.sources.output import JobOutput

__all__ = [
    "vehicle_price_regression",
    "vehicle_price_subset_models",
    "vehicle_sales_regression",
    "vehicle_price_kernel_regression",
]

PRICE_FEATURES = ["wheelbase", "curb_weight", "horsepower", "fuel_economy"]
SALES_FEATURES = ["price", "engine_size", "wheelbase", "fuel_economy"]
CATEGORICAL_FEATURES = ["body_type", "fuel", "drive", "age_range"]
KERNEL_COMPONENTS = 10


def vehicle_price_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict prices by linear regression on log price for listings with all ``PRICE_FEATURES``."""
    output = JobOutput(spark, "vehicle_price_regression", out_dir)
    listings = read_listings(spark, data_dir, PRICE_FEATURES)
    listings = listings.selectExpr(
        "*", TEST_SPLIT_20_PCT_EXPR, "ln(price) as log_price"
    )
    train_df = listings.filter("not is_test and price > 0")
    pipeline = FeaturePipeline(
        [fit_scaler(train_df, PRICE_FEATURES, "min_max")], PRICE_FEATURES
    )
    model = fit_least_squares(pipeline.apply(train_df), PRICE_FEATURES, "log_price")
    predictions = output.model(Scorer(pipeline, model)).transform(
        listings, "predicted_log"
    )
    output.report("coefficients", model.terms(PRICE_FEATURES))
    output.report(
        "errors",
        regression_scores(
            predictions, "log_price", "predicted_log", len(PRICE_FEATURES), ["is_test"]
        ),
    )
    return predictions.selectExpr(
        "listing_id",
        "price",
        "is_test",
        "predicted_log",
        "exp(predicted_log) as predicted_price",
    )


def vehicle_price_subset_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the full log-price model and each leave-one-feature-out refit."""
    listings = read_listings(spark, data_dir, [*MEASURES, "price"])
    listings = listings.selectExpr(
        *MEASURES, TEST_SPLIT_20_PCT_EXPR, "ln(price) as log_price"
    )
    subsets = {"nothing": MEASURES} | {
        name: [m for m in MEASURES if m != name] for name in MEASURES
    }
    models = fit_least_squares_subsets(
        listings.filter("not is_test"), subsets.values(), "log_price"
    )
    prediction_columns = {
        name: model.column(subsets[name]) for name, model in zip(subsets, models)
    }
    predictions = listings.filter("is_test").withColumns(prediction_columns)
    long_df = predictions.unpivot("log_price", list(subsets), "left_out", "estimate")
    return regression_scores(long_df, "log_price", "estimate", by=["left_out"])


def vehicle_sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress units sold on price, measures and drive; return standardised coefficients and metrics.

    Missing sales are imputed with the maker's median, and extreme outliers are dropped.
    """
    imputed_df = impute_group_median(
        read_listings(spark, data_dir), "units_sold", ["maker"]
    )
    valid_df = imputed_df.filter(
        " and ".join(
            ["units_sold is not null", *(f"{name} > 0" for name in SALES_FEATURES)]
        )
    )
    valid_df = materialize(
        valid_df.selectExpr(
            TEST_SPLIT_30_PCT_EXPR, "drive", "units_sold", *SALES_FEATURES
        )
    )
    inliers_df = drop_outliers(
        valid_df,
        fit_fences(valid_df, ["units_sold", *SALES_FEATURES], ["wide"])["wide"],
    )

    encoder = fit_encoder(inliers_df, ["drive"], "dummies")
    features = SALES_FEATURES + encoder.columns
    encoded_df = encoder.transform(inliers_df)
    scaled_df = fit_scaler(encoded_df, features).transform(encoded_df)
    model = fit_least_squares(scaled_df.filter("not is_test"), features, "units_sold")

    predictions = scaled_df.withColumn("estimate", model.column(features))
    metrics_df = regression_scores(
        predictions, "units_sold", "estimate", len(features), ["is_test"]
    )
    long_metrics_df = metrics_df.unpivot(
        "is_test", ["mae", "mse", "rmse", "r2"], "measure", "estimate"
    )
    terms = model.terms(SALES_FEATURES + encoder.labels).items()
    return create_local_dataframe(spark, terms, "term string, estimate double").union(
        long_metrics_df.selectExpr(
            "concat(if(is_test, 'test_', 'train_'), measure)", "estimate"
        )
    )


def vehicle_price_kernel_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict prices by support vector regression with a cubic kernel.

    Every listing is scored, including those with missing values.
    """
    output = JobOutput(spark, "vehicle_price_kernel_regression", out_dir)
    listings = read_listings(spark, data_dir).select(
        "listing_id", "price", *MEASURES, *CATEGORICAL_FEATURES
    )
    train_df = listings.filter("price > 0")
    pipeline, explained_variance = _fit_pca_pipeline(train_df)
    examples = pipeline.transform(spread(train_df)).selectExpr(
        "listing_id as id", "features", "price as label"
    )
    kernel = Kernel("poly", gamma=1 / (explained_variance or 1), degree=3, offset=1.0)
    model = fit_kernel_regression(materialize(examples), kernel, cost=0.8, epsilon=0.2)

    predictions = output.model(Scorer(pipeline, model)).transform(
        listings, "predicted_price"
    )
    is_train = "coalesce(price > 0, false) as is_train"
    predictions = materialize(
        predictions.selectExpr("listing_id", "price", is_train, "predicted_price")
    )
    metrics_df = regression_scores(
        predictions.filter("is_train"), "price", "predicted_price", KERNEL_COMPONENTS
    )
    output.report("training", metrics_df)
    return predictions


def _fit_pca_pipeline(train_df: DataFrame) -> tuple[FeaturePipeline, float]:
    """Fit a pipeline of mode imputation, contrast coding, min-max scaling and PCA.

    Return the pipeline and the total variance explained by the retained components.
    """
    nullified_df = PlaceholderNullifier(positive=MEASURES).transform(train_df)
    encoder, numeric_imputer, categorical_imputer = run_concurrently(
        train_df.sparkSession,
        lambda: fit_encoder(train_df, CATEGORICAL_FEATURES, "backward_difference"),
        lambda: fit_imputer(nullified_df, MEASURES, "mode").or_zero(),
        lambda: fit_imputer(train_df, CATEGORICAL_FEATURES, "mode"),
    )
    steps = [
        PlaceholderNullifier(positive=MEASURES, known=encoder.levels),
        numeric_imputer,
        categorical_imputer,
        encoder,
    ]
    encoded_df = FeaturePipeline(steps, []).apply(train_df)
    scaler = fit_scaler(encoded_df, MEASURES + encoder.columns, "min_max")
    pca = fit_components(scaler.transform(encoded_df), scaler.columns).leading(
        KERNEL_COMPONENTS
    )
    pipeline = FeaturePipeline([*steps, scaler, pca], pca.columns)
    return pipeline, float(pca.variances[:KERNEL_COMPONENTS].sum())
