"""Listing preprocessing: imputation, outlier detection, categorical encoding and range parsing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, isnull

from riskloom.functions.expressions import typed_literal
from riskloom.functions.values import parse_range_bounds
from riskloom.models.linear import fit_least_squares
from riskloom.models.logistic import fit_logistic_per_split
from riskloom.models.validation import Folds, evaluate
from riskloom.operators.encoding import encode_long_format
from riskloom.operators.impute import (
    PlaceholderNullifier,
    impute_group_median,
    impute_iteratively,
    impute_knn,
    fit_imputer,
    compute_knn_imputations,
)
from riskloom.operators.outliers import compute_local_outlier_factors
from riskloom.plans.vehicles.listings import MEASURES, as_points, read_listings
from riskloom.runtime.blocks import RowBlocks
from riskloom.runtime.workspace import (
    run_concurrently,
    materialize,
    create_local_dataframe,
)

__all__ = [
    "impute_simple",
    "impute_nearest",
    "impute_iterative",
    "imputation_comparison",
    "local_outlier_factor",
    "outlier_removal_comparison",
    "category_encodings",
    "range_midpoints",
]

OUTLIER_FACTOR_THRESHOLD = 1.5

# Strategies for handling missing measures.
MISSING_VALUE_STRATEGIES = {
    "drop": lambda df: df.dropna(subset=MEASURES),
    "mean": lambda df: fit_imputer(df, MEASURES, "mean").transform(df),
    "iterative": lambda df: impute_iteratively(df, MEASURES),
    "nearest": lambda df: impute_knn(df, "listing_id", MEASURES),
}


def _read_listings_with_nulls(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the listings, replacing placeholders for missing measures with null."""
    listings = read_listings(spark, data_dir).select(
        "listing_id", *MEASURES, *extra_columns
    )
    return PlaceholderNullifier(positive=MEASURES).transform(listings)


def impute_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures in long format with mean, median, mode and per-maker median imputation."""
    listings = _read_listings_with_nulls(spark, data_dir, "maker")
    long_df = listings.unpivot(["listing_id", "maker"], MEASURES, "measure", "value")
    long_df = long_df.withColumn("by_maker_median", col("value"))
    strategies = ["mean", "median", "mode"]
    maker_imputed_df, *imputers = run_concurrently(
        spark,
        lambda: impute_group_median(long_df, "by_maker_median", ["measure", "maker"]),
        *[
            partial(fit_imputer, listings, MEASURES, strategy)
            for strategy in strategies
        ],
    )
    fill_values = [
        typed_literal(imputer.values, "map<string,double>")[col("measure")]
        for imputer in imputers
    ]
    return maker_imputed_df.select(
        "listing_id",
        "measure",
        isnull("value").alias("was_missing"),
        *[
            coalesce("value", fill_value).alias(f"by_{name}")
            for name, fill_value in zip(strategies, fill_values)
        ],
        "by_maker_median",
    )


def impute_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing measure from the three nearest neighbours that have a value for it."""
    return compute_knn_imputations(
        _read_listings_with_nulls(spark, data_dir), "listing_id", MEASURES
    )


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values by regressing each measure on the others for ten iterations."""
    null_count = expr(" + ".join(f"int({name} is null)" for name in MEASURES))
    return impute_iteratively(
        _read_listings_with_nulls(spark, data_dir).withColumn(
            "filled_cells", null_count
        ),
        MEASURES,
    )


def imputation_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missing-value strategies by the accuracy of a logistic off-road vehicle classifier."""
    listings = _read_listings_with_nulls(spark, data_dir, "body_type")
    folds = Folds(5)

    def evaluate_strategy(strategy: str) -> tuple:
        cleaned_df = materialize(
            MISSING_VALUE_STRATEGIES[strategy](listings).filter("body_type is not null")
        )
        examples = as_points(cleaned_df.fillna(0.0, MEASURES)).selectExpr(
            "features",
            "int(body_type = 'offroad') as label",
            f"array(pmod(id, {folds.count})) as folds",
        )
        with RowBlocks(examples) as blocks:
            models = fit_logistic_per_split(blocks, folds, len(MEASURES), [1.0])
            (result,) = evaluate(blocks, folds, models, 2).values()
        return strategy, result.confusions.sum(), result.accuracy

    rows = run_concurrently(
        spark,
        *[
            partial(evaluate_strategy, strategy)
            for strategy in MISSING_VALUE_STRATEGIES
        ],
    )
    return create_local_dataframe(
        spark, rows, "strategy string, used_rows bigint, accuracy double"
    )


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the local outlier factor (20 neighbours) of each listing with no missing measures."""
    factors = compute_local_outlier_factors(
        as_points(read_listings(spark, data_dir, MEASURES))
    )
    is_outlier = f"coalesce(factor > {OUTLIER_FACTOR_THRESHOLD}, false) as is_outlier"
    return factors.selectExpr("id as listing_id", "factor", is_outlier)


def outlier_removal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test MAE of a linear price model trained with and without outliers.

    Listings whose ID is divisible by three form the test set.
    """
    listings = read_listings(spark, data_dir, [*MEASURES, "price"]).select(
        "listing_id", *MEASURES, "price"
    )
    test_df = listings.filter("listing_id % 3 = 0")
    train_df = listings.filter("listing_id % 3 != 0")

    def evaluate_variant(variant: str, variant_df: DataFrame) -> tuple:
        prediction = fit_least_squares(variant_df, MEASURES, "price").column(MEASURES)
        test_count, mae = test_df.agg(
            count("*"), avg(F.abs(col("price") - prediction))
        ).first()
        return variant, test_count, variant_df.count(), mae

    def remove_outliers() -> DataFrame:
        outliers = compute_local_outlier_factors(as_points(train_df)).filter(
            f"factor > {OUTLIER_FACTOR_THRESHOLD}"
        )
        return materialize(
            train_df.join(outliers, expr("listing_id = id"), "left_anti")
        )

    rows = run_concurrently(
        spark,
        lambda: evaluate_variant("all", train_df),
        lambda: evaluate_variant("inliers", remove_outliers()),
    )
    return create_local_dataframe(
        spark, rows, "variant string, test_rows bigint, train_rows bigint, mae double"
    )


def category_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each listing's body type, fuel and maker as a category code and four vector encodings."""
    return encode_long_format(
        read_listings(spark, data_dir), "listing_id", ["body_type", "fuel", "maker"]
    )


def range_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's age range into numeric bounds and a midpoint, or null if it is invalid."""
    start, end = parse_range_bounds("age_range")
    bounds = {"range_start": start, "range_end": end}
    listings = (
        read_listings(spark, data_dir)
        .select("listing_id", "age_range")
        .withColumns(bounds)
    )
    return listings.selectExpr("*", "(range_start + range_end) / 2 as midpoint")
