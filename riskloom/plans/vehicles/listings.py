"""Readers and feature helpers for the vehicle listings and their six numeric measures.

A measure or price of zero indicates a missing value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from riskloom.functions.draws import held_out, random_int
from riskloom.models.validation import TEST_FOLD, Folds
from riskloom.operators.scaling import fit_scaler
from riskloom.sources.tables import read_table

MEASURES = [
    "wheelbase",
    "width",
    "curb_weight",
    "engine_size",
    "horsepower",
    "fuel_economy",
]

TEST_SPLIT_20_PCT_EXPR = "listing_id % 5 = 0 as is_test"
TEST_SPLIT_30_PCT_EXPR = "abs(listing_id % 10) < 3 as is_test"
TEN_FOLDS = Folds(10)


def read_listings(
    spark: SparkSession, data_dir: str, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the listings whose ``required_columns`` are all positive."""
    listings = read_table(spark, data_dir, "vehicle_listings")
    return listings.filter(
        " and ".join(f"{name} > 0" for name in required_columns) or "true"
    )


def read_labelled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings that have a body type and no missing measures."""
    return read_listings(spark, data_dir, MEASURES).filter("body_type is not null")


def as_points(listings: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``id`` and a ``features`` vector of ``columns`` standardised over these listings."""
    features = fit_scaler(listings, columns).vector()
    return listings.withColumns({"id": col("listing_id"), "features": features})


def assign_random_folds(points: DataFrame) -> DataFrame:
    """Flag a random 20% of rows as ``is_test`` and randomly assign the rest to ten ``folds``."""
    is_test = held_out(0.2, "id")
    fold = when(is_test, TEST_FOLD).otherwise(
        random_int(TEN_FOLDS.count, "id", seed="folds")
    )
    return points.withColumns({"is_test": is_test, "folds": array(fold)})
