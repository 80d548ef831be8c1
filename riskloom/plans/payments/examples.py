"""Load card payments and convert them to feature vectors and labelled examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.expressions import vector
from riskloom.sources.tables import read_table

FEATURES = [f"v{number}" for number in range(1, 29)]

# Features whose distributions differ visibly between fraudulent and legitimate payments.
INFORMATIVE_FEATURES = [
    f"v{number}" for number in range(1, 22) if number not in (8, 13, 15, 20)
]

LABELLED_CONDITION = "is_fraud in (0, 1)"
TEST_SPLIT_20_PCT_EXPR = "payment_id % 5 = 0 as is_test"


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_payments")


def as_points(payments: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return ``id`` and ``features`` columns for all payments."""
    return payments.select(
        col("payment_id").alias("id"), vector(features).alias("features")
    )


def as_examples(payments: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return ``id``, ``label`` and ``features`` columns for the labelled payments."""
    return payments.filter(LABELLED_CONDITION).select(
        col("payment_id").alias("id"),
        col("is_fraud").alias("label"),
        vector(features).alias("features"),
    )
