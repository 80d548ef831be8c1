"""Product ownership, product similarity and cross-sell recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from riskloom.operators.recommend import (
    OWNERSHIP_COLUMNS,
    item_similarity,
    build_owner_baskets,
    recommend,
)
from riskloom.plans.insurance import records
from riskloom.plans.insurance.records import LIFE, VALID_CONDITION
from riskloom.runtime.workspace import materialize
from riskloom.sources.output import JobOutput

__all__ = ["product_ownership_matrix", "product_similarity", "product_recommendations"]

LIFE_PRODUCTS = (
    "EDW",
    "TMA",
    "TMB",
    "WHL",
    "UFA",
    "UFB",
    "ANU",
    "PEN",
    "CHP",
    "CRI",
    "MTG",
    "GRP",
)


def _read_product_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = records.read_policy_versions(spark, data_dir).filter(VALID_CONDITION)
    non_null_filter = (
        "business is not null and client_no is not null and product is not null"
    )
    return versions.filter(non_null_filter).select("business", "client_no", "product")


def product_ownership_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each life client's distinct product count and an ownership flag per life product."""
    by_client = (
        _read_product_ownership(spark, data_dir).filter(LIFE).groupBy("client_no")
    )
    return by_client.agg(collect_set("product").alias("owned")).selectExpr(
        "client_no",
        "bigint(size(owned)) as products",
        *[
            f"int(array_contains(owned, '{code}')) as owns_{code.lower()}"
            for code in LIFE_PRODUCTS
        ],
    )


def product_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-item similarity for co-occurring products within each business line."""
    baskets = build_owner_baskets(
        _read_product_ownership(spark, data_dir).toDF(*OWNERSHIP_COLUMNS)
    )
    similarities = item_similarity(
        materialize(baskets.groupBy("catalogue", "basket").count())
    )
    return similarities.toDF("business", "product", "other_product", "similarity")


def product_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend the top three products each client does not own and publish by business line."""
    recommendations = recommend(
        _read_product_ownership(spark, data_dir).toDF(*OWNERSHIP_COLUMNS), k=3
    )
    recommendations = recommendations.toDF(
        "business", "client_no", "position", "product", "score"
    )
    JobOutput(spark, "product_recommendations", out_dir).csv(
        recommendations, split_by=["business"]
    )
    return recommendations
