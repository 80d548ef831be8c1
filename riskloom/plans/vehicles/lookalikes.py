"""K-nearest-neighbour (KNN) classification and regression on vehicle listings."""

import random
from collections import ChainMap
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit

from riskloom.operators.evaluation import multiclass_summary
from riskloom.operators.neighbours import NeighbourIndex, apart_by_fold, majority_vote
from riskloom.plans.vehicles.listings import (
    MEASURES,
    TEST_SPLIT_30_PCT_EXPR,
    as_points,
    read_listings,
    read_labelled_listings,
)
from riskloom.runtime.workspace import (
    run_concurrently,
    materialize,
    create_local_dataframe,
)
from riskloom.sources.output import JobOutput

__all__ = [
    "nearest_neighbour_classifier",
    "nearest_neighbour_best_k",
    "nearest_neighbour_random_search",
]

KNN_PARAM_GRID = list(product(range(1, 30), ("euclidean", "manhattan", "chebyshev")))


def nearest_neighbour_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Classify the test listings by majority vote of their ``k`` nearest training listings."""
    points = as_points(read_labelled_listings(spark, data_dir))
    points = points.selectExpr("id", "features", "body_type", TEST_SPLIT_30_PCT_EXPR)
    index = NeighbourIndex(points.filter("not is_test"), k, carry=["body_type"])
    predictions = index.search(points.filter("is_test")).select(
        col("id").alias("listing_id"),
        "body_type",
        col("neighbours.id").alias("neighbours"),
        majority_vote("neighbours.body_type").alias("predicted"),
    )
    predictions = materialize(predictions)
    output = JobOutput(spark, "nearest_neighbour_classifier", out_dir)
    output.report("test", multiclass_summary(predictions, "body_type"))
    return predictions


def _average_metric_over_folds(
    neighbours_df: DataFrame, k_values: list[int], metric: Column
) -> dict[int, tuple]:
    """Map each k to its row count and the mean across folds of ``metric``, which depends on ``k``."""
    exploded_df = neighbours_df.withColumn("k", explode(lit(k_values)))
    per_fold = exploded_df.groupBy("k", "fold").agg(
        count("*").alias("n"), avg(metric).alias("mean")
    )
    per_k = per_fold.groupBy("k").agg(F.sum("n"), avg("mean"))
    return {k: (row_count, mean) for k, row_count, mean in sorted(per_k.collect())}


def nearest_neighbour_best_k(
    spark: SparkSession, data_dir: str, max_neighbours: int = 49
) -> DataFrame:
    """Return the ten-fold cross-validated MSE of KNN fuel economy regression for each odd k.

    The neighbour search runs once for the largest k and is reused for smaller values.
    """
    feature_columns = [name for name in MEASURES if name != "fuel_economy"]
    points = as_points(read_listings(spark, data_dir, MEASURES), feature_columns)
    points = apart_by_fold(points.withColumn("fold", expr("abs(id % 10)")))
    neighbours_df = NeighbourIndex(
        points, max_neighbours, carry=["fuel_economy"]
    ).search(points)

    sum_expr = "aggregate(slice(nearest, 1, k), 0D, (total, value) -> total + value)"
    squared_error = expr(
        f"pow(try_divide({sum_expr}, least(k, size(nearest))) - fuel_economy, 2)"
    )
    targets_df = neighbours_df.selectExpr(
        "fold", "fuel_economy", "neighbours.fuel_economy as nearest"
    )
    results = _average_metric_over_folds(
        targets_df, list(range(1, max_neighbours + 1, 2)), squared_error
    )
    best_k = min(results, key=lambda k: results[k][1] or 0, default=None)
    rows = [(k, row_count, mse, k == best_k) for k, (row_count, mse) in results.items()]
    return create_local_dataframe(
        spark, rows, "k int, used_rows bigint, mse double, is_best boolean"
    )


def nearest_neighbour_random_search(
    spark: SparkSession, data_dir: str, trials: int = 25
) -> DataFrame:
    """Run a random search over k and distance metric, scored by five-fold body type accuracy.

    The neighbour search runs once per metric, for its largest k, and is reused across its trials.
    """
    sampled_params = random.Random(0).sample(KNN_PARAM_GRID, trials)
    points = as_points(read_labelled_listings(spark, data_dir))
    points = apart_by_fold(points.withColumn("fold", expr("pmod(id, 5)")))
    index = NeighbourIndex(
        points, max(k for k, _ in sampled_params), carry=["body_type"]
    )
    is_correct = (
        majority_vote("slice(nearest, 1, k)").eqNullSafe(col("body_type")).cast("int")
    )

    def evaluate_distance_metric(metric: str) -> dict:
        k_values = [k for k, name in sampled_params if name == metric]
        neighbours_df = index.search(points, max(k_values), metric)
        labels_df = neighbours_df.selectExpr(
            "fold", "body_type", "neighbours.body_type as nearest"
        )
        per_k = _average_metric_over_folds(labels_df, k_values, is_correct)
        return {(k, metric): per_k.get(k, (0, 0.0)) for k in k_values}

    metrics = {metric for _, metric in sampled_params}
    results = ChainMap(
        *run_concurrently(
            spark, *[partial(evaluate_distance_metric, metric) for metric in metrics]
        )
    )
    best_params = max(sampled_params, key=lambda params: results[params][1])
    rows = []
    for trial, params in enumerate(sampled_params, 1):
        row_count, accuracy = results[params]
        rows.append((trial, row_count, *params, accuracy, params == best_params))
    schema = "trial int, used_rows bigint, k int, metric string, accuracy double, is_best boolean"
    return create_local_dataframe(spark, rows, schema)
