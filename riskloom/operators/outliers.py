"""Univariate and multivariate outlier detection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, when

from riskloom.operators.joins import attach
from riskloom.operators.neighbours import nearest_others
from riskloom.operators.quantiles import column_quantiles
from riskloom.operators.scaling import compute_column_stats
from riskloom.runtime.workspace import materialize

FENCE_RULES = ("sigma", "iqr", "wide", "upper")


@dataclass
class Fence:
    """Lower and upper outlier bounds. If ``strict``, values equal to a bound are also outliers."""

    lower: float | None
    upper: float | None
    strict: bool = False

    def side(self, column: str) -> Column:
        """Return -1 for low outliers, 1 for high outliers and 0 otherwise, including for nulls."""
        value = col(column).cast("double")
        is_below = value <= self.lower if self.strict else value < self.lower
        is_above = value >= self.upper if self.strict else value > self.upper
        return when(is_below, -1).when(is_above, 1).otherwise(0)

    def rounded(self, digits: int) -> "Fence":
        if self.lower is None:
            return self
        return Fence(round(self.lower, digits), round(self.upper, digits), self.strict)


def fit_fences(
    df: DataFrame, columns: Sequence[str], rules: Sequence[str] = FENCE_RULES
) -> dict[str, dict[str, Fence]]:
    """Compute outlier bounds for each rule and column.

    'sigma' is the mean plus or minus three standard deviations, 'iqr' extends the quartiles by 1.5
    interquartile ranges, and 'wide' extends the 5th-95th percentile range by its width on each
    side. 'upper' keeps values strictly between the minimum and the upper 'iqr' bound.
    """
    quantiles = column_quantiles(df, columns, [0.05, 0.25, 0.75, 0.95])
    column_stats = (
        compute_column_stats(df, columns) if {"sigma", "upper"} & set(rules) else {}
    )

    def build_fence(rule: str, column: str) -> Fence:
        p5, q1, q3, p95 = quantiles[column]
        if q1 is None:
            return Fence(None, None)
        match rule:
            case "sigma":
                _, _, mean, stddev = column_stats[column]
                return Fence(mean - 3 * stddev, mean + 3 * stddev)
            case "iqr":
                return Fence(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
            case "wide":
                return Fence(p5 - (p95 - p5), p95 + (p95 - p5))
            case "upper":
                return Fence(
                    column_stats[column].low, q3 + 1.5 * (q3 - q1), strict=True
                )
        raise ValueError(f"unknown fence rule {rule!r}")

    return {
        rule: {column: build_fence(rule, column) for column in columns}
        for rule in rules
    }


def drop_outliers(df: DataFrame, fences: Mapping[str, Fence]) -> DataFrame:
    """Drop rows that have an outlier in any of the columns in ``fences``."""
    return reduce(
        lambda acc, column: acc.filter(fences[column].side(column) == 0), fences, df
    )


def compute_local_outlier_factors(points_df: DataFrame, k: int = 20) -> DataFrame:
    """Compute the local outlier ``factor`` for each ``id`` (Breunig et al., 2000).

    The factor is the mean local reachability density of a point's neighbours divided by its own.
    It is close to 1 for inliers and null for a point with no neighbours.
    """
    neighbours_df = materialize(
        nearest_others(points_df.select("id", "features"), k).drop("features")
    )
    edges_df = neighbours_df.selectExpr(
        "id", "inline_outer(neighbours) as (distance, neighbour)"
    )
    k_distances_df = neighbours_df.selectExpr(
        "id as neighbour", "array_max(neighbours.distance) as radius"
    )
    edges_by_point = attach(edges_df, k_distances_df, "neighbour").groupBy(
        col("id").alias("neighbour")
    )
    densities_df = edges_by_point.agg(
        expr("1 / (avg(greatest(distance, radius)) + 1e-10) as density")
    )
    neighbour_density_df = (
        attach(edges_df, densities_df, "neighbour")
        .groupBy("id")
        .agg(avg("density").alias("mean"))
    )
    point_density_df = densities_df.withColumnRenamed("neighbour", "id")
    return neighbour_density_df.join(point_density_df, "id").selectExpr(
        "id", "mean / density as factor"
    )
