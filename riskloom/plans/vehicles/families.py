"""Ward hierarchical clustering of vehicles by curb weight and horsepower."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.ward import fit_hierarchy
from riskloom.plans.vehicles.listings import as_points, read_listings
from riskloom.runtime.workspace import create_local_dataframe

__all__ = ["ward_clusters", "ward_merge_heights"]


def _read_weight_power_points(spark: SparkSession, data_dir: str) -> DataFrame:
    feature_columns = ["curb_weight", "horsepower"]
    return as_points(read_listings(spark, data_dir, feature_columns), feature_columns)


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles by weight and power, cutting the dendrogram at 12 branches and 3 clusters."""
    points = _read_weight_power_points(spark, data_dir)
    hierarchy = fit_hierarchy(points)
    if hierarchy is None:
        return points.selectExpr(
            "listing_id", "int(null) as branch", "int(null) as cluster"
        )
    return hierarchy.cut(points, branch=12, cluster=3).select(
        "listing_id", "branch", "cluster"
    )


def ward_merge_heights(
    spark: SparkSession, data_dir: str, branches: int = 12
) -> DataFrame:
    """Return the heights of the dendrogram's final merges. A jump in height suggests where to cut."""
    hierarchy = fit_hierarchy(_read_weight_power_points(spark, data_dir))
    last_merges = hierarchy.last_merges(branches - 1) if hierarchy else []
    rows = [
        (num_clusters, cost) for num_clusters, (_, _, cost) in enumerate(last_merges, 1)
    ]
    merges_df = create_local_dataframe(
        spark, rows, "clusters_left int, added_squares double"
    )
    return merges_df.selectExpr("*", "sqrt(2 * added_squares) as height")
