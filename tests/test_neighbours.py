"""Compare the neighbour join with brute force, using small cells to force cross-cell searches."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import cells
from riskloom.operators.impute import impute_iteratively, compute_knn_imputations
from riskloom.operators.outliers import compute_local_outlier_factors
from tests import textbook


def generate_grid_points(num_rows: int = 900) -> np.ndarray:
    """Generate points with many tied distances, one-third duplicates and a single outlier."""
    x = np.random.default_rng(0).integers(-6, 6, (num_rows, 3)) * 1.0
    x[::3], x[1] = 2, 1e4
    return x


def create_features_df(spark, x: np.ndarray, **columns):
    features = pa.array(x.tolist(), from_pandas=True)
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(x)), "features": features, **columns})
    )


def collect_neighbour_ids(neighbours_df) -> list[list[int]]:
    return [
        row[0] for row in neighbours_df.orderBy("id").select("neighbours.id").collect()
    ]


def test_knn_imputation_with_incomplete_donors_matches_brute_force(spark):
    x = generate_grid_points()
    x[np.random.default_rng(1).random(x.shape) < 0.2] = np.nan
    df = create_features_df(spark, x).selectExpr(
        "id", *[f"features[{i}] as {name}" for i, name in enumerate("abc")]
    )
    imputations = compute_knn_imputations(df, "id", list("abc")).collect()
    assert len(imputations) == np.isnan(x).sum()
    for row_id, col_name, donors, imputed_value in imputations:
        column = x[:, "abc".index(col_name)]
        assert donors == list(
            textbook.nearest(x[row_id], x, ~np.isnan(column), 3, "shared_euclidean")[0]
        )
        assert imputed_value == pytest.approx(
            np.nanmean(column[donors] if donors else column)
        )


def test_imputation_leaves_all_null_column_null(spark):
    rows = [(1, 1.0, 2.0, None), (2, 2.0, 4.0, None), (3, 3.0, None, None)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    imputed_row = impute_iteratively(df, list("abc")).where("id = 3").first()
    assert (imputed_row.b, imputed_row.c) == (pytest.approx(6), None)
    knn_df = (
        compute_knn_imputations(df, "id", list("abc"))
        .where("id = 3")
        .orderBy("measure")
    )
    assert knn_df.collect() == [(3, "b", [2, 1], 3.0), (3, "c", [], None)]


def test_local_outlier_factors(spark):
    x = generate_grid_points(300)
    actual = (
        compute_local_outlier_factors(create_features_df(spark, x))
        .toArrow()
        .sort_by("id")["factor"]
    )
    np.testing.assert_allclose(actual, textbook.local_outlier_factors(x))
    assert compute_local_outlier_factors(
        create_features_df(spark, x[:1])
    ).collect() == [(0, None)]
