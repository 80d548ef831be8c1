"""Compare clustering models that store their clusters in a table with brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from riskloom.models.ward import fit_hierarchy
from riskloom.runtime.blocks import to_arrow
from tests import textbook


def create_features_df(spark, x: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(x)) - 9, "features": to_arrow(x)})
    )


@pytest.mark.parametrize("count, width", [(2000, 2), (500, 8)])
def test_ward_with_small_cells_matches_brute_force(spark, count, width):
    x = np.random.default_rng(0).standard_t(4, (count, width))
    sizes = np.where(np.arange(count) == 5, count // 2, 1)
    df = create_features_df(spark, np.vstack([x, x[[5] * (sizes[5] - 1)]]))
    hierarchy = fit_hierarchy(df, cell_clusters=300)
    assert len(hierarchy.rounds) > 1 and len(hierarchy.last_merges(count)) == count - 1
    actual = hierarchy.cut(df, few=3, some=12, many=400).orderBy("id").toPandas()
    for column, num_clusters in (("few", 3), ("some", 12), ("many", 400)):
        assert sorted(set(actual[column])) == list(range(num_clusters))
        assert (
            len(
                set(
                    zip(
                        actual[column], textbook.ward_clustering(x, sizes, num_clusters)
                    )
                )
            )
            == num_clusters
        )
        assert set(actual[column][count:]) == {actual[column][5]}


def test_identical_rows_form_one_cluster_regardless_of_requested_count(spark):
    df = create_features_df(spark, np.ones((5, 2)))
    assert [row.cluster for row in fit_hierarchy(df).cut(df, cluster=3).collect()] == [
        0
    ] * 5


def assert_converged(x: np.ndarray, clusters) -> None:
    centroids = np.stack(clusters.features)
    labels = textbook.squared_distances(x, centroids).argmin(axis=1)
    assert list(np.bincount(labels)) == list(clusters.members)
    assert_allclose(
        centroids,
        [x[labels == n].mean(axis=0) for n in range(len(centroids))],
        atol=1e-9,
    )


def reference_lloyd(
    x: np.ndarray, centroids: np.ndarray, tolerance: float
) -> np.ndarray:
    prev_labels, prev_inertia = None, np.inf
    while True:
        distances = textbook.squared_distances(x, centroids)
        labels, inertia = distances.argmin(axis=1), distances.min(axis=1).sum()
        centroids = np.array(
            [x[labels == n].mean(axis=0) for n in range(len(centroids))]
        )
        if (
            np.array_equal(labels, prev_labels)
            or tolerance
            and inertia >= (1 - tolerance) * prev_inertia
        ):
            return centroids
        prev_labels, prev_inertia = labels, inertia


def create_grouped_inputs(
    spark, x: np.ndarray, memberships: np.ndarray, initial_centroids: list[np.ndarray]
):
    point_data = {
        "id": np.arange(len(x)),
        "features": to_arrow(x),
        "groups": to_arrow(memberships),
    }
    group_ids = np.arange(len(initial_centroids), dtype=np.int32).repeat(
        [len(centroids) for centroids in initial_centroids]
    )
    centroid_features = to_arrow(np.vstack(initial_centroids))
    centroid_data = {
        "group": group_ids,
        "members": np.zeros(len(group_ids), np.int64),
        "features": centroid_features,
    }
    return spark.createDataFrame(pa.table(point_data)), spark.createDataFrame(
        pa.table(centroid_data)
    )
