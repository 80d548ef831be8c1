import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import jobs
from riskloom.llm.bit_planes import (
    component_sums,
    dot_products,
    squared_distances,
    to_planes,
)
from riskloom.llm.clustering import assign_clusters, fit_centroids
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_records,
    add_conflicting_columns,
    write_embeddings,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clustering(rows: list[tuple]) -> list[dict]:
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    x = np.array([vector for _, vector in quantized_rows])
    seed_rows = sorted(quantized_rows, key=lambda row: (sha256(f"3:{row[0]}"), row[1]))[
        :8
    ]
    centroids = np.array([vector for _, vector in seed_rows])
    for iteration in range(11):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        labels, min_distances = distances.argmin(axis=1), distances.min(axis=1)
        for cluster in set(labels) if iteration < 10 else ():
            centroids[cluster] = (
                x[labels == cluster].sum(axis=0) // (labels == cluster).sum()
            )
    return [
        {
            "vec_id": vec_id,
            "cluster": cluster,
            "distance": distance,
            "cluster_inertia": min_distances[labels == cluster].sum(),
            "inertia": min_distances.sum(),
            "centroid_sha256": sha256(",".join(map(str, centroids[cluster]))),
        }
        for (vec_id, _), cluster, distance in sorted(
            zip(quantized_rows, labels, min_distances)
        )
    ]


def test_embedding_clusters_match_brute_force(spark, tables):
    table = pq.read_table(f"{tables.folder}/embeddings.parquet").to_pydict()
    expected = reference_clustering(list(zip(table["vec_id"], table["embedding"])))
    assert (
        collect_sorted_records(jobs.embedding_clusters(spark, tables.folder), "vec_id")
        == expected
    )


def test_drops_invalid_vectors_and_assigns_ties_to_first_centroid(spark, tmp_path):
    valid = (np.random.default_rng(0).integers(-4000, 4000, (5, 64)) / 64).tolist()
    rows = [(vec_id, valid[vec_id % 5]) for vec_id in range(40)] + [(3, valid[3])]
    invalid = [None, [], valid[0][:63], valid[0] + [1.0]]
    invalid += [
        [value, *valid[0][1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += list(enumerate(invalid, 100))
    actual = collect_sorted_records(
        jobs.embedding_clusters(spark, write_embeddings(tmp_path, rows)), "vec_id"
    )
    assert len(actual) == 41 and actual == reference_clustering(rows)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_vectors_than_centroids(spark, tmp_path, count):
    rows = [(vec_id, [vec_id / 8] * 64) for vec_id in range(count)]
    actual = collect_sorted_records(
        jobs.embedding_clusters(spark, write_embeddings(tmp_path, rows)), "vec_id"
    )
    assert actual == (reference_clustering(rows) if rows else [])


def test_assign_clusters_preserves_columns_and_handles_out_of_range_vectors(spark):
    table = pa.table(
        {"id": [1, None, 3, 4], "vector": [[0, 0], [1, 0], [9, 9], [10, 8]]}
    )
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(table), "x", "order", "cluster", "distance"
    )
    centroids = fit_centroids(vectors_df, 2, 5, col("id"))
    assert centroids.components.tolist() == [[0, 0], [9, 8]] and centroids.inertias == [
        1,
        2,
    ]
    assert_conflicting_columns_preserved(
        collect_sorted_records(assign_clusters(vectors_df, centroids), "id")
    )
    outlier_df = spark.createDataFrame(pa.table({"vector": [[-1000, 3]]}))
    assert assign_clusters(outlier_df, centroids).first()[1:] == (0, 1_000_009)


def test_fit_centroids_raises_on_distance_overflow(spark):
    vectors_df = spark.createDataFrame(pa.table({"vector": [[0], [1 << 40]]}))
    with pytest.raises(ValueError, match="too far apart"):
        fit_centroids(vectors_df, 2, 1, lit(0))


@pytest.mark.parametrize("width, depth", [(64, 11), (3, 1), (150, 24)])
def test_popcounts_give_exact_distances_and_sums(width, depth):
    x = np.random.default_rng(depth).integers(0, 1 << depth, (50, width))
    planes = to_planes(x, depth)
    assert (
        planes.shape == (depth, math.ceil(width / 64), 50) and planes.dtype == np.uint64
    )
    distances = squared_distances(planes, dot_products(planes, planes), planes[..., :4])
    assert (distances == ((x[:4, None] - x) ** 2).sum(axis=2)).all()
    assert (component_sums(planes)[:width] == x.sum(axis=0)).all()
