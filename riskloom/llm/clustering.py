"""Exact k-means on integer vectors, with distances computed from bit-plane popcounts.

All arithmetic is on integers, so results are identical across partitionings and machines. Vectors
are cached as bit planes and never shuffled; each iteration collects one sum per centroid.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
)

from riskloom.llm.bit_planes import (
    component_sums,
    dot_products,
    squared_distances,
    to_planes,
)
from riskloom.llm.frames import with_outputs
from riskloom.runtime.blocks import Block, RowBlocks, to_numpy


@dataclass
class Centroids:
    """Fitted centroids (one row of ``components`` per cluster) with cluster sizes and inertias.

    ``low`` and ``high`` bound every component of the quantized training vectors, in units of
    1 / ``scale``.
    """

    components: np.ndarray
    sizes: list[int]
    inertias: list[int]
    low: int
    high: int
    scale: int = 1


def fit_centroids(
    df: DataFrame,
    k: int,
    rounds: int,
    start_order: Column,
    vector_col: str = "vector",
    scale: int = 1,
) -> Centroids:
    """Run up to ``rounds`` Lloyd iterations, seeded with the first ``k`` rows by ``start_order``.

    ``vector_col`` must hold equal-length arrays of finite values, which are quantized as
    ``floor(scale * x)``. Each vector is assigned to the nearest centroid, with ties going to the
    lowest index. Each centroid is updated to the floor of its cluster's mean, or left unchanged if
    the cluster is empty. Duplicate rows count individually.

    ``start_order`` sorts nulls last, with ties going to the smaller vector. With fewer than ``k``
    rows there is one centroid per row, so empty input gives none. Raises ValueError if distances
    could overflow 64-bit integers.
    """
    vectors_df = df.select(col(vector_col).alias("x"), start_order.alias("order"))
    seed_rows = vectors_df.orderBy(asc_nulls_last("order"), "x").take(k)
    if not seed_rows:
        return Centroids(np.empty((0, 0), np.int64), [], [], 0, 0, scale)
    bounds = vectors_df.select(F.min(array_min("x")), F.max(array_max("x"))).first()
    low, high = (math.floor(scale * bound) for bound in bounds)
    n_dims = len(seed_rows[0].x)
    bit_depth = _bit_depth(low, high, n_dims)
    centroids = _quantize(np.array([row.x for row in seed_rows]), scale) - low

    def encode_block(block: Block) -> Block:
        return _pack_block(_quantize(block["x"], scale) - low, bit_depth)

    with RowBlocks(vectors_df.select("x"), encode_block) as blocks:
        for iteration in range(rounds + 1):
            sizes, sums, inertias = blocks.summarise(
                lambda block: _compute_cluster_totals(block, centroids)
            )
            new_centroids = centroids.copy()
            new_centroids[sizes > 0] = (
                sums[sizes > 0, :n_dims] // sizes[sizes > 0, None]
            )
            if iteration == rounds or (new_centroids == centroids).all():
                break
            centroids = new_centroids
    return Centroids(
        centroids + low, sizes.tolist(), inertias.tolist(), low, high, scale
    )


def assign_clusters(
    df: DataFrame, centroids: Centroids, vector_col: str = "vector"
) -> DataFrame:
    """Add each row's nearest ``cluster`` (lowest index on ties) and its squared ``distance``.

    Existing columns with these names are overwritten, and all others are preserved. Both outputs
    are null if there are no centroids.
    """
    schema = "struct<cluster: int, distance: long>"
    if not centroids.sizes:
        return with_outputs(df, lit(None).cast(schema))

    @arrow_udf(schema)
    def predict_cluster(batch: pa.Array) -> pa.Array:
        x = _quantize(to_numpy(batch), centroids.scale)
        low = int(x.min(initial=centroids.low))
        high = int(x.max(initial=centroids.high))
        block = _pack_block(x - low, _bit_depth(low, high, x.shape[1]))
        labels, distances = _find_nearest_centroids(block, centroids.components - low)
        fields = [labels.astype(np.int32), distances]
        return pa.StructArray.from_arrays(fields, ["cluster", "distance"])

    return with_outputs(df, predict_cluster(vector_col))


def _quantize(x: np.ndarray, scale: int) -> np.ndarray:
    if scale * float(np.abs(x).max(initial=0)) >= 1 << 63:
        raise ValueError(f"components times {scale} do not fit 64-bit integers")
    if x.dtype.kind == "i":
        return x.astype(np.int64) * scale
    return np.floor(x.astype(float) * scale).astype(np.int64)


def _bit_depth(low: int, high: int, n_dims: int) -> int:
    if 2 * n_dims * (high - low) ** 2 >= 1 << 63:
        raise ValueError(
            f"components from {low} to {high} are too far apart for exact distances"
        )
    return max((high - low).bit_length(), 1)


def _pack_block(x: np.ndarray, bit_depth: int) -> Block:
    planes = to_planes(x, bit_depth)
    return {"planes": planes, "norms": dot_products(planes, planes)}


def _find_nearest_centroids(
    block: Block, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    planes = block["planes"]
    distances = squared_distances(
        planes, block["norms"], to_planes(centroids, len(planes))
    )
    return distances.argmin(axis=0), distances.min(axis=0)


def _compute_cluster_totals(block: Block, centroids: np.ndarray) -> list[np.ndarray]:
    """Return each cluster's size, vector sum and inertia as Python integers to avoid overflow."""
    labels, distances = _find_nearest_centroids(block, centroids)
    members = [
        np.flatnonzero(labels == cluster_id) for cluster_id in range(len(centroids))
    ]
    return [
        np.array([len(rows) for rows in members], object),
        np.array(
            [component_sums(block["planes"][..., rows]) for rows in members]
        ).astype(object),
        np.array([sum(distances[rows].tolist()) for rows in members], object),
    ]
