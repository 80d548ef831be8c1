"""Distance metrics for feature vectors."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Metric(NamedTuple):
    """A distance metric. ``length`` computes the exact norm of each row of differences. ``table``
    quickly computes pairwise distances between two small matrices, raised to ``power`` and subject
    to rounding error."""

    length: Callable[[np.ndarray], np.ndarray]
    table: Callable[[np.ndarray, np.ndarray], np.ndarray]
    power: int


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product.

    Centre the rows first to avoid losing precision.
    """
    distances = a @ (-2 * b.T)
    distances += np.einsum("ij,ij->i", a, a)[:, None]
    distances += np.einsum("ij,ij->i", b, b)
    return np.maximum(distances, 0, out=distances)


def make_pairwise_distance(map_fn: np.ufunc, reduce_fn: np.ufunc) -> Callable:
    def compute_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        distances, buffer = np.zeros((2, len(a), len(b)))
        for left, right in zip(a.T, np.ascontiguousarray(b.T)):
            reduce_fn(
                distances,
                map_fn(np.subtract(left[:, None], right, out=buffer), out=buffer),
                out=distances,
            )
        return distances

    return compute_distances


def _nan_euclidean_norm(differences: np.ndarray) -> np.ndarray:
    shared_count = np.maximum((~np.isnan(differences)).sum(axis=1), 1)
    return np.sqrt(
        differences.shape[1] / shared_count * np.nansum(differences**2, axis=1)
    )


def _nan_squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    observed_a = 1.0 - np.isnan(a)
    observed_b = 1.0 - np.isnan(b)
    a = np.where(observed_a, a, 0)
    b = np.where(observed_b, b, 0)
    sum_squares = (
        np.hstack([a * a, observed_a, -2 * a]) @ np.hstack([observed_b, b * b, b]).T
    )
    overlap = observed_a @ observed_b.T / a.shape[1]
    return np.divide(
        sum_squares.clip(0),
        overlap,
        out=np.full_like(overlap, np.inf),
        where=overlap > 0,
    )


METRICS = {
    "euclidean": Metric(lambda d: np.sqrt((d * d).sum(axis=1)), squared_distances, 2),
    "manhattan": Metric(
        lambda d: np.abs(d).sum(axis=1), make_pairwise_distance(np.abs, np.add), 1
    ),
    "chebyshev": Metric(
        lambda d: np.abs(d).max(axis=1), make_pairwise_distance(np.abs, np.maximum), 1
    ),
    # Euclidean distance over the coordinates observed in both rows, rescaled to all dimensions.
    "shared_euclidean": Metric(_nan_euclidean_norm, _nan_squared_distances, 2),
}
