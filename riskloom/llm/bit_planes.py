"""Bit-plane encoding of integer vectors, with exact dot products from weighted popcounts.

Plane ``i`` packs bit ``i`` of 64 components in one word, so 64 components of 11 bits take 88 bytes.
Plane arrays are indexed by (plane, word, vector).
"""

import numpy as np


def to_planes(vectors: np.ndarray, bit_depth: int) -> np.ndarray:
    """Encode rows of non-negative integers as ``bit_depth`` bit planes."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % 64)])
    padded = padded.astype(np.min_scalar_type((1 << bit_depth) - 1))
    planes = [
        np.packbits(padded >> plane & 1 > 0, 1, "little") for plane in range(bit_depth)
    ]
    return np.ascontiguousarray(np.array(planes).view(np.uint64).transpose(0, 2, 1))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products of corresponding vectors. Either side may be a single vector."""
    weights, total = 1 << np.arange(len(left)), 0
    for plane, bits in enumerate(right):
        popcounts = np.bitwise_count(left & bits)
        total = total + (np.einsum("p,pwv->v", weights, popcounts) << plane)
    return total


def squared_distances(
    planes: np.ndarray, norms: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances with shape (n_centroids, n_vectors).

    ``norms`` holds the squared L2 norm of each vector.
    """
    centroid_planes = np.split(centroids, centroids.shape[2], axis=2)
    return np.array(
        [
            norms + dot_products(c, c) - 2 * dot_products(planes, c)
            for c in centroid_planes
        ]
    )


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Return the element-wise sum of the vectors, zero-padded to a multiple of 64 components."""
    bit_depth, n_words, n_vectors = planes.shape
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), bitorder="little")
    bit_counts = bits.reshape(bit_depth, n_words, n_vectors, 64).sum(
        axis=2, dtype=np.int32
    )
    return (1 << np.arange(bit_depth)) @ bit_counts.reshape(bit_depth, -1)
