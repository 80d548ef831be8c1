"""Eigenvectors of a symmetric matrix by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of the shifted matrix is +1 on the eigenspace above the shift and -1 on the one
below, which gives a projector onto each. The matrix is split along these subspaces recursively
until every block is diagonal. Only matrix products and QR factorisations are used.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps
MAX_HALLEY_ITERATIONS = 20

# Shifts to try after the median, in standard deviations of the eigenvalues from their mean.
FALLBACK_SHIFTS = (0.0, 0.0137, -0.0291, 0.173, -0.311)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest orthogonal matrix, using QR-based dynamically weighted Halley (QDWH).

    ``sigma_min`` is a lower bound on the singular values. The weights drive it to 1 in six steps.
    """
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    sigma_min = EPSILON
    for _ in range(MAX_HALLEY_ITERATIONS):
        gamma = np.cbrt(4 * (1 - sigma_min**2) / sigma_min**4)
        sqrt_term = np.sqrt(1 + gamma)
        a = (
            sqrt_term
            + np.sqrt(
                8 - 4 * gamma + 8 * (2 - sigma_min**2) / (sigma_min**2 * sqrt_term)
            )
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x_prev = x
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        sigma_min = min(
            sigma_min * (a + b * sigma_min**2) / (1 + c * sigma_min**2), 1.0
        )
        if 1 - sigma_min < 10 * EPSILON and np.linalg.norm(x - x_prev) < np.cbrt(
            4 * EPSILON
        ):
            break
    return x


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and the corresponding unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    tolerance = 8 * np.sqrt(len(matrix)) * EPSILON * np.linalg.norm(matrix)
    stack, pairs = [(matrix, np.eye(len(matrix)))], []
    while stack:
        block, basis = stack.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            pairs += zip(block.diagonal(), basis.T)
        else:
            stack += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in _split_spectrum(block, tolerance)
            ]
    values, vectors = map(np.array, zip(*sorted(pairs, key=lambda pair: -pair[0])))
    largest_entries = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)]
    return values, vectors * np.sign(largest_entries)[:, None]


def _split_spectrum(
    matrix: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of two invariant subspaces.

    Tries several shifts, since one that coincides with an eigenvalue may fail.
    """
    identity = np.eye(len(matrix))
    centred = matrix - matrix.diagonal().mean() * identity
    for shift in _candidate_shifts(centred):
        sign = polar_factor(centred - shift * identity)
        projector = ((sign + sign.T) / 2 + identity) / 2
        if not 0 < (rank := round(projector.trace())) < len(matrix):
            continue
        basis = np.random.default_rng(rank).standard_normal(matrix.shape)
        for _ in range(3):
            basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
        upper_basis = basis[:, :rank]
        lower_basis = basis[:, rank:]
        if np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tolerance:
            return upper_basis, lower_basis
    raise ArithmeticError("no shift divides the spectrum")


def _candidate_shifts(centred: np.ndarray) -> Iterator[float]:
    yield np.median(centred.diagonal())
    std_dev = np.linalg.norm(centred) / np.sqrt(len(centred))
    yield from (z_score * std_dev for z_score in FALLBACK_SHIFTS)
