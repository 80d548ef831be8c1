"""Means and scatter matrices: sufficient statistics for OLS, PCA and Gaussian classifiers."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from riskloom.functions.expressions import as_column, vector
from riskloom.runtime.blocks import summarise

MAX_GROUPS = 10_000
SINGULARITY_TOLERANCE = 1e-11


class Moments(NamedTuple):
    """Row count, mean vector and scatter matrix (the sum of outer products of centred rows)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        return Moments(*merge_moments(self, other))

    def mapped(self, matrix: np.ndarray) -> "Moments":
        """Return the moments after the linear transformation ``matrix @ row``."""
        return Moments(self.count, matrix @ self.mean, matrix @ self.scatter @ matrix.T)

    def least_squares(self) -> tuple[np.ndarray, float]:
        """Regress the last column on the others and return the coefficients and intercept.

        Constant columns get a coefficient of 0.
        """
        correlation, scale = _scale_to_unit_diagonal(self.scatter[:-1, :-1])
        inverse = np.linalg.pinv(correlation, SINGULARITY_TOLERANCE, hermitian=True)
        coefficients = inverse @ (self.scatter[:-1, -1] / scale) / scale
        return coefficients, float(self.mean[-1] - coefficients @ self.mean[:-1])


def is_singular(scatter: np.ndarray) -> bool:
    """Return whether the columns are linearly dependent, regardless of their scale."""
    return bool(
        (
            np.linalg.eigvalsh(_scale_to_unit_diagonal(scatter)[0])
            < SINGULARITY_TOLERANCE
        ).any()
    )


def _scale_to_unit_diagonal(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.sqrt(np.where(scatter.diagonal() > 0, scatter.diagonal(), 1))
    return scatter / np.outer(scale, scale), scale


def moments_by_key(x: np.ndarray, keys: np.ndarray) -> dict:
    """Compute a plain (count, mean, scatter) tuple for each key in a block of rows."""
    moments = {}
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    for key_index, key in enumerate(unique_keys.tolist()):
        rows = x[key_indices == key_index]
        # Shift by the first row so that a constant column's scatter is exactly zero.
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        moments[key] = len(rows), mean, (rows - mean).T @ (rows - mean)
    return moments


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two moment tuples, avoiding the catastrophic cancellation of raw sums of squares."""
    (m, left_mean, left_scatter), (n, right_mean, right_scatter) = left, right
    delta = right_mean - left_mean
    between_scatter = np.outer(delta, delta) * (m * n / (m + n))
    return (
        m + n,
        left_mean + delta * (n / (m + n)),
        left_scatter + right_scatter + between_scatter,
    )


def merge_by_key(left: dict, right: dict) -> dict:
    merged = (
        left
        | right
        | {key: merge_moments(left[key], right[key]) for key in left.keys() & right}
    )
    if len(merged) > MAX_GROUPS:
        raise ValueError(f"moments are kept for at most {MAX_GROUPS} groups")
    return merged


def grouped_moments(
    df: DataFrame, features: Column, by: Column | str
) -> dict[object, Moments]:
    """Compute the moments of a null-free array column per non-null ``by`` value, sorted by key."""
    features_df = df.select(features.alias("x"), as_column(by).alias("key")).filter(
        "key is not null"
    )
    moments = summarise(
        features_df,
        lambda block: moments_by_key(block["x"], block["key"]),
        merge_by_key,
        {},
    )
    return {key: Moments(*moments[key]) for key in sorted(moments)}


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of null-free columns, returning zeros for an empty DataFrame."""
    empty_moments = Moments(
        0, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    )
    return grouped_moments(df, vector(columns), lit(0)).get(0, empty_moments)
