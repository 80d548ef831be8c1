"""PCA whitening: project embeddings so that their leading components have identity covariance.

Spark aggregates the centred covariance matrix in one pass. Its size is the vector dimension
squared, regardless of row count, so it is decomposed once and the projection is broadcast.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, size, struct

from riskloom.llm.spectral import EPSILON, eigenpairs
from riskloom.llm.vectors import is_finite
from riskloom.operators.moments import Moments, grouped_moments
from riskloom.runtime.blocks import apply_to_matrix

# Components below this fraction of the total variance are rounding error, or would be dominated
# by it after whitening.
MIN_VARIANCE_RATIO = 1e5 * EPSILON


@dataclass
class WhiteningModel:
    """The ``mean`` of ``count`` vectors, their unit principal ``axes`` and the variance along each.

    Variances are population variances (divided by ``count``). ``total_variance`` includes the
    discarded components.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1)


def filter_valid_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Keep rows with a finite, non-empty vector of the most common length (longest on ties)."""
    finite_df = df.filter(is_finite(column))
    length = size(column).alias("length")
    length_counts = finite_df.select(length).groupBy("length").count()
    modal_length = length_counts.select(
        F.max(struct("count", "length"))["length"]
    ).first()[0]
    return finite_df.filter(size(column) == (modal_length or 0))


def fit_whitening(
    vectors: DataFrame, components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on all rows, including duplicates.

    The input must have passed ``filter_valid_vectors``. Zero-variance directions cannot be
    whitened, so the model may have fewer ``components`` than requested, and has none for empty
    input or identical vectors. Components with equal variance get an arbitrary orthonormal basis.
    """
    if (moments := _compute_moments(vectors, column)) is None:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    covariance = moments.scatter / moments.count
    variances, axes = eigenpairs(covariance)
    total = float(covariance.trace())
    rank = min(components, int((variances > MIN_VARIANCE_RATIO * total).sum()))
    return WhiteningModel(
        moments.count, moments.mean, axes[:rank], variances[:rank], total
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` array column, leaving other columns unchanged."""
    if not len(model.axes):
        return vectors.withColumn("whitened", array().cast("array<double>"))
    scaled_axes = model.axes / np.sqrt(model.variances)[:, None]
    projection_bc = vectors.sparkSession.sparkContext.broadcast(
        (model.mean, scaled_axes)
    )

    def project(x: np.ndarray) -> np.ndarray:
        mean, axes = projection_bc.value
        return np.einsum("ij,kj->ik", x - mean, axes)

    return vectors.withColumn(
        "whitened", apply_to_matrix(project, column, "array<double>")
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    if (moments := _compute_moments(whitened, "whitened")) is None:
        return 0.0
    covariance = moments.scatter / moments.count
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _compute_moments(vectors: DataFrame, column: str) -> Moments | None:
    return grouped_moments(vectors, col(column).cast("array<double>"), lit(0)).get(0)
