import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.testing import assert_allclose

from riskloom.models.sparse_components import fit_sparse_components
from riskloom.runtime.blocks import to_numpy
from tests.support import report


def assert_principal_components(
    x: np.ndarray, loadings: np.ndarray, variances: np.ndarray, num_components: int
):
    centred = x - x.mean(axis=0)
    eigenvalues = np.linalg.eigvalsh(centred @ centred.T / (len(x) - 1))[::-1]
    assert_allclose(
        variances, eigenvalues[eigenvalues > 1e-9][:num_components], rtol=0.005
    )
    assert_allclose(loadings @ loadings.T, np.eye(len(loadings)), atol=1e-8)
    assert_allclose(
        np.cov(loadings @ centred.T), np.diag(variances), rtol=1e-8, atol=1e-8
    )
    assert (loadings.max(axis=1) >= -loadings.min(axis=1) - 1e-12).all()


def fit_components(spark, x: np.ndarray, num_components: int):
    row_idx, col_idx = np.nonzero(x)
    table = pa.table(
        {
            "id": row_idx,
            "term": np.char.zfill(col_idx.astype(str), 5),
            "value": x[x != 0],
        }
    )
    model = fit_sparse_components(
        spark.createDataFrame(table), ["id"], len(x), num_components
    )
    return (
        to_numpy(model.loadings.toArrow().sort_by("term")["vector"]).T,
        model.variances,
    )


def test_250_components_of_5000_columns_match_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.poisson(6 / np.arange(3, 5003) ** 0.9, (1500, 5000)) * 1.0
    x[rng.integers(0, len(x), 5000), np.arange(5000)] += 1
    assert_principal_components(x, *fit_components(spark, x, 250), 250)


def test_components_are_capped_at_rank_and_exclude_constant_columns(spark):
    x = np.random.default_rng(0).poisson(2.0, (6, 40))[[0, 1, 2, 3, 4, 5, 5, 5]] * 1.0
    x[:, 0] = 7
    loadings, variances = fit_components(spark, x, 10)
    assert loadings.shape == (5, 39)
    assert_principal_components(x[:, 1:], loadings, variances, 10)
