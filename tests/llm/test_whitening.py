import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import jobs
from riskloom.llm.spectral import eigenpairs, polar_factor
from riskloom.llm.whitening import (
    filter_valid_vectors,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_records,
    add_conflicting_columns,
    write_embeddings,
)

SPECTRA = {
    "spread": np.linspace(1, 9, 64),
    "graded": np.logspace(0, -14, 40),
    "repeated": np.repeat([5.0, 2.0, 2.0 + 1e-13, 0.0], 8),
    "one apart": np.append(np.ones(30), 1e6),
    "even steps": np.array([1.0, 2.0, 3.0]),
    "equal": np.full(6, 3.0),
    "zero": np.zeros(4),
    "single": np.array([2.0]),
}


def assert_whitened_like_numpy(actual, ids, vectors, components):
    x = (
        np.floor(64 * np.array(vectors, float)).astype(np.int64)[np.argsort(ids)]
        + 1_000_000
    )
    n, centred = len(x), x - x.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    variance_ratios = variances[::-1] / variances.sum()
    top_k = slice(-1, -components - 1, -1)
    expected = centred @ eigenvectors[:, top_k] / np.sqrt(variances[top_k])

    actual = actual.toPandas().sort_values(["component", "vec_id"])
    matrices = {
        name: actual[name].to_numpy().reshape(components, n).T for name in actual
    }
    assert (matrices["component"] == np.arange(1, components + 1)).all() and (
        actual.n == n
    ).all()
    assert (matrices["deviation"].T == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    signs = np.sign((matrices["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(matrices["whitened"] * signs, expected, atol=1e-7)
    np.testing.assert_allclose(
        matrices["explained"][0], variance_ratios[:components], rtol=1e-9
    )
    assert (
        actual.identity_error.nunique() == 1 and 0 <= actual.identity_error.max() < 1e-9
    )


def test_whitened_embeddings_match_numpy(spark, tables):
    table = pq.read_table(f"{tables.folder}/embeddings.parquet").to_pydict()
    actual = jobs.whitened_embeddings(spark, tables.folder)
    assert_whitened_like_numpy(actual, table["vec_id"], table["embedding"], 32)


def test_drops_invalid_vectors_and_zero_variance_components(spark, tmp_path):
    valid = (np.random.default_rng(0).integers(-500, 500, (6, 10)) / 128).tolist()
    rows = [*enumerate(valid), (5, valid[5])]
    invalid = [None, [], valid[0][:9], [1.0] * 100_000]
    invalid += [
        [value, *valid[0][1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    actual = jobs.whitened_embeddings(
        spark, write_embeddings(tmp_path, [*rows, *enumerate(invalid, 9)])
    )
    assert_whitened_like_numpy(actual, *zip(*rows), components=5)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_empty_input_or_identical_vectors_yield_no_components(spark, tmp_path, count):
    data_dir = write_embeddings(
        tmp_path, [(vec_id, [0.5, 0.25]) for vec_id in range(count)]
    )
    assert jobs.whitened_embeddings(spark, data_dir).count() == 0


def test_whitening_preserves_other_columns_and_is_stable_with_large_mean(spark):
    x = np.random.default_rng(1).normal(1e8, [1, 2, 0.01], (300, 3))
    table = pa.table({"id": [None, *range(299)], "embedding": x.tolist()})
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(table), "whitened", "length", "count", "x"
    )
    vectors_df = filter_valid_vectors(vectors_df.repartition(5))
    whitened_df = whiten(vectors_df, fit_whitening(vectors_df, 8))
    assert identity_error(whitened_df) < 1e-6
    rows = collect_sorted_records(whitened_df, "id")
    assert len(rows) == 300 and {len(row["whitened"]) for row in rows} == {3}
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("name", SPECTRA)
def test_divide_and_conquer_reaches_double_precision(name):
    expected = np.sort(SPECTRA[name])[::-1]
    for seed in range(5):
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(len(expected),) * 2)
        )
        matrix = basis * expected @ basis.T
        eigvals, eigvecs = eigenpairs(matrix)
        np.testing.assert_allclose(eigvals, expected, rtol=0, atol=1e-13 * expected[0])
        np.testing.assert_allclose(
            eigvecs @ eigvecs.T, np.eye(len(expected)), atol=1e-13
        )
        np.testing.assert_allclose(
            eigvecs.T * eigvals @ eigvecs, matrix, rtol=0, atol=1e-13 * expected[0]
        )


def test_eigenpairs_handles_shift_equal_to_eigenvalue():
    tridiagonal = np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]])
    assert eigenpairs(tridiagonal)[0] == pytest.approx([2 + 2**0.5, 2, 2 - 2**0.5])


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).normal(size=(20, 20))
    u, _, vt = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), u @ vt, atol=1e-12)
