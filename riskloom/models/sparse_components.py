"""PCA of a wide sparse matrix using block Krylov iteration (Musco and Musco, 2015).

Neither the centred matrix nor its covariance is materialized. Direction vectors are stored in a
DataFrame with one row per matrix column. Each row partition fetches only the vectors it needs and
multiplies by its submatrix and then the transpose; Spark sums the partial products. Centring is
done by subtracting the projected mean. The size of the matrices collected to the driver depends
only on the number of directions, not on the number of rows or columns.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    expr,
    lit,
    pmod,
    xxhash64,
)

from riskloom.functions.draws import hash_to_uniform, splitmix64
from riskloom.models.newton import ConvergenceError
from riskloom.operators.joins import attach
from riskloom.runtime.blocks import (
    Block,
    apply_to_matrix,
    summarise,
    to_arrow,
    to_numpy,
)
from riskloom.runtime.workspace import (
    get_parallelism,
    materialize,
    materialize_and_reset_stats,
)

# Target task sizes: entries per row partition, and matrix columns per partition of the directions.
STRIP_ENTRIES = 200_000
COLUMNS_PER_TASK = 2_000
ENTRIES_PER_BATCH = 2048
ROWS_AT_ONCE = 8192

# Each partition fetches and returns its columns' direction vectors on every iteration. If those
# values outnumber its entries, the target partition size grows, up to this many entries.
MAX_BLOCK_ENTRIES = 1_000_000

# Ratio of block size to requested components. Speeds up convergence of the trailing components.
OVERSAMPLING = 1.3
MAX_KRYLOV_BLOCKS = 30

MIN_VARIANCE = 1e-9


@dataclass
class SparseComponents:
    """Fitted PCA model. ``loadings`` has a ``vector`` of component weights per retained ``term``.

    ``centre`` is the projected mean row, and ``variances`` is in descending order.
    """

    loadings: DataFrame
    centre: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def cumulative_ratios(self) -> np.ndarray:
        return self.variances.cumsum() / (self.total_variance or 1)

    def project(self, entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the centred ``projection`` of each non-empty row. Unknown terms are ignored."""
        centre = self.centre

        def project_partition(partition: pa.Table, directions: pa.Table) -> pa.Table:
            matrix = _SparseBlock(partition, directions, keys, len(centre))
            return matrix.keys.append_column(
                "projection", to_arrow(matrix.projected() - centre)
            )

        schema = f"{entries_df.select(*keys).schema.toDDL()}, projection array<double>"
        return _PartitionedMatrix(entries_df, keys).meet(
            self.loadings, project_partition, schema
        )


def compute_term_stats(entries_df: DataFrame, rows: int) -> DataFrame:
    """Compute each term's ``mean`` and sample ``variance`` (0 if constant) over ``rows`` rows."""
    stats_df = entries_df.groupBy("term").agg(
        expr("count(*) as n"),
        expr("avg(value) as own"),
        expr("var_pop(value) as spread"),
    )
    sum_squares = f"n * (spread + own * own * ({rows} - n) / {rows})"
    return stats_df.selectExpr(
        "term",
        f"own * n / {rows} as mean",
        f"{sum_squares} / {max(rows - 1, 1)} as variance",
    )


def fit_sparse_components(
    entries_df: DataFrame,
    keys: Sequence[str],
    rows: int,
    count: int,
    tolerance: float = 0.03,
) -> SparseComponents:
    """Fit up to ``count`` leading components with non-zero variance to a matrix of ``rows`` rows.

    ``entries_df`` has one ``value`` per ``keys`` and ``term``; missing entries are zero. Constant
    columns are dropped. The components are orthonormal, with uncorrelated projections and exact
    variances. Each is an eigenvector up to a residual of ``tolerance`` times its variance, so the
    relative eigenvalue error is roughly ``tolerance`` squared.
    """
    stats_df = materialize(compute_term_stats(entries_df, rows).filter("variance > 0"))
    num_terms, total_variance = stats_df.selectExpr(
        "count(*)", "coalesce(sum(variance), 0D)"
    ).first()
    empty_array = array().cast("array<double>")
    if not num_terms:
        loadings_df = stats_df.select("term", empty_array.alias("vector"))
        return SparseComponents(loadings_df, np.empty(0), np.empty(0), total_variance)
    num_tasks = math.ceil(num_terms / COLUMNS_PER_TASK)
    width = min(math.ceil(OVERSAMPLING * count) + 8, num_terms)
    matrix = _PartitionedMatrix(entries_df, keys, fetched=num_terms * width)
    subspace = _KrylovSubspace()
    state_df = stats_df.withColumns(
        {"basis": empty_array, "product": _random_directions(width)}
    )
    for _ in range(MAX_KRYLOV_BLOCKS):
        state_df = materialize(
            state_df.select("term", "mean", "basis", "product").repartition(num_tasks)
        )
        next_block = subspace.take_in(state_df)
        variances, coefficients, residuals = subspace.best(count)
        if (
            next_block is None
            or len(variances)
            and (residuals <= tolerance * variances).all()
        ):
            loadings_df, centre = _compute_signed_loadings(state_df, coefficients)
            return SparseComponents(loadings_df, centre, variances, total_variance)
        vector, projected_mean = next_block
        state_df = materialize(
            state_df.select("term", "mean", "basis", vector.alias("vector"))
        )
        products_df = matrix.covariance_times(
            state_df.select("term", "vector"), projected_mean, rows
        )
        state_df = state_df.join(materialize_and_reset_stats(products_df), "term")
        state_df = state_df.withColumn("basis", concat("basis", "vector"))
    raise ConvergenceError(
        f"the components were still moving after {MAX_KRYLOV_BLOCKS} blocks"
    )


def _random_directions(width: int) -> Column:
    """Generate random initial directions, seeded by term and scaled by its standard deviation.

    The scaling reflects that leading components tend to load on high-variance columns.
    """

    @arrow_udf("array<double>")
    def sample_directions(hashes: pa.Array, variances: pa.Array) -> pa.Array:
        seeds = splitmix64(to_numpy(hashes))[:, None] + np.arange(
            width, dtype=np.uint64
        )
        return to_arrow(
            (hash_to_uniform(seeds) - 0.5) * np.sqrt(to_numpy(variances))[:, None]
        )

    return sample_directions(xxhash64("term"), "variance")


class _KrylovSubspace:
    """Tracks the ``gram`` matrix of the current basis and the ``covariance`` projected onto it."""

    def __init__(self):
        self.gram = self.covariance = self.beyond = np.empty((0, 0))

    def take_in(self, state_df: DataFrame) -> tuple[Column, np.ndarray] | None:
        """Update the subspace from ``product``, the covariance times the last ``basis`` block.

        Orthonormalise the product against the basis to get the next block. Return that block as a
        column with its projected mean, or None if there are no new directions.
        """
        basis_size = len(self.gram)
        basis_df = state_df.select("mean", "basis", "product")

        def compute_inner_products(block: Block) -> list:
            basis = block["basis"]
            return [basis.T @ basis[:, basis_size:], basis.T @ block["product"]]

        gram_update, cov_update = summarise(basis_df, compute_inner_products)
        if len(gram_update):
            self.gram = _extend_symmetric_matrix(self.gram, gram_update)
            self.covariance = _extend_symmetric_matrix(self.covariance, cov_update)
        coefficients = np.linalg.solve(self.gram, cov_update)

        def factorise_residual(block: Block) -> tuple:
            residual = block["product"] - block["basis"] @ coefficients
            return np.linalg.qr(residual, "r"), block["mean"] @ residual

        def merge_factors(left: tuple, right: tuple) -> tuple:
            return np.linalg.qr(np.vstack([left[0], right[0]]), "r"), left[1] + right[1]

        self.beyond, projected_mean = summarise(
            basis_df, factorise_residual, merge_factors
        )
        _, singular_values, vt = np.linalg.svd(self.beyond, full_matrices=False)
        is_new = singular_values > 1e-11 * max(
            singular_values[0], np.abs(cov_update).max(initial=0)
        )
        if not is_new.any():
            return None
        normaliser = vt[is_new].T / singular_values[is_new]

        @arrow_udf("array<double>")
        def compute_next_block(basis: pa.Array, product: pa.Array) -> pa.Array:
            return to_arrow(
                (to_numpy(product) - to_numpy(basis) @ coefficients) @ normaliser
            )

        return compute_next_block("basis", "product"), projected_mean @ normaliser

    def best(self, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top variances (Ritz values), their coefficient columns and residual norms."""
        inv_cholesky = np.linalg.inv(np.linalg.cholesky(self.gram))
        variances, eigenvectors = np.linalg.eigh(
            inv_cholesky @ self.covariance @ inv_cholesky.T
        )
        top_idx = np.flatnonzero(variances > MIN_VARIANCE)[::-1][:count]
        coefficients = inv_cholesky.T @ eigenvectors[:, top_idx]
        if not len(top_idx):
            return variances[top_idx], coefficients, variances[top_idx]
        residuals = (
            self.beyond @ coefficients[len(coefficients) - self.beyond.shape[1] :]
        )
        return variances[top_idx], coefficients, np.linalg.norm(residuals, axis=0)


def _extend_symmetric_matrix(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Extend a symmetric matrix by appending ``columns`` and their transpose as rows."""
    return np.block([[matrix, columns[: len(matrix)]], [columns.T]])


def _compute_signed_loadings(
    state_df: DataFrame, coefficients: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the loadings and projected mean, signed so each largest-magnitude entry is positive."""

    def compute_loading_stats(block: Block) -> tuple:
        loadings = block["basis"] @ coefficients
        return loadings.min(axis=0), loadings.max(axis=0), block["mean"] @ loadings

    def merge(left: tuple, right: tuple) -> tuple:
        return (
            np.minimum(left[0], right[0]),
            np.maximum(left[1], right[1]),
            left[2] + right[2],
        )

    minima, maxima, centre = summarise(
        state_df.select("mean", "basis"), compute_loading_stats, merge
    )
    signs = np.where(maxima >= -minima, 1, -1)
    vector = apply_to_matrix(
        lambda basis: basis @ coefficients * signs, "basis", "array<double>"
    )
    return materialize(state_df.select("term", vector.alias("vector"))), centre * signs


class _PartitionedMatrix:
    """Sparse matrix entries hash-partitioned by row key, with each partition's distinct terms."""

    def __init__(self, entries_df: DataFrame, keys: Sequence[str], fetched: int = 0):
        self.keys = list(keys)
        num_entries = entries_df.count()
        min_partitions = min(
            get_parallelism(entries_df.sparkSession),
            1 + 16 * num_entries // STRIP_ENTRIES,
        )
        self.count = max(
            min_partitions,
            num_entries // max(STRIP_ENTRIES, min(fetched, MAX_BLOCK_ENTRIES)),
        )
        partition_id = pmod(xxhash64(*keys), lit(self.count)).cast("int").alias("strip")
        self.entries = entries_df.select(
            partition_id, *keys, "term", col("value").cast("double")
        )
        self.needs = materialize(self.entries.select("strip", "term").distinct())

    def meet(self, directions_df: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup each partition's entries with its terms' ``vector`` rows and apply ``func``."""
        vectors_df = attach(self.needs, directions_df, "term", "inner").toDF(
            "strip", "term", "vector"
        )
        dfs = (self.entries, vectors_df)
        left, right = (
            df.repartition(self.count, "strip").groupBy("strip") for df in dfs
        )
        return left.cogroup(right).applyInArrow(func, schema)

    def covariance_times(
        self, directions_df: DataFrame, projected_mean: np.ndarray, rows: int
    ) -> DataFrame:
        """Multiply the covariance by the directions, returning one ``product`` row per term."""
        keys = self.keys

        def compute_partial_product(partition: pa.Table, fetched: pa.Table) -> pa.Table:
            matrix = _SparseBlock(partition, fetched, keys, len(projected_mean))
            partial_product = matrix.there_and_back(projected_mean) / (rows - 1)
            return pa.table(
                {"term": fetched["term"], "part": to_arrow(partial_product)}
            )

        partials_df = self.meet(
            directions_df, compute_partial_product, "term string, part array<double>"
        )
        total = vector_to_array(Summarizer.sum(array_to_vector("part"))).alias(
            "product"
        )
        return partials_df.groupBy("term").agg(total)


class _SparseBlock:
    """One partition as a sparse COO matrix, with a row per key and a column per fetched term."""

    def __init__(
        self, partition: pa.Table, fetched: pa.Table, keys: Sequence[str], width: int
    ):
        indexed = partition.append_column("entry", [np.arange(len(partition))])
        rows = indexed.group_by(keys, use_threads=False).aggregate([("entry", "list")])
        entry_indices = rows["entry_list"].combine_chunks()
        partition = partition.take(entry_indices.flatten())
        self.keys = rows.select(keys)
        terms = fetched["term"].combine_chunks()
        column = to_numpy(pc.index_in(partition["term"], terms).fill_null(-1))
        fields = (
            to_numpy(entry_indices.value_parent_indices()),
            column,
            to_numpy(partition["value"]),
        )
        self.row, self.column, self.value = (field[column >= 0] for field in fields)
        self.directions = to_numpy(fetched["vector"]).reshape(len(fetched), width)

    def projected(self) -> np.ndarray:
        """Multiply the matrix by the direction vectors."""
        return _sparse_dense_matmul(
            self.row, self.column, self.value, self.directions, len(self.keys)
        )

    def there_and_back(self, projected_mean: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ (X @ directions - projected_mean)`` for this matrix X, in row batches."""
        total = np.zeros(self.directions.shape)
        for start in range(0, len(self.keys), ROWS_AT_ONCE):
            num_rows = min(ROWS_AT_ONCE, len(self.keys) - start)
            batch = slice(*np.searchsorted(self.row, [start, start + num_rows]))
            row = self.row[batch] - start
            column = self.column[batch]
            value = self.value[batch]
            centred = (
                _sparse_dense_matmul(row, column, value, self.directions, num_rows)
                - projected_mean
            )
            total += _sparse_dense_matmul(column, row, value, centred, len(total))
        return total


def _sparse_dense_matmul(
    target, source, value, dense: np.ndarray, num_rows: int
) -> np.ndarray:
    """Multiply a COO matrix (row indices ``target``, column indices ``source``) by ``dense``."""
    result = np.zeros((num_rows, dense.shape[1]))
    order = np.argsort(target, kind="stable")
    for start in range(0, len(order), ENTRIES_PER_BATCH):
        batch = order[start : start + ENTRIES_PER_BATCH]
        rows, offsets = np.unique(target[batch], return_index=True)
        result[rows] += np.add.reduceat(
            dense[source[batch]] * value[batch, None], offsets
        )
    return result
