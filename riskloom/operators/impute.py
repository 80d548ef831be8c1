"""Missing value imputation. Only nulls count as missing, so convert placeholders to null first."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from riskloom.functions.expressions import typed_literal, quote_identifier, vector
from riskloom.operators.joins import attach
from riskloom.operators.moments import Moments, grouped_moments, is_singular
from riskloom.operators.neighbours import NeighbourIndex
from riskloom.operators.profile import column_modes
from riskloom.operators.quantiles import column_quantiles, grouped_quantiles
from riskloom.operators.reshape import numeric_columns, text_columns
from riskloom.operators.scaling import compute_column_stats
from riskloom.runtime.workspace import create_local_dataframe


@dataclass
class Filler:
    """Replaces each column's nulls with a fixed value."""

    values: dict[str, float | str | None]

    def transform(self, frame: DataFrame) -> DataFrame:
        return frame.withColumns(
            {n: coalesce(n, lit(v)) for n, v in self.values.items()}
        )

    def or_zero(self) -> "Filler":
        """Return a copy that falls back to zero for numeric columns with no observed values."""
        return Filler({name: value or 0.0 for name, value in self.values.items()})


@dataclass
class PlaceholderNullifier:
    """Replaces placeholders with null: non-positive numbers in ``positive`` columns, empty strings
    in ``non_empty`` columns, and categories outside the ``known`` levels."""

    positive: Sequence[str] = ()
    non_empty: Sequence[str] = ()
    known: dict[str, list[str]] | None = None

    def transform(self, frame: DataFrame) -> DataFrame:
        conditions = {
            name: expr(f"{quote_identifier(name)} > 0") for name in self.positive
        }
        conditions |= {
            name: expr(f"{quote_identifier(name)} != ''") for name in self.non_empty
        }
        conditions |= {
            name: col(name).isin(levels) for name, levels in (self.known or {}).items()
        }
        return frame.withColumns(
            {name: when(is_valid, col(name)) for name, is_valid in conditions.items()}
        )


def fit_imputer(frame: DataFrame, columns: Sequence[str], strategy: str) -> Filler:
    """Fit an imputer using each column's 'mean', exact 'median', or 'mode' (smallest if tied)."""
    match strategy:
        case "mean":
            return Filler(
                {n: s.mean for n, s in compute_column_stats(frame, columns).items()}
            )
        case "median":
            return Filler(
                {n: q[0] for n, q in column_quantiles(frame, columns, [0.5]).items()}
            )
        case "mode":
            selected_df = frame.select(*columns)
            numeric_modes = column_modes(frame, numeric_columns(selected_df), "double")
            return Filler(
                numeric_modes | column_modes(frame, text_columns(selected_df), "string")
            )
    raise ValueError(f"unknown strategy {strategy!r}")


def impute_group_median(frame: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Impute nulls with the exact group median. Rows with a null in ``by`` are not imputed."""
    medians = grouped_quantiles(frame.dropna(subset=by), by, column, {"_median": 0.5})
    imputed_df = attach(frame, medians, by).withColumn(
        column, coalesce(column, "_median")
    )
    return imputed_df.drop("_median")


def missing_pattern(columns: Sequence[str]) -> Column:
    """Return a bitmask in which bit ``i`` is set if column ``i`` is null."""
    bits = [
        f"if({quote_identifier(name)} is null, {1 << i}L, 0L)"
        for i, name in enumerate(columns)
    ]
    return expr(" + ".join(bits))


def compute_knn_imputations(
    frame: DataFrame, key: str, columns: Sequence[str], k: int = 3
) -> DataFrame:
    """Return a row per missing value: its ``k`` nearest ``donors`` and their mean, ``filled_value``.

    A donor must have a value in the missing column and share another observed column with the row;
    it need not be complete. Falls back to the column mean if there are no donors.
    """
    points = frame.select(
        col(key).alias("id"),
        vector(columns).alias("features"),
        missing_pattern(columns).alias("tags"),
    )
    means = list(fit_imputer(frame, columns, "mean").values.values())
    queries = points.selectExpr("*", "posexplode(features) as (place, value)").filter(
        "value is null"
    )
    queries = queries.withColumn(
        "mean", typed_literal(means, "array<double>")[col("place")]
    )
    # Route queries with no possible donor to the empty group -1 to avoid a full scan.
    has_no_donor = f"mean is null or tags = {(1 << len(columns)) - 1}"
    queries = queries.selectExpr(
        "*", "shiftleft(1L, place) as avoid", f"-int({has_no_donor}) as group"
    )
    index = NeighbourIndex(points, k, carry=["features"], blanks=True)
    donor_sum = (
        "aggregate(neighbours, 0D, (total, donor) -> total + donor.features[place])"
    )
    return index.search(queries, metric="shared_euclidean").select(
        col("id").alias(key),
        typed_literal(list(columns), "array<string>")[col("place")].alias("measure"),
        col("neighbours.id").alias("donors"),
        expr(
            f"coalesce(try_divide({donor_sum}, size(neighbours)), mean) as filled_value"
        ),
    )


def impute_knn(
    frame: DataFrame, key: str, columns: Sequence[str], k: int = 3
) -> DataFrame:
    """Replace nulls with the values from ``compute_knn_imputations``."""
    value_map = map_from_entries(collect_list(struct("measure", "filled_value")))
    imputations = (
        compute_knn_imputations(frame, key, columns, k)
        .groupBy(key)
        .agg(value_map.alias("_fills"))
    )
    imputed_cols = {name: coalesce(name, col("_fills")[name]) for name in columns}
    return frame.join(imputations, key, "left").withColumns(imputed_cols).drop("_fills")


def impute_iteratively(
    frame: DataFrame, columns: Sequence[str], num_iterations: int = 10
) -> DataFrame:
    """Impute column means, then iteratively refine them by regressing each column on the others.

    Among rows with the same missingness pattern, a column's imputed value is the same affine
    function of the observed values. The per-pattern moments therefore determine all the
    regressions, and the table is scanned once instead of once per column and iteration.
    """
    zero_filled = ", ".join(
        f"coalesce(double({quote_identifier(name)}), 0D)" for name in columns
    )
    inputs = f"array({zero_filled}, 1D)"
    pattern_df = frame.withColumn("_pattern", missing_pattern(columns))
    pattern_moments = grouped_moments(pattern_df, expr(inputs), "_pattern")
    affine_maps = _fit_affine_imputations(
        pattern_moments, list(columns), num_iterations
    )
    lookup_df = create_local_dataframe(
        frame.sparkSession,
        [(pattern, matrix.tolist()) for pattern, matrix in affine_maps.items()],
        "_pattern bigint, _map array<array<double>>",
    )
    terms = f"zip_with(_map[{{}}], {inputs}, (weight, x) -> weight * x)"
    dot_product = f"aggregate({terms}, 0D, (total, term) -> total + term)"
    imputed_cols = {
        name: expr(
            f"coalesce(double({quote_identifier(name)}), nanvl({dot_product.format(i)}, null))"
        )
        for i, name in enumerate(columns)
    }
    # Safe to broadcast: ``grouped_moments`` has checked that the number of patterns is small.
    return (
        pattern_df.join(broadcast(lookup_df), "_pattern")
        .withColumns(imputed_cols)
        .drop("_pattern", "_map")
    )


def _fit_affine_imputations(
    pattern_moments: dict[int, Moments], columns: list[str], num_iterations: int
) -> dict:
    """Fit one matrix per pattern that maps the zero-filled row, plus a trailing 1, to the imputed row."""
    num_cols = len(columns)
    observed_patterns = [
        [p for p in sorted(pattern_moments) if not p >> i & 1] for i in range(num_cols)
    ]
    counts = [
        sum(pattern_moments[p].count for p in observed_patterns[i])
        for i in range(num_cols)
    ]
    observed_cols = [i for i in range(num_cols) if counts[i]]
    affine_maps = {
        pattern: np.eye(num_cols, num_cols + 1) for pattern in pattern_moments
    }

    def pool_moments(i: int, indices: list[int]) -> Moments:
        return reduce(
            Moments.merge,
            (
                pattern_moments[p].mapped(affine_maps[p][indices])
                for p in observed_patterns[i]
            ),
        )

    def update_maps(
        i: int, predictors: list[int], coefficients: np.ndarray, intercept: float
    ) -> None:
        for pattern, matrix in affine_maps.items():
            if pattern >> i & 1:
                matrix[i] = coefficients @ matrix[predictors]
                matrix[i, -1] += intercept

    for i in range(num_cols):
        update_maps(
            i, [], np.empty(0), pool_moments(i, [i]).mean[0] if counts[i] else np.nan
        )
    for i in (
        sorted(observed_cols, key=lambda i: (-counts[i], columns[i])) * num_iterations
    ):
        predictors = [j for j in observed_cols if j != i]
        moments = pool_moments(i, [*predictors, i])
        if not is_singular(moments.scatter[:-1, :-1]):
            update_maps(i, predictors, *moments.least_squares())
    return affine_maps
