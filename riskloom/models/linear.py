"""Linear models and ordinary least squares fitting."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, lit, zip_with

from riskloom.functions.expressions import (
    typed_literal,
    double,
    quote_identifier,
    vector,
)
from riskloom.operators.moments import column_moments

# Inlining more terms generates a method too large for the JVM to compile.
MAX_INLINE_TERMS = 28


def build_feature_exprs(inputs: str | Sequence[str], num_features: int) -> list[str]:
    """Return a SQL expression per feature, given an array column name or a list of column names."""
    if isinstance(inputs, str):
        return [f"{quote_identifier(inputs)}[{index}]" for index in range(num_features)]
    return [quote_identifier(name) for name in inputs]


@dataclass
class LinearModel:
    coefficients: np.ndarray
    intercept: float

    def column(self, inputs: str | Sequence[str] = "features") -> Column:
        if len(self.coefficients) > MAX_INLINE_TERMS:
            features = col(inputs) if isinstance(inputs, str) else vector(inputs)
            weights = typed_literal(self.coefficients.tolist(), "array<double>")
            products = zip_with(features, weights, lambda x, weight: x * weight)
            return aggregate(
                products, lit(float(self.intercept)), lambda acc, x: acc + x
            )
        terms = build_feature_exprs(inputs, len(self.coefficients))
        products = [
            f"{double(weight)} * {term}"
            for weight, term in zip(self.coefficients, terms)
        ]
        return expr(" + ".join([double(self.intercept), *products]))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict class 1 where the linear predictor is positive, otherwise 0."""
        return (x @ self.coefficients + self.intercept > 0).astype(np.int64)

    def terms(self, names: Sequence[str]) -> dict[str, float]:
        return {
            "intercept": self.intercept,
            **dict(zip(names, self.coefficients.tolist())),
        }


def fit_least_squares(
    df: DataFrame, columns: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept in one pass."""
    return LinearModel(*column_moments(df, [*columns, target]).least_squares())


def fit_least_squares_subsets(
    df: DataFrame, subsets: Collection[Sequence[str]], target: str
) -> list[LinearModel]:
    """Fit the ``fit_least_squares`` model for every subset of columns in one shared pass."""
    columns = [*sorted(set().union(*subsets)), target]
    moments = column_moments(df, columns)
    identity = np.eye(len(columns))
    subset_indices = [
        [columns.index(name) for name in (*subset, target)] for subset in subsets
    ]
    return [
        LinearModel(*moments.mapped(identity[rows]).least_squares())
        for rows in subset_indices
    ]
