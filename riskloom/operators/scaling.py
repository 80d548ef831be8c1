"""Feature scaling for numeric columns. Fit a scaler once, then apply it to any DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    expr,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    when,
    zeroifnull,
)

from riskloom.functions.expressions import double, quote_identifier, vector
from riskloom.operators.quantiles import column_quantiles


class ColumnStats(NamedTuple):
    """A column's min, max, mean and population standard deviation; all None if it has no values."""

    low: float | None
    high: float | None
    mean: float | None
    deviation: float | None


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    # Aggregate in long format to keep the generated code small enough for the JVM to compile.
    long_df = df.select(posexplode(vector(columns)).alias("place", "x"))
    stats_df = long_df.groupBy("place").agg(
        F.min("x"), F.max("x"), avg("x"), stddev_pop("x")
    )
    column_stats = dict.fromkeys(columns, ColumnStats(None, None, None, None))
    for col_index, min_value, max_value, mean, stddev in stats_df.collect():
        # Force a constant column's stddev to zero so rounding error never becomes a divisor.
        is_constant = min_value is not None and min_value == max_value
        column_stats[columns[col_index]] = ColumnStats(
            min_value, max_value, *((min_value, 0.0) if is_constant else (mean, stddev))
        )
    return column_stats


@dataclass
class Scaler:
    """Scales each column as ``(value - offset) / divisor``."""

    columns: list[str]
    offsets: list[float]
    divisors: list[float]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(zip(self.columns, map(expr, self._formulas()))))

    def vector(self) -> Column:
        """Return the scaled columns as a single array column."""
        return expr(f"array({', '.join(self._formulas())})")

    def cell(self, index_col: str, value_col: str) -> Column:
        """Scale ``value_col`` in a long-format table, where ``index_col`` is the column index."""
        offsets, divisors = (
            ", ".join(map(double, values)) for values in (self.offsets, self.divisors)
        )
        return expr(
            f"({value_col} - array({offsets})[{index_col}]) / array({divisors})[{index_col}]"
        )

    def _formulas(self) -> list[str]:
        return [
            f"(double({quote_identifier(name)}) - {double(offset)}) / {double(divisor)}"
            for name, offset, divisor in zip(self.columns, self.offsets, self.divisors)
        ]


SCALING_RULES = {
    "standard": lambda stats: (stats.mean, stats.deviation),
    "min_max": lambda stats: (stats.low, stats.high - stats.low),
    "max_abs": lambda stats: (0.0, max(-stats.low, stats.high)),
}


def build_scaler_from_stats(
    column_stats: dict[str, ColumnStats], method: str
) -> Scaler:
    rule = SCALING_RULES[method]
    return _build_scaler(
        {
            name: (0, 0) if stats.low is None else rule(stats)
            for name, stats in column_stats.items()
        }
    )


def fit_scaler(
    df: DataFrame, columns: Sequence[str], method: str = "standard"
) -> Scaler:
    """Fit a 'standard', 'min_max', 'max_abs' or 'robust' (median and interquartile range) scaler.

    Nulls are ignored when fitting and preserved when scaling. A zero divisor is replaced with 1.
    """
    if method != "robust":
        return build_scaler_from_stats(compute_column_stats(df, columns), method)
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    return _build_scaler(
        {
            name: (0, 0) if q1 is None else (q2, q3 - q1)
            for name, (q1, q2, q3) in quartiles.items()
        }
    )


def _build_scaler(parameters: dict[str, tuple[float, float]]) -> Scaler:
    offsets = [offset for offset, _ in parameters.values()]
    return Scaler(
        list(parameters),
        offsets,
        [divisor or 1.0 for _, divisor in parameters.values()],
    )


def row_l2_norm(columns: Sequence[str]) -> Column:
    """Return the L2 norm of each row's non-null values, or 1 if the norm is zero."""
    sum_of_squares = aggregate(
        vector(columns), lit(0.0), lambda acc, x: acc + zeroifnull(x * x)
    )
    return when(sum_of_squares > 0, sqrt(sum_of_squares)).otherwise(1.0)
