"""Window calculations over many time series at once.

A series has one row per period, so its length is bounded by the date range regardless of how many
raw rows were aggregated. Windows and lags are row-based; gaps are not filled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class Series:
    """The partition key and time column of a set of time series. All methods share one shuffle."""

    key: str
    time: str

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(self.key)

    @property
    def in_order(self) -> WindowSpec:
        return self.whole.orderBy(self.time)

    def number(self) -> Column:
        return row_number().over(self.in_order)

    def difference(self, value_col: str) -> Column:
        return col(value_col) - lag(value_col).over(self.in_order)

    def cumulative(self, value_col: Column | str) -> Column:
        return F.sum(value_col).over(
            self.in_order.rowsBetween(Window.unboundedPreceding, 0)
        )

    def rolling(self, agg_expr: Column, window_size: int) -> Column:
        """Aggregate over the trailing ``window_size`` rows; null until the window is full."""
        return when(
            self.number() >= window_size,
            agg_expr.over(self.in_order.rowsBetween(1 - window_size, 0)),
        )

    def at_least(self, df: DataFrame, min_rows: int) -> DataFrame:
        """Filter to series with at least ``min_rows`` rows."""
        with_counts = df.withColumn("_rows", count("*").over(self.whole))
        return with_counts.filter(f"_rows >= {min_rows}").drop("_rows")

    def as_arrays(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return one row per series, with the time and each column as a time-ordered array."""
        sorted_rows = sort_array(collect_list(struct(self.time, *columns))).alias(
            "_rows"
        )
        array_cols = [f"_rows.{name}" for name in (self.time, *columns)]
        return df.groupBy(self.key).agg(sorted_rows).select(self.key, *array_cols)

    def with_weighted_mean(
        self, df: DataFrame, value_col: str, halflife: int, name: str
    ) -> DataFrame:
        """Add an exponentially weighted moving average with a half-life of ``halflife`` rows.

        Weights increase along the series so the average can be computed from cumulative sums. They
        reset in blocks of 128 half-lives to avoid overflow; contributions from two or more blocks
        back are below double precision.
        """
        block_size = 128 * halflife
        weighted = df.withColumn("_n", self.number() - 1).withColumns(
            {
                "_span": expr(f"_n div {block_size}"),
                "_weight": expr(f"pow(2, _n % {block_size} / {halflife})"),
            }
        )
        block_window = Window.partitionBy(self.key, "_span").orderBy("_n")
        prior_blocks_window = self.whole.orderBy("_span").rangeBetween(
            Window.unboundedPreceding, -1
        )
        sum_terms = {
            "_values": col("_weight") * col(value_col),
            "_weights": col("_weight"),
        }
        weighted = weighted.withColumns(
            {c: F.sum(term).over(block_window) for c, term in sum_terms.items()}
        )
        weighted_sum, total_weight = (
            col(c) + zeroifnull(max_by(c, "_n").over(prior_blocks_window)) * 2.0**-128
            for c in sum_terms
        )
        return weighted.withColumn(name, weighted_sum / total_weight).select(
            *df.columns, name
        )

    def decompose(
        self, df: DataFrame, value_col: str, season: Column, period: int
    ) -> DataFrame:
        """Decompose each series into additive ``trend``, ``seasonal`` and ``residual`` components.

        The trend is a centred moving average over one period. The seasonal component is the mean
        detrended value for the row's ``season``, centred so that the seasons average zero.
        """
        half_period = period // 2
        endpoint_sum = lag(value_col, half_period).over(self.in_order) + lead(
            value_col, half_period
        ).over(self.in_order)
        window_sum = F.sum(value_col).over(
            self.in_order.rowsBetween(-half_period, half_period)
        )
        trend = (window_sum - endpoint_sum * (0.5 if period % 2 == 0 else 0.0)) / period
        season_window = Window.partitionBy(self.key, "_season")
        with_effects = df.withColumns({"trend": trend, "_season": season}).withColumns(
            {
                "_effect": avg(col(value_col) - col("trend")).over(season_window),
                "_first": col(self.time) == F.min(self.time).over(season_window),
            }
        )
        seasonal = col("_effect") - expr("avg(if(_first, _effect, null))").over(
            self.whole
        )
        return with_effects.withColumn("seasonal", seasonal).selectExpr(
            *df.columns,
            "trend",
            "seasonal",
            f"{value_col} - trend - seasonal as residual",
        )

    def autocorrelation(self, df: DataFrame, value_col: str, max_lag: int) -> DataFrame:
        """Return one row per non-constant series, with ``acf`` (autocorrelations for lags 0 to
        ``max_lag``) and ``values`` (non-null values in time order)."""
        non_null = df.filter(isnotnull(value_col))
        centred = non_null.withColumn(
            "_0", col(value_col) - avg(value_col).over(self.whole)
        )
        over_clause = f"over (partition by {self.key} order by {self.time})"
        lagged = centred.selectExpr(
            "*", *[f"lag(_0, {k}) {over_clause} as _{k}" for k in range(1, max_lag + 1)]
        )
        acf_exprs = [
            f"try_divide(sum(_0 * _{k}), sum(_0 * _0))" for k in range(max_lag + 1)
        ]
        return (
            lagged.groupBy(self.key)
            .agg(
                expr(f"array({', '.join(acf_exprs)}) as acf"),
                expr(
                    f"sort_array(collect_list(struct({self.time}, {value_col}))).{value_col} as values"
                ),
            )
            .filter("array_min(values) < array_max(values)")
        )


def impulse_response(ar: str, ma: str, steps: str) -> Column:
    """Compute the impulse response (psi weights) of an ARMA model, starting at lag 0.

    All arguments are SQL expressions: ``ar`` and ``ma`` are the coefficient arrays, and ``steps``
    is the number of weights to return.
    """
    ar_terms = f"transform({ar}, (weight, lag) -> weight * coalesce(get(past, j - 1 - lag), 0D))"
    next_weight = f"aggregate({ar_terms}, coalesce(get({ma}, j - 1), 0D), (sum, echo) -> sum + echo)"
    append_weight = f"(past, j) -> array_append(past, {next_weight})"
    return expr(
        f"slice(aggregate(sequence(1, {steps}), array(1D), {append_weight}), 1, {steps})"
    )
