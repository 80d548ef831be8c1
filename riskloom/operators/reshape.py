"""Reshaping between wide and long formats."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when, xxhash64
from pyspark.sql.types import NumericType, StringType

from riskloom.functions.expressions import quote_identifier
from riskloom.operators.quantiles import grouped_quantiles
from riskloom.runtime.workspace import materialize

SIMPLE_AGGREGATES = {
    "count": "count({})",
    "mean": "avg({})",
    "max": "max({})",
    "min": "min({})",
    "sum": "coalesce(sum({}), 0)",
    "std": "stddev_samp({})",
}
# These aggregates hold all distinct values of a group in memory.
COLLECTING_AGGREGATES = {
    "nunique": "bigint(size(collect_set(string({}))))",
    "quantile": "median(double({}))",
}


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def pivot_totals(
    df: DataFrame,
    key: str,
    pivot_col: str,
    output_names: Mapping[object, str],
    measure: Column,
) -> DataFrame:
    """Sum ``measure`` per key into one column per listed ``pivot_col`` value, using 0 if absent."""
    sum_exprs = [
        F.sum(when(col(pivot_col) == value, measure).otherwise(0)).alias(name)
        for value, name in output_names.items()
    ]
    return df.groupBy(key).agg(*sum_exprs)


def wide_aggregate(
    df: DataFrame,
    key: str,
    aggregates_by_column: Mapping[str, Sequence[str]],
    prefix: str = "F_",
    hot: list[int] | None = None,
) -> DataFrame:
    """Aggregate to one row per non-null key, with columns named ``<prefix><column>_<aggregate>``.

    Supports ``SIMPLE_AGGREGATES``, 'nunique' and 'quantile' (the exact median). The last two use
    long-format (key, column, value) rows, so a hot key's values are never collected in one task.
    The input is scanned up to three times; materialize it if it is expensive to compute.

    If ``hot`` is given (from ``joins.find_hot_keys``), only those keys take this skew-safe path.
    The rest use a single aggregation, which needs no shuffle if ``df`` is partitioned by the key.
    """
    df = df.filter(isnotnull(key))
    output_names = {
        (column, agg): f"{prefix}{column}_{agg}"
        for column, aggregates in aggregates_by_column.items()
        for agg in aggregates
    }
    if hot is None:
        return _aggregate_skewed(df, key, output_names)
    is_hot_key = xxhash64(key).isin(hot)
    sql_templates = SIMPLE_AGGREGATES | COLLECTING_AGGREGATES
    non_skewed_df = (
        df.filter(~is_hot_key)
        .groupBy(key)
        .agg(*_build_aggregate_exprs(output_names, sql_templates))
    )
    if not hot:
        return non_skewed_df
    return non_skewed_df.union(
        _aggregate_skewed(materialize(df.filter(is_hot_key)), key, output_names)
    )


def _build_aggregate_exprs(
    output_names: Mapping[tuple, str], sql_templates: Mapping[str, str]
) -> list[Column]:
    return [
        expr(
            f"{sql_templates[aggregate].format(quote_identifier(column))} as {quote_identifier(name)}"
        )
        for (column, aggregate), name in output_names.items()
        if aggregate in sql_templates
    ]


def _aggregate_skewed(
    df: DataFrame, key: str, output_names: Mapping[tuple, str]
) -> DataFrame:
    result_df = df.groupBy(key).agg(
        count("*"), *_build_aggregate_exprs(output_names, SIMPLE_AGGREGATES)
    )
    for aggregate, data_type, agg_func in (
        ("nunique", "string", _distinct_counts),
        ("quantile", "double", _medians),
    ):
        if columns := [
            column
            for column, requested_agg in output_names
            if requested_agg == aggregate
        ]:
            values_sql = ", ".join(
                f"{data_type}({quote_identifier(column)})" for column in columns
            )
            long_df = df.selectExpr(
                quote_identifier(key),
                f"posexplode(array({values_sql})) as (_slot, _value)",
            )
            pivot_exprs = [
                expr(f"max(if(_slot = {col_index}, _figure, null))").alias(
                    output_names[column, aggregate]
                )
                for col_index, column in enumerate(columns)
            ]
            result_df = result_df.join(
                agg_func(long_df, key).groupBy(key).agg(*pivot_exprs), key, "left"
            )
    return result_df.select(key, *output_names.values())


def _distinct_counts(cells: DataFrame, key: str) -> DataFrame:
    return cells.distinct().groupBy(key, "_slot").agg(count("_value").alias("_figure"))


def _medians(cells: DataFrame, key: str) -> DataFrame:
    return grouped_quantiles(cells, [key, "_slot"], "_value", {"_figure": 0.5})
