"""Data profiling: distributions, missing values, duplicates and correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    skewness,
    sort_array,
    stddev_samp,
    struct,
)

from riskloom.functions.expressions import typed_literal, quote_identifier
from riskloom.operators.quantiles import quantiles_from_counts
from riskloom.operators.ranking import running_totals
from riskloom.operators.scaling import compute_column_stats

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics for each group and column.

    Includes counts, min, max, mean, standard deviation, exact quartiles and sample skewness.
    """
    long_df = _unpivot_columns(df, columns, "double", by).select(
        struct(*by, "column_name").alias("of"), "item"
    )
    stats_df = long_df.groupBy("of").agg(
        count("item").alias("filled"),
        F.min("item").alias("min_value"),
        F.max("item").alias("max_value"),
        avg("item").alias("mean_value"),
        stddev_samp("item").alias("std"),
        skewness("item").alias("skewness"),
    )
    counts_df = long_df.filter("item is not null").groupBy("of", "item").count()
    quartiles_df = quantiles_from_counts(
        counts_df, ["of"], "item", QUARTILES, count("*").alias("distinct_values")
    )
    return stats_df.join(quartiles_df, "of", "left").selectExpr(
        "of.*",
        "filled",
        "coalesce(distinct_values, 0) as distinct_values",
        "min_value",
        "max_value",
        "mean_value",
        "if(distinct_values = 1, nvl2(std, 0, null), std) as std",
        *QUARTILES,
        """case when filled < 3 then null when distinct_values = 1 then 0
           else skewness * sqrt(double(filled) * (filled - 1)) / (filled - 2) end as skewness""",
        "distinct_values <=> 1 as is_constant",
    )


def histograms(
    df: DataFrame, columns: Sequence[str], num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's ``occurrences`` in equal-width bins per column, omitting empty bins."""
    column_stats = compute_column_stats(df, columns)
    min_map, max_map = (
        typed_literal(
            {name: stats[bound_index] for name, stats in column_stats.items()},
            "map<string,double>",
        )
        for bound_index in (0, 1)
    )
    long_df = _unpivot_columns(df, columns, "double", by).filter("item is not null")
    with_bounds_df = long_df.withColumns(
        {"low": min_map[long_df.column_name], "high": max_map[long_df.column_name]}
    )
    bin_expr = f"least(int((item - low) * {num_bins} / if(high > low, high - low, 1)), {num_bins - 1})"
    binned_df = with_bounds_df.withColumn("bin_no", expr(bin_expr))
    return (
        binned_df.groupBy("column_name", "low", "high", "bin_no", *by)
        .count()
        .selectExpr(
            "column_name",
            "bin_no",
            f"low + (high - low) * bin_no / {num_bins} as bin_start",
            f"low + (high - low) * (bin_no + 1) / {num_bins} as bin_end",
            *by,
            "count as occurrences",
        )
    )


def compute_value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each non-null value's count, share and rank per column; position 1 is the mode."""
    counts_df = _count_column_values(df, columns, "string")
    measures = {"position": lit(1), "seen": "count"}
    return running_totals(
        counts_df, [desc("count"), "item"], measures, ["column_name"]
    ).selectExpr(
        "column_name",
        "item",
        "count as occurrences",
        "count / seen_total as share",
        "int(position) as position",
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, by: Sequence[str] = ()
) -> DataFrame:
    typed_df = df.selectExpr(
        *by,
        *[
            f"{data_type}({quote_identifier(name)}) as {quote_identifier(name)}"
            for name in columns
        ],
    )
    return typed_df.unpivot(list(by), None, "column_name", "item")


def _count_column_values(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    non_null_df = _unpivot_columns(df, columns, data_type).filter("item is not null")
    return non_null_df.groupBy("column_name", "item").count()


def get_mode_per_group(
    counts_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's value with the highest ``count``, breaking ties by smallest value."""
    mode_struct = F.min(struct(-col("count"), value_col))
    return counts_df.groupBy(*by).agg(mode_struct[value_col].alias(value_col))


def column_modes(df: DataFrame, columns: Sequence[str], data_type: str) -> dict:
    """Return each column's most frequent non-null value, cast to the SQL type ``data_type``."""
    if not columns:
        return {}
    modes_df = get_mode_per_group(
        _count_column_values(df, columns, data_type), ["column_name"], "item"
    )
    return dict.fromkeys(columns) | dict(modes_df.collect())


def profile_missing_values(
    df: DataFrame, placeholder_predicates: Mapping[str, str] | None = None
) -> DataFrame:
    """Count nulls and placeholder values per column, ordered by descending null count.

    ``placeholder_predicates`` maps column names to SQL predicates that match placeholder values.
    """
    predicates = placeholder_predicates or {}
    count_exprs = [
        struct(
            expr(f"count({quote_identifier(name)}) as filled"),
            lit(name).alias("column_name"),
            expr(f"count_if({predicates[name]})" if name in predicates else "0L").alias(
                "placeholders"
            ),
        )
        for name in df.columns
    ]
    counts_df = df.agg(
        count("*").alias("total_rows"), sort_array(array(count_exprs)).alias("all")
    )
    return counts_df.selectExpr("total_rows", "posexplode(all)").selectExpr(
        "col.column_name",
        "total_rows",
        "total_rows - col.filled as null_count",
        "try_divide(total_rows - col.filled, total_rows) as null_ratio",
        "col.placeholders",
        "pos + 1 as position",
    )


def null_counts(df: DataFrame) -> dict:
    """Return the row count and per-column null counts for a job report."""
    count_exprs = [f"count({quote_identifier(name)})" for name in df.columns]
    row_count, *non_null_counts = df.selectExpr("count(*)", *count_exprs).first()
    return {
        "rows": row_count,
        "nulls": {name: row_count - n for name, n in zip(df.columns, non_null_counts)},
    }


def repeats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicates on ``columns``."""
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    return counts_df.selectExpr(
        "coalesce(sum(_copies), 0) as total_rows",
        "count(*) as distinct_rows",
        "coalesce(sum(_copies - 1), 0) as repeated_rows",
        "coalesce(max(_copies), 0) as most_copies",
    )


def constant_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with at most one distinct non-null value."""
    return [
        name
        for name, stats in compute_column_stats(df, columns).items()
        if not stats.deviation
    ]


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, excluding nulls pairwise."""
    value_exprs = [f"double({quote_identifier(name)})" for name in columns]
    pair_stats_exprs = [
        f"""struct({a} as a, {b} as b, regr_count({y}, {x}) as pairs, regr_sxy({y}, {x}) as xy,
            regr_sxx({y}, {x}) as xx, regr_syy({y}, {x}) as yy,
            regr_avgx({y}, {x}) as x, regr_avgy({y}, {x}) as y)"""
        for (a, x), (b, y) in combinations_with_replacement(enumerate(value_exprs), 2)
    ]
    # Use a tolerance: rounding when merging means can give a constant column a tiny variance.
    has_variance = "xx > 1e-28 * pairs * x * x and yy > 1e-28 * pairs * y * y"
    pair_stats_df = df.agg(
        expr(f"array({', '.join(pair_stats_exprs)}) as sums")
    ).selectExpr("inline(sums)")
    upper_triangle_df = pair_stats_df.withColumn(
        "raw", expr(f"if({has_variance}, xy / sqrt(xx * yy), null)")
    )
    column_names = lit(list(columns))
    return upper_triangle_df.withColumn(
        "first", expr("explode(array_distinct(array(a, b)))")
    ).select(
        column_names[col("first")].alias("column_a"),
        column_names[expr("a + b - first")].alias("column_b"),
        "pairs",
        expr("if(abs(raw) > 1 or a = b, signum(raw), raw) as correlation"),
    )


def compute_approx_group_stats(
    df: DataFrame,
    by: str,
    value_col: str,
    distinct_cols: Mapping[str, str],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate distinct counts and quartiles per group in one scan, using fixed-size sketches.

    Counts of ``distinct_cols`` have about 1% error; quartiles have ``1 / accuracy`` rank error.
    """
    numeric_value = col(value_col).cast("double")
    quartiles = percentile_approx(numeric_value, list(QUARTILES.values()), accuracy)
    return df.groupBy(by).agg(
        count("*").alias("total_rows"),
        *[
            hll_sketch_estimate(hll_sketch_agg(column, 14)).alias(name)
            for name, column in distinct_cols.items()
        ],
        F.min(numeric_value).alias(f"min_{value_col}"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max(numeric_value).alias(f"max_{value_col}"),
    )
