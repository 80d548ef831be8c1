"""Deduplication, ranking and running totals that avoid single-task bottlenecks."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from riskloom.functions.draws import uniform
from riskloom.functions.expressions import typed_literal, quote_identifier
from riskloom.operators.joins import attach
from riskloom.runtime.workspace import materialize

SLICES_PER_PARTITION = 16


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep_ties: bool = False
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, with nulls sorting lowest.

    If ``keep_ties`` is true, return all rows tied for the greatest value.
    """
    if not keep_ties:
        return _select_row_per_key(df, keys, order_by, max_by)
    versioned_df = df.withColumn("_version", struct(*keys, *order_by))
    latest_df = (
        versioned_df.groupBy(*keys)
        .agg(F.max("_version").alias("_version"))
        .select("_version")
    )
    return attach(versioned_df, latest_df, "_version", "left_semi").drop("_version")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the smallest ``order_by``."""
    return _select_row_per_key(df, keys, order_by, min_by)


def _select_row_per_key(df, keys, order_by, agg_func) -> DataFrame:
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``position``.

    Spark pushes the group limit down below the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(f"position <= {k}")


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's cumulative sum as ``<name>`` and its group total as ``<name>_total``.

    Rows are range-partitioned into slices. Each slice computes a local cumulative sum, offset by
    the total of the preceding slices. ``order_by`` should be unique within each group.
    """
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned_df = df.repartitionByRange(*by, *order_by)
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    return _sum_over_slices(sliced_df, order_by, measures, by)


def _sum_over_slices(sliced_df, order_by, measures, by) -> DataFrame:
    sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    if by:
        keys = ["_group", "_slice"]
        sliced_df = sliced_df.withColumn("_group", struct(*by))
        group_window = Window.partitionBy("_group")
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets_df = sliced_df.groupBy(*keys).agg(*sum_exprs)
        offsets_df = offsets_df.select(
            *keys,
            *[
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}_start")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
        sliced_df = sliced_df.join(offsets_df, keys)
    else:
        keys = ["_slice"]
        sliced_df = sliced_df.withColumns(
            _literal_offsets(sliced_df.groupBy("_slice").agg(*sum_exprs))
        )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_exprs = {
        name: col(f"_{name}_start") + F.sum(measure).over(cumulative_window)
        for name, measure in measures.items()
    }
    return sliced_df.withColumns(cumulative_exprs).drop(
        *keys, *[f"_{name}_start" for name in measures]
    )


def _literal_offsets(slice_totals_df: DataFrame) -> dict[str, Column]:
    """Collect one row of sums per slice and return slice offsets and grand totals as literals."""
    rows_by_slice = {row["_slice"]: row for row in slice_totals_df.collect()}
    columns = {}
    for name, data_type in slice_totals_df.drop("_slice").dtypes:
        sums = [
            rows_by_slice[i][name] or 0 if i in rows_by_slice else 0
            for i in range(max(rows_by_slice, default=0) + 1)
        ]
        offsets = list(accumulate(sums, initial=0))
        columns[f"_{name}_start"] = typed_literal(offsets, f"array<{data_type}>")[
            col("_slice")
        ]
        columns[f"{name}_total"] = lit(offsets[-1]).cast(data_type)
    return columns


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number per group (``position``) and the group size (``position_total``)."""
    return running_totals(df, order_by, {"position": lit(1)}, by)


def with_random_row_numbers(
    df: DataFrame, key: str, by: Sequence[str] = (), seed: str = "shuffle"
) -> DataFrame:
    """Number rows like ``with_row_numbers``, in a reproducible random order independent per group.

    ``key`` must be unique. The random values are uniform, so equal-width ranges give balanced
    slices without sampling for boundaries.
    """
    num_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    randomized_df = df.withColumn("_draw", uniform(key, *by, seed=seed))
    sliced_df = randomized_df.withColumn("_slice", expr(f"int(_draw * {num_slices})"))
    return _sum_over_slices(sliced_df, ["_draw", key], {"position": lit(1)}, by).drop(
        "_draw"
    )


def with_ranks(df: DataFrame, value_col: str) -> DataFrame:
    """Add the counts needed to derive rank, percent rank and cumulative distribution.

    ``below`` counts rows with a smaller ``value_col``, ``at_most`` also includes ties, and
    ``ranked`` counts all non-null values. All three are null where ``value_col`` is null.
    """
    counts_df = df.filter(isnotnull(value_col)).groupBy(value_col).count()
    ranks_df = running_totals(counts_df, [value_col], {"at_most": "count"}).selectExpr(
        quote_identifier(value_col),
        "at_most - count as below",
        "at_most",
        "at_most_total as ranked",
    )
    return attach(df, ranks_df, value_col)
