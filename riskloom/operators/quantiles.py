"""Exact, linearly interpolated quantiles of finite values, for datasets of any size.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, isnotnull, posexplode

from riskloom.functions.expressions import (
    typed_literal,
    double,
    quote_identifier,
    vector,
)
from riskloom.operators.ranking import running_totals
from riskloom.runtime.blocks import to_numpy

BUCKETS_PER_SCAN = 30_000


def quantiles_from_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute quantiles from distinct values and their ``count``.

    Returns one row per group with a column per probability. ``extra_aggs`` are additional
    aggregates over the distinct values.
    """
    cumulative_df = running_totals(counts_df, [value], {"seen": "count"}, by)

    def build_value_at_rank_expr(rank: str) -> str:
        return f"max(if(seen - count <= {rank} and {rank} < seen, double({quote_identifier(value)}), null))"

    quantile_exprs = []
    for name, probability in probabilities.items():
        index = f"({double(probability)} * (seen_total - 1))"
        low = build_value_at_rank_expr(f"floor{index}")
        high = build_value_at_rank_expr(f"ceil{index}")
        quantile_exprs.append(
            expr(f"{low} + ({high} - {low}) * max({index} % 1)").alias(name)
        )
    return cumulative_df.groupBy(*by).agg(*quantile_exprs, *extra_aggs)


def grouped_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's quantiles, one column per probability, omitting all-null groups."""
    counts_df = df.filter(isnotnull(value)).groupBy(*by, value).count()
    return quantiles_from_counts(counts_df, by, value, probabilities)


class _ValueRange(NamedTuple):
    """The range ``[low, high]`` in column index ``place``; ``before`` counts values below it."""

    place: int
    low: float
    high: float
    before: int


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles over all rows without sorting or shuffling the table.

    Each scan builds an equal-width histogram of every range that contains a target rank. The range
    is then narrowed to the bucket containing that rank, until one distinct value remains. This
    takes two or three scans for millions of rows and about five for a trillion.
    """
    long_df = df.select(posexplode(vector(columns)).alias("place", "x")).filter(
        "x is not null"
    )
    column_stats = (
        long_df.groupBy("place").agg(F.min("x"), F.max("x"), F.count("*")).collect()
    )
    target_indices = {
        col_index: [p * (count - 1) for p in probabilities]
        for col_index, _, _, count in column_stats
    }
    ranges_by_rank = {
        (col_index, rank): _ValueRange(col_index, low, high, 0)
        for col_index, low, high, _ in column_stats
        for index in target_indices[col_index]
        for rank in (math.floor(index), math.ceil(index))
    }
    while unresolved_ranges := sorted(
        {r for r in ranges_by_rank.values() if r.low < r.high}
    ):
        buckets_by_range = _bucket_ranges(long_df, len(columns), unresolved_ranges)
        for (col_index, rank), value_range in ranges_by_rank.items():
            if value_range in buckets_by_range:
                lows, highs, rank_offsets = buckets_by_range[value_range]
                bucket = np.searchsorted(rank_offsets, rank, side="right") - 1
                ranges_by_rank[col_index, rank] = _ValueRange(
                    col_index, lows[bucket], highs[bucket], rank_offsets[bucket]
                )

    def interpolate(col_index: int, index: float) -> float:
        low = ranges_by_rank[col_index, math.floor(index)].low
        high = ranges_by_rank[col_index, math.ceil(index)].low
        return float(low + (high - low) * (index % 1))

    quantiles = {
        columns[i]: [interpolate(i, index) for index in indices]
        for i, indices in target_indices.items()
    }
    return {name: quantiles.get(name, [None] * len(probabilities)) for name in columns}


def _bucket_ranges(
    long_df: DataFrame, width: int, value_ranges: list[_ValueRange]
) -> dict[_ValueRange, tuple]:
    """Return the minimums, maximums and rank offsets of each range's sorted non-empty buckets."""
    ranges_by_column = [[] for _ in range(width)]
    for range_id, (col_index, low, high, _) in enumerate(value_ranges):
        ranges_by_column[col_index].append(
            {"number": range_id, "low": low, "high": high}
        )
    ranges_literal = typed_literal(
        ranges_by_column, "array<array<struct<number: int, low: double, high: double>>>"
    )
    in_range_df = long_df.select("x", inline(ranges_literal[col("place")])).filter(
        "x between low and high"
    )
    num_buckets = max(BUCKETS_PER_SCAN // len(value_ranges), 16)
    bucket = expr(f"int((x - low) / (high - low) * {num_buckets}) as bucket")
    bucket_stats_df = in_range_df.groupBy("number", bucket).agg(
        F.min("x"), F.max("x"), F.count("*")
    )
    range_ids, _, lows, highs, counts = map(
        to_numpy, bucket_stats_df.toArrow().sort_by("bucket").columns
    )
    buckets_by_range = {}
    for range_id, value_range in enumerate(value_ranges):
        mask = range_ids == range_id
        buckets_by_range[value_range] = (
            lows[mask],
            highs[mask],
            value_range.before + counts[mask].cumsum() - counts[mask],
        )
    return buckets_by_range
