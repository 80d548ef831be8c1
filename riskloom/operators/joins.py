"""Skew-resistant join and lookup operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    rtrim,
    try_element_at,
    when,
    xxhash64,
)

from riskloom.functions.expressions import typed_literal, quote_identifier
from riskloom.runtime.workspace import materialize

# Map literal lookups are linear in Spark, so they only outperform a join for short code lists.
MAX_INLINE_CODES = 200

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
HOT_KEY_ROW_THRESHOLD = 20_000
HOT_KEY_SAMPLE_FRACTION = 0.005
MAX_HOT_KEYS = 1000


def attach(
    rows: DataFrame, details: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``details``, which has one or a few rows per key, to the possibly skewed ``rows``.

    Adaptive query execution (AQE) broadcasts ``details`` if it is small, and otherwise splits the
    skewed partitions of ``rows`` across tasks. Splitting requires both sides to come directly from
    a shuffle, which is not the case after an aggregation on the join key. Joining on a derived
    copy of the key forces that shuffle for ``details``. If the next operation uses the same key,
    see ``session.enable_skew_join_optimization``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(join_keys)}
    lookup_df = details.selectExpr(
        *[
            f"greatest({quote_identifier(key)}, {quote_identifier(key)}) as {alias}"
            for key, alias in key_aliases.items()
        ],
        *[quote_identifier(name) for name in details.columns if name not in join_keys],
    )
    condition = " and ".join(
        f"{quote_identifier(key)} = {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(lookup_df, F.expr(condition), how).drop(*key_aliases.values())


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key``, using the same predicate that Spark infers from ``attach``.

    Downstream consumers then have identical filters, which lets Spark reuse their shuffles.
    """
    return df.filter(
        f"greatest({quote_identifier(key)}, {quote_identifier(key)}) is not null"
    )


def with_totals(
    rows: DataFrame, facts_df: DataFrame, on: str | Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join per-key aggregates of ``facts_df`` to ``rows``, filling missing results with 0."""
    totals_df = facts_df.groupBy(on).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return attach(rows, totals_df, on).fillna(0, subset=list(aggregates))


def sample_for_hot_keys(rows: DataFrame) -> DataFrame:
    return rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)


def find_hot_keys(sample_df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each hot key in a sample from ``sample_for_hot_keys``."""
    key_counts_df = sample_df.groupBy(xxhash64(*keys)).count()
    hot_keys_df = key_counts_df.filter(
        col("count") >= HOT_KEY_ROW_THRESHOLD * HOT_KEY_SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return [key_hash for key_hash, _ in hot_keys_df.take(MAX_HOT_KEYS)]


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    hot_key_hashes: list[int] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over rows with the same non-null ``keys``, filling missing results with 0.

    A window needs only one shuffle but processes each group in a single task, so hot keys are
    aggregated and joined back instead. They are detected by sampling, which affects only the
    strategy, not the result. Pass ``hot_key_hashes`` from ``find_hot_keys`` to skip both sampling
    and materializing the input.
    """
    key_hash = xxhash64(*keys)
    if hot_key_hashes is None:
        rows = materialize(rows)
        hot_key_hashes = find_hot_keys(sample_for_hot_keys(rows), keys)
    window_exprs = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    non_skewed_df = (
        rows.filter(~key_hash.isin(hot_key_hashes))
        .withColumns(window_exprs)
        .fillna(0, subset=list(aggregates))
    )
    if not hot_key_hashes:
        return non_skewed_df
    skewed_df = rows.filter(key_hash.isin(hot_key_hashes))
    return non_skewed_df.union(with_totals(skewed_df, skewed_df, keys, **aggregates))


def with_exists_flag(
    rows: DataFrame, facts_df: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: 1 if the row's key exists in ``facts_df``, otherwise 0."""
    return with_totals(rows, facts_df, on, **{flag_col: F.max(lit(1))})


def decode(
    rows: DataFrame, codes_df: DataFrame, code_lists: Mapping[str, str], default: str
) -> DataFrame:
    """Replace codes with their right-trimmed descriptions, falling back to ``default``.

    ``code_lists`` maps columns to list names; ``codes_df`` has ``list_name``, ``item`` and
    ``long_desc``. Short lists are inlined as map literals to avoid shuffles; others are joined.
    """
    codes_df = codes_df.filter(col("list_name").isin(*code_lists.values()))
    codes_df = codes_df.select(
        "list_name", "item", rtrim("long_desc").alias("_description")
    )
    limit = MAX_INLINE_CODES * len(code_lists)
    entries = codes_df.take(limit + 1)
    descriptions = {}
    for column, list_name in code_lists.items():
        mapping = {
            code: description
            for name, code, description in entries
            if name == list_name
        }
        if len(entries) <= limit and len(mapping) <= MAX_INLINE_CODES:
            descriptions[column] = try_element_at(
                typed_literal(mapping, "map<string,string>"), column
            )
        else:
            lookup_df = codes_df.filter(col("list_name") == list_name)
            rows = attach(
                rows,
                lookup_df.select(col("item").alias(column), "_description"),
                column,
            )
            rows = rows.withColumn(column, col("_description")).drop("_description")
    return rows.withColumns(descriptions).fillna(default, subset=list(code_lists))


def with_first_event(
    periods_df: DataFrame,
    events_df: DataFrame,
    on: str,
    start_col: str,
    end_col: str,
    event_date_col: str,
) -> DataFrame:
    """Add ``event_date_col``: the key's first event date in ``[start_col, end_col)``, or null.

    To avoid a range join, both inputs are reduced to distinct dates per key, so even a hot key has
    at most one row per calendar day. A single descending window then finds each date's next event.
    """
    starts_df = periods_df.select(on, start_col, lit(None).alias(event_date_col))
    dates_df = starts_df.unionByName(
        events_df.select(on, col(event_date_col).alias(start_col), event_date_col)
    ).dropna(subset=[on, start_col])
    dates_df = dates_df.groupBy(on, start_col).agg(
        F.max(event_date_col).alias(event_date_col),
        F.max(isnull(event_date_col)).alias("_wanted"),
    )
    descending_window = Window.partitionBy(on).orderBy(desc(start_col))
    next_events_df = (
        dates_df.withColumn(
            event_date_col, F.min(event_date_col).over(descending_window)
        )
        .filter("_wanted")
        .drop("_wanted")
    )
    joined_df = attach(periods_df, next_events_df, [on, start_col])
    return joined_df.withColumn(
        event_date_col, when(col(event_date_col) < col(end_col), col(event_date_col))
    )
