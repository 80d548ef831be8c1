"""DataFrame helpers shared by the operators: skew joins, sampling and output columns."""

import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from riskloom.runtime.workspace import materialize

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 200

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files without waiting for garbage collection.

    Recovery uses the checkpoint instead. The session configuration is restored afterwards.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def with_outputs(
    df: DataFrame,
    value: Column,
    build_outputs: Callable[[Column], Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Evaluate ``value`` once and add the columns from ``build_outputs``, or else its fields.

    Outputs replace columns of the same name. All other columns are preserved, regardless of name.
    """
    temp_col = f"value_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, value)
    if build_outputs:
        return df.withColumns(dict(build_outputs(col(temp_col)))).drop(temp_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def is_broadcastable(df: DataFrame, row_bytes: Column | int) -> bool:
    """Check whether a materialized DataFrame's measured size is within the broadcast threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit or " ")
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= threshold_bytes


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    row_bytes: Column | int = 32,
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, salting hot keys to avoid skew.

    ``lookup_df`` must be materialized and have one row per key, with the key's row count in ``df``
    as ``n_rows``. It is broadcast if small enough. Otherwise the most frequent keys are salted
    with a hash of ``salt_by`` and their lookup rows are replicated for each salt. Rows with a null
    key match nothing and are spread across all partitions.
    """
    if is_broadcastable(lookup_df, row_bytes):
        return df.join(broadcast(lookup_df.drop("n_rows")), key, how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent_keys = lookup_df.filter(col("n_rows") > ROWS_PER_SALT).orderBy(
        desc("n_rows"), key
    )
    salts_per_key = least(ceil(col("n_rows") / ROWS_PER_SALT), lit(n_partitions)).alias(
        "salts"
    )
    hot_keys = broadcast(
        frequent_keys.limit(MAX_SALTED_KEYS).select(key, salts_per_key)
    )
    n_salts = when(isnull(key), n_partitions).otherwise(coalesce("salts", lit(1)))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_df.drop("salts", "n_rows"), [key, "salt"], how)
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    row_bytes: Column | int = 32,
) -> DataFrame:
    """Add per-group aggregates to rows with a non-null ``key``, for groups of any size.

    Unlike a window function, this never collects a whole group in one task. It reads ``df`` twice.
    """
    group_stats = materialize(
        df.groupBy(key).agg(*aggregates, count("*").alias("n_rows"))
    )
    return join_salted(df, group_stats, key, salt_by, row_bytes=row_bytes)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents labelled 0 or 1, as ``doc_id``, ``text`` and ``label``.

    Sampling uses a hash of the id, so it is independent of partitioning. Only ids are shuffled.
    Other label values are ignored, and conflicting labels resolve to 0.
    """
    binary_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
    )
    matched_labels = binary_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host, or an empty string if it has none. The scheme is optional."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
    )
    return coalesce(regexp_extract(lower(url), pattern, 1), lit(""))
