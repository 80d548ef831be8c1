"""Size-bounded sharding with extendible hashing, implemented in pure Spark SQL.

A shard holds the rows whose key hashes share a bit prefix. Only buckets over the size limit are
split on the next bit. As a corpus grows, a row therefore stays in its shard or moves to a child of
that shard, and a key can be located without a row-level index.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.frames import join_salted
from riskloom.operators.joins import attach
from riskloom.runtime.workspace import materialize

HASH_BITS = 64

# Extra prefix bits per pass beyond what a uniform distribution needs, so one pass usually suffices.
SPARE_BITS = 4


def assign_shards(
    docs: DataFrame,
    max_bytes: int = 32 << 20,
    key_col: str = "doc_id",
    size_col: Column | None = None,
) -> DataFrame:
    """Add ``n_bytes`` and ``shard`` columns. A shard name is ``s`` followed by its hash prefix.

    Row size defaults to the UTF-8 length of ``text``, with null counted as 0. No shard exceeds
    ``max_bytes``, except that an oversized row gets a shard of its own. Null is a valid key. Rows
    with the same key are colocated as long as they fit. If they do not, no key bit can separate
    them, so the bucket overflows and is split on a hash of generated row ids, whose bits are
    appended after an underscore. Empty input produces no shards. Output columns overwrite input
    columns of the same name; others pass through.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = zeroifnull(octet_length("text") if size_col is None else size_col).cast(
        "long"
    )
    hashed_df = docs.select(
        struct("*").alias("row"),
        n_bytes.alias("n_bytes"),
        lit("s").alias("home"),
        _hash_bits(col(key_col)).alias("bits"),
    )
    assigned_df, has_overflow = _place_rows(hashed_df, max_bytes)
    if has_overflow:
        row_id_bits = _hash_bits(monotonically_increasing_id()).alias("bits")
        shard_prefix = concat("shard", lit("_")).alias("home")
        # Materialize so the generated row ids stay stable across task retries.
        overflow_df = materialize(
            assigned_df.filter("overflows").select(
                "row", "n_bytes", shard_prefix, row_id_bits
            )
        )
        assigned_df = assigned_df.filter("not overflows").union(
            _place_rows(overflow_df, max_bytes)[0]
        )
    row = (
        col("row").withField("n_bytes", col("n_bytes")).withField("shard", col("shard"))
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet file per shard to a new ``output_dir`` and return the data read back.

    The partition count equals the shard count, so each task writes only a few shards at any scale.
    """
    n_partitions = max(sharded_df.select("shard").distinct().count(), 1)
    sharded_df.repartition(n_partitions, "shard").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def build_shard_manifest(sharded_df: DataFrame) -> DataFrame:
    """Return one row per ``shard`` with its local ``depth`` (key bits), ``n_rows``, ``n_bytes``."""
    depth = length(substring_index("shard", "_", 1)) - 1
    return sharded_df.groupBy("shard", depth.alias("depth")).agg(
        count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )


def _hash_bits(key: Column) -> Column:
    return lpad(F.bin(xxhash64(key)), HASH_BITS, "0")


def _prefix(depth: int | str) -> Column:
    return expr(f"home || left(bits, {depth})")


def _place_rows(df: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Return the rows with ``shard`` and ``overflows`` columns, and whether any shard overflows.

    Each pass sums sizes per cell (a fixed-length hash prefix) and resolves all buckets down to that
    depth. Only cells that are still oversized need another pass, which builds its own directory.
    """
    pending_df = materialize(df.drop("row"))
    max_pending_bytes = pending_df.agg(F.sum("n_bytes")).first()[0] or 0
    assigned_df = df.selectExpr("*", "int(null) as depth", "false as overflows")
    min_depth, has_overflow = 0, False
    while max_pending_bytes is not None:
        max_depth = min(
            min_depth
            + math.ceil(max_pending_bytes / max_bytes).bit_length()
            + SPARE_BITS,
            HASH_BITS,
        )
        cells_df = materialize(
            _compute_split_depths(pending_df, min_depth, max_depth, max_bytes)
        )
        global_depth, max_pending_bytes, pass_has_overflow = cells_df.selectExpr(
            f"max(coalesce(depth, {max_depth}))",
            "max(if(depth is null, n_bytes, null))",
            "any(overflows)",
        ).first()
        cell = _prefix(global_depth or 0)
        entries = cells_df.groupBy(
            cell.alias("cell"), struct("depth", "overflows").alias("entry")
        )
        directory_df = materialize(entries.agg(F.sum("n_rows").alias("n_rows")))
        assigned_df = (
            _join_directory(assigned_df, when(isnull("depth"), cell), directory_df)
            .withColumns(
                {
                    "depth": coalesce("depth", "entry.depth"),
                    "overflows": expr("overflows or entry.overflows is true"),
                }
            )
            .drop("entry")
        )
        min_depth = max_depth
        has_overflow = has_overflow or bool(pass_has_overflow)
        if max_pending_bytes is not None:
            unresolved_df = _join_directory(pending_df, cell, directory_df).filter(
                "entry.depth is null"
            )
            pending_df = materialize(unresolved_df.drop("entry"))
    return (
        assigned_df.select(
            "row", "n_bytes", _prefix("depth").alias("shard"), "overflows"
        ),
        has_overflow,
    )


def _join_directory(df: DataFrame, cell: Column, directory_df: DataFrame) -> DataFrame:
    """Left join the directory ``entry`` for each row's ``cell``, salting hot keys to limit skew."""
    # Rows with the same key may be identical, so salt by partition id.
    keyed_df = df.withColumn("cell", cell)
    salt = spark_partition_id()
    return join_salted(
        keyed_df, directory_df, "cell", salt, "left", length("cell") + 48
    ).drop("cell")


def _compute_split_depths(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the final bucket ``depth`` per ``max_depth``-bit cell, or null if still unresolved."""
    cells_df = df.groupBy("home", left("bits", lit(max_depth)).alias("bits")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        count("*").alias("n_rows"),
        F.min(xxhash64("bits")).alias("low"),
        F.max(xxhash64("bits")).alias("high"),
    )
    levels_df = cells_df.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    levels_df = levels_df.withColumn("bucket", _prefix("depth"))
    buckets_df = levels_df.groupBy("bucket").agg(
        expr(f"sum(n_bytes) <= {max_bytes} or min(low) = max(high) as stops"),
        expr(f"sum(n_bytes) > {max_bytes} and sum(n_rows) > 1 as crowded"),
    )
    return (
        attach(levels_df, buckets_df, "bucket")
        .groupBy("home", "bits", "n_bytes", "n_rows")
        .agg(
            expr("min(if(stops, depth, null)) depth"),
            expr("any(stops and crowded) overflows"),
        )
    )
