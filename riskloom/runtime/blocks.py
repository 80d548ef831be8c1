"""Matrix operations on a DataFrame, one Arrow batch at a time.

Fitting a model needs sums such as X'X that are one BLAS call per batch but hundreds of SQL
aggregates. Each task aggregates its batches with NumPy, and Spark merges the partial aggregates.
An aggregate's size depends on the model, never on the number of rows.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length
from pyspark.sql.types import BinaryType, StructType

from riskloom.runtime.workspace import get_parallelism

Block = dict[str, np.ndarray]
BlockAggregator = Callable[[Block], object]

TASK_BYTES = 128 << 20
MOST_SUMMARIES_COLLECTED = 64

PAYLOAD_SCHEMA = StructType().add("payload", BinaryType())


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray | Block:
    """Convert an Arrow column to a vector, or to a matrix if it holds equal-length arrays.

    Nulls become NaN. Arrays of structs may differ in length and are returned as one vector per
    field, plus a ``row`` vector holding each entry's parent row index.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    entries = column.flatten()
    if pa.types.is_struct(entries.type):
        fields = {
            field.name: to_numpy(entries.field(field.name)) for field in entries.type
        }
        return {"row": to_numpy(column.value_parent_indices()), **fields}
    return to_numpy(entries).reshape(len(column), len(entries) // max(len(column), 1))


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy vector or matrix to an Arrow array (the inverse of ``to_numpy``)."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def apply_to_matrix(func: Callable, vectors: Column | str, return_type: str) -> Column:
    """Apply ``func``, which maps a matrix to one result per row, to an array column in batches."""

    @arrow_udf(return_type)
    def transform_batch(batch: pa.Array) -> pa.Array:
        return to_arrow(func(to_numpy(batch)))

    return transform_batch(vectors)


def add(left, right):
    """Add two partial aggregates: arrays, numbers, or equally shaped tuples or lists of them."""
    if isinstance(left, (tuple, list)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def summarise(
    df: DataFrame, aggregator: BlockAggregator, merge: Callable = add, empty=None
):
    """Aggregate and merge all batches of ``df`` in one pass, or return ``empty`` if it has no rows."""
    return _aggregate_partitions(
        df, lambda batches: map(aggregator, iter_blocks(batches)), merge, empty
    )


class RowBlocks:
    """A numeric DataFrame cached as NumPy blocks for iterative model fitting.

    Use it as a context manager, which unpersists the cache on exit. Lost partitions are recomputed
    from lineage, and each task processes about ``TASK_BYTES``. ``prepare`` transforms each block
    once, before it is cached. ``expand`` generates multiple blocks from a cached block on every
    pass, for rows that are cheaper to recompute than to cache.
    """

    def __init__(
        self,
        df: DataFrame,
        prepare: Callable[[Block], Block] | None = None,
        expand: Callable[[Block], Iterable[Block]] = lambda block: [block],
    ):
        def serialize_blocks(batches):
            for block in iter_blocks(batches):
                yield _serialize_payload(prepare(block) if prepare else block)

        self.packed = df.mapInArrow(serialize_blocks, PAYLOAD_SCHEMA)
        self.read = lambda batches: (
            part for block in _deserialize_payloads(batches) for part in expand(block)
        )

    def __enter__(self) -> "RowBlocks":
        self.tasks, min_partitions = self.packed.persist(), get_parallelism(
            self.packed.sparkSession
        )
        if self.packed.rdd.getNumPartitions() > min_partitions:
            total_bytes = (
                self.packed.agg(F.sum(octet_length("payload"))).first()[0] or 0
            )
            self.tasks = self.packed.coalesce(
                max(min_partitions, total_bytes // TASK_BYTES)
            )
        return self

    def __exit__(self, *_) -> None:
        self.packed.unpersist()

    def summarise(self, aggregator: BlockAggregator, merge: Callable = add, empty=None):
        """Aggregate and merge all blocks in one pass, or return ``empty`` if there are no rows."""
        read_blocks = self.read
        return _aggregate_partitions(
            self.tasks,
            lambda batches: map(aggregator, read_blocks(batches)),
            merge,
            empty,
        )

    def add_to(self, totals: Sequence[np.ndarray], aggregator: BlockAggregator) -> None:
        """Apply ``aggregator`` to every block and accumulate the results into ``totals`` in place.

        Intended for large arrays, which must all have the same number of rows. Partial sums are
        streamed to the driver row by row, one partition at a time, rather than collected at once.
        """

        def sum_partition(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            if (first := next(blocks, None)) is not None:
                sums = reduce(add, map(aggregator, chain([first], blocks)))
                yield from map(_serialize_payload, enumerate(zip(*sums)))

        partial_sums = self.map_partitions(sum_partition, PAYLOAD_SCHEMA).rdd.map(
            lambda row: pickle.loads(row.payload)
        )
        if partial_sums.getNumPartitions() > MOST_SUMMARIES_COLLECTED:
            partial_sums = partial_sums.reduceByKey(add, len(totals[0]))
        try:
            partial_sums.persist(StorageLevel.MEMORY_AND_DISK).count()
            for row_index, partial_rows in partial_sums.toLocalIterator(
                prefetchPartitions=True
            ):
                for total, partial_row in zip(totals, partial_rows, strict=True):
                    total[row_index] += partial_row
        finally:
            partial_sums.unpersist()

    def map_partitions(self, func: Callable, schema: str) -> DataFrame:
        """Map each partition's blocks to Arrow batches with ``func``, for results too large to collect."""
        read_blocks = self.read
        return self.tasks.mapInArrow(lambda batches: func(read_blocks(batches)), schema)


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        if batch.num_rows:
            yield {name: to_numpy(batch[name]) for name in batch.schema.names}


def _serialize_payload(value) -> pa.RecordBatch:
    return pa.record_batch({"payload": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]})


def _deserialize_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["payload"]
    )


def _aggregate_partitions(
    df: DataFrame, aggregate_batches: Callable, merge: Callable, empty
):
    def reduce_partition(batches):
        aggregates = aggregate_batches(batches)
        if (first := next(aggregates, None)) is not None:
            yield _serialize_payload(reduce(merge, aggregates, first))

    def merge_lists(left: list, right: list) -> list:
        return [merge(*left, *right)] if left and right else left or right

    partials_df = df.mapInArrow(reduce_partition, PAYLOAD_SCHEMA)
    if partials_df.rdd.getNumPartitions() > MOST_SUMMARIES_COLLECTED:
        partials_rdd = partials_df.rdd.map(lambda row: [pickle.loads(row.payload)])
        collected = partials_rdd.treeAggregate([], merge_lists, merge_lists, depth=3)
    else:
        collected = [pickle.loads(row.payload) for row in partials_df.collect()]
    return reduce(merge, collected) if collected else empty
