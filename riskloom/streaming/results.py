"""Streaming result tables with exactly-once upserts, stored as plain Parquet."""

import uuid
from collections.abc import Callable
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskloom.runtime.workspace import get_parallelism, is_local, create_local_dataframe
from riskloom.sources.output import JobOutput
from riskloom.sources.storage import list_committed_folders

BATCHES_PER_SNAPSHOT = 16

# Deduplication state holds every id ever seen, so it must live on disk, not on the executor heap.
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Transform = Callable[[DataFrame], DataFrame]


class ResultTable:
    """A merge-on-read table with upserts. ``merge`` reduces rows of ``schema`` to one per key.

    Each micro-batch writes only its own keys to a folder named by batch id, so write cost is
    independent of table size and replays are idempotent. Every 16th batch compacts the previous 15
    into a snapshot, every 256th the previous 255, and so on. Each row is therefore rewritten only a
    few times, and readers merge a few dozen folders.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, merge: Transform
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.merge = merge
        committed_paths = list_committed_folders(spark, folder)
        self.batches = {
            int(path.rsplit("/", 1)[-1].split("-")[0]): path for path in committed_paths
        }

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        if parts_to_compact := self._parts(
            batch_id - 1, after=batch_id - _count_covered_batches(batch_id)
        ):
            rows = rows.unionByName(self._rows_of(parts_to_compact))
            path = f"{path}-snapshot"
        self.merge(rows).write.parquet(path)
        self.batches[batch_id] = path

    def read(self) -> DataFrame:
        parts = self._parts(max(self.batches, default=-1))
        return (
            self.merge(self._rows_of(parts)) if len(parts) > 1 else self._rows_of(parts)
        )

    def _parts(self, last_batch_id: int, after: int = -1) -> list[str]:
        """Return the fewest folders that cover the batch id range ``(after, last_batch_id]``."""
        parts = []
        while last_batch_id > after:
            parts.append(self.batches[last_batch_id])
            last_batch_id -= _count_covered_batches(last_batch_id)
        return parts

    def _rows_of(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_local_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*parts)


def _count_covered_batches(batch_id: int) -> int:
    """Return the number of batches that this batch's folder covers, up to and including itself."""
    num_batches = 1
    while (batch_id + 1) % (num_batches * BATCHES_PER_SNAPSHOT) == 0:
        num_batches *= BATCHES_PER_SNAPSHOT
    return num_batches


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer ``key``, no matter how late duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state, so each Arrow batch is
    deduplicated map-side first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def run_available_now(writer: DataStreamWriter, output: JobOutput) -> None:
    """Process all data that has arrived since this output's last checkpoint, then stop."""
    checkpointed_writer = writer.option("checkpointLocation", output.path("checkpoint"))
    with _use_streaming_defaults(output.spark):
        query = checkpointed_writer.trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def _use_streaming_defaults(spark: SparkSession):
    """Temporarily apply streaming defaults to unset session configs. Queries copy them on start."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER
    }
    if is_local(spark):
        # Each partition opens a state store, and streams cannot coalesce small shuffle partitions.
        defaults["spark.sql.shuffle.partitions"] = get_parallelism(spark)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def upsert_stream(
    stream_df: DataFrame, output: JobOutput, prepare: Transform, merge: Transform
) -> DataFrame:
    """Apply ``prepare`` to each micro-batch and upsert it into the job's ``ResultTable``.

    Return the table's contents once all available data has been processed.
    """
    empty_df = create_local_dataframe(output.spark, [], stream_df.schema.toDDL())
    table = ResultTable(
        output.spark, output.path("result"), merge(prepare(empty_df)).schema, merge
    )
    run_available_now(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: table.upsert(prepare(batch_df), batch_id)
        ),
        output,
    )
    return table.read()
