"""Checkpointing, partitioning and concurrency helpers for multi-step jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    ``spark.checkpoint.dir`` takes precedence over the context's directory. If neither is set, local
    sessions use a temporary directory and other sessions raise ``ValueError``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/riskloom-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_and_reset_stats(df: DataFrame) -> DataFrame:
    """Checkpoint the state of an iterative algorithm and reset its size estimate.

    A checkpoint retains the optimizer's estimate and joins multiply it, so its number of digits
    would otherwise double on every iteration.
    """
    spark, jdf = df.sparkSession, materialize(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def release_shuffles(df: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that was just materialized or collected.

    They would otherwise stay on the executors' disks until garbage collection runs on the driver.
    """
    df.rdd.cleanShuffleDependencies(blocking=True)


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with large shuffles and immediately delete its shuffle files."""
    checkpointed_df = materialize(df)
    release_shuffles(df)
    return checkpointed_df


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks.

    With dynamic allocation the cluster may not have scaled up yet, so the shuffle partition count
    is used as a lower bound.
    """
    default_parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(
            default_parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return default_parallelism


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before compute-intensive work.

    Large inputs already have enough partitions and are not shuffled. Pass a table scan or a
    materialized DataFrame: counting the partitions of any other would trigger its shuffles.
    """
    min_partitions = get_parallelism(df.sparkSession)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def estimate_task_count(scan_df: DataFrame) -> int:
    """Return the task count for compute-intensive work: one per input split, at least one per core.

    Adaptive query execution sizes tasks by bytes, which leaves cores idle when per-row cost is high.
    """
    return max(get_parallelism(scan_df.sparkSession), scan_df.rdd.getNumPartitions())


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without running a task. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, dtype, from_pandas=True)
        for values, dtype in zip(columns, arrow_schema.types)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
