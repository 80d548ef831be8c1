"""Simulate the effects of executor loss in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def simulate_shuffle_loss(spark: SparkSession, every: int = 4) -> Iterator[None]:
    """Unregister all shuffle output once per ``every`` Spark jobs to force stage recomputation."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> int:
        num_losses, next_loss_job_id = 0, 0
        while not stop_event.wait(0.02):
            if (
                job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) >= next_loss_job_id:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                num_losses = num_losses + 1
                next_loss_job_id = job_id + every
        return num_losses

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    assert (
        loss_count_future.result() > 1
    ), "the job ended before it had anything to lose"
