"""Fitting a large model keeps only a few copies of its weights in driver memory."""

import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose
from riskloom.runtime import blocks


def measure_peak_memory(func) -> tuple:
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("most_collected", [2, 64])
def test_driver_does_not_buffer_all_partial_sums(spark, monkeypatch, most_collected):
    monkeypatch.setattr(blocks, "MOST_SUMMARIES_COLLECTED", most_collected)
    totals = np.zeros(20), np.zeros((20, 50_000))

    def compute_partial_sums(block):
        return [
            np.arange(20) * len(block["id"]),
            np.full((20, 50_000), 1.0 * block["id"].sum()),
        ]

    with blocks.RowBlocks(spark.range(100, numPartitions=4)) as row_blocks:
        _, peak_bytes = measure_peak_memory(
            lambda: row_blocks.add_to(totals, compute_partial_sums)
        )
    assert list(totals[0]) == list(range(0, 2000, 100)) and (totals[1] == 4950).all()
    assert peak_bytes < totals[1].nbytes
