"""Test that restarted and replayed streams produce the same results as an uninterrupted run."""

import pandas as pd
import pytest

from riskloom.streaming import results


def delete_last_commit(checkpoint) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").glob("*")
        if path.name.isdigit()
    )
    for path in (checkpoint / "commits").iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def test_snapshots_compact_recent_batches_with_occasional_full_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(results, "BATCHES_PER_SNAPSHOT", 3)
    table = results.ResultTable(
        spark, str(tmp_path), spark.range(0).schema, lambda df: df
    )
    for batch_id in range(13):
        table.upsert(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    row_counts = [
        len(pd.read_parquet(path)) for path in sorted(tmp_path.glob("*-snapshot"))
    ]
    assert row_counts == [3, 3, 9, 3]
    assert sorted(table.read().collect()) == spark.range(13).collect()
