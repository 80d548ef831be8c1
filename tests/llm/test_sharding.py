import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from riskloom.llm import jobs
from riskloom.llm.sharding import assign_shards, build_shard_manifest, write_shards
from riskloom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    collect_sorted_records,
    add_conflicting_columns,
)


def split_recursively(
    rows: list[dict], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if len(rows) <= 1 or sum(row["n_bytes"] for row in rows) <= max_bytes:
        return {row["doc_id"]: f"s{prefix}" for row in rows}
    buckets = {
        bit: [row for row in rows if row["hash"] >> 63 - len(prefix) & 1 == bit]
        for bit in (0, 1)
    }
    return split_recursively(buckets[0], max_bytes, prefix + "0") | split_recursively(
        buckets[1], max_bytes, prefix + "1"
    )


@pytest.mark.parametrize("limit, threshold", [(200_000, "10m"), (9_000, "-1")])
def test_only_oversized_buckets_split(spark, tables, settings, limit, threshold):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    sharded_df = assign_shards(read_table(spark, tables.folder, "documents"), limit)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded_df))
    actual = collect_sorted_records(sharded_df.withColumn("hash", xxhash64("doc_id")))
    assert all(row["n_bytes"] == len(row["text"].encode()) for row in actual)
    assert {row["doc_id"]: row["shard"] for row in actual} == split_recursively(
        actual, limit
    )


def test_data_growth_only_moves_rows_to_child_shards(spark, tmp_path):
    def create_sharded_df(num_rows: int):
        return assign_shards(
            spark.range(num_rows).selectExpr("id doc_id", "'0123456789' text"), 1000
        )

    before = collect_sorted_records(create_sharded_df(700))
    written_df = write_shards(create_sharded_df(900), str(tmp_path / "shards"))
    after = collect_sorted_records(written_df)
    assert all(new["shard"].startswith(old["shard"]) for old, new in zip(before, after))
    manifest = build_shard_manifest(written_df).toPandas()
    assert manifest.n_rows.sum() == 900 and manifest.n_bytes.max() <= 1000
    assert (0.5**manifest.depth).sum() == 1
    task_ids = [
        file.name.split("-")[1] for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(task_ids) == len(manifest) < 2 * len(set(task_ids))


def test_written_shards_match_source_checksums(spark, tables):
    texts = tables.rows("FROM documents", "doc_id").text
    actual = collect_sorted_records(jobs.document_shards(spark, tables.folder))
    assert [row["text_crc32"] for row in actual] == [
        zlib.crc32(text.encode()) for text in texts
    ]


def test_hot_keys_use_overflow_shards_and_oversized_rows_are_isolated(spark):
    rows = [*EDGE_CASE_ROWS, *[(42, "x" * 100)] * 200, *[(None, "y" * 100)] * 50]
    rows += [(doc_id, "z" * 100) for doc_id in range(100, 400)]
    actual = collect_sorted_records(
        assign_shards(
            add_conflicting_columns(documents(spark, rows), "shard", "n_bytes"), 2000
        )
    )
    assert len(actual) == len(rows) and actual[0]["n_bytes"] == 0
    assert_conflicting_columns_preserved(actual)
    sizes_by_shard = defaultdict(list)
    for row in actual:
        sizes_by_shard[row["shard"]].append(row["n_bytes"])
    assert all(
        sum(sizes) <= 2000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert {row["doc_id"] for row in actual if "_" in row["shard"]} == {42, None}


def test_hot_key_lookup_is_distributed_across_tasks(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    docs_df = spark.range(9000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) as doc_id", "if(id % 3 = 0, '', '0123456789') as text"
    )
    actual = (
        assign_shards(docs_df, 10_000)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    hot_key_rows = actual[actual.doc_id == 0]
    assert len(actual) == 9000 and actual.groupby("shard").n_bytes.sum().max() <= 10_000
    assert hot_key_rows.shard.nunique() == 1 and hot_key_rows.task.nunique() >= 4


def test_empty_table_has_no_shards(spark, own_tables):
    assert not collect_sorted_records(jobs.document_shards(spark, own_tables.folder))
