"""Test that operators return complete results after shuffle output is lost."""

import pytest

from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import pack_pieces
from riskloom.llm.sentence_spans import remove_repeated_spans
from riskloom.llm.sharding import assign_shards
from tests.llm.corpus import documents, generate_text, collect_sorted_records
from tests.outages import simulate_shuffle_loss


@pytest.fixture
def docs(spark):
    """Return 20 documents followed by a copy of each with one extra sentence."""
    texts = [generate_text(seed) for seed in range(20)]
    return documents(spark, texts + [f"{text} The end." for text in texts]).repartition(
        3
    )


def test_near_duplicate_removal_recovers_from_shuffle_loss(spark, docs):
    with simulate_shuffle_loss(spark):
        deduped_rows = collect_sorted_records(drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduped_rows] == list(range(20))


def test_repeated_span_removal_recovers_from_shuffle_loss(spark, docs):
    with simulate_shuffle_loss(spark):
        texts = [
            row["text"] for row in collect_sorted_records(remove_repeated_spans(docs))
        ]
    assert texts == [generate_text(seed) for seed in range(20)] + ["The end."] * 20


def test_shard_assignment_recovers_from_shuffle_loss(spark, docs):
    with simulate_shuffle_loss(spark):
        recovered = collect_sorted_records(assign_shards(docs, max_bytes=4000))
    assert recovered == collect_sorted_records(assign_shards(docs, max_bytes=4000))


def test_packing_recovers_from_shuffle_loss_with_more_pools_than_tasks(spark):
    pieces = (
        spark.range(3000)
        .repartition(3)
        .selectExpr("id doc_id", "0 piece", "id % 900 length")
    )
    with simulate_shuffle_loss(spark, every=2):
        packed = (
            pack_pieces(pieces, pool_pieces=50)
            .toPandas()
            .sort_values(["offset", "length"])
        )
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert sorted(packed.doc_id) == list(range(3000))
    assert (ends - packed["length"] == packed.offset).all() and ends.max() <= 2048
