import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm import jobs, near_duplicates
from riskloom.llm.components import connected_components
from riskloom.llm.frames import join_salted
from riskloom.llm.membership import bloom_might_contain
from riskloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskloom.llm.shingles import (
    FIRST_PERMUTATION,
    SECOND_PERMUTATION,
    permute,
    minhash_signature,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    collect_sorted_records,
    add_conflicting_columns,
)


def reference_near_duplicates(texts: dict[int, str], shingle_size: int) -> list[dict]:
    shingle_sets, inverted_index, components = (
        {},
        defaultdict(list),
        {doc_id: {doc_id} for doc_id in texts},
    )
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}
        shingle_sets[doc_id] = shingles
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged = components[doc_id] | components[other_id]
                components |= dict.fromkeys(merged, merged)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": min(components[i]),
            "kept": i == min(components[i]),
        }
        for i in sorted(texts)
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_corpus_groups_match_brute_force(spark, tables):
    expected = reference_near_duplicates(
        tables.rows("FROM documents", "doc_id").text.to_dict(), 4
    )
    assert (
        collect_sorted_records(jobs.near_duplicate_components(spark, tables.folder))
        == expected
    )


def test_splitting_candidates_into_blocks_loses_no_matches(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    words = generate_text(0, 400).split()
    texts = [
        apply_random_edits(generate_text(1, 150), seed % 6 + 1, seed)
        for seed in range(70)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(2, 90)} {generate_text(100 + seed, 20)}" for seed in range(40)
    ]
    texts += [generate_text(3)] * 500
    random.Random(0).shuffle(texts)
    expected = reference_near_duplicates(dict(enumerate(texts)), 5)
    assert 45 < sum(row["kept"] for row in expected) < 100
    assert (
        collect_sorted_records(
            find_near_duplicate_groups(
                documents(spark, texts), SimilarityConfig(block_bytes=3000)
            )
        )
        == expected
    )


def test_short_near_duplicates_are_split_into_blocks_by_member_count(
    spark, monkeypatch
):
    tile_sizes = []
    original_verified = near_duplicates._verified

    def record_tile_sizes(tiles, *args):
        tile_sizes.extend(count for _, count in tiles.groupBy("tile").count().collect())
        return original_verified(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified", record_tile_sizes)
    texts = [f"{generate_text(1, 40)} {i}" for i in range(400)]
    actual = collect_sorted_records(
        find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(block_members=100)
        )
    )
    assert [row["component_id"] for row in actual] == [0] * 400
    assert len(tile_sizes) >= 4 and max(tile_sizes) < 150


def test_bloom_filter_passes_all_keys_with_few_false_positives_until_saturated(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 1) as key")
    keys = df.where("key % 10 = 0")
    for max_words, allowed_false_positives in ((10_000, range(450)), (2, [45_000])):
        passed = (
            df.where(bloom_might_contain(keys, "key", max_words))
            .toArrow()["key"]
            .to_pylist()
        )
        assert (
            set(passed) >= set(range(0, 50_000, 10))
            and len(passed) - 5000 in allowed_false_positives
        )


def test_threshold_is_exact_and_short_texts_have_one_shingle(spark):
    words = generate_text(1, 103).split()
    other_words = generate_text(2, 103).split()
    texts = [
        " ".join(part) for part in (words, words[:83], other_words, other_words[:82])
    ]
    texts += ["Two Words", "two\n words ", "two words more", "É", "é"]
    actual = collect_sorted_records(
        find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(shingle_words=4)
        )
    )
    assert [row["n_shingles"] for row in actual] == [100, 80, 100, 79, 1, 1, 1, 1, 1]
    assert [row["component_id"] for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, generate_text(7, 199_000)),
        (-3, generate_text(8)),
        (10, generate_text(8)),
        (11, "a"),
        (11, "b"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "kept", "version")
    actual = collect_sorted_records(find_near_duplicate_groups(docs))
    components = {row["doc_id"]: row["component_id"] for row in actual}
    assert len(actual) == len(components)
    assert components == {i: i for i in (-3, 1, 2, 3, 4, 5, 7, 8, 11)} | {9: 7, 10: -3}
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    deduped_rows = collect_sorted_records(deduped_df)
    assert [row["doc_id"] for row in deduped_rows] == [
        -3,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        11,
        None,
    ]
    assert_conflicting_columns_preserved(deduped_rows)


def test_empty_table_has_no_groups(spark):
    assert not collect_sorted_records(find_near_duplicate_groups(documents(spark, [])))


def test_signatures_are_circulant_and_estimate_the_jaccard_index():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 1000, np.uint64)
    permuted = permute((hashes >> np.uint64(32)).astype(np.uint32), FIRST_PERMUTATION)
    expected = [
        permute(permuted - np.uint32(k), SECOND_PERMUTATION).min() for k in range(1, 9)
    ]
    assert minhash_signature(hashes, 8).tolist() == expected
    assert (
        len(np.unique(permute(np.arange(1 << 20, dtype=np.uint32), SECOND_PERMUTATION)))
        == 1 << 20
    )
    matches = minhash_signature(hashes[:900], 20_000) == minhash_signature(
        hashes[100:], 20_000
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(-1, 5).all(axis=1).mean() == pytest.approx(0.8**5, abs=0.025)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(100, 400)], (50, 50)]
    roots = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    ).collect()
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]
    assert sorted(roots) == expected


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, nullif(id, 1)) as key")
    lookup_df = (
        df.where("key < 100")
        .groupBy("key")
        .count()
        .selectExpr("key", "count n_rows", "count")
    )
    joined = join_salted(df, lookup_df, "key", "id", "left").selectExpr(
        "*", "spark_partition_id() task"
    )
    actual = joined.toPandas()
    assert (
        sorted(actual.id) == list(range(9000)) and actual["count"].notna().sum() == 3065
    )
    assert actual[actual.key == 0].task.nunique() >= 4


def test_salted_join_spreads_null_keys_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, null, id) as key")
    lookup_df = spark.range(10).selectExpr("id as key", "1 as n_rows")
    joined = join_salted(df, lookup_df, "key", "id", "left")
    actual = joined.selectExpr("*", "spark_partition_id() task").toPandas()
    assert (
        sorted(actual.id) == list(range(900))
        and actual[actual.key.isna()].task.nunique() >= 4
    )


def test_handles_skewed_ids_and_empty_texts_without_broadcast(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    empty_rows = [(doc_id, None if doc_id % 2 else "") for doc_id in range(10, 510)]
    rows = (
        [(1, generate_text(1))] * 500
        + [(2, generate_text(1))] * 500
        + [(None, generate_text(1))] * 2
        + empty_rows
    )
    random.Random(0).shuffle(rows)
    deduped_rows = collect_sorted_records(drop_near_duplicates(documents(spark, rows)))
    assert [row["doc_id"] for row in deduped_rows] == [1, *range(10, 510), None, None]
