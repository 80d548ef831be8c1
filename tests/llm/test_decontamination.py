import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs
from riskloom.llm.decontamination import ContaminationScanner, find_contamination
from riskloom.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    collect_sorted_records,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
SHORT_TEXTS = st.lists(st.sampled_from(["a", "A", "b", "é", "?"]), max_size=24).map(
    " ".join
)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def build_reference_scanner(items: list[tuple], window_size: int = 10):
    """Build a function that returns a text's word count, matched word count and matched item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_size + 1, min(len(words), 1))):
            item_ids_by_ngram[tuple(words[start : start + window_size])].add(item_id)

    def scan(text):
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        return (
            len(words),
            len(hit_positions),
            sorted(str(item_id) for item_id in matched_ids - {None}),
        )

    return scan


def test_benchmark_overlap_matches_brute_force(spark, tables):
    scan = build_reference_scanner(jobs.read_benchmark(spark, tables.folder).collect())
    texts = tables.rows("FROM documents", "doc_id").text
    actual = collect_sorted_records(jobs.benchmark_overlap(spark, tables.folder))
    assert len(actual) == len(texts) and any(row["contaminated"] for row in actual)
    for row in actual:
        n_words, n_hit, item_ids = scan(texts[row["doc_id"]])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert list(row.values())[1:6] == [
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        ]


def test_hits_use_original_text_offsets_and_never_span_documents(spark):
    items = [
        (9, "Which river flows through the old town of Zürich in spring?", "the Limmat")
    ]
    benchmark_df = spark.createDataFrame(
        items, "item_id long, question string, answer string"
    )
    texts = [
        "Ça va 🙂 WHICH river,  flows\nthrough the old-town of Zürich in winter? The LIMMAT!",
        "Which river flows through the",
        "old town of Zürich in spring? Not bathe Limmat or the Limmatquai.",
    ]
    contaminated_row, *clean_rows = collect_sorted_records(
        find_contamination(
            documents(spark, texts), benchmark_df, ["question", "answer"]
        )
    )
    matched_spans = [
        texts[0][hit["start"] : hit["end"]] for hit in contaminated_row["hits"]
    ]
    assert matched_spans == [
        "WHICH river,  flows\nthrough the old-town of Zürich in",
        "The LIMMAT",
    ]
    assert (contaminated_row["n_hit"], contaminated_row["item_ids"]) == (12, ["9"])
    assert not any(row["contaminated"] for row in clean_rows)


def test_handles_edge_case_rows_and_sharded_benchmark(spark):
    words = generate_text(5).split()
    items = [(i, " ".join(words[7 * i :][:12])) for i in range(2, 12) if i != 6]
    items += [
        (2, "ünïcödé"),
        (20, "漢字"),
        (None, generate_text(6)),
        (21, None),
        (22, "?!"),
        (23, generate_text(7, 50)),
    ]
    benchmark_df = spark.createDataFrame(items + items[:1], ITEM_SCHEMA)
    docs_df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "hits", "N_HIT")
    unsharded_df = find_contamination(docs_df, benchmark_df)
    assert "Exchange" not in get_physical_plan(unsharded_df)
    actual = collect_sorted_records(unsharded_df)
    scan = build_reference_scanner(items)
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        (row["n_words"], row["n_hit"], row["item_ids"]) == scan(row["text"])
        for row in actual
    )
    assert_conflicting_columns_preserved(actual)
    assert (
        collect_sorted_records(
            find_contamination(docs_df, benchmark_df, automaton_bytes=700)
        )
        == actual
    )


@pytest.mark.parametrize("texts", [[], ["Some words."]])
def test_empty_benchmark_produces_no_matches(spark, texts):
    actual = collect_sorted_records(
        find_contamination(
            documents(spark, texts), spark.createDataFrame([], ITEM_SCHEMA)
        )
    )
    assert [(row["n_words"], row["contaminated"]) for row in actual] == [
        (2, False)
    ] * len(texts)


def run_contamination_scan(
    items: list[str], texts: list[str], window_size: int = 10
) -> list[tuple]:
    ids = pa.array(map(str, range(len(items))), pa.string())
    scanner = ContaminationScanner(
        pa.table({"item_id": ids, "text": pa.array(items, pa.string())}), window_size
    )
    rows = scanner.scan(Texts([text.encode() for text in texts])).to_pylist()
    n_hit = [
        sum(hit["end_word"] - hit["first_word"] for hit in row["hits"]) for row in rows
    ]
    return [(row["n_words"], n, row["item_ids"]) for row, n in zip(rows, n_hit)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(SHORT_TEXTS, max_size=4),
    st.lists(SHORT_TEXTS, min_size=1),
    st.integers(1, 10),
)
def test_scanner_matches_brute_force_for_any_window_size(items, texts, window_size):
    scan = build_reference_scanner(list(enumerate(items)), window_size)
    assert run_contamination_scan(items, texts, window_size) == [
        scan(text) for text in texts
    ]


def test_matches_every_ngram_without_false_positives_from_symbol_collisions():
    words = tokenize_words(generate_text(1, 23))
    ngrams = [" ".join(words[start : start + 10]) for start in range(14)]
    # With this many substitute words, several collide with the symbol of the word they replace.
    near_misses = [" ".join([*words[:9], f"other{i}"]) for i in range(1000)]
    actual = run_contamination_scan([" ".join(words)], ngrams + near_misses)
    assert actual == [(10, 10, ["0"])] * 14 + [(10, 0, [])] * 1000


def test_multi_megabyte_benchmark_uses_single_scan(spark):
    items = [(i, generate_text(i, 60)) for i in range(6000)]
    docs_df = documents(
        spark, [f"{generate_text(7000)} {items[4321][1]}", generate_text(7001)]
    )
    result_df = find_contamination(docs_df, spark.createDataFrame(items, ITEM_SCHEMA))
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Join" not in get_physical_plan(result_df)
    assert [
        (row["n_hit"], row["item_ids"]) for row in collect_sorted_records(result_df)
    ] == [(60, ["4321"]), (0, [])]
