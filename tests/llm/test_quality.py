import re
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import jobs
from riskloom.llm.boosting import BoostingConfig, fit_boosted_trees
from riskloom.llm.frames import sample_labelled_docs
from riskloom.llm.quality import (
    BASE_COUNTS,
    apply_quality_rules,
    classify_quality,
    fit_quality_classifier,
    fit_quality_rules,
)
from riskloom.sources.model_store import load_model, save_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    collect_sorted_records,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def base_counts(text: str | None) -> list[int]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return [
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_quality_rules(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )


def test_quality_rules_report_exact_counts_and_agree_with_labels(spark, tables):
    actual = (
        jobs.quality_verdicts(spark, tables.folder)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    docs = tables.rows("FROM documents LEFT JOIN labels USING (doc_id)", "doc_id")
    assert actual[list(BASE_COUNTS)].values.tolist() == list(
        map(base_counts, docs.text)
    )
    failed = (actual.n_words < 20) | (100 * actual.n_repeat_words > 30 * actual.n_words)
    assert (actual.base_failed == failed).all() and not actual.kept[failed].any()
    assert actual.kept[~failed & (docs.quality == 1)].mean() > 0.99
    unlabelled_junk = docs.quality.isna() & docs.text.str.contains(r"\*\*\*| \| ")
    assert unlabelled_junk.any() and not actual.kept[unlabelled_junk].any()


def test_base_rules_at_boundary_values(spark, untrained):
    repeated_phrase = generate_text(1, 9)
    texts = [
        generate_text(2, 19),
        generate_text(2, 20),
        f"{repeated_phrase} {generate_text(3, 42)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(3, 41)} {repeated_phrase}",
        "a\na\n \n \na \na\r\n<b>",
    ]
    actual = collect_sorted_records(
        apply_quality_rules(documents(spark, texts), untrained)
    )
    assert [row["kept"] for row in actual] == [False, True, True, False, False]
    assert [row["n_repeat_words"] for row in actual] == [0, 0, 18, 18, 0]
    assert [actual[4][name] for name in BASE_COUNTS] == [5, 7, 2, 1, 0]


def test_edge_case_rows_get_one_result_each_without_a_shuffle(spark, untrained):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "KEPT", "score", "predicted"
    )
    result_df = apply_quality_rules(docs, untrained)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = collect_sorted_records(result_df)
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        [row[name] for name in BASE_COUNTS] == base_counts(row["text"])
        for row in actual
    )
    assert [row["doc_id"] for row in actual if row["kept"]] == [5, 5, 7, None]
    assert_conflicting_columns_preserved(actual)
    scored = collect_sorted_records(classify_quality(docs, untrained))
    assert [(row["score"], row["predicted"]) for row in scored] == [(0.5, 0)] * len(
        EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(scored)


def test_handles_empty_tables_and_null_text(spark, untrained):
    assert not collect_sorted_records(
        apply_quality_rules(documents(spark, []), untrained)
    )
    assert not collect_sorted_records(classify_quality(documents(spark, []), untrained))
    (row,) = collect_sorted_records(
        apply_quality_rules(documents(spark, [None]), untrained)
    )
    assert row["base_failed"] and row["n_words"] == 0


def test_held_out_scores_are_accurate_without_label_leakage(spark, tables, own_tables):
    actual = (
        jobs.quality_scores(spark, tables.folder)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert actual.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in actual.index
    ]
    assert (
        actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= 0.7)).all()
    )
    labels = tables.rows("FROM labels", "doc_id").join(actual)
    held_out_rows = labels[labels.held_out]
    assert (held_out_rows.predicted == held_out_rows.quality).mean() > 0.96

    flipped = (labels.quality ^ labels.held_out).astype(int)
    own_tables.add(
        "labels", [{"doc_id": i, "quality": label} for i, label in flipped.items()]
    )
    own_tables.add(
        "documents",
        tables.sql("SELECT * REPLACE ('?' AS lang, '?' AS source) FROM documents"),
    )
    rescored = collect_sorted_records(jobs.quality_scores(spark, own_tables.folder))
    assert [row["score"] for row in rescored] == pytest.approx(actual.score.tolist())


def test_sample_is_bounded_and_skips_invalid_labels(spark):
    docs = documents(spark, [generate_text(seed, 30) for seed in range(40)])
    rows = [(doc_id, doc_id % 2) for doc_id in range(2, 99)] + [
        (0, None),
        (1, 7),
        (None, 1),
        (3, 0),
    ]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    assert sample_labelled_docs(docs, labels, "quality", 10).count() == 10
    sampled_labels = {
        row["doc_id"]: row["label"]
        for row in collect_sorted_records(
            sample_labelled_docs(docs, labels, "quality", 99)
        )
    }
    assert sampled_labels == {doc_id: doc_id % 2 for doc_id in range(2, 40)} | {3: 0}
    single_class_model = fit_quality_classifier(
        docs, labels.where("quality = 1 and doc_id between 4 and 9")
    )
    assert single_class_model.probability(np.zeros((1, 1))) == pytest.approx([0.8])


def generate_noisy_examples(n_rows: int, seed: int):
    rng = np.random.default_rng(seed)
    features = rng.uniform(-2, 2, (n_rows, 3))
    margin = (
        np.sin(3 * features[:, 0])
        + features[:, 0]
        - features[:, 1]
        + features[:, 2] ** 2
        - 1
    )
    return features, (margin + rng.normal(0, 0.5, n_rows) > 0).astype(int)


def test_scores_respect_monotonic_constraints():
    features, labels = generate_noisy_examples(1500, 0)
    config = BoostingConfig(trees=40)

    def min_signed_delta(model, column: int, sign: int) -> float:
        grid = np.repeat(features[:60, None], 80, axis=1)
        grid[:, :, column] = np.linspace(-2, 2, 80)
        return (
            sign * np.diff(model.probability(grid.reshape(-1, 3)).reshape(60, 80))
        ).min()

    constrained = fit_boosted_trees(features, labels, config, [1, -1, 0])
    assert (
        min_signed_delta(constrained, 0, 1) > -1e-12
        and min_signed_delta(constrained, 1, -1) > -1e-12
    )
    assert min_signed_delta(constrained, 2, 1) < -0.01
    assert min_signed_delta(fit_boosted_trees(features, labels, config), 0, 1) < -0.01


def test_flat_traversal_matches_recursive_traversal_after_reload(spark, tmp_path):
    save_model(
        spark,
        fit_boosted_trees(*generate_noisy_examples(2000, 1), BoostingConfig()),
        str(tmp_path),
    )
    model = load_model(spark, str(tmp_path))
    features, labels = generate_noisy_examples(300, 2)

    def get_leaf_value(node: int, row) -> float:
        if model.left[node] == node:
            return model.value[node]
        return get_leaf_value(
            model.left[node] + int(row[model.feature[node]] > model.threshold[node]),
            row,
        )

    margins = np.array(
        [
            model.bias + sum(get_leaf_value(root, row) for root in model.roots)
            for row in features
        ]
    )
    assert model.probability(features) == pytest.approx(1 / (1 + np.exp(-margins)))
    assert ((margins > 0) == labels).mean() > 0.88
