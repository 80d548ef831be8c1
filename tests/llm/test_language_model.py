import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies
from pyspark.sql.functions import col, lit

from riskloom.llm import jobs
from riskloom.llm.elias_fano import EliasFano, encode
from riskloom.llm.exchange import distinct_rows, pack, unpack
from riskloom.llm.language_model import NgramConfig, fit_and_score, score_texts
from riskloom.llm.ngram_trie import (
    PROBABILITIES,
    count_prefixes,
    mmap_trie,
    quantise,
    serialize_trie,
)
from riskloom.sources.model_store import load_model, save_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_records,
    add_conflicting_columns,
)
from tests.outages import simulate_shuffle_loss

END_TOKEN = b""
NUMBERS = strategies.integers(0, 40) | strategies.integers(0, 1 << 61)


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END_TOKEN]


def quantize_probability(probability: float) -> float:
    return 10 ** -((round(math.sqrt(-math.log10(probability)) * 63.5) / 63.5) ** 2)


class ReferenceLanguageModel:
    """Dictionary-based n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, settings=NgramConfig(), stored=quantize_probability):
        self.order = settings.order
        self.discount = settings.discount
        self.stored = stored
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.totals, self.followers = Counter(), Counter(
            ngram[:-1] for ngram in self.counts
        )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def grams(self, text):
        tokens = [END_TOKEN, *tokenize(text)]
        return [
            tuple(tokens[max(i - self.order, 0) : i]) for i in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram) -> float:
        if not ngram:
            return 1 / (self.followers[()] + 1)
        if not (total := self.totals[ngram[:-1]]):
            return self.chance(ngram[1:])
        count = self.counts[ngram]
        backoff = self.discount * self.followers[ngram[:-1]] / total
        discounted = self.stored((count - self.discount) / total) if count else 0
        return discounted + (
            self.stored(backoff) if ngram[:-1] else backoff
        ) * self.chance(ngram[1:])

    def row(self, text) -> dict:
        counts = [self.counts[token,] for token in tokenize(text)]
        normalizer = self.totals[()] + 0.1 * (self.followers[()] + 1)
        score = sum(
            math.log10(min(self.chance(ngram), 1)) for ngram in self.grams(text)
        )
        return {
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "base_score": pytest.approx(
                sum(math.log10((c + 0.1) / normalizer) for c in counts)
            ),
            "score": pytest.approx(score),
        }


def generate_skewed_texts(count: int, seed: int = 0) -> list[str]:
    """Generate small-vocabulary texts in which one bigram makes up about a third of the tokens."""
    rng = random.Random(seed)
    words = ["of the"] * 20 + ["a"] * 5 + [f"w{i}" for i in range(75)]
    return [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(count)]


def test_corpus_scores_match_reference_model(spark, tables):
    texts = tables.rows("FROM documents", "doc_id").text.to_dict()
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    reference = ReferenceLanguageModel(
        [text for i, text in texts.items() if not held_out[i]]
    )
    actual = collect_sorted_records(jobs.language_model_scores(spark, tables.folder))
    assert actual == [
        {"doc_id": i, "held_out": held_out[i], "train_tokens": reference.totals[()]}
        | reference.row(text)
        for i, text in texts.items()
    ]
    held_out_rows = [row for row in actual if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )


@pytest.mark.parametrize("order", [2, 4])
def test_skewed_contexts_are_split_and_saved_model_scores_new_texts(
    spark, tmp_path, order
):
    texts = generate_skewed_texts(300)
    new_texts = [*generate_skewed_texts(40, seed=1), "of the unheard of the", None]
    settings = NgramConfig(order, chunk_bytes=8000, shard_entries=900)
    model, scores = fit_and_score(documents(spark, texts), settings=settings)
    reference = ReferenceLanguageModel(texts, settings)
    assert collect_sorted_records(scores) == [
        {"doc_id": i} | reference.row(text) for i, text in enumerate(texts)
    ]
    shard_sizes = [len(serialized) for _, serialized in model.tries.collect()]
    assert len(model.crown.keys) > 2 * order and max(shard_sizes) < 2.5 * np.mean(
        shard_sizes
    )

    save_model(spark, model, str(tmp_path))
    actual = collect_sorted_records(
        score_texts(documents(spark, new_texts), load_model(spark, str(tmp_path)))
    )
    assert actual == [
        {"doc_id": i} | reference.row(text) for i, text in enumerate(new_texts)
    ]


def test_smoothed_probabilities_sum_to_one_with_small_quantization_error():
    texts = generate_skewed_texts(300)
    exact = ReferenceLanguageModel(texts, stored=float)
    quantized = ReferenceLanguageModel(texts)
    vocab = [*{token for text in texts for token in tokenize(text)}, b"unknown"]
    for context in [(END_TOKEN,), (b"of", b"the"), (b"w1", b"w2"), (b"unknown", b"a")]:
        assert sum(exact.chance((*context, word)) for word in vocab) == pytest.approx(1)
        assert sum(
            quantized.chance((*context, word)) for word in vocab
        ) == pytest.approx(1, abs=0.03)
    probs = np.logspace(-15, 0, 1000)
    assert PROBABILITIES[quantise(probs)] == pytest.approx(
        list(map(quantize_probability, probs))
    )


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "trains", "score", "chunk"
    )
    _, scores = fit_and_score(docs, trains=col("doc_id") != 4)
    reference = ReferenceLanguageModel(
        [text for i, text in EDGE_CASE_ROWS if i not in (4, None)]
    )
    sorted_rows = sorted(EDGE_CASE_ROWS, key=lambda row: row[0] or math.inf)
    assert collect_sorted_records(scores) == [
        {"doc_id": i} | reference.row(text) for i, text in sorted_rows
    ]


def test_handles_empty_table_and_empty_training_set(spark):
    model, scores = fit_and_score(documents(spark, []))
    assert not collect_sorted_records(scores)
    docs = documents(spark, ["Two words"])
    expected = [
        {"doc_id": 0, "n_tokens": 3, "n_known": 0, "base_score": 0.0, "score": 0.0}
    ]
    assert collect_sorted_records(score_texts(docs, model)) == expected
    assert collect_sorted_records(fit_and_score(docs, trains=lit(False))[1]) == expected


def test_scores_are_unchanged_after_shuffle_loss(spark):
    texts = [generate_text(seed % 15) for seed in range(20)]
    with simulate_shuffle_loss(spark):
        actual = collect_sorted_records(
            fit_and_score(documents(spark, texts).repartition(3))[1]
        )
    reference = ReferenceLanguageModel(texts)
    assert actual == [
        {"doc_id": i} | reference.row(text) for i, text in enumerate(texts)
    ]


@given(
    strategies.lists(NUMBERS, min_size=1, max_size=300),
    strategies.lists(NUMBERS, max_size=30),
)
def test_elias_fano_access_and_search_match_sorted_array(values, extra_targets):
    values, targets = np.sort(values), np.array(values + extra_targets)
    sequence = EliasFano(encode(values))
    assert (sequence[np.arange(len(values))] == values).all()
    indices, is_equal = sequence.successor(targets)
    assert (indices == np.searchsorted(values, targets)).all()
    assert (is_equal == np.isin(targets, values)).all()


@given(strategies.lists(strategies.tuples(NUMBERS, NUMBERS, NUMBERS), max_size=60))
def test_rows_round_trip_through_packing_and_deduplication(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert (unpack(pack(columns)) == columns).all()
    distinct, inverse = distinct_rows(columns)
    assert list(zip(*distinct)) == sorted(set(rows))
    assert (np.array(distinct)[:, inverse] == columns).all()


def test_trie_is_compact_memory_mapped_and_matches_only_stored_ngrams():
    samples = np.random.default_rng(0).zipf(1.2, (3, 200_000)) % 50_000 + 1
    ngrams, inverse = distinct_rows(samples)
    counts = np.bincount(inverse) * (np.arange(len(ngrams[0])) % 2)
    levels = count_prefixes(ngrams, counts)
    values = [1 / level.counts for level in levels]
    serialized = serialize_trie(levels, values, values[:-1])
    assert len(serialized) < 4 * sum(len(level.words) for level in levels)
    trie = mmap_trie(serialized)
    assert not trie.levels[2][1].low.flags.writeable
    assert (trie.look_up(ngrams)[-1] == quantise((counts > 0) / counts.clip(1))).all()
