"""Score texts with a distributed n-gram language model whose size scales with the corpus.

The model uses interpolated absolute discounting (Ney, Essen and Kneser, 1994), backing off to a
uniform distribution over the vocabulary plus the unknown token. No n-gram is pruned. The trie is
sharded by first word, so each task can count and smooth a context's successors independently.
Contexts too frequent for one shard go into the hot-context trie (``crown``), and their subtrees
are sharded by the next word. Only the hot-context trie, whose size is bounded, is collected to the
driver. Texts are scored by shuffling their n-grams to the shards for lookup.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, posexplode

from riskloom.llm.exchange import (
    Columns,
    LookupRequests,
    look_up_in_shards,
    build_shards_and_look_up,
    distinct_rows,
    receive_responses,
    send_requests,
    unpack,
)
from riskloom.llm.ngram_trie import (
    BACKOFFS,
    NO_WORD,
    PROBABILITIES,
    count_prefixes,
    mmap_trie,
    quantise,
    serialize_trie,
)
from riskloom.llm.texts import ODD_MULTIPLIER, offsets
from riskloom.llm.vocabulary import Corpus, Vocabulary, encode_corpus, learn_vocabulary
from riskloom.runtime.blocks import to_arrow
from riskloom.runtime.workspace import get_parallelism

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Additive smoothing for the unigram base score, applied to every token including the unknown one.
BASE_PSEUDO_COUNT = 0.1

# A context is hot if it would fill this fraction of a shard. Their number is capped per trie level.
HOT_CONTEXT_FRACTION = 1 / 8
MAX_HOT_CONTEXTS = 1 << 14

ROOT, OUTSIDE = 0, -1
WORD_BITS = 44


@dataclass(frozen=True)
class NgramConfig:
    """Model settings. Each observed n-gram of up to ``order`` tokens is discounted by ``discount``.

    A task processes ``chunk_bytes`` of text or a shard of about ``shard_entries`` n-grams. Neither
    affects the scores. Increase both with executor memory: there is one block per (chunk, shard)
    pair, and larger blocks compress better.
    """

    order: int = 3
    discount: float = 0.85
    chunk_bytes: int = 8 << 20
    shard_entries: int = 1 << 20

    def __post_init__(self):
        if not (0 < self.discount < 1 and 2 <= self.order <= 16):
            raise ValueError(
                "the discount must lie between 0 and 1, and the order be from 2 to 16"
            )


@dataclass
class HotContextTrie:
    """Trie of the ``ROOT`` and the hot contexts, stored in level order.

    Each key packs a node's parent index and word id. ``followers`` counts its distinct successors.
    """

    keys: np.ndarray
    counts: np.ndarray
    followers: np.ndarray

    @property
    def parents(self) -> np.ndarray:
        return self.keys >> WORD_BITS

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word) pair, or ``OUTSIDE`` if there is none."""
        is_hot_word = np.zeros((self.keys & (1 << WORD_BITS) - 1).max() + 2, bool)
        is_hot_word[self.keys[1:] & (1 << WORD_BITS) - 1] = True
        rows = np.flatnonzero(
            (parents != OUTSIDE) & is_hot_word.take(words, mode="clip")
        )
        keys = parents[rows] << WORD_BITS | words[rows]
        nodes = np.full(len(words), OUTSIDE)
        positions = np.searchsorted(self.keys, keys)
        nodes[rows] = np.where(
            self.keys.take(positions, mode="clip") == keys, positions, OUTSIDE
        )
        return nodes

    def paths(self, grams: Columns) -> Iterator[np.ndarray]:
        """Yield the node indices of the n-grams' prefixes, one array per prefix length."""
        nodes = np.full(len(grams[0]), ROOT)
        for words in grams:
            yield (nodes := self.children(nodes, words))


@dataclass
class NgramModel:
    """A fitted n-gram model, persisted in full by ``save_model``.

    ``tries`` holds the serialized trie (``image``) of each ``shard``.
    """

    settings: NgramConfig
    vocabulary: Vocabulary
    crown: HotContextTrie
    tries: DataFrame
    shards: int


def fit_and_score(
    docs: DataFrame, trains: Column | None = None, settings: NgramConfig = NgramConfig()
) -> tuple[NgramModel, DataFrame]:
    """Fit a model on the rows where ``trains`` is true (all by default) and score every row.

    Scores match ``score_texts``, but fitting and scoring share a single n-gram shuffle. Duplicate
    rows are each counted. With no training rows, every token has probability 1.
    """
    trains = lit(True) if trains is None else trains
    vocabulary, corpus = learn_vocabulary(
        docs, trains, settings.chunk_bytes, settings.shard_entries
    )
    shards = max(
        math.ceil(corpus.n_tokens / settings.shard_entries),
        get_parallelism(docs.sparkSession),
    )
    crown = _build_hot_context_trie(corpus, vocabulary.tokens, settings)
    requests = send_requests(
        corpus.chunks, partial(_build_ngram_requests, settings.order, crown, shards)
    )
    build_shard = partial(_build_shard, crown, settings.discount)
    tries, responses = build_shards_and_look_up(requests, shards, build_shard, _look_up)

    successor_counts = crown.followers.copy()
    for node, count in (
        tries.select(posexplode("figures")).groupBy("pos").sum("col").collect()
    ):
        successor_counts[node] += count
    crown = replace(crown, followers=successor_counts)
    model = NgramModel(settings, vocabulary, crown, tries.drop("figures"), shards)
    return model, _scores(corpus, responses, model)


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each input row.

    ``score`` is the n-gram score of the full text, including the end-of-text token. ``base_score``
    is the unigram score, and ``n_known`` counts the tokens seen in training. Null text is treated
    as empty and has only the end-of-text token. Texts are never truncated. Rows with duplicate or
    null ids are each scored. All other columns are dropped regardless of name, and empty input
    returns an empty DataFrame.
    """
    order = model.settings.order
    corpus = encode_corpus(docs, model.vocabulary, model.settings.chunk_bytes)
    requests = send_requests(
        corpus.chunks, partial(_build_ngram_requests, order, model.crown, model.shards)
    )
    return _scores(
        corpus, look_up_in_shards(requests, model.tries, _look_up, 2 * order - 1), model
    )


def _sliding_windows(
    ids: np.ndarray, lengths: list[int], size: int
) -> list[np.ndarray]:
    """Return a ``size``-token window per position, cut at the text's end or first ``NO_WORD``."""
    columns = [ids]
    remaining = offsets(lengths)[1:].repeat(lengths) - np.arange(len(ids))
    for step in range(1, size):
        columns.append(
            np.roll(ids, -step) * ((step <= remaining) & (columns[-1] != NO_WORD))
        )
    return columns


def _extract_ngrams(chunk: dict, size: int) -> list[np.ndarray]:
    (codes,), (ids, _) = unpack(chunk["codes"]), unpack(chunk["words"])
    return _sliding_windows(ids[codes], chunk["lengths"], size)


def _build_hot_context_trie(
    corpus: Corpus, n_tokens: int, settings: NgramConfig
) -> HotContextTrie:
    """Build the hot-context trie, with ``followers`` counting only successors that are also hot.

    Every word of a hot context must itself be hot, so other words are masked before counting.
    """
    threshold = max(
        settings.shard_entries * HOT_CONTEXT_FRACTION, n_tokens / MAX_HOT_CONTEXTS
    )

    def count_candidates(chunk: dict) -> pa.RecordBatch:
        (codes,), (ids, counts) = unpack(chunk["codes"]), unpack(chunk["words"])
        grams = _sliding_windows(
            (ids * (counts > threshold))[codes], chunk["lengths"], settings.order - 1
        )
        is_candidate = np.repeat(chunk["trains"], chunk["lengths"]) & (
            grams[0] != NO_WORD
        )
        grams, inverse = distinct_rows([column[is_candidate] for column in grams])
        return pa.record_batch(
            {"gram": to_arrow(np.column_stack(grams)), "n": np.bincount(inverse)}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_candidates(chunk) for batch in batches for chunk in batch.to_pylist()
        )

    prefixes = corpus.chunks.mapInArrow(
        count_partition, "gram array<long>, n long"
    ).selectExpr(
        "explode(transform(gram, (word, i) -> slice(gram, 1, i + 1))) as context", "n"
    )
    totals = (
        prefixes.filter(~array_contains("context", NO_WORD)).groupBy("context").sum("n")
    )
    hot_contexts = totals.filter(col("sum(n)") > threshold).collect()
    node_by_context = {(): ROOT}
    keys = [0]
    counts = [n_tokens]
    for context, count in sorted(
        hot_contexts, key=lambda row: (len(row.context), row.context)
    ):
        node_by_context[tuple(context)] = len(keys)
        keys.append(node_by_context[tuple(context[:-1])] << WORD_BITS | context[-1])
        counts.append(count)
    keys = np.array(keys)
    return HotContextTrie(
        keys, np.array(counts), np.bincount(keys[1:] >> WORD_BITS, minlength=len(keys))
    )


def _build_ngram_requests(
    order: int, crown: HotContextTrie, shards: int, chunk: dict
) -> LookupRequests:
    """Route each n-gram to a shard by hashing its longest hot prefix plus the next word."""
    grams = _extract_ngrams(chunk, order)
    hashes = grams[0].view(np.uint64) * ODD_MULTIPLIER
    for hot_nodes, words in zip(crown.paths(grams[:-1]), grams[1:]):
        hot_rows = np.flatnonzero(hot_nodes != OUTSIDE)
        prefix_hash = hashes[hot_rows]
        hashes[hot_rows] = (
            (prefix_hash ^ prefix_hash >> 29) + words[hot_rows].view(np.uint64)
        ) * ODD_MULTIPLIER
    shard_ids = (hashes >> 33).view(np.int64) * shards >> 31
    return LookupRequests(
        grams, shard_ids, np.repeat(chunk["trains"], chunk["lengths"])
    )


def _build_shard(
    crown: HotContextTrie,
    discount: float,
    _shard: int,
    grams: Columns,
    counts: np.ndarray,
) -> tuple[bytes, np.ndarray]:
    """Return a shard's serialized trie and its count of non-hot successors per hot context."""
    levels = count_prefixes(grams, counts)
    probabilities = []
    backoffs = []
    successor_counts = np.zeros_like(crown.followers)
    hot_nodes = np.array([ROOT])
    totals = crown.counts[:1]
    for parents, words, node_counts in levels:
        backoffs.append(
            discount * np.bincount(parents, minlength=len(totals)) / totals.clip(1)
        )
        hot_parents = hot_nodes[parents]
        hot_nodes = crown.children(hot_parents, words)
        node_counts = np.where(
            hot_nodes == OUTSIDE, node_counts, crown.counts[hot_nodes]
        )
        probabilities.append((node_counts - discount) / totals[parents])
        boundary_parents = hot_parents[
            (hot_parents != OUTSIDE) & (hot_nodes == OUTSIDE)
        ]
        successor_counts += np.bincount(
            boundary_parents, minlength=len(successor_counts)
        )
        totals = node_counts
    return serialize_trie(levels, probabilities, backoffs[1:]), successor_counts


def _look_up(image: bytes, grams: Columns) -> Columns:
    return mmap_trie(image).look_up(grams)


def _scores(corpus: Corpus, responses: DataFrame, model: NgramModel) -> DataFrame:
    order = model.settings.order
    discount = model.settings.discount
    crown = model.crown
    vocab_size = model.vocabulary.size
    n_tokens = model.vocabulary.tokens
    uniform_prob = (discount * vocab_size / n_tokens if n_tokens else 1) / (
        vocab_size + 1
    )
    quantised_hot_values = [
        quantise((crown.counts - discount) / crown.counts[crown.parents].clip(1)),
        quantise(discount * crown.followers / crown.counts.clip(1)),
    ]

    def score_chunk(chunk: dict, results: Columns) -> pa.Table:
        (codes,), (ids, counts) = unpack(chunk["codes"]), unpack(chunk["words"])
        lengths = chunk["lengths"]
        starts = offsets(lengths)[:-1]
        # No shard sees all successors of a hot context, so use the hot-context trie's values.
        for level, hot_nodes in enumerate(
            crown.paths(_sliding_windows(ids[codes], lengths, order - 1))
        ):
            hot_rows = np.flatnonzero(hot_nodes != OUTSIDE)
            for column, hot_values in zip(results[2 * level :], quantised_hot_values):
                column[hot_rows] = hot_values[hot_nodes[hot_rows]]

        # Each position predicts the next token. Longer contexts start at earlier positions.
        token_probs = np.roll(PROBABILITIES[results[0]], -1) + uniform_prob
        positions = np.arange(len(codes)) - starts.repeat(lengths)
        for lag in range(order - 1):
            backoff_idx, prob_idx = (
                np.roll(c, lag) * (positions >= lag) for c in results[2 * lag + 1 :][:2]
            )
            token_probs = PROBABILITIES[prob_idx] + BACKOFFS[backoff_idx] * token_probs
        unigram_scores = np.log10(
            (counts + BASE_PSEUDO_COUNT)
            / (n_tokens + BASE_PSEUDO_COUNT * (vocab_size + 1))
        )
        return pa.table(
            {
                "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                "n_tokens": lengths,
                "n_known": np.add.reduceat((counts > 0)[codes], starts, dtype=np.int64),
                "base_score": np.add.reduceat(unigram_scores[codes], starts),
                "score": np.add.reduceat(np.log10(token_probs.clip(max=1)), starts),
            }
        )

    build_requests = partial(_build_ngram_requests, order, crown, model.shards)
    n_tasks = max(corpus.n_chunks, 1)
    return receive_responses(
        corpus.chunks,
        responses,
        n_tasks,
        build_requests,
        score_chunk,
        SCORES_SCHEMA,
        np.uint8,
    )
