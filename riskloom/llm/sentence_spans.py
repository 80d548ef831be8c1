"""Deduplicate passages across a corpus using sliding windows of sentences and words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.frames import join_salted, with_outputs
from riskloom.llm.texts import (
    ODD_MULTIPLIER,
    Texts,
    Words,
    to_list_array,
    chunks,
    byte_to_char_offsets,
    coverage_mask,
    map_texts,
    offsets,
    window_hashes,
)
from riskloom.operators.joins import attach
from riskloom.runtime.workspace import materialize

SENTENCE_TERMINATORS = list(b".!?")
CLOSING_PUNCTUATION = list(b"\"')]")

# Average number of words per part when a long sentence is split.
WORDS_PER_PART = 4

# Number of leading or trailing words that different sentences often share by chance.
CHANCE_WORDS = 2

RANGES_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class SpanConfig:
    """Window sizes for span deduplication.

    A span is the shortest window of ``sentences`` sentences starting or ending at each sentence.
    It is extended to ``min_words`` words, since a few short sentences can repeat by chance, and
    stops early once it reaches ``enough_words``. Longer sentences are split into parts at words
    selected by hash (content-defined chunking), so duplicates are also found in run-on text.

    N-grams of ``enough_words`` words are also spans, regardless of sentence boundaries, if they
    have the minimum hash in a window of ``sure_words`` words (winnowing; Schleimer et al., 2003).
    A duplicate passage of that length is therefore always detected, and its n-grams cover all but
    at most ``sure_words - enough_words`` words at either end. An n-gram that adds no more than
    ``CHANCE_WORDS`` words to duplicate sentences is ignored, which preserves the next sentence.

    A sentence that overlaps a duplicate span is removed entirely. The exception is a sequence of
    more than ``longest_sentence`` words with no sentence boundary, where only the span is removed.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    sure_words: int = 51
    longest_sentence: int = 100

    def __post_init__(self):
        if self.sentences < 1 or not 0 < self.min_words <= self.enough_words:
            raise ValueError(
                "sizes must be positive, with min_words at most enough_words"
            )
        if min(self.sure_words, self.longest_sentence) < self.enough_words:
            raise ValueError(
                "sure_words and longest_sentence must be at least enough_words"
            )


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence in ``text`` that overlaps a previously seen span.

    A span counts as seen if it occurs in a document with a smaller ``doc_id`` or earlier in the
    same document. A sentence ends at a newline or at a word ending in ``.``, ``!`` or ``?``. Spans
    are compared by a 64-bit hash that ignores whitespace and ASCII case. Adds ``n_sentences``,
    ``n_removed_sentences`` (including partially removed run-on text) and ``removed``, the code
    point ranges removed from the original text.

    Only hashes and ids are shuffled to find duplicates, and hot spans are salted. Returns one row
    per input row. Null and empty texts are unchanged, and long texts are not truncated. Rows with
    the same id are not deduplicated against each other, and a row with a null id is only
    deduplicated against itself. Output columns overwrite input columns of the same name; others
    pass through. Empty input returns an empty DataFrame.
    """

    def get_distinct_hashes(texts: Texts) -> pa.Array:
        spans = Spans(texts, config)
        is_first = ~pd.Index(spans.keys).duplicated()
        return to_list_array(
            spans.hashes[is_first],
            np.bincount(spans.rows[is_first], minlength=len(texts)),
        )

    hashes = map_texts("text", "array<long>", lambda: get_distinct_hashes).alias(
        "spans"
    )
    # Many texts may share an id, so collect duplicates per text to bound each set by text length.
    text_hash = xxhash64("text").alias("version")
    spans_df = docs.where("doc_id is not null").select("doc_id", text_hash, hashes)
    spans_df = spans_df.select("doc_id", "version", explode("spans").alias("span"))
    counts_df = spans_df.groupBy("span").agg(
        F.min("doc_id").alias("first"), count("*").alias("n_rows")
    )
    repeated_spans_df = materialize(counts_df.where("n_rows > 1"))
    duplicates_df = join_salted(spans_df, repeated_spans_df, "span", "doc_id").where(
        "doc_id > first"
    )
    seen_df = duplicates_df.groupBy("doc_id", "version").agg(
        collect_set("span").alias("seen")
    )

    output_schema = """text string, n_sentences long, n_removed_sentences long,
        removed array<struct<start: long, end: long>>"""

    @arrow_udf(output_schema)
    def deduplicate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_array, seen_hashes in batches:
            for texts in chunks(text_array):
                yield _remove_repeats(texts, seen_hashes[: len(texts)], config)
                seen_hashes = seen_hashes[len(texts) :]

    result_df = docs.select(struct("*").alias("row"), "doc_id", text_hash)
    result_df = attach(result_df, seen_df, ["doc_id", "version"])
    result_df = with_outputs(
        result_df, deduplicate.asNondeterministic()("row.text", "seen")
    )
    row = col("row").withField("text", when(isnotnull("row.text"), col("text")))
    for name in ("n_sentences", "n_removed_sentences", "removed"):
        row = row.withField(name, col(name))
    return result_df.select(row.alias("row")).select("row.*")


class Spans:
    """Words and spans of a batch of texts. Spans cover word offsets ``firsts`` up to ``ends``.

    ``edges`` holds the word offset of each unsplit sentence, followed by the total word count.
    """

    def __init__(self, texts: Texts, config: SpanConfig):
        self.words = words = Words(texts.lower())
        word_hashes = words.hashes()
        is_boundary = _find_sentence_ends(texts, words)
        self.edges = np.flatnonzero(is_boundary)
        self.sentence_rows = words.rows[self.edges[:-1]]
        self.sentence_bounds = np.searchsorted(self.edges, words.bounds)

        boundaries = _split_long_sentences(is_boundary, word_hashes, config)
        starts, ends = _find_shortest_spans(boundaries, config)
        in_bounds = (
            ends
            <= np.searchsorted(boundaries, words.bounds)[
                words.rows[boundaries[starts]] + 1
            ]
        )
        starts = boundaries[starts[in_bounds]]
        ends = boundaries[ends[in_bounds]]

        byte_offsets = offsets(words.ends - words.starts)
        packed = words.packed
        ranges = zip(byte_offsets[starts].tolist(), byte_offsets[ends].tolist())
        digests = [xxhash.xxh3_64_intdigest(packed[start:end]) for start, end in ranges]

        ngram_starts, ngram_hashes = _winnow_fingerprints(
            word_hashes, words.remaining(), config
        )
        starts = np.append(starts, ngram_starts)
        ends = np.append(ends, ngram_starts + config.enough_words)
        order = np.argsort(starts, kind="stable")
        self.firsts = starts[order]
        self.ends = ends[order]
        self.rows = words.rows[starts[order]]
        self.is_run = order >= len(digests)
        self.hashes = np.append(np.array(digests, np.uint64), ngram_hashes)[order].view(
            np.int64
        )
        self.keys = _keys(self.hashes, self.rows)


def _find_sentence_ends(texts: Texts, words: Words) -> np.ndarray:
    """Return a mask of sentence boundaries, with an entry before each word and after the last."""
    data = np.frombuffer(texts.raw, np.uint8)
    has_closing_punct = np.isin(data[words.ends - 1], CLOSING_PUNCTUATION) & (
        words.ends - words.starts > 1
    )
    is_boundary = np.append(
        True, np.isin(data[words.ends - 1 - has_closing_punct], SENTENCE_TERMINATORS)
    )
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    return is_boundary


def _split_long_sentences(
    is_boundary: np.ndarray, hashes: np.ndarray, config: SpanConfig
) -> np.ndarray:
    """Return the word offset of each sentence or long-sentence part, then the total word count."""
    lengths = np.diff(np.flatnonzero(is_boundary))
    in_long_sentence = np.repeat(lengths > config.enough_words, lengths)
    return np.flatnonzero(
        is_boundary
        | np.append(False, in_long_sentence & (hashes % WORDS_PER_PART == 0))
    )


def _find_shortest_spans(
    boundaries: np.ndarray, config: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end indices of the shortest spans starting or ending at each sentence."""
    starts = np.arange(len(boundaries) - 1)
    min_ends = np.searchsorted(boundaries, boundaries[:-1] + config.min_words)
    max_ends = np.searchsorted(boundaries, boundaries[:-1] + config.enough_words)
    ends = np.clip(starts + config.sentences, min_ends, max_ends)
    # Also extend each span to every boundary before the end of the next sentence's span.
    span_counts = np.diff(ends, append=len(boundaries)).clip(1)
    extensions = np.arange(span_counts.sum()) - offsets(span_counts)[:-1].repeat(
        span_counts
    )
    return starts.repeat(span_counts), ends.repeat(span_counts) + extensions


def _winnow_fingerprints(
    hashes: np.ndarray, remaining: np.ndarray, config: SpanConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return word offsets and hashes of the minimum-hash n-grams in each ``sure_words`` window."""
    ngram_hashes = window_hashes(hashes, remaining, config.enough_words)
    shifts = range(1, config.sure_words - config.enough_words + 1)
    window_min = ngram_hashes.copy()
    for shift in shifts:
        np.minimum(window_min[:-shift], ngram_hashes[shift:], out=window_min[:-shift])
    is_full_window = remaining >= config.sure_words
    selected = is_full_window & (ngram_hashes == window_min)
    for shift in shifts:
        selected[shift:] |= is_full_window[:-shift] & (
            ngram_hashes[shift:] == window_min[:-shift]
        )
    return np.flatnonzero(selected), ngram_hashes[selected]


def _keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Combine span hashes with row indices so keys match only for the same span in one text."""
    return hashes.view(np.uint64) ^ (rows.astype(np.uint64) * ODD_MULTIPLIER)


def _remove_repeats(
    texts: Texts, seen_hashes: pa.ListArray, config: SpanConfig
) -> pa.Array:
    spans = Spans(texts, config)
    rows = np.repeat(
        np.arange(len(texts)), seen_hashes.value_lengths().fill_null(0).to_numpy()
    )
    keys = pd.Index(spans.keys)
    is_dup = keys.duplicated() | keys.isin(
        _keys(seen_hashes.flatten().to_numpy(), rows)
    )
    is_sentence_dup = is_dup & ~spans.is_run
    uncovered_cumsum = offsets(
        ~coverage_mask(
            spans.firsts[is_sentence_dup], spans.ends[is_sentence_dup], len(spans.words)
        )
    )
    is_dup &= is_sentence_dup | (
        uncovered_cumsum[spans.ends] - uncovered_cumsum[spans.firsts] > CHANCE_WORDS
    )
    is_covered = coverage_mask(
        spans.firsts[is_dup], spans.ends[is_dup], len(spans.words)
    )
    overlaps_dup = np.diff(offsets(is_covered)[spans.edges]) > 0
    lengths = np.diff(spans.edges)
    drop_mask = is_covered | np.repeat(
        overlaps_dup & (lengths <= config.longest_sentence), lengths
    )
    n_removed = np.bincount(spans.sentence_rows[overlaps_dup], minlength=len(texts))
    cleaned_texts = list(texts.texts)
    removed_ranges = [[] for _ in texts.texts]
    for row in np.flatnonzero(n_removed):
        word_start, word_end = spans.words.bounds[row : row + 2]
        transitions = np.flatnonzero(
            np.diff(drop_mask[word_start:word_end], prepend=False, append=False)
        )
        # Removing a word also removes its trailing whitespace, up to the end of the text.
        byte_offsets = np.append(
            spans.words.starts[word_start:word_end], texts.bounds[row + 1] - 1
        )
        ranges, text = (
            byte_offsets[transitions].reshape(-1, 2) - texts.bounds[row],
            cleaned_texts[row],
        )
        retained_ranges = np.reshape([0, *ranges.ravel(), len(text)], (-1, 2))
        cleaned_texts[row] = b"".join(
            text[start:stop] for start, stop in retained_ranges
        )
        removed_ranges[row] = list(
            map(tuple, byte_to_char_offsets(text, ranges).tolist())
        )
    columns = {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_sentences": np.diff(spans.sentence_bounds),
        "n_removed_sentences": n_removed,
        "removed": pa.array(removed_ranges, RANGES_TYPE),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
