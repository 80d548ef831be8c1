"""Language-agnostic count and ratio features that describe a text's writing style."""

import string

import numpy as np
import pandas as pd

from riskloom.llm.texts import (
    CONTINUATION_BYTES,
    ODD_MULTIPLIER,
    WHITE_SPACE,
    Texts,
    Words,
    coverage_mask,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
PHRASE_WINDOW = 3

# Maps each feature to its (numerator, denominator) counts. A None denominator means the raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "full_stop_rate": ("n_full_stops", "n_words"),
    "comma_rate": ("n_commas", "n_words"),
    "finished_line_share": ("n_finished_lines", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "repeated_phrase_share": ("n_phrase_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "long_word_share": ("n_long_words", "n_words"),
}


def compute_text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Compute counts over each full text. Words are delimited by ASCII whitespace."""
    words = Words(texts)
    word_lengths = words.ends - words.starts
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.bounds)
        - texts.count(WHITE_SPACE + CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_capitals": texts.count(string.ascii_uppercase.encode()),
        "n_digits": texts.count(string.digits.encode()),
        "n_punctuation": texts.count(string.punctuation.encode()),
        "n_exclamations": texts.count(b"!"),
        "n_full_stops": texts.count(b"."),
        "n_commas": texts.count(b","),
        "n_short_words": words.total(word_lengths <= 3),
        "n_long_words": words.total(word_lengths >= 15),
        **_line_counts(texts),
        **_repetition_counts(words),
    }


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per ``FEATURES`` entry. 0/0 yields 0."""
    columns = [
        counts[numerator] / (np.maximum(counts[denominator], 1) if denominator else 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.column_stack(columns)


def _line_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Count non-blank lines, duplicates of earlier lines, and lines ending in one of ``.!?``."""
    counts = []
    for text in texts.texts:
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_terminated = sum(line.rstrip()[-1] in b".!?" for line in lines)
        counts.append((len(lines), len(lines) - len(set(lines)), n_terminated))
    return dict(zip(["n_lines", "n_dup_lines", "n_finished_lines"], np.array(counts).T))


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    # Mix the row index into each hash so the same word in different texts is counted separately.
    hashes = words.hashes() ^ (words.rows.astype(np.uint64) * ODD_MULTIPLIER)
    remaining = words.remaining()

    def count_repeated_ngram_words(size: int) -> np.ndarray:
        starts = np.flatnonzero(remaining >= size)
        ngram_hashes = pd.Index(window_hashes(hashes, remaining, size)[starts])
        repeated_starts = starts[ngram_hashes.duplicated(keep=False)]
        return words.total(
            coverage_mask(repeated_starts, repeated_starts + size, len(words))
        )

    codes, _ = pd.factorize(hashes)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, words.rows[is_first], np.bincount(codes))
    return {
        "n_repeat_words": count_repeated_ngram_words(REPEAT_WINDOW),
        "n_phrase_words": count_repeated_ngram_words(PHRASE_WINDOW),
        "n_stutters": words.total(np.diff(codes, prepend=-1) == 0),
        "n_distinct_words": words.total(is_first),
        "n_top_word": top_word_counts,
    }
