"""Quality rules and quality scoring, both using boosted trees over text statistics.

Models are fitted on a bounded sample of labelled documents and applied in one scan, without a
shuffle. Features are derived from the text only.

Each input row produces one output row, including duplicates and rows with a null id. Null text is
treated as empty, and long texts are not truncated. Output columns replace input columns of the
same name and all others pass through. Empty input returns an empty DataFrame.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from riskloom.llm.frames import sample_labelled_docs, with_outputs
from riskloom.llm.statistics import FEATURES, build_feature_matrix, compute_text_counts
from riskloom.llm.texts import Texts, map_texts
from riskloom.runtime.blocks import to_arrow, to_numpy

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Monotonic constraints: as a feature increases, the score never rises (-1) or never falls (1).
RULE_DIRECTIONS = {
    "words": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "punctuation_share": -1,
    "exclamation_rate": -1,
    "duplicate_line_share": -1,
    "repeat_share": -1,
    "repeated_phrase_share": -1,
    "stutter_share": -1,
    "distinct_word_share": 1,
    "top_word_share": -1,
}


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    constraints: Mapping[str, int] = RULE_DIRECTIONS,
    max_rows: int = 20_000,
) -> BoostedTrees:
    """Fit shallow boosted trees that are monotonic in the features listed in ``constraints``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). At most ``max_rows`` labelled
    documents are used. If there are none, every score is 0.5 and only the base rules reject texts.
    """
    if unknown := set(constraints) - set(FEATURES):
        raise ValueError(
            f"{sorted(unknown)} are not among the features {list(FEATURES)}"
        )
    settings = BoostingConfig(trees=60, depth=3, learning_rate=0.25)
    signs = [constraints.get(name, 0) for name in FEATURES]
    return fit_boosted_trees(
        *_collect_training_data(docs, labels, max_rows), settings, signs
    )


def apply_quality_rules(
    docs: DataFrame,
    model: BoostedTrees,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the base counts, the model ``score``, and the ``base_failed`` and ``kept`` flags.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated 8-gram). A text fails the base rules if it is too short (including
    empty) or too repetitive. It is kept if it passes them and scores at least ``min_score``.
    """

    def build_outputs(metrics: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
        )
        failed = (metrics["n_words"] < min_words) | is_repetitive
        flags = {
            "base_failed": failed,
            "kept": ~failed & (metrics["score"] >= min_score),
        }
        return (
            {name: metrics[name] for name in BASE_COUNTS}
            | flags
            | {"score": metrics["score"]}
        )

    return with_outputs(docs, _score_quality(model), build_outputs)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: BoostingConfig | None = None,
    max_rows: int = 20_000,
) -> BoostedTrees:
    """Fit unconstrained trees on at most ``max_rows`` documents to predict ``labels.quality``.

    Unless both classes are present, every text gets the same score (0.5 with no examples at all).
    """
    return fit_boosted_trees(
        *_collect_training_data(docs, labels, max_rows), settings or BoostingConfig()
    )


def classify_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if >= ``threshold``)."""

    def build_outputs(metrics: Column) -> dict[str, Column]:
        return {
            "score": metrics["score"],
            "predicted": (metrics["score"] >= threshold).cast("int"),
        }

    return with_outputs(docs, _score_quality(model), build_outputs)


def _score_quality(model: BoostedTrees) -> Column:
    def compute_metrics(texts: Texts) -> pa.Array:
        counts = compute_text_counts(texts)
        columns = [
            *map(counts.get, BASE_COUNTS),
            model.probability(build_feature_matrix(counts)),
        ]
        return pa.StructArray.from_arrays(columns, [*BASE_COUNTS, "score"])

    fields = ", ".join(f"{name} long" for name in BASE_COUNTS)
    return map_texts("text", f"{fields}, score double", lambda: compute_metrics)


def _collect_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    def extract_features(texts: Texts) -> pa.Array:
        return to_arrow(build_feature_matrix(compute_text_counts(texts)))

    sample = sample_labelled_docs(docs, labels, "quality", max_rows)
    features = map_texts("text", "array<double>", lambda: extract_features).alias(
        "features"
    )
    with_features = sample.select("doc_id", "label", features)
    deduplicated = with_features.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    table = deduplicated.toArrow().sort_by("doc_id")
    return to_numpy(table["features"]).reshape(-1, len(FEATURES)), to_numpy(
        table["label"]
    )
