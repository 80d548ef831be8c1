"""Bayesian language identification from text, URL and declared language."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exists,
    exp,
    greatest,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from riskloom.functions.expressions import typed_literal
from riskloom.llm.frames import extract_host, join_salted
from riskloom.llm.texts import Texts, chunks, map_texts
from riskloom.runtime.blocks import to_arrow, to_numpy
from riskloom.runtime.workspace import materialize

NGRAM_BYTES = 3
NGRAM_HASH_BITS = 16
SMOOTHING = 0.1

# The model stores one row of 2 ** NGRAM_HASH_BITS values per language.
MAX_LANGUAGES = 512

# Languages expected a priori under each country-code TLD.
TLD_LANGUAGES = {
    "ar": ["es"],
    "at": ["de"],
    "au": ["en"],
    "be": ["nl", "fr"],
    "br": ["pt"],
    "ca": ["en", "fr"],
    "ch": ["de", "fr", "it"],
    "cl": ["es"],
    "cn": ["zh"],
    "cz": ["cs"],
    "de": ["de"],
    "dk": ["da"],
    "es": ["es"],
    "fi": ["fi"],
    "fr": ["fr"],
    "gr": ["el"],
    "hu": ["hu"],
    "ie": ["en"],
    "it": ["it"],
    "jp": ["ja"],
    "kr": ["ko"],
    "mx": ["es"],
    "nl": ["nl"],
    "no": ["no"],
    "nz": ["en"],
    "pl": ["pl"],
    "pt": ["pt"],
    "ro": ["ro"],
    "ru": ["ru"],
    "se": ["sv"],
    "tr": ["tr"],
    "ua": ["uk"],
    "uk": ["en"],
    "us": ["en"],
    "vn": ["vi"],
}

# Matches the registrable domain, such as example.com or example.co.uk.
DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)|^[^.]*)$"

NON_LETTER_BYTES = bytes(range(0x80)).translate(None, string.ascii_letters.encode())


@dataclass
class TextModel:
    """Per-language log-probabilities of hashed byte trigrams."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Texts) -> np.ndarray:
        """Return log-likelihoods per text and language, divided by 3 as a byte is in 3 trigrams."""
        ngrams, bounds = _hash_ngrams(texts)
        cumulative_sums = (
            log_probs[ngrams].cumsum(dtype=float)
            for log_probs in self.log_probabilities
        )
        return (
            np.diff([np.append(0, sums)[bounds] for sums in cumulative_sums]).T
            / NGRAM_BYTES
        )


@dataclass(frozen=True)
class FusionConfig:
    """Prior weights for evidence other than the text.

    A group's prior is smoothed towards its parent level with ``strength`` pseudo-counts. Declared
    languages are assumed correct with probability ``declared_trust``, and a country's languages
    ``suffix_odds`` times more likely under its TLD. Both assumptions are updated from the corpus.
    """

    strength: float = 5.0
    declared_trust: float = 0.8
    suffix_odds: float = 10.0


def fit_text_model(examples: DataFrame) -> TextModel:
    """Fit a byte trigram model on the full text of all ``examples`` with a non-null ``lang``."""
    labelled = examples.filter("lang is not null")
    language_rows = (
        labelled.select("lang").distinct().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values and so holds no language codes"
        )
    languages = [row.lang for row in language_rows]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                for texts in chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    ngram_counts = np.bincount(
                        _hash_ngrams(texts)[0], minlength=1 << NGRAM_HASH_BITS
                    )
                    counts[language] = counts.get(language, 0) + ngram_counts
        for language, ngram_counts in counts.items():
            flat_indices = np.flatnonzero(ngram_counts) + (
                languages.index(language) << NGRAM_HASH_BITS
            )
            yield pa.record_batch(
                {"cell": flat_indices, "n": ngram_counts[ngram_counts > 0]}
            )

    partial_counts = labelled.select("lang", "text").mapInArrow(
        count_ngrams, "cell long, n long"
    )
    flat_indices, sums = map(
        to_numpy, partial_counts.groupBy("cell").sum("n").toArrow().columns
    )
    counts = np.zeros((len(languages), 1 << NGRAM_HASH_BITS))
    counts.flat[flat_indices] = sums
    # Use the same probability floor for every language so that unseen n-grams favour none of them.
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    floor = SMOOTHING * len(languages) / max(totals.sum(), 1)
    return TextModel(languages, np.log(counts / totals + floor).astype(np.float32))


def extract_declared_language(html: Column | str) -> Column:
    """Extract the language declared in a page's ``html`` or ``meta`` tag, or null if absent."""
    code_pattern = r"""\s*=\s*["']?\s*([a-z]{2,3})\b"""
    prefixes = [
        r"<html\b[^<>]*?[\s:]lang",
        r"<meta\b(?=[^<>]*content-language)[^<>]*?\scontent",
    ]
    matches = [
        nullif(regexp_extract(html, f"(?i){prefix}{code_pattern}", 1), lit(""))
        for prefix in prefixes
    ]
    return lower(coalesce(*matches))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's ``keys``, predicted ``language``, ``probability`` and ``text_language``.

    ``df`` must have ``text``, ``url`` and ``declared``. The posterior is the product of the text
    likelihood, P(declared | language) and a host prior. The prior is smoothed hierarchically from
    corpus to TLD to domain to host, using leave-one-out text predictions at each level. The
    reliability of declarations is estimated from the same rows. ``text_language`` is the
    prediction from the text alone.

    Texts are read once and never shuffled; hot hosts and TLDs are salted. Each input row produces
    one output row, including duplicates. A text that is null or has no letters is classified from
    the other evidence alone and has a null ``text_language``. Null URLs, null declarations and
    declared languages unknown to the model are ignored. Ties are broken by language name. A model
    with no languages returns nulls. Other columns are dropped.
    Empty input produces empty output.
    """
    if not model.languages:
        output_types = {
            "language": "string",
            "probability": "double",
            "text_language": "string",
        }
        return df.select(
            *keys,
            *[lit(None).cast(output_types[name]).alias(name) for name in output_types],
        )
    languages = typed_literal(model.languages, "array<string>")
    n_languages = len(model.languages)
    evidence = materialize(_build_evidence(df, model, keys))
    corpus_prior, declared_log_probs = _compute_corpus_stats(
        evidence, n_languages, config
    )

    tld_languages = try_element_at(
        typed_literal(TLD_LANGUAGES, "map<string,array<string>>"), "suffix"
    )

    def apply_tld_boost(language: Column, prior: Column) -> Column:
        return prior * when(
            array_contains(tld_languages, language), config.suffix_odds
        ).otherwise(1)

    tld_prior = zip_with(
        languages, typed_literal(corpus_prior, "array<double>"), apply_tld_boost
    )
    fused = evidence.withColumn("prior", tld_prior).withColumn(
        "prior", _normalise_weights("prior")
    )
    for level in ("suffix", "domain", "host"):
        group_stats = evidence.groupBy(level).agg(
            _sum_beliefs(n_languages), F.count("*").alias("n_rows")
        )
        row_bytes = octet_length(level) + 8 * n_languages + 48
        fused = join_salted(
            fused, materialize(group_stats), level, "row", "left", row_bytes
        )
        leave_one_out = zip_with(
            "total", "belief", lambda total, belief: greatest(total - belief, lit(0))
        )
        smoothed = zip_with(
            leave_one_out, "prior", lambda count, prior: count + config.strength * prior
        )
        fused = fused.withColumn(
            "prior", coalesce(when(col(level) != "", smoothed), "prior")
        )
        fused = fused.withColumn("prior", _normalise_weights("prior")).drop(
            "total", level
        )

    declared_scores = typed_literal(declared_log_probs, "array<array<double>>")[
        col("declared")
    ]
    logits = transform(
        "likelihood",
        lambda text_score, i: text_score + log(col("prior")[i]) + declared_scores[i],
    )
    fused = _with_softmax(fused.withColumn("logs", logits), "logs", "posterior")

    def get_top_language(scores_col: str) -> Column:
        return element_at(
            languages, array_position(scores_col, array_max(scores_col)).cast("int")
        )

    return fused.select(
        "key.*",
        get_top_language("posterior").alias("language"),
        array_max("posterior").alias("probability"),
        when(array_max("belief") > 0, get_top_language("belief")).alias(
            "text_language"
        ),
    )


def _build_evidence(df: DataFrame, model: TextModel, keys: Sequence[str]) -> DataFrame:
    """Compute URL grouping keys, the 1-based ``declared`` index and the text-only ``belief``."""

    def score_texts(texts: Texts) -> pa.Array:
        return to_arrow(model.log_likelihoods(texts))

    host = extract_host("url")
    declared_index = array_position(
        typed_literal(model.languages, "array<string>"), col("declared")
    )
    scored = df.select(
        struct(*keys).alias("key"),
        monotonically_increasing_id().alias("row"),
        regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        regexp_extract(host, DOMAIN_PATTERN, 1).alias("domain"),
        host.alias("host"),
        zeroifnull(declared_index).cast("int").alias("declared"),
        map_texts("text", "array<double>", lambda: score_texts).alias("likelihood"),
    )
    has_text = exists("likelihood", lambda text_score: text_score != 0).cast("int")
    evidence = _with_softmax(scored, "likelihood", "belief")
    return evidence.withColumn(
        "belief", transform("belief", lambda prob: prob * has_text)
    )


def _compute_corpus_stats(
    evidence: DataFrame, n_languages: int, config: FusionConfig
) -> tuple[list, list]:
    """Return the corpus language prior and log P(declared | language); row 0 means undeclared."""
    counts = np.zeros((n_languages + 1, n_languages))
    for declared_index, total in (
        evidence.groupBy("declared").agg(_sum_beliefs(n_languages)).collect()
    ):
        counts[declared_index] = total
    corpus_prior = (counts.sum(axis=0) + 1) / (counts.sum() + n_languages)
    declared_prior = (
        config.declared_trust * np.eye(n_languages)
        + (1 - config.declared_trust) / n_languages
    )
    declared_counts = counts[1:] + config.strength * declared_prior
    declared_probs = np.vstack(
        [np.ones(n_languages), declared_counts / declared_counts.sum(axis=0)]
    )
    return corpus_prior.tolist(), np.log(declared_probs).tolist()


def _sum_beliefs(n_languages: int) -> Column:
    return array(*[F.sum(col("belief")[i]) for i in range(n_languages)]).alias("total")


def _normalise_weights(weights_col: str) -> Column:
    return aggregate(
        weights_col,
        lit(0.0),
        lambda total, weight: total + weight,
        lambda total: transform(weights_col, lambda weight: weight / total),
    )


def _with_softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    weights = transform(logits_col, lambda logit: exp(logit - array_max(logits_col)))
    return df.withColumn(output_col, weights).withColumn(
        output_col, _normalise_weights(output_col)
    )


def _hash_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte; return the hashes and per-text offsets."""
    non_letters_to_spaces = bytes.maketrans(
        NON_LETTER_BYTES, b" " * len(NON_LETTER_BYTES)
    )
    normalised = b" " + texts.raw.lower().translate(non_letters_to_spaces) + b"  "
    letter_positions = np.flatnonzero(
        np.frombuffer(normalised, np.uint8, offset=1) != ord(" ")
    )
    windows = np.ndarray(len(texts.raw), "<u4", normalised, strides=1)[letter_positions]
    hashes = (windows & 0xFFFFFF) * np.uint32(0x9E3779B1) >> (32 - NGRAM_HASH_BITS)
    return hashes.astype(np.intp), np.searchsorted(letter_positions, texts.bounds)
