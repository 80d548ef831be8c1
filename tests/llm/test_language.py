import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from riskloom.llm import jobs
from riskloom.llm.frames import extract_host
from riskloom.llm.language import (
    FusionConfig,
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from riskloom.llm.texts import Texts
from riskloom.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted_records,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, url string, declared string"
ENGLISH = "the and of to with that was for this from the and " * 3
GERMAN = "der die und nicht sich für eine von mit dem der und " * 3


@pytest.fixture(scope="module")
def model(spark, tables):
    return fit_text_model(
        read_table(spark, tables.folder, "documents").where("doc_id % 2 = 0")
    )


def byte_trigram_buckets(text: str | None) -> list[int]:
    """Return the hash bucket of every byte trigram in each space-padded word."""
    words = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
    trigrams = [
        (b" %b " % word)[start : start + 3]
        for word in words
        for start in range(len(word))
    ]
    return [
        int.from_bytes(trigram, "little") * 0x9E3779B1 % 2**32 // 2**16
        for trigram in trigrams
    ]


@pytest.fixture(scope="module")
def plain_likelihoods(tables):
    """Build a pure-Python reference for per-language log-likelihoods from the training set."""
    counts = defaultdict(Counter)
    train_docs = tables.rows(
        "FROM documents WHERE doc_id % 2 = 0 AND lang IS NOT NULL ORDER BY lang"
    )
    for language, text in zip(train_docs.lang, train_docs.text):
        counts[language].update(byte_trigram_buckets(text))
    profiles = [(freqs, freqs.total()) for freqs in counts.values()]
    smoothing = 0.1 * len(profiles) / sum(total for _, total in profiles)

    def log_likelihoods(text: str) -> list[float]:
        buckets = byte_trigram_buckets(text)
        return [
            sum(math.log(freqs[bucket] / total + smoothing) for bucket in buckets) / 3
            for freqs, total in profiles
        ]

    return log_likelihoods


def identify(spark, model, rows) -> list[dict]:
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return collect_sorted_records(
        identify_languages(spark.createDataFrame(rows_with_ids, DOCUMENT_SCHEMA), model)
    )


def test_accuracy_on_held_out_documents(spark, tables, model):
    docs = read_table(spark, tables.folder, "documents").where("doc_id % 2 = 1")
    predictions = identify_languages(
        docs.selectExpr("*", "source url", "string(null) declared"), model, ["lang"]
    )
    assert predictions.agg(expr("avg(int(lang = language))")).first()[0] > 0.98


def test_every_page_and_document_gets_a_language(spark, tables):
    predictions = jobs.corpus_languages(spark, tables.folder).toPandas()
    pages = tables.rows(
        r"SELECT page_id, regexp_extract(url, '/(\w\w)/', 1) lang FROM pages"
    )
    assert len(predictions) == len(pages) + len(
        tables.rows("SELECT doc_id FROM documents")
    )
    assert predictions.probability.between(0.25, 1).all()
    joined = pages.merge(predictions, on="page_id")
    assert (joined.lang == joined.language).mean() > 0.98 and joined.held_out.all()
    docs = tables.rows("SELECT doc_id, lang FROM documents").merge(
        predictions, on="doc_id"
    )
    assert docs.held_out.mean() == pytest.approx(0.1, abs=0.05)
    assert (docs.lang == docs.language)[docs.held_out].mean() > 0.98


def test_log_likelihoods_match_reference(model, plain_likelihoods):
    texts = [ENGLISH, "", GERMAN, "123 ...", "a", "L'ÉTÉ, l'été\n日本語", "qzx_qzx9qzx"]
    actual = model.log_likelihoods(Texts([text.encode() for text in texts]))
    assert actual == pytest.approx(
        np.array(list(map(plain_likelihoods, texts))), rel=1e-6
    )


def test_posterior_matches_direct_computation(
    spark, model, plain_likelihoods, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(0)
    hosts = ["a.one.de", "b.one.de", "two.de", "three.com"]
    texts = ["in", "er", "de la", "die", "the", ENGLISH, GERMAN]
    rows = [
        (str(rng.choice(texts)), str(rng.choice(hosts)), rng.choice(["de", "en", None]))
        for _ in range(500)
    ]
    prior_strength, declared_weight, tld_odds = vars(FusionConfig()).values()
    log_likelihoods = np.array([plain_likelihoods(text) for text, _, _ in rows])
    text_probs = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    text_probs /= text_probs.sum(axis=1, keepdims=True)
    confusion = np.array(
        [
            text_probs[[row[2] == lang for row in rows]].sum(axis=0)
            for lang in model.languages
        ]
    )
    confusion += prior_strength * (
        declared_weight * np.eye(4) + (1 - declared_weight) / 4
    )
    confusion /= confusion.sum(axis=0)
    for (_, host, declared), doc_probs, actual in zip(
        rows, text_probs, identify(spark, model, rows)
    ):
        prior = (text_probs.sum(axis=0) + 1) * [
            tld_odds if host.endswith(f".{lang}") else 1 for lang in model.languages
        ]
        for depth in (1, 2, 3):
            same_suffix = [
                row[1].split(".")[-depth:] == host.split(".")[-depth:] for row in rows
            ]
            prior = (
                text_probs[same_suffix].sum(axis=0)
                - doc_probs
                + prior_strength * prior / prior.sum()
            )
        posterior = (
            prior
            * doc_probs
            * (confusion[model.languages.index(declared)] if declared else 1)
        )
        assert actual["language"] == model.languages[posterior.argmax()]
        assert actual["probability"] == pytest.approx(
            posterior.max() / posterior.sum(), rel=1e-5
        )


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    background = [(GERMAN, "https://www.blatt.com/a", None)] * 20
    background += [(ENGLISH, f"https://site{i}.com", "en") for i in range(40)]
    cases = {
        ("123", "https://www.blatt.com/b", None): "de",
        ("123", "https://shop.blatt.com/", None): "de",
        ("123", "https://neu.at/", None): "de",
        ("123", "https://new.com/", "de"): "de",
        ("123", "https://other.com/", None): "en",
        (ENGLISH, "https://www.blatt.com/c", "de"): "en",
    }
    actual = identify(spark, model, [*cases, *background])[: len(cases)]
    assert [row["language"] for row in actual] == list(cases.values())
    assert [row["text_language"] for row in actual] == [None] * 5 + ["en"]


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    def make_input_df(rows):
        docs = add_conflicting_columns(documents(spark, rows), "language", "prior")
        return docs.selectExpr("*", "source as url", "'xx' as declared")

    actual = collect_sorted_records(
        identify_languages(make_input_df(EDGE_CASE_ROWS), model)
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(row["language"] for row in actual)
    (tie,) = collect_sorted_records(identify_languages(make_input_df([None]), model))
    assert (tie["language"], tie["probability"]) == ("de", pytest.approx(0.25))
    assert not collect_sorted_records(identify_languages(make_input_df([]), model))
    untrained = fit_text_model(documents(spark, ["No language is named."]))
    assert (
        collect_sorted_records(identify_languages(make_input_df(["Text"]), untrained))[
            0
        ]["language"]
        is None
    )


def test_extracts_declared_language_from_html_and_host_from_url(spark):
    cases = [
        (
            "<HTML class=a LANG='de-AT'>",
            "HTTPS://user@Www.Site.org.:8080/a@b?c",
            "de",
            "www.site.org",
        ),
        (
            '<html><meta content="fr" http-equiv="Content-Language">',
            "site.fr/x",
            "fr",
            "site.fr",
        ),
        ('<html lang=""><p lang="es">', None, None, ""),
    ]
    df = spark.createDataFrame(
        cases, "html string, url string, declared string, host string"
    )
    assert df.select(
        extract_declared_language("html"), extract_host("url")
    ).collect() == [row[2:] for row in cases]
