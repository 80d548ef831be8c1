"""Compare the exactly computed columns of the embedding and n-gram jobs with reference SQL."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.llm import jobs
from tests.llm.corpus import documents, generate_text, write_embeddings
from tests.support import Tables, assert_same_rows


@pytest.fixture(params=["given", "odd"])
def folder(request, spark, tables, tmp_path) -> str:
    """Provide the source tables, or synthetic ones with invalid rows and one-third duplicates."""
    if request.param == "given":
        return tables.folder
    vectors = np.random.default_rng(0).standard_t(2, (90, 64))
    vectors[::3] = vectors[0]
    invalid = [
        None,
        *([value] + [0.5] * 63 for value in (None, np.nan, np.inf, -np.inf)),
    ]
    texts = [
        None,
        "",
        " \t\n",
        "ÄB äb Ab\x0baB\xa0ab",
        "again " * 30_000,
        *[generate_text(1)] * 10,
    ]
    docs_df = documents(
        spark, list(enumerate(texts + [generate_text(seed) for seed in range(15)], -4))
    )
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    return write_embeddings(tmp_path, list(enumerate(vectors.tolist() + invalid, -7)))


def test_clusters_match_sql(spark, folder):
    result_df = jobs.embedding_clusters(spark, folder)
    assert_same_rows(
        result_df.toArrow(), Tables(spark, folder).sql("FROM $embedding_clusters")
    )


def test_deviations_from_mean_match_sql(spark, folder):
    result_df = (
        jobs.whitened_embeddings(spark, folder)
        .select("vec_id", "n", "deviation")
        .distinct()
    )
    assert_same_rows(
        result_df.toArrow(), Tables(spark, folder).sql("FROM $embedding_deviations")
    )


def test_unigram_scores_match_sql(spark, folder):
    result_df = jobs.language_model_scores(spark, folder).drop("score")
    assert_same_rows(
        result_df.toArrow(), Tables(spark, folder).sql("FROM $unigram_scores")
    )
