"""Spam classification from bag-of-words features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.text import tokens
from riskloom.models.word_bayes import fit_multinomial_naive_bayes
from riskloom.operators.evaluation import class_scores, multiclass_summary
from riskloom.operators.terms import term_counts
from riskloom.runtime.workspace import (
    run_concurrently,
    materialize,
    create_local_dataframe,
    spread,
)
from riskloom.sources.output import JobOutput
from riskloom.sources.tables import read_table

__all__ = ["document_term_counts", "spam_classifier"]


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token in each document (bag of words)."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return term_counts(spread(texts), ["doc_id"], tokens("text"))


def spam_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit multinomial naive Bayes on the labelled documents' term counts and score all documents.

    Toxic documents are the positive class. Documents with an ID divisible by 5 form the test set.
    """
    output = JobOutput(spark, "spam_classifier", out_dir)
    labels = read_table(spark, data_dir, "labels").filter("toxic in (0, 1)")
    documents = (
        read_table(spark, data_dir, "documents")
        .join(labels, "doc_id", "left")
        .selectExpr("doc_id", "toxic as label", "doc_id % 5 = 0 as is_test")
    )
    documents, counts = run_concurrently(
        spark,
        lambda: materialize(documents),
        lambda: output.parquet(document_term_counts(spark, data_dir), "term_counts"),
    )
    model = fit_multinomial_naive_bayes(
        documents.filter("not is_test and label is not null"), counts, "doc_id"
    )
    scored = model.log_odds(documents, counts, "doc_id").selectExpr(
        "*", "int(log_odds > 0) as predicted"
    )
    scored = materialize(scored)

    summary = multiclass_summary(
        scored.filter("is_test and label is not null"), "label"
    )
    confusion_rows = [entry.values() for entry in summary["confusion"]]
    confusion_matrix = create_local_dataframe(
        spark, confusion_rows, "actual int, predicted int, count bigint"
    )
    output.report("test", summary)
    output.report("test_classes", class_scores(confusion_matrix))
    return scored
