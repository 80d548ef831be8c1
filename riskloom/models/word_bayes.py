"""Multinomial naive Bayes over word counts. The model is a DataFrame with one row per term."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.expressions import double
from riskloom.operators.joins import attach
from riskloom.runtime.workspace import materialize


class MultinomialNaiveBayes(NamedTuple):
    """A fitted binary naive Bayes classifier.

    ``evidence`` holds each ``term``'s log-likelihood ratio as ``log_ratio``. ``prior`` is the prior
    log-odds, or None if a class was absent from the training data.
    """

    prior: float | None
    evidence: DataFrame

    def log_odds(
        self, documents: DataFrame, term_counts: DataFrame, key: str
    ) -> DataFrame:
        """Add the ``log_odds`` of class 1 to each document, based on its ``term_counts``."""
        known_terms = attach(term_counts, self.evidence, "term", "inner")
        scores = known_terms.groupBy(key).agg(
            expr("sum(term_count * log_ratio) as log_odds")
        )
        log_odds = expr(f"{double(self.prior)} + coalesce(log_odds, 0D)")
        return documents.join(scores, key, "left").withColumn("log_odds", log_odds)


def fit_multinomial_naive_bayes(
    train_df: DataFrame, term_counts: DataFrame, key: str
) -> MultinomialNaiveBayes:
    """Fit the model with Laplace (add-one) smoothing on documents with a ``label`` of 0 or 1."""
    count_exprs = [
        expr(f"sum(if(label = {c}, term_count, 0)) as uses_{c}") for c in (0, 1)
    ]
    terms = materialize(
        term_counts.join(train_df.select(key, "label"), key)
        .groupBy("term")
        .agg(*count_exprs)
    )
    num_negative, num_positive = train_df.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    total_0, total_1 = (
        total or 1
        for total in terms.selectExpr("sum(uses_0 + 1)", "sum(uses_1 + 1)").first()
    )
    log_ratio = (
        f"ln(((uses_1 + 1) / {total_1}) / ((uses_0 + 1) / {total_0})) as log_ratio"
    )
    prior = (
        math.log(num_positive / num_negative) if num_negative and num_positive else None
    )
    return MultinomialNaiveBayes(prior, terms.selectExpr("term", log_ratio))
