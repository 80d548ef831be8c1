"""Gaussian classifiers: naive Bayes and linear discriminant analysis (LDA). Both are computed
from per-class moments, so fitting takes a single aggregation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, element_at, expr, lit

from riskloom.functions.expressions import double, quote_identifier
from riskloom.functions.values import sigmoid
from riskloom.models.linear import LinearModel, build_feature_exprs
from riskloom.models.validation import Folds
from riskloom.operators.moments import (
    Moments,
    is_singular,
    merge_by_key,
    moments_by_key,
)
from riskloom.runtime.blocks import Block, RowBlocks

# Fraction of the largest variance added to every variance, so that none is zero.
VARIANCE_SMOOTHING = 1e-9


@dataclass
class NaiveBayes:
    """Gaussian naive Bayes model. Each array has one row per class."""

    classes: list
    log_priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def predict(
        self, x: np.ndarray, log_odds_offset: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Predict classes, adding ``log_odds_offset`` from other features to the last class."""
        squared_distances = ((x[:, None] - self.means) ** 2 / self.variances).sum(
            axis=2
        )
        scores = self._constants() - squared_distances / 2
        scores[:, -1] += log_odds_offset
        return np.array(self.classes)[scores.argmax(axis=1)]

    def log_odds(self, inputs: str | Sequence[str] = "features") -> Column:
        """Return the log odds of class 1 versus class 0; null unless both were seen in training."""
        if self.classes != [0, 1]:
            return expr("double(null)")
        terms = build_feature_exprs(inputs, self.means.shape[1])
        distance_0, distance_1 = (
            " + ".join(
                f"pow({term} - {double(mean)}, 2) / {double(2 * variance)}"
                for term, mean, variance in zip(terms, means, variances)
            )
            for means, variances in zip(self.means, self.variances)
        )
        return expr(
            f"{double(np.diff(self._constants())[0])} + ({distance_0}) - ({distance_1})"
        )

    def column(self, inputs: str | Sequence[str] = "features") -> Column:
        return sigmoid(self.log_odds(inputs))

    def _constants(self) -> np.ndarray:
        return self.log_priors - np.log(self.variances).sum(axis=1) / 2


def naive_bayes(classes: Mapping[object, Moments]) -> NaiveBayes:
    if not classes:
        return NaiveBayes([], np.empty(0), np.empty((0, 0)), np.empty((0, 0)))
    pooled = reduce(Moments.merge, classes.values())
    counts, means, scatters = map(np.array, zip(*classes.values()))
    smoothing = VARIANCE_SMOOTHING * pooled.scatter.diagonal().max() / pooled.count
    variances = scatters.diagonal(axis1=1, axis2=2) / counts[:, None] + (
        smoothing or 1.0
    )
    return NaiveBayes(list(classes), np.log(counts / pooled.count), means, variances)


def fit_naive_bayes(df: DataFrame, columns: Sequence[str], label: str) -> NaiveBayes:
    """Fit on rows labelled 0 or 1. No covariances are needed, so SQL aggregates suffice."""
    means, variances = (
        expr(
            f"array({', '.join(f'{aggregate}({quote_identifier(name)})' for name in columns)})"
        )
        for aggregate in ("avg", "var_pop")
    )
    stats_df = (
        df.filter(f"{label} in (0, 1)").groupBy(label).agg(count("*"), means, variances)
    )
    return naive_bayes(
        {
            key: Moments(n, np.array(mean), n * np.diag(var))
            for key, n, mean, var in sorted(stats_df.collect())
        }
    )


@dataclass
class Discriminant:
    """LDA model: classes share a covariance, and each has a linear score of the centred features."""

    classes: list
    coefficients: np.ndarray
    intercepts: np.ndarray
    singular: bool

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.array(self.classes)[
            (x @ self.coefficients.T + self.intercepts).argmax(axis=1)
        ]

    def column(self, inputs: str | Sequence[str] = "features") -> Column:
        """Return the probability of class 1 for a binary model."""
        if self.classes != [0, 1]:
            return lit(float(self.classes == [1]))
        score_0, score_1 = self._scores(inputs)
        return sigmoid(score_1 - score_0)

    def classify(self, df: DataFrame, inputs: str | Sequence[str]) -> DataFrame:
        """Add the ``predicted`` class and its posterior ``probability``.

        Ties resolve to the first class. Both columns are null if the covariance was singular.
        """
        if self.singular:
            return df.selectExpr(
                "*", "string(null) as predicted", "double(null) as probability"
            )
        scores = {
            f"_score_{index}": score for index, score in enumerate(self._scores(inputs))
        }
        score_array = f"array({', '.join(scores)})"
        max_score = f"array_max(array({', '.join(scores)}))"
        best_position = expr(f"int(array_position({score_array}, {max_score}))")
        return df.withColumns(scores).select(
            *df.columns,
            element_at(lit(self.classes), best_position).alias("predicted"),
            expr(
                f"1 / ({' + '.join(f'exp({s} - {max_score})' for s in scores)}) as probability"
            ),
        )

    def _scores(self, inputs: str | Sequence[str]) -> list[Column]:
        return [
            LinearModel(*params).column(inputs)
            for params in zip(self.coefficients, self.intercepts)
        ]


def discriminant(classes: Mapping[object, Moments]) -> Discriminant:
    """Fit LDA from class moments, ignoring the zero-variance directions of a singular covariance."""
    if not classes:
        return Discriminant([], np.empty((0, 0)), np.empty(0), singular=True)
    counts, means, scatters = map(np.array, zip(*classes.values()))
    covariance = scatters.sum(axis=0) / max(counts.sum() - len(classes), 1)
    scale = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1))
    inverse = np.linalg.pinv(covariance / np.outer(scale, scale), 1e-12, hermitian=True)
    centre = counts @ means / counts.sum()
    coefficients = (means - centre) / scale @ inverse / scale
    intercepts = (
        np.log(counts / counts.sum())
        - (coefficients * (means + centre)).sum(axis=1) / 2
    )
    return Discriminant(
        list(classes), coefficients, intercepts, is_singular(covariance)
    )


def compute_class_moments_per_split(
    blocks: RowBlocks,
    folds: Folds,
    get_features: Callable = lambda block, split: block["features"],
) -> list[dict[int, Moments]]:
    """Compute per-class moments of ``get_features`` over each split's training rows in one pass."""

    def summarise_block(block: Block) -> dict:
        block_moments = {}
        for split in folds.splits:
            rows = folds.training(block, split)
            by_class = moments_by_key(
                get_features(block, split)[rows], block["label"][rows]
            )
            block_moments.update(
                {(split, label): moments for label, moments in by_class.items()}
            )
        return block_moments

    split_moments = [{} for _ in folds.splits]
    for (split, label), moments in sorted(
        blocks.summarise(summarise_block, merge_by_key, {}).items()
    ):
        split_moments[split][label] = Moments(*moments)
    return split_moments
