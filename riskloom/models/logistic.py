"""Logistic regression with dense or sparse features, hyperparameter tuning and feature selection.

Training examples have ``features`` and ``label`` columns. ``cost`` weights the summed log loss
against the penalty; it is the inverse regularisation strength, usually written C.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    zeroifnull,
)

from riskloom.functions.expressions import typed_literal
from riskloom.functions.values import sigmoid
from riskloom.models.gaussian import compute_class_moments_per_split, discriminant
from riskloom.models.linear import LinearModel
from riskloom.models.newton import (
    FitSpec,
    Solution,
    minimise,
    sparse_margins,
    squared_loss,
)
from riskloom.models.validation import Folds, mean_fold_auc
from riskloom.operators.joins import attach
from riskloom.runtime.blocks import Block, RowBlocks
from riskloom.runtime.workspace import materialize

FOLD_TOLERANCE = 1e-6

# Up to this many sparse features are fitted with the full Hessian and scored without a join.
MAX_DENSIFIED_FEATURES = 256

# Fitting reads rows in batches small enough to stay in the CPU cache.
BATCH_ROWS = 2000


@dataclass
class LogisticModel:
    """Logistic model whose ``weights`` cover ``sparse`` sparse features, dense ones, then intercept.

    Multiclass models have one row of one-vs-rest weights per class.
    """

    weights: np.ndarray
    sparse: int = 0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Return log odds from dense features only. Unlike with BLAS, equal rows always tie exactly."""
        dense_weights = self.weights[..., self.sparse : -1]
        return np.einsum("ij,...j->i...", x, dense_weights) + self.weights[..., -1]

    def block_log_odds(self, block: Block) -> np.ndarray:
        sparse_margin = sparse_margins(block, self.weights) if self.sparse else 0
        return self.log_odds(block["features"]) + sparse_margin

    def predict_block(self, block: Block) -> np.ndarray:
        return predict_classes(self.block_log_odds(block))

    def with_levels(self, df: DataFrame) -> DataFrame:
        """Add ``rare_margin`` from the sparse features in ``rare``, using a join if there are many."""
        if not self.sparse:
            return df
        if self.sparse <= MAX_DENSIFIED_FEATURES:
            weights = typed_literal(
                self.weights[: self.sparse].tolist(), "array<double>"
            )
            margin = aggregate(
                "rare",
                lit(0.0),
                lambda acc, x: acc + zeroifnull(x["value"] * get(weights, x["slot"])),
            )
            return df.withColumn("rare_margin", coalesce(margin, lit(0.0)))
        table = pa.table(
            {"slot": np.arange(self.sparse), "weight": self.weights[: self.sparse]}
        )
        weights = materialize(df.sparkSession.createDataFrame(table))
        entries_df = df.select("rare").distinct().select("rare", inline("rare"))
        margin = expr("sum(value * weight) as rare_margin")
        margins_df = attach(entries_df, weights, "slot").groupBy("rare").agg(margin)
        return attach(df, margins_df, "rare").fillna(0, ["rare_margin"])

    def column(self, inputs: str | Sequence[str] = "features") -> Column:
        """Return a binary model's class 1 probability. Sparse features need ``with_levels`` first."""
        margin = LinearModel(self.weights[self.sparse : -1], self.weights[-1]).column(
            inputs
        )
        return sigmoid(margin + col("rare_margin") if self.sparse else margin)


def predict_classes(margins: np.ndarray) -> np.ndarray:
    """Convert binary (per row) or multiclass (per row and class) margins to predicted classes."""
    return (
        (margins > 0).astype(np.int64) if margins.ndim == 1 else margins.argmax(axis=1)
    )


def get_one_vs_rest_classes(num_classes: int) -> Sequence[int]:
    """Return the positive class of each binary model needed for ``num_classes`` classes."""
    return [1] if num_classes == 2 else range(num_classes)


def stack_weights(solutions: Sequence[Solution], num_classes: int) -> list[np.ndarray]:
    """Stack consecutive solutions, one per ``get_one_vs_rest_classes`` entry, into per-model arrays."""
    weights = [solution.weights for solution in solutions]
    if num_classes == 2:
        return weights
    return [
        np.array(weights[i : i + num_classes])
        for i in range(0, len(weights), num_classes)
    ]


def fit_logistic(
    examples: DataFrame, width: int, cost: float = 1.0, sparse: int = 0
) -> LogisticModel:
    """Fit an L2-penalised model to convergence. ``sparse`` is the number of features in ``rare``."""
    num_densified = sparse if sparse <= MAX_DENSIFIED_FEATURES else 0
    # Convergence is not quadratic without the full Hessian, so the tolerance must be tighter.
    tolerance = 1e-19 if sparse > num_densified else 1e-13 if num_densified else 1e-10
    train_df = examples.select("features", "label", *["rare"] * bool(sparse))
    with RowBlocks(
        train_df,
        lambda block: _pack_block(block, num_densified),
        _iter_unpacked_batches,
    ) as blocks:
        initial_weights = np.zeros(sparse + width + 1)
        (solution,) = minimise(
            blocks, [FitSpec(cost)], [initial_weights], tolerance=tolerance
        )
    return LogisticModel(solution.weights, sparse)


def _pack_block(block: Block, num_densified: int) -> Block:
    """Densify ``num_densified`` sparse features, then bit-pack the block's binary features."""
    x = block.pop("features").T
    if num_densified:
        entries = block.pop("rare")
        x = np.vstack([np.zeros((num_densified, x.shape[1])), x])
        np.add.at(x, (entries["slot"], entries["row"]), entries["value"])
    is_binary = ((x == 0) | (x == 1)).all(axis=1)
    bits = np.packbits((x == 1)[is_binary], axis=1)
    return {
        "is_bit": is_binary,
        "bits": bits,
        "numbers": x[~is_binary],
        "others": block,
    }


def _iter_unpacked_batches(compact: Block) -> Iterator[Block]:
    """Unpack a ``_pack_block`` result into row batches, or one batch if sparse features remain."""
    is_binary = compact["is_bit"]
    other_cols = compact["others"]
    num_rows = compact["numbers"].shape[1]
    bits = np.unpackbits(compact["bits"], axis=1, count=num_rows)
    batch_size = num_rows if "rare" in other_cols else BATCH_ROWS
    for row_slice in (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ):
        label = other_cols["label"][row_slice]
        x = np.empty((len(is_binary), len(label)))
        x[is_binary], x[~is_binary] = (
            bits[:, row_slice],
            compact["numbers"][:, row_slice],
        )
        yield other_cols | {"features": x.T, "label": label}


def fit_l1_logistic(examples: DataFrame, num_rows: int, cost: float) -> LogisticModel:
    """Fit an L1-penalised model on ``num_rows`` examples, shrinking weak coefficients to zero."""
    estimator = LogisticRegression(
        regParam=1 / (cost * num_rows),
        elasticNetParam=1,
        standardization=False,
        maxIter=1000,
        tol=1e-10,
    )
    model = estimator.fit(
        examples.select(array_to_vector("features").alias("features"), "label")
    )
    return LogisticModel(np.append(model.coefficients.toArray(), model.intercept))


def fit_logistic_per_split(
    blocks: RowBlocks,
    folds: Folds,
    width: int,
    costs: Sequence[float],
    num_classes: int = 2,
    sparse: int = 0,
) -> dict[float, list[LogisticModel]]:
    """Fit one model per split for each cost."""
    positives = get_one_vs_rest_classes(num_classes)
    specs = [
        FitSpec(cost, split, p)
        for split in folds.splits
        for cost in costs
        for p in positives
    ]
    initial_weights = [np.zeros(sparse + width + 1)] * len(specs)
    solutions = minimise(
        blocks, specs, initial_weights, folds=folds, tolerance=FOLD_TOLERANCE
    )
    models = [
        LogisticModel(weights, sparse)
        for weights in stack_weights(solutions, num_classes)
    ]
    return {cost: models[index :: len(costs)] for index, cost in enumerate(costs)}


def fit_discriminant_per_split(
    blocks: RowBlocks, folds: Folds, width: int, sparse: int = 0, cost: float = 1.0
) -> list[LogisticModel]:
    """Fit regularised binary LDA per split without building a matrix for the ``sparse`` features.

    A ridge regression of the label gives the discriminant direction. One more pass computes the
    class means and pooled variance along it, which determine the logistic posterior.
    """
    specs = [FitSpec(cost, split) for split in folds.splits]
    initial_weights = [np.zeros(sparse + width + 1)] * len(specs)
    solutions = minimise(
        blocks, specs, initial_weights, squared_loss, folds, FOLD_TOLERANCE
    )
    models = [LogisticModel(solution.weights, sparse) for solution in solutions]
    moments = compute_class_moments_per_split(
        blocks, folds, lambda block, split: models[split].block_log_odds(block)[:, None]
    )
    for model, lda in zip(models, map(discriminant, moments)):
        if lda.classes == [0, 1]:
            model.weights *= lda.coefficients[1, 0] - lda.coefficients[0, 0]
            model.weights[-1] += lda.intercepts[1] - lda.intercepts[0]
    return models


def tune_logistic(
    blocks: RowBlocks, folds: Folds, width: int, costs: Sequence[float]
) -> tuple[LogisticModel, float, dict[float, float]]:
    """Return the refitted model with the best cross-validated ROC AUC, its cost, and AUC by cost."""
    candidates = fit_logistic_per_split(blocks, folds, width, costs)
    aucs = mean_fold_auc(blocks, folds, candidates)
    best_cost = max(aucs, key=aucs.get)
    return candidates[best_cost][folds.refit], best_cost, aucs


def compute_elimination_order(
    examples: DataFrame, width: int, num_to_keep: int, cost: float = 1.0
) -> list[int]:
    """Return the features dropped, in order, by recursive feature elimination to ``num_to_keep``.

    Each step drops the feature with the smallest absolute coefficient in a converged fit. To avoid
    sequential fits, upcoming steps are predicted from the Hessian and fitted speculatively in
    shared passes. A predicted step is used only if the exact fits confirm it.
    """
    with RowBlocks(examples.select("features", "label")) as blocks:
        remaining, dropped = list(range(width)), []
        (solution,) = minimise(blocks, [FitSpec(cost)], [np.zeros(width + 1)])
        solutions = {tuple(remaining): solution}
        while len(remaining) > num_to_keep:
            solution = solutions[tuple(remaining)]
            candidates = _predict_eliminations(remaining, solution, num_to_keep + 1)
            dropped.append(remaining.pop(_find_weakest_feature(solution.weights)))
            if len(remaining) > num_to_keep and tuple(remaining) not in solutions:
                specs = [
                    FitSpec(cost, expand=lambda x, subset=list(subset): x[:, subset])
                    for subset in candidates
                ]
                solutions.update(
                    zip(candidates, minimise(blocks, specs, list(candidates.values())))
                )
    return dropped


def _find_weakest_feature(weights: np.ndarray) -> int:
    return int(np.abs(weights[:-1]).round(12).argmin())


def _predict_eliminations(
    remaining: list[int], solution: Solution, num_to_keep: int
) -> dict[tuple, np.ndarray]:
    """Predict the feature subsets down to size ``num_to_keep``, each with its warm-start weights."""
    remaining = list(remaining)
    weights = solution.weights
    inverse = np.eye(len(weights)) if solution.inverse is None else solution.inverse
    candidates = {}
    while len(remaining) > num_to_keep:
        index = _find_weakest_feature(weights)
        pivot_row = inverse[index] / inverse[index, index]
        weights = np.delete(weights - pivot_row * weights[index], index)
        inverse = np.delete(
            np.delete(inverse - np.outer(pivot_row, inverse[index]), index, 0), index, 1
        )
        del remaining[index]
        candidates[tuple(remaining)] = weights
    return candidates
