"""Automatic classifier selection across model families and hyperparameters."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    length,
    size,
    when,
    xxhash64,
)

from riskloom.functions.values import sigmoid
from riskloom.models.deep_trees import fold_nodes, outcomes_by_depth
from riskloom.models.ensembles import Forest
from riskloom.models.gaussian import (
    NaiveBayes,
    compute_class_moments_per_split,
    naive_bayes,
)
from riskloom.models.logistic import fit_discriminant_per_split, fit_logistic_per_split
from riskloom.models.splits import Growth, Splits
from riskloom.models.trees import (
    Bag,
    bin_edges,
    finished_trees,
    to_bins,
    with_fold_uses,
)
from riskloom.models.validation import Folds, ValidationResult, evaluate
from riskloom.operators.evidence import LevelEvidence
from riskloom.runtime.blocks import Block, RowBlocks
from riskloom.runtime.workspace import run_concurrently

LOGISTIC_COSTS = (0.1, 1.0, 10.0, 100.0)
BAGGED_TREES = 12
BAGGED_DEPTHS = (3, 5)
TREE_BINS = 32


@dataclass
class FeatureLayout:
    """Counts of leading numeric features (``numbers``) and categorical columns (``categories``)."""

    numbers: int
    categories: int

    def of_split(self, block: Block, split: int) -> np.ndarray:
        """Return the numeric features followed by the categorical evidence for ``split``."""
        evidence = block["evidence"][:, split * self.categories :][:, : self.categories]
        return np.hstack([block["features"][:, : self.numbers], evidence])

    def column(self, split: int = 0) -> Column:
        evidence = F.slice("evidence", 1 + split * self.categories, self.categories)
        return concat(F.slice("features", 1, self.numbers), evidence)


@dataclass
class EvidenceModel:
    """Naive Bayes or bagged trees with categorical features evidence-encoded by ``levels``."""

    model: NaiveBayes | Bag
    inputs: FeatureLayout
    split: int
    levels: LevelEvidence | None = None

    def predict_block(self, block: Block) -> np.ndarray:
        x = self.inputs.of_split(block, self.split)
        if isinstance(self.model, Bag):
            return self.model.predict(x)
        numeric_features, evidence = np.hsplit(x, [self.inputs.numbers])
        return self.model.predict(numeric_features, evidence.sum(axis=1))

    def with_levels(self, df: DataFrame) -> DataFrame:
        return self.levels.transform(df) if self.levels else _with_empty_evidence(df)

    def column(self) -> Column:
        """Return the probability of class 1. Apply ``with_levels`` to the rows first."""
        if not self.inputs.categories:
            return self.model.column()
        if isinstance(self.model, Bag):
            return self.model.column(self.inputs.column())
        return sigmoid(
            aggregate("evidence", self.model.log_odds(), lambda acc, x: acc + x)
        )


def _with_empty_evidence(df: DataFrame) -> DataFrame:
    return df.withColumn("evidence", array().cast("array<double>"))


def select_best_classifier(
    examples_df: DataFrame,
    folds: Folds,
    levels: LevelEvidence | None = None,
    num_indicators: int = 0,
    sparse: int = 0,
) -> tuple[str, object, dict[str, float]]:
    """Return the most accurate binary classifier's name and refitted model, plus all accuracies.

    ``examples_df`` has ``id``, ``features``, ``label``, ``folds`` and ``synthetic`` columns. All
    candidates use every categorical level. Linear models use one-hot indicators: the last
    ``num_indicators`` features and the ``sparse`` features in ``rare``. Trees and naive Bayes use
    the per-split ``evidence`` encoding from ``levels``.
    """
    df = (examples_df if levels else _with_empty_evidence(examples_df)).withColumn(
        "coin_flips", xxhash64("id")
    )
    num_features = df.agg(F.max(size("features"))).first()[0] or 0
    layout = FeatureLayout(
        num_features - num_indicators, len(levels.columns) if levels else 0
    )
    original_df = df.filter("not synthetic").select(
        layout.column(folds.refit).alias("features")
    )
    edges = bin_edges(original_df, TREE_BINS)
    with RowBlocks(
        df, lambda block: _bin_features_per_split(block, layout, edges, folds)
    ) as blocks:
        logistic, discriminants, ensembles, moments = run_concurrently(
            examples_df.sparkSession,
            lambda: fit_logistic_per_split(
                blocks, folds, num_features, LOGISTIC_COSTS, sparse=sparse
            ),
            lambda: fit_discriminant_per_split(blocks, folds, num_features, sparse),
            lambda: _fit_bagged_trees_per_split(blocks, folds, edges),
            lambda: compute_class_moments_per_split(
                blocks, folds, lambda block, _: block["features"][:, : layout.numbers]
            ),
        )
        evidence_models = {
            "naive_bayes": [naive_bayes(class_moments) for class_moments in moments],
            **{
                f"bagged_trees(depth={depth})": models
                for depth, models in ensembles.items()
            },
        }
        candidates = {
            f"logistic(C={cost:g})": models for cost, models in logistic.items()
        }
        candidates["linear_discriminant"] = discriminants
        for name, models in evidence_models.items():
            candidates[name] = [
                EvidenceModel(fitted, layout, i) for i, fitted in enumerate(models)
            ]
        results = evaluate(blocks, folds, candidates, 2)
    accuracies = {name: result.accuracy for name, result in results.items()}
    best = max(accuracies, key=accuracies.get)
    model = candidates[best][folds.refit]
    return (
        best,
        replace(model, levels=levels) if best in evidence_models else model,
        accuracies,
    )


def _bin_features_per_split(
    block: Block, layout: FeatureLayout, edges: np.ndarray, folds: Folds
) -> Block:
    """Bin features per split, since evidence varies by split, and offset ``uses`` to match."""
    x = [layout.of_split(block, split) for split in folds.splits]
    assignments = with_fold_uses(edges, folds, BAGGED_TREES)(
        block | {"features": x[0]}
    )["uses"]
    assignments["row"] += assignments["sample"] // BAGGED_TREES * len(block["label"])
    return block | {"uses": assignments, "bins": to_bins(np.vstack(x), edges)}


def _fit_bagged_trees_per_split(
    blocks: RowBlocks, folds: Folds, edges: np.ndarray
) -> dict[int, list[Bag]]:
    config = Growth(max_depth=max(BAGGED_DEPTHS))
    trees = finished_trees(blocks, len(folds.splits) * BAGGED_TREES, edges, 2, config)
    return {
        depth: [
            Bag([tree.pruned(depth) for tree in bag])
            for bag in batched(trees, BAGGED_TREES)
        ]
        for depth in BAGGED_DEPTHS
    }


def tune_tree(
    examples_df: DataFrame,
    folds: Folds,
    classes: int,
    configs: Sequence[Growth],
    depths: range,
) -> tuple[Growth, Forest, dict[Growth, ValidationResult]]:
    """Search ``configs`` and ``depths``; return the best config, its refitted tree and all results.

    Shallower trees are truncations of deeper ones, so each tree is trained only once. Ties are
    broken by smallest depth, then by order in ``configs``.
    """
    deepest_configs = [replace(config, max_depth=depths[-1]) for config in configs]
    nodes_df = fold_nodes(examples_df, folds, deepest_configs, classes)
    results_by_config = outcomes_by_depth(
        nodes_df, folds, len(configs), classes, depths
    )
    results = {
        replace(config, max_depth=depth): results_by_depth[depth]
        for depth in depths
        for config, results_by_depth in zip(configs, results_by_config)
    }
    best = max(results, key=lambda config: results[config].accuracy)
    tree_id = (
        deepest_configs.index(replace(best, max_depth=depths[-1])) * len(folds.splits)
        + folds.refit
    )
    can_split = length("path") < best.max_depth
    split_exprs = {name: when(can_split, col(name)) for name in Splits._fields}
    best_tree_df = nodes_df.filter(
        f"tree = {tree_id} and length(path) <= {best.max_depth}"
    ).withColumns(split_exprs)
    return best, Forest(best_tree_df, classes), results
