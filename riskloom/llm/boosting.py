"""Histogram-based gradient-boosted trees for binary classification, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class BoostingConfig:
    """Boosting hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 120
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 128
    min_leaf_rows: int = 3
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass
class BoostedTrees:
    """A tree ensemble with the nodes of all trees stored in parallel arrays.

    From node ``i`` a row moves to ``left[i]``, or to ``left[i] + 1`` if its ``feature[i]`` exceeds
    ``threshold[i]``. Leaves point to themselves, so all rows take the same number of steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's class 1 probability, vectorized over rows and trees level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig,
    constraints: Sequence[int] | None = None,
) -> BoostedTrees:
    """Fit boosted trees by minimizing logistic loss with Newton steps.

    ``constraints`` sets a monotonic constraint per feature: 1 for non-decreasing, -1 for
    non-increasing and 0 for none. If either class is missing, the model predicts only the smoothed
    class prior. Ties between splits go to the feature sampled first, then to the lowest threshold.
    """
    n_rows, n_features = features.shape
    bias = float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)))
    nodes, roots = [], []
    if 0 < labels.sum() < n_rows:
        edges = [_bin_edges(column, config.bins) for column in features.T]
        binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, features.T)]
        )
        constraints = np.array(constraints or [0] * n_features)
        margins = np.full(n_rows, bias)
        rng = np.random.default_rng(config.seed)
        for _ in range(config.trees):
            cols = rng.permutation(n_features)[
                : max(round(n_features * config.feature_share), 1)
            ]
            roots.append(len(nodes))
            margins += _grow_tree(
                nodes, binned, edges, cols, constraints, labels, margins, config
            )
    feature, threshold, left, value = np.array(nodes, float).reshape(-1, 4).T
    index_arrays = [np.array(column, np.int64) for column in (roots, feature, left)]
    return BoostedTrees(
        bias, config.depth, *index_arrays[:2], threshold, index_arrays[2], value
    )


def _grow_tree(
    nodes, binned, edges, cols, constraints, labels, margins, config
) -> np.ndarray:
    """Append one tree to ``nodes`` and return its update to each row's margin.

    Each node's value is bounded. A split on a monotonic feature divides the allowed range between
    its children, so no leaf on the low side can exceed a leaf on the high side.
    """
    probs = _sigmoid(margins)
    grad_stats = np.stack([probs - labels, probs * (1 - probs), np.ones(len(labels))])
    binned = binned[:, cols]
    constraints = constraints[cols]
    updates = np.zeros(len(labels))
    root_value = -grad_stats[0].sum() / (grad_stats[1].sum() + config.l2)
    stack = [(len(nodes), np.arange(len(labels)), 0, root_value, (-np.inf, np.inf))]
    nodes.append(None)
    while stack:
        node, rows, depth, value, bounds = stack.pop()
        split = depth < config.depth and _find_best_split(
            binned[rows], grad_stats[:, rows], constraints, value, bounds, config
        )
        if not split:
            updates[rows] = config.learning_rate * value
            nodes[node] = (0, np.inf, node, config.learning_rate * value)
            continue
        column, split_bin, child_values = split
        midpoint = sum(child_values) / 2
        direction = constraints[column]
        split_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
        ranges = split_bounds[::direction] if direction else [bounds, bounds]
        left_mask = binned[rows, column] <= split_bin
        nodes[node] = (cols[column], edges[cols[column]][split_bin], len(nodes), 0.0)
        for mask, child_value, child_bounds in zip(
            [left_mask, ~left_mask], child_values, ranges
        ):
            stack.append((len(nodes), rows[mask], depth + 1, child_value, child_bounds))
            nodes.append(None)
    return updates


def _find_best_split(
    binned, grad_stats, constraints, value, bounds, config
) -> tuple | None:
    """Return (column, last left bin, child values) for the highest-gain valid split, or None."""
    n_cols = binned.shape[1]
    bin_ids = (binned + np.arange(n_cols) * config.bins).ravel()
    hists = [
        np.bincount(bin_ids, np.repeat(s, n_cols), n_cols * config.bins)
        for s in grad_stats
    ]
    left = np.reshape(hists, (3, n_cols, config.bins)).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left

    def loss(stats, leaf_value):
        return stats[0] * leaf_value + (stats[1] + config.l2) * leaf_value**2 / 2

    left_val, right_val = (
        np.clip(-s[0] / (s[1] + config.l2), *bounds) for s in (left, right)
    )
    valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    valid &= constraints[:, None] * (right_val - left_val) >= 0
    gains = np.where(
        valid, loss(parent, value) - loss(left, left_val) - loss(right, right_val), 0
    )
    column, best_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[column, best_bin] <= 1e-6:
        return None
    # Empty bins give equivalent splits; pick the middle one to maximize the gap on both sides.
    ties = np.flatnonzero(left[2, column] == left[2, column, best_bin])
    return (
        column,
        ties[len(ties) // 2],
        (left_val[column, best_bin], right_val[column, best_bin]),
    )


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return fewer than ``n_bins`` edges between distinct values, at quantiles and widest gaps."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    widest_gaps = np.argsort(-np.diff(values), kind="stable")[: n_bins // 4]
    ranks = np.linspace(0, len(column), n_bins - len(widest_gaps), endpoint=False)[1:]
    quantiles = np.searchsorted(counts.cumsum(), ranks).clip(max=len(midpoints) - 1)
    return midpoints[np.union1d(widest_gaps, quantiles)]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
