import numpy as np
import pytest
from numpy.testing import assert_allclose

from riskloom.llm.boosting import BoostingConfig, fit_boosted_trees


def reference_leaf_values(
    x, grad, hess, constraints, depth, node_value, low, high
) -> np.ndarray:
    """Return each row's leaf value, using exact greedy splits over every feature and threshold."""

    def leaf_value(mask: np.ndarray) -> float:
        return np.clip(-grad[mask].sum() / (hess[mask].sum() + 1), low, high)

    def loss(mask, value: float) -> float:
        return grad[mask].sum() * value + (hess[mask].sum() + 1) * value**2 / 2

    splits = [
        (loss(left, leaf_value(left)) + loss(~left, leaf_value(~left)), direction, left)
        for column, direction in zip(x.T, constraints)
        for left in column <= np.unique(column)[:, None]
        if depth
        and 3 <= left.sum() <= len(x) - 3
        and direction * (leaf_value(~left) - leaf_value(left)) >= 0
    ]
    best_loss, direction, left = min(
        splits, key=lambda split: split[0], default=(np.inf, 0, None)
    )
    predictions = np.full(len(x), node_value)
    if best_loss < loss(..., node_value) - 1e-6:
        midpoint = (leaf_value(left) + leaf_value(~left)) / 2
        for mask, sign in ((left, -direction), (~left, direction)):
            bounds = midpoint if sign > 0 else low, midpoint if sign < 0 else high
            child_data = x[mask], grad[mask], hess[mask]
            predictions[mask] = reference_leaf_values(
                *child_data, constraints, depth - 1, leaf_value(mask), *bounds
            )
    return predictions


@pytest.mark.parametrize("directions", [[0, 0, 0], [1, -1, 0]])
def test_histogram_boosting_matches_exact_greedy_with_one_bin_per_value(directions):
    rng = np.random.default_rng(0)
    x = rng.integers(0, 15, (600, 3)) * 1.0
    y = (np.sin(x[:, 0]) + (x[:, 2] - x[:, 1]) / 7 + rng.normal(size=len(x)) > 0) * 1
    margins = np.full(len(x), np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    for _ in range(5):
        probability = 1 / (1 + np.exp(-margins))
        grad = probability - y
        hess = probability * (1 - probability)
        root_value = -grad.sum() / (hess.sum() + 1)
        margins += 0.15 * reference_leaf_values(
            x, grad, hess, directions, 3, root_value, -np.inf, np.inf
        )
    model = fit_boosted_trees(
        x, y, BoostingConfig(trees=5, depth=3, feature_share=1), directions
    )
    assert_allclose(model.probability(x), 1 / (1 + np.exp(-margins)))
