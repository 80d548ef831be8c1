"""Batched Newton solver for L2-regularised linear models.

Each fit minimises ``cost * sum(losses) + ||coefficients||^2 / 2``; the intercept is not penalised.
One pass over the table aggregates the gradient and Hessian of every unconverged fit, so a search
over hundreds of folds and hyperparameter settings needs only a few dozen scans in total.

Rows may also have sparse features, stored as (slot, value) entries in the ``rare`` column. Only
their Hessian diagonal is aggregated, with L-BFGS updates approximating the rest, so memory per fit
is linear in the number of sparse features.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np

from riskloom.models.validation import Folds
from riskloom.runtime.blocks import Block, RowBlocks

MOST_PASSES = 300
LBFGS_HISTORY_SIZE = 20

# Rows per batch when expanding and multiplying wide features, sized to fit in the CPU cache.
WIDE_BATCH_ROWS = 512

# Maps (margins, targets, row norms) to per-row losses and their first and second derivatives with
# respect to the margin.
Loss = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def logistic_loss(margin: np.ndarray, target: np.ndarray, _length):
    exp_neg_abs = np.exp(-np.minimum(np.abs(margin), 300))
    max_prob = 1 / (1 + exp_neg_abs)
    value = np.maximum(margin, 0) + np.log1p(exp_neg_abs) - target * margin
    return (
        value,
        0.5 + np.copysign(max_prob - 0.5, margin) - target,
        exp_neg_abs * max_prob * max_prob,
    )


def squared_loss(margin: np.ndarray, target: np.ndarray, _length):
    return (margin - target) ** 2 / 2, margin - target, np.ones_like(margin)


def _smooth_relu(z: np.ndarray, width) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a hyperbolic approximation of ``max(z, 0)`` with its gradient and curvature.

    The curvature is overestimated away from zero to prevent steps from overshooting.
    """
    squared = z * z + width * width
    root = np.sqrt(squared)
    return (z + root) / 2, (1 + z / root) / 2, width / squared / 2


def hinge_loss(smoothing: float) -> Loss:
    """Return a smoothed SVM hinge loss.

    Smoothing scales with the row norm, because rows with larger norms have more sensitive margins.
    """

    def loss(margin, target, row_norm):
        sign = 2 * target - 1
        value, grad, hess = _smooth_relu(1 - sign * margin, smoothing * row_norm)
        return value, -sign * grad, hess

    return loss


def epsilon_insensitive_loss(epsilon: float, smoothing: float) -> Loss:
    """Return a loss on the absolute error beyond ``epsilon``, smoothed as in ``hinge_loss``."""

    def loss(margin, target, row_norm):
        over = _smooth_relu(margin - target - epsilon, smoothing * row_norm)
        under = _smooth_relu(target - margin - epsilon, smoothing * row_norm)
        return over[0] + under[0], over[1] - under[1], over[2] + under[2]

    return loss


class FitSpec(NamedTuple):
    """Configuration for one fit. ``expand`` is an optional feature map and ``split`` selects the
    training rows. The target is ``label == positive``, or the raw label if ``positive`` is None.
    """

    cost: float = 1.0
    split: int | None = None
    positive: int | None = 1
    expand: Callable[[np.ndarray], np.ndarray] | None = None


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within the iteration limit."""


@dataclass
class Solution:
    """Optimiser state for one fit. ``weights`` is ordered sparse, dense, then intercept.

    ``step`` is the next update to try, and ``promised`` is its predicted first-order decrease in
    ``objective``. ``inverse`` is the inverse Hessian of the dense features.
    """

    weights: np.ndarray
    step: np.ndarray
    inverse: np.ndarray | None = None
    gradient: np.ndarray | None = None
    history: list = field(default_factory=list)
    objective: float = np.inf
    promised: float = 0.0
    done: bool = False

    def advance(self, cost: float, aggregates: Sequence, tolerance: float) -> None:
        """Update the state from the loss, gradient and Hessian aggregated at ``weights + step``."""
        trial_weights = self.weights + self.step
        penalty_mask = np.append(np.ones(len(trial_weights) - 1), 0)
        loss, gradient, hessian_triu, sparse_diag = (cost * part for part in aggregates)
        objective = loss + penalty_mask @ trial_weights**2 / 2
        if not objective <= self.objective * (1 + 1e-13):
            # Backtrack to the minimum of the quadratic interpolant along the step.
            shrink = np.fmax(
                self.promised / 2 / (objective - self.objective + self.promised), 0.05
            )
            self.step, self.promised = self.step * shrink, self.promised * shrink
            self.done = self.promised <= 1e-3 * tolerance * (1 + self.objective)
            return
        gradient += penalty_mask * trial_weights
        if len(hessian_triu):
            self.inverse = _invert_hessian(
                hessian_triu, penalty_mask[len(sparse_diag) :]
            )
        has_full_hessian = len(hessian_triu) and not len(sparse_diag)
        if not has_full_hessian and self.gradient is not None:
            grad_diff = gradient - self.gradient
            if (curvature := grad_diff @ self.step) > 0:
                self.history = [*self.history, (self.step, grad_diff, curvature)][
                    -LBFGS_HISTORY_SIZE:
                ]
        self.weights, self.objective, self.gradient = trial_weights, objective, gradient
        self.step = self._descent(1 + sparse_diag)
        self.promised = float(-gradient @ self.step)
        if self.promised <= tolerance * (1 + objective):
            self.weights, self.done = trial_weights + self.step, True

    def _descent(self, sparse_diag: np.ndarray) -> np.ndarray:
        step = -self.gradient
        alphas = []
        num_sparse = len(sparse_diag)
        for prev_step, grad_diff, curvature in reversed(self.history):
            alphas.append(prev_step @ step / curvature)
            step -= alphas[-1] * grad_diff
        step = np.append(
            step[:num_sparse] / sparse_diag, self.inverse @ step[num_sparse:]
        )
        for prev_step, grad_diff, curvature in self.history:
            step += (alphas.pop() - grad_diff @ step / curvature) * prev_step
        return step


def _invert_hessian(hessian_triu: np.ndarray, penalty_mask: np.ndarray) -> np.ndarray:
    hessian = np.zeros((len(penalty_mask), len(penalty_mask)))
    triu_idx = np.triu_indices(len(penalty_mask))
    hessian[triu_idx] = hessian[triu_idx[::-1]] = hessian_triu
    # On very large datasets the penalty is lost to rounding; damping keeps the Hessian invertible.
    hessian += np.diag(penalty_mask + 1e-9 + 1e-12 * hessian.diagonal())
    scale = np.outer(*[np.sqrt(hessian.diagonal())] * 2)
    return np.linalg.inv(hessian / scale) / scale


def minimise(
    blocks: RowBlocks,
    fits: Sequence[FitSpec],
    initial_weights: Sequence[np.ndarray],
    loss_fn: Loss = logistic_loss,
    folds: Folds | None = None,
    tolerance: float = 1e-10,
    inv_hessians: Sequence[np.ndarray] | None = None,
) -> list[Solution]:
    """Optimise ``fits`` until the predicted relative improvement is within ``tolerance``.

    Consecutive fits with the same ``expand`` share one matrix product. If ``inv_hessians`` from
    similar fits are given, passes skip the dense Hessian, which is far cheaper for wide models.
    """
    solutions = [
        Solution(weights, np.zeros_like(weights), inverse)
        for weights, inverse in zip(
            initial_weights, inv_hessians or [None] * len(fits), strict=True
        )
    ]
    for _ in range(MOST_PASSES):
        active = [
            (fit, s) for fit, s in zip(fits, solutions, strict=True) if not s.done
        ]
        groups = [
            list(group) for _, group in groupby(active, lambda pair: pair[0].expand)
        ]
        trials = [
            (
                [fit for fit, _ in group],
                np.array([s.weights + s.step for _, s in group]),
            )
            for group in groups
        ]

        def aggregate_block(block: Block) -> list:
            return [
                _compute_derivatives(block, *trial, loss_fn, folds, not inv_hessians)
                for trial in trials
            ]

        if not trials or (sums := blocks.summarise(aggregate_block)) is None:
            return solutions
        for (fit, solution), fit_sums in zip(
            active, (row for group in sums for row in zip(*group))
        ):
            solution.advance(fit.cost, fit_sums, tolerance)
    raise ConvergenceError(
        f"{len(active)} fits were still moving after {MOST_PASSES} passes"
    )


def sparse_margins(block: Block, weights: np.ndarray) -> np.ndarray:
    """Return the contribution of the sparse features to each row's margin."""
    entries = block["rare"]
    return np.bincount(
        entries["row"], weights[entries["slot"]] * entries["value"], len(block["label"])
    )


def _compute_derivatives(
    block, fits, weights, loss_fn: Loss, folds: Folds | None, with_hessian: bool
) -> list:
    """Return each fit's loss, gradient, dense Hessian upper triangle and sparse diagonal."""
    expand, label = fits[0].expand, block["label"]
    x, row_norms = _inputs(block["features"], expand)
    num_sparse = weights.shape[1] - len(x)
    triu_idx = np.triu_indices(len(x))
    counts = {fit.split: 1.0 for fit in fits}
    counts |= {
        split: 1.0 * folds.training(block, split)
        for split in counts
        if split is not None
    }
    targets = {fit.positive: label for fit in fits}
    targets |= {
        positive: 1.0 * (label == positive)
        for positive in targets
        if positive is not None
    }

    margins = weights[:, num_sparse:] @ x
    losses = np.zeros(len(fits))
    grads = margins
    hessians = np.zeros_like(margins)
    sparse_grads, sparse_diags = np.zeros((2, len(fits), num_sparse))
    for i, fit in enumerate(fits):
        margin = (
            margins[i] + sparse_margins(block, weights[i]) if num_sparse else margins[i]
        )
        row_losses, grads[i], hessians[i] = (
            part * counts[fit.split]
            for part in loss_fn(margin, targets[fit.positive], row_norms)
        )
        losses[i] = row_losses.sum()
        if num_sparse:
            row, slot, value = (
                block["rare"][name] for name in ("row", "slot", "value")
            )
            sparse_grads[i] = np.bincount(slot, grads[i, row] * value, num_sparse)
            sparse_diags[i] = np.bincount(slot, hessians[i, row] * value**2, num_sparse)
    if not with_hessian:
        hessian_triu = np.zeros((len(fits), 0))
    elif len(fits) > len(x):
        hessian_triu = hessians @ (x[triu_idx[0]] * x[triu_idx[1]]).T
    else:
        hessian_triu = np.array(
            [_compute_scaled_gram(x, scale)[triu_idx] for scale in np.sqrt(hessians)]
        )
    return [losses, np.hstack([sparse_grads, grads @ x.T]), hessian_triu, sparse_diags]


def _inputs(features: np.ndarray, expand: Callable | None) -> tuple:
    """Return the transposed design matrix, with intercept, and the row norms (1 if unexpanded)."""
    if not expand:
        return np.vstack([features.T, np.ones(len(features))]), 1.0
    x = np.ones((len(features), expand(features[:1]).shape[1] + 1))
    row_norms = np.ones(len(features))
    for batch in _get_batch_slices(len(features)):
        x[batch, :-1] = expanded = expand(features[batch])
        row_norms[batch] = np.sqrt(np.einsum("ij,ij->i", expanded, expanded))
    return x.T, row_norms.clip(1)


def _compute_scaled_gram(x: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of the rows of ``x * scale``."""
    gram = np.zeros((len(x), len(x)))
    for batch in _get_batch_slices(len(scale)):
        scaled = x[:, batch] * scale[batch]
        gram += scaled @ scaled.T
    return gram


def _get_batch_slices(rows: int) -> list[slice]:
    return [
        slice(start, start + WIDE_BATCH_ROWS)
        for start in range(0, rows, WIDE_BATCH_ROWS)
    ]
