"""Cox proportional hazards model with Efron's method for ties.

Durations are whole days, so their cardinality is bounded by the date range. Each Newton step
aggregates risk by duration in one pass; risk set totals are cumulative sums over that small table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.expressions import vector
from riskloom.models.newton import ConvergenceError
from riskloom.operators.moments import column_moments
from riskloom.runtime.blocks import Block, RowBlocks, apply_to_matrix, to_numpy

MOST_STEPS = 200
TIE_RESOLUTION = 64


@dataclass
class HazardModel:
    """Fitted Cox model. The last four arrays are indexed by distinct duration, others by covariate.

    A subject's risk is ``exp(coefficients . (covariates - means))`` and ``hazard`` is Breslow's
    baseline hazard. ``drift`` is the test statistic for a time-varying covariate effect (Grambsch
    and Therneau, 1994), chi-squared with one degree of freedom under proportional hazards. A
    constant covariate has coefficient 0 and NaN statistics.
    """

    covariates: list[str]
    means: np.ndarray
    coefficients: np.ndarray
    std_errors: np.ndarray
    event_correlations: np.ndarray
    drift: np.ndarray
    durations: np.ndarray
    at_risk: np.ndarray
    events: np.ndarray
    hazard: np.ndarray

    @property
    def drift_p_values(self) -> np.ndarray:
        return np.array(
            [math.erfc(math.sqrt(statistic / 2)) for statistic in self.drift]
        )

    def survival(self, duration: str, horizons: Sequence[int]) -> Column:
        """Return an array of conditional survival probabilities, one per horizon past ``duration``."""
        cum_hazard = np.append(0, self.hazard.cumsum())
        offsets = np.array([0, *horizons])

        def predict_survival(rows: np.ndarray) -> np.ndarray:
            effects = (rows[:, 1:] - self.means) * self.coefficients
            risk = np.exp(effects.sum(axis=1, keepdims=True))
            baseline = cum_hazard[
                np.searchsorted(self.durations, rows[:, :1] + offsets, side="right")
            ]
            return np.exp(-risk * (baseline[:, 1:] - baseline[:, :1]))

        return apply_to_matrix(
            predict_survival, vector([duration, *self.covariates]), "array<double>"
        )


def fit_hazards(
    frame: DataFrame, covariates: Sequence[str], duration: str, event: str
) -> HazardModel:
    """Fit a Cox model. Rows must have no nulls; ``event`` is 1 if observed and 0 if censored."""
    moments = column_moments(frame, [*covariates, event])
    scatter = moments.scatter.diagonal()
    nonconstant = np.flatnonzero(scatter[:-1] > 0)
    means = moments.mean[nonconstant]
    durations, subject_counts, events = _count_by_duration(frame, duration, event)

    def prepare_block(block: Block) -> Block:
        centred = block["x"][:, nonconstant] - means
        bin_index = 2 * np.searchsorted(durations, block["duration"]) + block["event"]
        return {
            "z": np.column_stack([np.ones(len(bin_index)), centred]),
            "slot": bin_index,
        }

    train_df = frame.select(vector(covariates), duration, event).toDF(
        "x", "duration", "event"
    )
    with RowBlocks(train_df, prepare_block) as blocks:
        beta, covariance, risk_sets, observed = _maximise_partial_likelihood(
            blocks, len(nonconstant), events
        )
    expected = events[:, None] * risk_sets[:, 1:] / risk_sets[:, :1]
    with np.errstate(divide="ignore", invalid="ignore"):
        schoenfeld_stats = _compute_schoenfeld_statistics(
            observed - expected, events, covariance
        )
        correlations = moments.scatter[-1, :-1] / np.sqrt(scatter[:-1] * scatter[-1])

    def expand_to_all_covariates(
        values: np.ndarray, fill_value: float = np.nan
    ) -> np.ndarray:
        expanded = np.full(len(covariates), fill_value)
        expanded[nonconstant] = values
        return expanded

    return HazardModel(
        covariates=list(covariates),
        means=moments.mean[:-1],
        coefficients=expand_to_all_covariates(beta, 0.0),
        std_errors=expand_to_all_covariates(np.sqrt(covariance.diagonal())),
        event_correlations=correlations,
        drift=expand_to_all_covariates(schoenfeld_stats),
        durations=durations,
        at_risk=_reverse_cumsum(subject_counts),
        events=events,
        hazard=events / risk_sets[:, 0],
    )


def _maximise_partial_likelihood(
    blocks: RowBlocks, width: int, events: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Maximise the partial likelihood using Newton's method with step halving.

    Return the coefficients, their covariance and, per duration, the sum of ``risk * z`` over the
    risk set and the sum of covariates over the events.
    """
    beta = np.zeros(width)
    sums = _compute_risk_sums(blocks, beta, len(events))
    observed = sums[:, 1, 0, 1:]
    likelihood = _PartialLikelihood(events, observed.sum(axis=0))
    log_likelihood, gradient, information = likelihood.at(beta, sums)
    step = np.linalg.pinv(information) @ gradient
    for _ in range(MOST_STEPS):
        if gradient @ step < 1e-19 * (1 + abs(log_likelihood)):
            break
        trial_sums = _compute_risk_sums(blocks, beta + step, len(events))
        trial = likelihood.at(beta + step, trial_sums)
        if trial[0] >= log_likelihood - 1e-12 * abs(log_likelihood):
            beta, sums, (log_likelihood, gradient, information) = (
                beta + step,
                trial_sums,
                trial,
            )
            step = np.linalg.pinv(information) @ gradient
        else:
            step = step / 2
    else:
        raise ConvergenceError(
            f"the hazard model was still moving after {MOST_STEPS} steps"
        )
    return (
        beta,
        np.linalg.pinv(information),
        _reverse_cumsum(sums[:, :, 0].sum(axis=1)),
        observed,
    )


def _compute_schoenfeld_statistics(
    residuals: np.ndarray, events: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Test the Schoenfeld ``residuals``, summed per duration, for a trend in event time rank."""
    centred_ranks = events.cumsum() - (events + events.sum()) / 2
    trend = covariance @ (centred_ranks @ residuals)
    return (
        events.sum() * trend**2 / (covariance.diagonal() * (events @ centred_ranks**2))
    )


def _count_by_duration(frame: DataFrame, duration: str, event: str) -> list[np.ndarray]:
    counts_df = frame.groupBy(duration).agg(F.count("*"), F.sum(event))
    return [
        to_numpy(column) for column in counts_df.toArrow().sort_by(duration).columns
    ]


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return values[::-1].cumsum(axis=0)[::-1]


def _compute_risk_sums(
    blocks: RowBlocks, beta: np.ndarray, durations: int
) -> np.ndarray:
    """Sum ``risk * z z'`` by duration and event, where z = (1, covariates)."""
    row, column = np.triu_indices(len(beta) + 1)

    def summarise_block(block: Block) -> np.ndarray:
        z = block["z"].T
        risk = np.exp(block["z"][:, 1:] @ beta)
        return np.array(
            [
                np.bincount(block["slot"], risk * z[i] * z[j], 2 * durations)
                for i, j in zip(row, column)
            ]
        )

    sums = np.zeros((durations, 2, len(beta) + 1, len(beta) + 1))
    if durations:
        upper_triangle = blocks.summarise(summarise_block).T.reshape(durations, 2, -1)
        sums[:, :, row, column] = sums[:, :, column, row] = upper_triangle
    return sums


class _PartialLikelihood:
    """Efron's likelihood: each of d tied events removes 1/d of their total risk from the risk set."""

    def __init__(self, events: np.ndarray, observed: np.ndarray):
        terms = [_compute_efron_terms(count) for count in events.tolist()]
        self.time = np.repeat(np.arange(len(terms)), [term.shape[1] for term in terms])
        self.fraction, self.weight = np.hstack([_compute_efron_terms(0), *terms])
        self.observed = observed

    def at(
        self, beta: np.ndarray, sums: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log likelihood, its gradient and the observed information at ``beta``."""
        at_risk = _reverse_cumsum(sums.sum(axis=1))
        tied = sums[:, 1]
        adjusted_sums = (
            at_risk[self.time, 0] - self.fraction[:, None] * tied[self.time, 0]
        )
        risk = adjusted_sums[:, 0]
        mean = adjusted_sums[:, 1:] / adjusted_sums[:, :1]
        risk_weights, tie_weights = (
            np.bincount(self.time, self.weight * f / risk, len(sums))
            for f in (1, self.fraction)
        )
        second_moment = np.tensordot(risk_weights, at_risk, 1) - np.tensordot(
            tie_weights, tied, 1
        )
        return (
            self.observed @ beta - self.weight @ np.log(risk),
            self.observed - self.weight @ mean,
            second_moment[1:, 1:] - mean.T @ (self.weight[:, None] * mean),
        )


@cache
def _compute_efron_terms(ties: int) -> np.ndarray:
    """Return fractions and weights for summing a smooth function over 0/d, 1/d, ..., (d-1)/d.

    Up to 128 ties are enumerated exactly. Beyond that, each run of terms is replaced by two with the
    same mean and variance, accurate to about 1e-9, so a billion ties need two thousand terms.
    """
    fractions, weights, end = [], [], ties
    while end > 0:
        run_length = min(end, max(1, (ties - end) // TIE_RESOLUTION))
        midpoint = end - (run_length + 1) / 2
        std_dev = math.sqrt((run_length * run_length - 1) / 12)
        points = (
            [midpoint] if run_length == 1 else [midpoint - std_dev, midpoint + std_dev]
        )
        fractions += [point / ties for point in points]
        weights += [run_length / len(points)] * len(points)
        end -= run_length
    return np.array([fractions, weights])
