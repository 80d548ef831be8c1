"""ARIMA models fitted by conditional least squares on an array column with one series per row.

With z the demeaned, differenced series, the residuals are
``e(t) = z(t) - ar . (z(t-1), ...) - ma . (e(t-1), ...)``, with presample values set to zero. For
fixed MA coefficients, the optimal AR coefficients follow from a linear regression, so only the MA
coefficients need a coarse-to-fine grid search. Each task fits its series in vectorised batches.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.models.autoregression import series_arrays

FITS_SCHEMA = """array<struct<
    p: int, d: int, q: int, n_obs: int, drift: double, ar: array<double>, ma: array<double>,
    mse: double, singular: boolean, residuals: array<double>, forecast: array<double>>>"""

VALUES_PER_BATCH = 20_000
GRID_REFINEMENTS = 7
MAX_STABLE_ROOT = 0.995
FLATNESS_TOLERANCE = 1e-13


def fit_arima(
    values: Column | str, orders: Sequence[tuple[int, int, int]], horizon: int = 0
) -> Column:
    """Return an array column with one fit per order (p, d, q); see ``FITS_SCHEMA``.

    With a ``horizon``, models are constrained to be stationary and invertible, and each fit includes
    its ``residuals`` and an undifferenced ``forecast``. Degenerate series do not fail the batch:
    a rank-deficient regression is flagged ``singular``, and a constant series gets zero coefficients.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(FITS_SCHEMA))

    @arrow_udf(FITS_SCHEMA)
    def fit_series(batch: pa.Array) -> pa.Array:
        series = series_arrays(batch)
        fits = [[] for _ in series]
        pending = sorted(range(len(series)), key=lambda index: -len(series[index]))
        while pending:
            chunk_size = max(VALUES_PER_BATCH // max(len(series[pending[0]]), 1), 1)
            chunk, pending = pending[:chunk_size], pending[chunk_size:]
            for order in orders:
                chunk_fits = _fit_batch(
                    [series[index] for index in chunk], order, horizon
                )
                for index, fit in zip(chunk, chunk_fits):
                    fits[index].append(fit)
        return pa.array(fits, arrow_type)

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    return fit_series.asNondeterministic()(values)


def _fit_batch(
    series: list[np.ndarray], order: tuple[int, int, int], horizon: int
) -> list[dict]:
    """Fit one order to a batch of series. Left-padding with zeros does not affect the fits."""
    p, d, q = order
    differenced = [np.diff(values, d) for values in series]
    lengths = np.array([len(values) for values in differenced])
    drifts = [values.mean() if len(values) else 0.0 for values in differenced]
    z = np.zeros((lengths.max() + max(p, q), len(series)))
    for column, values, drift in zip(z.T, differenced, drifts):
        if len(values) and np.ptp(values) > FLATNESS_TOLERANCE:
            column[-len(values) :] = values - drift

    ar, ma, singular = _grid_search(z, p, q, stable=horizon > 0)
    filtered = _invert_moving_average(z, ma[:, None])[..., 0]
    errors = filtered - sum(
        ar[:, k] * np.roll(filtered, k + 1, axis=0) for k in range(p)
    )
    errors[:p] = 0
    path, shocks = (
        np.vstack([past, np.zeros((horizon, len(series)))]) for past in (z, errors)
    )
    for t in range(len(z), len(path)):
        path[t] = (ar.T * path[t - p : t][::-1]).sum(0) + (
            ma.T * shocks[t - q : t][::-1]
        ).sum(0)

    fits = []
    for i, n_obs in enumerate(lengths.tolist()):
        fit = {
            "p": p,
            "d": d,
            "q": q,
            "n_obs": n_obs,
            "drift": drifts[i],
            "ar": ar[i],
            "ma": ma[i],
        }
        fit.update(
            mse=errors[:, i] @ errors[:, i] / max(n_obs, 1), singular=singular[i]
        )
        if horizon:
            forecast = drifts[i] + path[len(z) :, i]
            for diff_order in reversed(range(d)):
                forecast = np.diff(series[i], diff_order)[-1] + forecast.cumsum()
            fit.update(residuals=errors[len(z) - n_obs :, i].copy(), forecast=forecast)
        fits.append(fit)
    return fits


def _grid_search(z: np.ndarray, p: int, q: int, stable: bool) -> tuple[np.ndarray, ...]:
    """Find the best coefficients for each column. Grid points are angles whose sines are the MA
    partial correlations, a parameterisation that covers exactly the invertible models.
    """
    initial_radius = 12 if q == 1 else 4
    step = np.pi / 2 / initial_radius
    columns = np.arange(z.shape[1])
    best_angles = np.zeros((z.shape[1], 1, q))
    for radius in [initial_radius] + [1] * (GRID_REFINEMENTS if q else 0):
        offsets = np.array(
            list(product(sorted(range(-radius, radius + 1), key=abs), repeat=q))
        )
        angles = best_angles + step * offsets
        ma = _from_partial_correlations(
            np.sin(angles) * (MAX_STABLE_ROOT if stable else 1)
        )
        ar, rss, singular = _fit_autoregression(
            _invert_moving_average(z, ma), p, stable
        )
        best_index = rss.argmin(axis=1)
        best_angles = angles[columns, best_index][:, None]
        step = step / 2
    return (
        ar[columns, best_index],
        ma[columns, best_index],
        singular[columns, best_index],
    )


def _from_partial_correlations(partials: np.ndarray) -> np.ndarray:
    """Convert partial correlations to lag coefficients along the last axis (Durbin-Levinson)."""
    coefficients = partials[..., :0]
    for lag in range(partials.shape[-1]):
        pacf = partials[..., [lag]]
        coefficients = np.concatenate(
            [coefficients + pacf * coefficients[..., ::-1], pacf], -1
        )
    return coefficients


def _invert_moving_average(z: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Compute ``u(t) = z(t) - ma . (u(t-1), ...)``, indexed by time, series and grid point."""
    u = np.repeat(z[:, :, None], ma.shape[1], axis=2)
    ma_by_lag = list(enumerate(np.ascontiguousarray(np.moveaxis(ma, -1, 0)), 1))
    for t in range(len(ma_by_lag), len(u) if ma_by_lag else 0):
        for lag, coefficient in ma_by_lag:
            u[t] -= coefficient * u[t - lag]
    return u


def _fit_autoregression(u: np.ndarray, p: int, stable: bool) -> tuple[np.ndarray, ...]:
    """Return AR coefficients, residual sum of squares and singular flag per series and grid point."""
    lagged = [u[p - lag : len(u) - lag] for lag in range(p + 1)]
    gram = np.empty((*u.shape[1:], p + 1, p + 1))
    for i, j in zip(*np.triu_indices(p + 1)):
        gram[..., i, j] = gram[..., j, i] = np.einsum(
            "tsg,tsg->sg", lagged[i], lagged[j]
        )
    xtx, xty = gram[..., 1:, 1:], gram[..., 1:, 0]
    singular = np.linalg.det(xtx) <= 1e-12 * xtx.diagonal(axis1=-2, axis2=-1).prod(
        axis=-1
    )
    ridge = (singular * (1e-9 * gram[..., 0, 0] + 1e-300))[..., None, None] * np.eye(p)
    ar = np.linalg.solve(xtx + ridge, xty[..., None])[..., 0]
    if stable:
        _make_stationary(ar)
    fitted_sum_squares = np.einsum("...i,...ij,...j", ar, xtx, ar)
    return (
        ar,
        gram[..., 0, 0] - 2 * (ar * xty).sum(axis=-1) + fitted_sum_squares,
        singular,
    )


def _make_stationary(ar: np.ndarray) -> None:
    """Scale the coefficients in place so that no root's modulus exceeds ``MAX_STABLE_ROOT``."""
    p = ar.shape[-1]
    maybe_unstable = np.abs(ar).sum(axis=-1) >= MAX_STABLE_ROOT**p
    if maybe_unstable.any():
        companion = np.tile(np.eye(p, k=-1), (maybe_unstable.sum(), 1, 1))
        companion[:, 0] = ar[maybe_unstable]
        max_modulus = np.abs(np.linalg.eigvals(companion)).max(axis=1, keepdims=True)
        ar[maybe_unstable] *= np.minimum(MAX_STABLE_ROOT / max_modulus, 1) ** np.arange(
            1, p + 1
        )
