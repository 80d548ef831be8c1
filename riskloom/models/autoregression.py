"""Autoregressive models fitted by least squares. Each takes an array column with one time-ordered
series per row, so Spark distributes the series across the cluster."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# MacKinnon's response surfaces for a unit-root test with a constant, as polynomial coefficients:
# critical values in 1/T (2010), and the normal quantile of the p-value in the statistic (1994).
CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.04),
    "critical_10": (-2.56677, -1.5384, -2.809),
}
P_VALUE_LEFT_TAIL = (2.1659, 1.4412, 0.038269)
P_VALUE_ELSEWHERE = (1.7339, 0.93202, -0.12745, -0.010368)
LEFT_TAIL_END = -1.61
LOWEST_STATISTIC = -18.83
HIGHEST_STATISTIC = 2.74

COLLINEARITY_TOLERANCE = 1e-10


def series_arrays(batch: pa.Array) -> list[np.ndarray]:
    return [series.values.to_numpy() for series in batch]


def _apply_per_series(
    function: Callable, values: Column | str, return_type: str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def fit_series(batch: pa.Array) -> pa.Array:
        return pa.array(
            [function(series) for series in series_arrays(batch)], arrow_type
        )

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    return fit_series.asNondeterministic()(values)


def _build_lag_matrix(y: np.ndarray, lags: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix (1, y(t-1), ..., y(t-lags)) and the target y(t)."""
    windows = sliding_window_view(y, lags + 1)[:, ::-1]
    return np.column_stack([np.ones(len(windows)), windows[:, 1:]]), windows[:, 0]


def _qr_r_factor(design: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the R factor of (design, target) and the number of leading independent columns."""
    num_cols = design.shape[1]
    r = np.zeros((num_cols + 1, num_cols + 1))
    unpadded_r = np.linalg.qr(np.column_stack([design, target]), mode="r")
    r[: len(unpadded_r)] = unpadded_r
    tolerance = COLLINEARITY_TOLERANCE * np.maximum(
        np.linalg.norm(design, axis=0), 1e-3
    )
    return r, int(np.cumprod(np.abs(r.diagonal()[:-1]) > tolerance).sum())


def _fit_coefficients(y: np.ndarray, lags: int) -> np.ndarray | None:
    r, num_independent = _qr_r_factor(*_build_lag_matrix(y, lags))
    return np.linalg.solve(r[:-1, :-1], r[:-1, -1]) if num_independent > lags else None


def _schwert_lags(n_obs: int) -> float:
    return 12 * (n_obs / 100) ** 0.25


def partial_autocorrelation(values: Column | str, lags: int) -> Column:
    """Return the PACF as an array from lag 0: each AR fit's last coefficient, or null if singular."""

    def compute_pacf(y: np.ndarray) -> list:
        fits = (
            _fit_coefficients(y, lag) if lag < len(y) else None
            for lag in range(1, lags + 1)
        )
        return [1.0, *(None if fit is None else fit[-1] for fit in fits)]

    return _apply_per_series(compute_pacf, values, "array<double>")


def autoregressive_forecast(values: Column | str, steps: int) -> Column:
    """Return a struct of the AR order ``lags`` and the recursive ``forecast``; null if singular."""

    def forecast_series(y: np.ndarray) -> dict | None:
        lags = round(_schwert_lags(len(y)))
        if lags >= len(y) or (fit := _fit_coefficients(y, lags)) is None:
            return None
        history = list(y[: -lags - 1 : -1])
        for _ in range(steps):
            history.insert(0, fit[0] + fit[1:] @ history[:lags])
        return {"lags": lags, "forecast": history[steps - 1 :: -1]}

    return _apply_per_series(
        forecast_series, values, "struct<lags: int, forecast: array<double>>"
    )


def unit_root_test(values: Column | str) -> Column:
    """Run the augmented Dickey-Fuller test with a constant, selecting the lag order by AIC.

    Return a struct of ``lags``, ``n_obs``, ``statistic``, ``p_value`` and the ``CRITICAL_VALUES``,
    or null if every fit is singular.
    """
    fields = ", ".join(
        f"{name}: double" for name in ("statistic", "p_value", *CRITICAL_VALUES)
    )
    return _apply_per_series(
        _dickey_fuller, values, f"struct<lags: int, n_obs: int, {fields}>"
    )


def _dickey_fuller(y: np.ndarray) -> dict | None:
    def fit_regression(lags: int) -> tuple[np.ndarray, int, int]:
        design, y_diff = _build_lag_matrix(np.diff(y), lags)
        return *_qr_r_factor(np.insert(design, 1, y[lags:-1], axis=1), y_diff), len(
            y_diff
        )

    max_lags = min(math.ceil(_schwert_lags(len(y))), len(y) // 2 - 2)
    if max_lags < 0:
        return None
    r, num_independent, n_obs = fit_regression(max_lags)
    if num_independent < 2:
        return None
    # The models are nested, so one QR decomposition gives all their residual sums of squares.
    param_counts = np.arange(2, num_independent + 1)
    rss = np.cumsum(r[::-1, -1] ** 2)[::-1][param_counts]
    lags = int((n_obs * np.log(rss.clip(1e-300)) + 2 * param_counts).argmin())
    r, _, n_obs = fit_regression(lags)
    r_inv_row = np.linalg.inv(r[:-1, :-1])[1]
    std_error = (
        max(abs(r[-1, -1]), 1e-150)
        * np.linalg.norm(r_inv_row)
        / math.sqrt(n_obs - lags - 2)
    )
    statistic = float(r_inv_row @ r[:-1, -1] / std_error)
    surface = P_VALUE_LEFT_TAIL if statistic <= LEFT_TAIL_END else P_VALUE_ELSEWHERE
    quantile = np.polyval(
        surface[::-1], np.clip(statistic, LOWEST_STATISTIC, HIGHEST_STATISTIC)
    )
    return {
        "lags": lags,
        "n_obs": n_obs,
        "statistic": statistic,
        "p_value": math.erfc(-quantile / math.sqrt(2)) / 2,
        **{
            name: np.polyval(terms[::-1], 1 / n_obs)
            for name, terms in CRITICAL_VALUES.items()
        },
    }
