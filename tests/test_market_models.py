import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from riskloom.models.arima import fit_arima
from tests import textbook


@pytest.fixture(scope="module")
def markets(rough_tables) -> dict[int, pd.DataFrame]:
    """Return the price series of each market with enough history to model (at least 48 months)."""
    prices = rough_tables.rows("FROM $monthly_price_series ORDER BY market_id, obs")
    return {
        market: series
        for market, series in prices.groupby("market_id")
        if len(series) >= 48
    }


def drop_constant_markets(markets: dict) -> dict:
    return {
        market: series
        for market, series in markets.items()
        if series.price.nunique() > 1
    }


def build_lag_matrix(y: np.ndarray, lags: int) -> np.ndarray:
    return np.array([y[t - lags : t][::-1] for t in range(lags, len(y))])


def unit_root_fit(y: np.ndarray, lags: int, skip_rows: int = 0) -> tuple[float, float]:
    """Return the AIC and lagged-level t-statistic of an augmented Dickey-Fuller regression."""
    diffs = np.diff(y)
    x = textbook.add_intercept(
        np.column_stack([y[lags:-1], build_lag_matrix(diffs, lags)])
    )[skip_rows:]
    target = diffs[lags + skip_rows :]
    coefficients = np.linalg.lstsq(x, target)[0]
    rss = ((target - x @ coefficients) ** 2).sum()
    variance = rss / (len(x) - x.shape[1]) * np.linalg.inv(x.T @ x)[0, 0]
    return len(x) * math.log(rss) + 2 * lags, coefficients[0] / math.sqrt(variance)


def test_arima_recovers_known_coefficients_and_inverts_differencing(spark):
    shocks = np.random.default_rng(3).normal(size=4000)
    y = np.cumsum(2 + textbook.arma_residuals(shocks, [-0.4], [-0.6]))
    series_df = spark.createDataFrame([(y.tolist(),)], "y array<double>")
    (fit,) = series_df.select(fit_arima("y", [(1, 1, 1)], horizon=50)).first()[0]
    assert_allclose([*fit.ar, *fit.ma], [0.6, 0.4], atol=0.05)
    assert abs(fit.forecast[0] - y[-1]) < 8
    assert np.diff(fit.forecast)[-1] == pytest.approx(fit.drift)
