"""Forecasting models for each market's monthly log price differences."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, exp, lit, posexplode, sqrt

from riskloom.models.arima import fit_arima
from riskloom.models.autoregression import autoregressive_forecast
from riskloom.operators.series import impulse_response
from riskloom.plans.markets.prices import (
    MIN_MONTHS_TO_MODEL,
    MARKET_SERIES,
    monthly_prices,
)
from riskloom.runtime.workspace import materialize
from riskloom.sources.output import JobOutput

__all__ = [
    "autoregression_holdout",
    "arima_order_selection",
    "arma_model_comparison",
    "market_price_forecast",
    "market_forecast_bands",
]

CANDIDATE_ORDERS = list(product((0, 1, 2), (0, 1), (0, 1)))
FORECAST_ORDER = (2, 0, 2)
COMPARED_ORDERS = [(2, 0, 0), (0, 0, 2), FORECAST_ORDER]

# Standard normal critical value for a two-sided 95% interval.
CONFIDENCE_Z_SCORE = 1.959964


def _build_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect ``month_start``, ``price`` and ``log_diff`` into arrays per market.

    Each market's first month is excluded because it has no ``log_diff``.
    """
    prices = monthly_prices(spark, data_dir, MIN_MONTHS_TO_MODEL)
    return MARKET_SERIES.as_arrays(
        prices.filter("log_diff is not null"), "price", "log_diff"
    )


def autoregression_holdout(
    spark: SparkSession, data_dir: str, months: int = 7
) -> DataFrame:
    """Backtest an autoregressive model per market, holding out the last ``months`` months."""
    train_series = F.expr(f"slice(log_diff, 1, size(log_diff) - {months})")
    fitted_df = _build_price_series(spark, data_dir).withColumn(
        "fit", autoregressive_forecast(train_series, months)
    )
    holdout_df = fitted_df.filter("fit is not null").selectExpr(
        "market_id",
        "fit.lags",
        f"slice(month_start, -{months}, {months}) as month_start",
        f"slice(log_diff, -{months}, {months}) as actual",
        "fit.forecast as predicted",
    )
    exploded_df = holdout_df.selectExpr(
        "market_id", "lags", "posexplode(arrays_zip(month_start, actual, predicted))"
    )
    return exploded_df.select(
        "market_id",
        F.expr("pos + 1 as step"),
        "col.month_start",
        "lags",
        "col.actual",
        "col.predicted",
        F.expr("avg(pow(col.actual - col.predicted, 2))")
        .over(MARKET_SERIES.whole)
        .alias("mse"),
    )


def arima_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve ARIMA orders per market and flag the one with the lowest AIC.

    Singular or zero-MSE fits get null coefficients and metrics, without affecting the other fits.
    """
    fitted_df = _build_price_series(spark, data_dir).withColumn(
        "fits", fit_arima("log_diff", CANDIDATE_ORDERS)
    )
    result_exprs = {
        "ar1": "get(ar, 0)",
        "ar2": "get(ar, 1)",
        "ma1": "get(ma, 0)",
        "mse": "mse",
    }
    fit_results = fitted_df.selectExpr("market_id", "inline(fits)").selectExpr(
        "market_id",
        "p",
        "d",
        "q",
        "n_obs",
        *[
            f"if(singular or mse = 0, null, coalesce({expr}, 0)) as {name}"
            for name, expr in result_exprs.items()
        ],
    )
    aic_df = fit_results.selectExpr(
        "*", "n_obs * (ln(2 * pi() * mse) + 1) + 2 * (p + q + 2) as aic"
    )
    sort_key = F.expr("if(aic is null, null, struct(aic, p, d, q))")
    is_best = coalesce(
        sort_key == F.min(sort_key).over(MARKET_SERIES.whole), lit(False)
    )
    return aic_df.withColumn("is_best", is_best)


def arma_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the residual sum of squares of AR(2), MA(2) and ARMA(2, 2) for each market."""
    fitted_df = _build_price_series(spark, data_dir).withColumn(
        "fits", fit_arima("log_diff", COMPARED_ORDERS)
    )
    valid_fits = fitted_df.selectExpr("market_id", "inline(fits)").filter(
        "not singular and mse > 0"
    )
    return valid_fits.selectExpr(
        "market_id", "p", "q", "ar", "ma", "mse * n_obs as rss"
    )


def market_price_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, months: int = 120
) -> DataFrame:
    """Forecast each market's price with ARMA(2, 2), and write the in-sample fitted prices."""
    fitted_df = _fit_forecast_models(spark, data_dir, months)
    history_df = fitted_df.selectExpr(
        "market_id",
        "price[0] / exp(log_diff[0]) as first_price",
        "inline(arrays_zip(month_start, price, log_diff, fit.residuals))",
    )
    fitted_price = col("first_price") * exp(
        MARKET_SERIES.cumulative(F.expr("log_diff - residuals"))
    )
    in_sample_df = history_df.select(
        "market_id", "month_start", "price", fitted_price.alias("fitted_price")
    )
    JobOutput(spark, "market_price_forecast", out_dir).parquet(
        in_sample_df, "fitted_prices"
    )
    return _expand_forecast_horizon(fitted_df).drop("impulse")


def market_forecast_bands(
    spark: SparkSession, data_dir: str, months: int = 120
) -> DataFrame:
    """Forecast each market's log difference and price with 95% prediction intervals.

    Ignores parameter uncertainty and assumes future residuals are independent and normal with the
    in-sample variance. Forecast error accumulates the impulse response of each residual after the
    last observed month. Shocks have a permanent effect on price, so its interval widens without
    bound.
    """
    forecast_df = _expand_forecast_horizon(
        _fit_forecast_models(spark, data_dir, months)
    )
    forecast_df = forecast_df.withColumn("lasting", MARKET_SERIES.cumulative("impulse"))
    std_errors = {
        name: sqrt(col("mse") * MARKET_SERIES.cumulative(F.pow(weight_col, 2)))
        for name, weight_col in (("diff_se", "impulse"), ("log_price_se", "lasting"))
    }
    return forecast_df.withColumns(std_errors).selectExpr(
        *forecast_df.drop("impulse", "lasting", "forecast_price").columns,
        "diff_se",
        f"forecast_diff - {CONFIDENCE_Z_SCORE} * diff_se as diff_lower",
        f"forecast_diff + {CONFIDENCE_Z_SCORE} * diff_se as diff_upper",
        "forecast_price",
        "log_price_se",
        f"forecast_price / exp({CONFIDENCE_Z_SCORE} * log_price_se) as price_lower",
        f"forecast_price * exp({CONFIDENCE_Z_SCORE} * log_price_se) as price_upper",
    )


def _fit_forecast_models(spark: SparkSession, data_dir: str, months: int) -> DataFrame:
    fit = fit_arima("log_diff", [FORECAST_ORDER], horizon=months)[0]
    return materialize(_build_price_series(spark, data_dir).withColumn("fit", fit))


def _expand_forecast_horizon(fitted_df: DataFrame) -> DataFrame:
    """Explode the forecasts into one row per market and forecast ``step``.

    ``impulse`` is the response at that step to a unit shock at the first step.
    """
    param_exprs = [
        "drift",
        "ar[0] as ar1",
        "ar[1] as ar2",
        "ma[0] as ma1",
        "ma[1] as ma2",
        "mse",
    ]
    latest_df = fitted_df.selectExpr(
        "market_id",
        "element_at(month_start, -1) as last_month",
        "element_at(price, -1) as last_price",
        "fit.*",
    )
    forecast_steps = arrays_zip(
        "forecast", impulse_response("ar", "ma", "size(forecast)").alias("impulse")
    )
    forecast_df = latest_df.select(
        "*", posexplode(forecast_steps).alias("ahead", "own")
    ).selectExpr(
        "market_id",
        "ahead + 1 as step",
        "add_months(last_month, ahead + 1) as month_start",
        *param_exprs,
        "own.forecast as forecast_diff",
        "own.impulse",
        "last_price",
    )
    forecast_price = col("last_price") * exp(MARKET_SERIES.cumulative("forecast_diff"))
    return forecast_df.withColumn("forecast_price", forecast_price).drop("last_price")
