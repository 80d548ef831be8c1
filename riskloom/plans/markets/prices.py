"""Monthly price series per market: decomposition, autocorrelation and stationarity tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, avg, col, expr, log, month, stddev_samp

from riskloom.functions.dates import month_start
from riskloom.functions.expressions import evaluate_once
from riskloom.models.autoregression import partial_autocorrelation, unit_root_test
from riskloom.operators.evaluation import regression_scores
from riskloom.operators.series import Series
from riskloom.runtime.workspace import estimate_task_count
from riskloom.sources.tables import read_table

__all__ = [
    "monthly_price_series",
    "seasonal_decomposition",
    "dickey_fuller_test",
    "price_autocorrelation",
    "regression_metrics",
]

MARKET_SERIES = Series("market_id", "month_start")

MONTHS_PER_YEAR = 12
MIN_MONTHS_TO_MODEL = 48
TESTED_SERIES = ["price", "log_price", "minus_rolling", "minus_ewm", "log_diff"]


def monthly_prices(
    spark: SparkSession, data_dir: str, min_months: int = 0
) -> DataFrame:
    """Compute the mean monthly ``price`` per market, with ``log_price`` and ``log_diff``.

    Deduplicates identical reports and drops those without a parseable month or a positive price.
    """
    reports = read_table(spark, data_dir, "market_prices").filter("price_mod > 0")
    parsed_reports = reports.distinct().withColumn(
        "month_start", evaluate_once(month_start("report_month"))
    )
    grouped_reports = parsed_reports.filter("month_start is not null").groupBy(
        "market_id", "month_start"
    )
    monthly_df = grouped_reports.agg(avg("price_mod").alias("price"))
    monthly_df = monthly_df.repartition(estimate_task_count(reports), "market_id")
    if min_months:
        monthly_df = MARKET_SERIES.at_least(monthly_df, min_months)
    return monthly_df.withColumn("log_price", log("price")).withColumn(
        "log_diff", MARKET_SERIES.difference("log_price")
    )


def _detrend_prices(prices: DataFrame) -> DataFrame:
    smoothed_df = MARKET_SERIES.with_weighted_mean(
        prices, "log_price", halflife=MONTHS_PER_YEAR, name="weighted_mean"
    )
    return smoothed_df.select(
        "market_id",
        "month_start",
        MARKET_SERIES.number().alias("obs"),
        "price",
        MARKET_SERIES.rolling(avg("price"), MONTHS_PER_YEAR).alias("rolling_mean"),
        MARKET_SERIES.rolling(stddev_samp("price"), MONTHS_PER_YEAR).alias(
            "rolling_std"
        ),
        "log_price",
        "log_diff",
        (
            col("log_price") - MARKET_SERIES.rolling(avg("log_price"), MONTHS_PER_YEAR)
        ).alias("minus_rolling"),
        expr("log_price - weighted_mean as minus_ewm"),
    )


def monthly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices with 12-month rolling statistics and three detrended series."""
    return _detrend_prices(monthly_prices(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose prices into trend, seasonality and residual for markets with 24+ months of data."""
    prices = monthly_prices(spark, data_dir, 2 * MONTHS_PER_YEAR).select(
        "market_id", "month_start", "price"
    )
    return MARKET_SERIES.decompose(
        prices, "price", month("month_start"), MONTHS_PER_YEAR
    )


def dickey_fuller_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each market's price and its transforms for stationarity at the 5% significance level."""
    detrended_df = _detrend_prices(monthly_prices(spark, data_dir, MIN_MONTHS_TO_MODEL))
    non_constant_df = MARKET_SERIES.as_arrays(detrended_df, *TESTED_SERIES).filter(
        "array_min(price) < array_max(price)"
    )
    test_results = non_constant_df.unpivot(
        "market_id", TESTED_SERIES, "series", "values"
    ).withColumn("test", unit_root_test(array_compact("values")))
    return test_results.filter("test is not null").selectExpr(
        "market_id",
        "series",
        "test.lags",
        "test.n_obs",
        "test.statistic",
        "test.critical_5",
        "test.statistic < test.critical_5 as stationary",
        "test.p_value",
    )


def price_autocorrelation(
    spark: SparkSession, data_dir: str, lags: int = 20
) -> DataFrame:
    """Compute the ACF and PACF of each market's monthly log price differences."""
    prices = monthly_prices(spark, data_dir, MIN_MONTHS_TO_MODEL)
    acf_df = MARKET_SERIES.autocorrelation(prices, "log_diff", lags)
    acf_pacf_df = acf_df.withColumn("pacf", partial_autocorrelation("values", lags))
    exploded_df = acf_pacf_df.selectExpr(
        "market_id", "posexplode(arrays_zip(acf, pacf)) as (lag_no, at_lag)"
    )
    return exploded_df.select("market_id", "lag_no", "at_lag.*")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the price range midpoint as a predictor of the modal price, per province."""
    reports = read_table(spark, data_dir, "market_prices")
    valid_reports = reports.filter(
        "price_min > 0 and price_max > 0 and price_mod > 0"
    ).distinct()
    predictions = valid_reports.fillna("Unknown", "province").selectExpr(
        "*", "(price_min + price_max) / 2 as middle"
    )
    return regression_scores(
        predictions, "price_mod", "middle", features=2, by=["province"]
    )
