"""Trend and forecast queries over the daily price history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models import pooled_forecast, robust_trend, stockout, trend
from pricetrail.sources.warehouse import read_table
from pricetrail.tables import PRICE_HISTORY

BACKTEST_CUTOFFS = (date(2024, 1, 21), date(2024, 1, 28), date(2024, 2, 4))


def fit_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear price trend per product and return its level, daily slope and goodness of fit."""
    return trend.fit_price_trend(read_table(spark, data_dir, PRICE_HISTORY))


def forecast_prices(
    spark: SparkSession, data_dir: str, horizon_days: int = trend.HORIZON_DAYS
) -> DataFrame:
    """Extrapolate each product's linear price trend `horizon_days` past its last history row."""
    return trend.forecast_prices(
        read_table(spark, data_dir, PRICE_HISTORY), horizon_days
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Backtest the linear forecast against a naive last-price baseline at each cutoff."""
    return trend.backtest_forecast(read_table(spark, data_dir, PRICE_HISTORY), cutoffs)


def robust_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price trend per product that is robust to outliers from scraping errors."""
    return robust_trend.fit_robust_price_trend(
        read_table(spark, data_dir, PRICE_HISTORY)
    )


def pooled_price_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 4)
) -> DataFrame:
    """Forecast prices for the week after `cutoff` with a single model trained on all products."""
    return pooled_forecast.pooled_price_forecast(
        read_table(spark, data_dir, PRICE_HISTORY), cutoff
    )


def predict_stockout(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 2, 5)
) -> DataFrame:
    """Predict each product's daily stockout probability after the training period from its prior history."""
    return stockout.predict_stockout(
        read_table(spark, data_dir, PRICE_HISTORY), train_before
    )
