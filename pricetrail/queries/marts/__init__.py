"""Queries for the daily price history, cleaned views and data marts."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import categories, history
from pricetrail.operators.cleaning import clean_prices, clean_products
from pricetrail.plans import analytics
from pricetrail.queries.defaults import MONTH_START, TODAY, create_scratch_warehouse
from pricetrail.sources.warehouse import read_table, read_tables
from pricetrail.tables import MONEY_TOTAL, PRICE_HISTORY, PRICES, PRODUCTS


def daily_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and average price and availability per product and observed day, without writing them."""
    return history.daily_history(read_table(spark, data_dir, PRICES))


def refresh_price_history(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 26)
) -> DataFrame:
    """Upsert one day's aggregates into the price history and return the full table with each row's `outcome`."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh_result = analytics.refresh_price_history(warehouse, day)
    other_days = warehouse.read(PRICE_HISTORY).filter(
        F.col("history_date") != F.lit(day)
    )
    return refresh_result.merged.drop("old").unionByName(
        other_days.withColumn("outcome", F.lit("kept"))
    )


def backfill_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history for all observed days and return the rebuilt rows with their previous average price."""
    merged = analytics.backfill_price_history(
        create_scratch_warehouse(spark, data_dir), keep=True
    ).merged
    return (
        merged.filter(F.col("outcome") != "kept")
        .withColumn("old_avg_price", F.col("old.avg_price"))
        .drop("old")
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned views and marts, then read each back and return its row count and monetary total."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    analytics.build_marts(warehouse)
    views = {
        name: spark.table(name)
        for name in (analytics.CLEAN_PRODUCTS_VIEW, analytics.CLEAN_PRICES_VIEW)
    }
    marts = {
        table.name: warehouse.read(table)
        for table in (analytics.DAILY_CATEGORY_PRICES, analytics.PRICE_TRENDS)
    }
    amount_columns = (
        F.lit(None),
        F.col("price_rub"),
        F.col("avg_price_rub"),
        F.col("avg_price_day_over_day"),
    )
    summaries = (
        df.agg(
            F.lit(name).alias("model_name"),
            F.count("*").alias("row_count"),
            F.sum(amount).cast(MONEY_TOTAL).alias("money_total"),
        )
        for (name, df), amount in zip((views | marts).items(), amount_columns)
    )
    return reduce(DataFrame.unionByName, summaries)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with trimmed names and trimmed, lowercased labels."""
    return clean_products(read_table(spark, data_dir, PRODUCTS))


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with a rouble price and a calendar date on every row."""
    return clean_prices(read_table(spark, data_dir, PRICES))


def daily_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, min and max price per day, cleaned category and shop."""
    return categories.daily_category_prices(
        *read_tables(spark, data_dir, PRODUCTS, PRICES)
    )


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily history with the change in average price from each product's previous row."""
    return history.price_trends(read_table(spark, data_dir, PRICE_HISTORY))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's 7-day moving average and 30-day min, max and volatility."""
    return history.rolling_price_stats(read_table(spark, data_dir, PRICE_HISTORY))


def daily_price_fill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = MONTH_START,
    end_date: date = TODAY,
) -> DataFrame:
    """Return each product's end-of-day price for every day in the date range, forward-filling gaps."""
    return history.daily_price_fill(
        read_table(spark, data_dir, PRICES), start_date, end_date
    )
