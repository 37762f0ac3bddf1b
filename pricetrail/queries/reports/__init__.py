"""Dashboard queries: current prices, top movers, alerts, category metrics and filter values."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import categories, current, facets, movers
from pricetrail.plans import analytics, dashboard
from pricetrail.queries.defaults import (
    MAIN_CATEGORY,
    MAIN_SHOP,
    MONTH_START,
    NOW,
    TODAY,
    create_scratch_warehouse,
)
from pricetrail.sources.warehouse import read_table, read_tables
from pricetrail.tables import PRICE_HISTORY, PRICES, PRODUCTS

OBSERVATIONS_OF_A_DAY = """
    SELECT price_id, product_id, name, brand, price, price_rub, currency, collected_at, availability
    FROM prices JOIN products USING (product_id)
    WHERE day = :day
      AND collected_at >= timestamp_seconds(86400L * unix_date(:day))
      AND collected_at < timestamp_seconds(86400L * (unix_date(:day) + 1))
      AND (:source IS NULL OR source = :source)
      AND (:brand IS NULL OR brand = :brand)
      AND (:category IS NULL OR category = :category)
"""


def price_change_leaders(
    spark: SparkSession, data_dir: str, limit: int = 10, order: movers.Order = "rise"
) -> DataFrame:
    """Return the top products by price change between their last two observations (largest increases by default)."""
    return movers.price_change_leaders(
        *read_tables(spark, data_dir, PRODUCTS, PRICES), limit, order
    )


def last_two_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed product's two latest prices and the change between them, with no ranking or limit."""
    return movers.last_two_prices(read_table(spark, data_dir, PRICES))


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    brand: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Write each dashboard panel as a table for BI tools and return the row count per panel."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    panels = dashboard.publish_dashboard(warehouse, NOW, source, brand, category)
    row_counts = (
        warehouse.read(panel).agg(
            F.lit(panel.name).alias("panel"), F.count("*").alias("row_count")
        )
        for panel in panels
    )
    return reduce(DataFrame.union, row_counts)


def category_movers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the largest price increases and decreases per category, which a global ranking can hide."""
    return movers.category_movers(
        *read_tables(spark, data_dir, PRODUCTS, PRICES), limit
    )


def price_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: float = movers.ALERT_THRESHOLD,
    limit: int | None = movers.ALERT_CANDIDATES,
) -> DataFrame:
    """Write and return the alerts, with their messages, for the top movers that reach the threshold."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    analytics.write_price_alerts(warehouse, warehouse.read(PRICES), threshold, limit)
    return warehouse.read(analytics.PRICE_ALERTS)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a view of all products with their latest observation."""
    analytics.publish_latest_prices(create_scratch_warehouse(spark, data_dir))
    return spark.table(analytics.LATEST_PRICES_VIEW)


def current_prices(
    spark: SparkSession,
    data_dir: str,
    source: str | None = MAIN_SHOP,
    brand: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return current prices and availability, filtered by shop, brand and category. None disables a filter."""
    products, prices = read_tables(spark, data_dir, PRODUCTS, PRICES)
    return current.current_prices(
        facets.filter_by_facets(products, source, brand, category), prices
    )


def price_history_series(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    brand: str | None = None,
    category: str | None = MAIN_CATEGORY,
) -> DataFrame:
    """Return daily price series for charting, filtered by shop, brand and category. None disables a filter."""
    products, history = read_tables(spark, data_dir, PRODUCTS, PRICE_HISTORY)
    return facets.price_history_series(
        facets.filter_by_facets(products, source, brand, category), history
    )


def warehouse_sql_lookup(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 3, 15),
    source: str | None = MAIN_SHOP,
    brand: str | None = None,
    category: str | None = MAIN_CATEGORY,
) -> DataFrame:
    """Look up one day's observations by shop, brand and category using SQL with named parameters."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return warehouse.sql(
        OBSERVATIONS_OF_A_DAY, day=day, source=source, brand=brand, category=category
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted shop, brand and category filter values."""
    return facets.facet_values(read_table(spark, data_dir, PRODUCTS))


def distinct_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct shop, brand and category combinations for cascading filters."""
    return facets.distinct_facets(read_table(spark, data_dir, PRODUCTS))


def facet_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise current prices and availability by shop, brand and category, including 'all' subtotals."""
    return facets.facet_price_summary(*read_tables(spark, data_dir, PRODUCTS, PRICES))


def category_avg_prices(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute the recent average price and product count per category and shop, highest average first."""
    return categories.category_avg_prices(
        *read_tables(spark, data_dir, PRODUCTS, PRICES), NOW, days
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily like-for-like price index per category, controlling for assortment changes."""
    return categories.category_price_index(
        *read_tables(spark, data_dir, PRODUCTS, PRICES)
    )


def approx_category_products(
    spark: SparkSession,
    data_dir: str,
    start_date: date = MONTH_START,
    end_date: date = TODAY,
) -> DataFrame:
    """Count distinct products per day, category and shop over a trailing 30-day window."""
    counts = categories.rolling_product_counts(
        *read_tables(spark, data_dir, PRODUCTS, PRICES), start_date, end_date
    )
    return counts.withColumnRenamed("products", "approx_products")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly price quantiles per category, which are more robust to scraping errors than the mean."""
    return categories.weekly_price_bands(
        *read_tables(spark, data_dir, PRODUCTS, PRICES)
    )
