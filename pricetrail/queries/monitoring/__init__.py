"""Data quality and ingestion monitoring queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import current, quality
from pricetrail.operators.offers import validate_offers
from pricetrail.queries.defaults import NOW
from pricetrail.sources.raw_files import (
    validate_records,
    parse_batch_files,
    scan_batch_files,
)
from pricetrail.sources.warehouse import read_table, read_tables
from pricetrail.tables import (
    CSV_UPLOADS,
    CURRENCY_RATES,
    INGESTION_LOG,
    OFFERS,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
    RAW_BATCHES,
)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming and stored rows that violate each not-null, length, range, unique and foreign-key constraint."""
    tables = read_tables(
        spark, data_dir, OFFERS, PRODUCTS, PRICES, PRICE_HISTORY, CURRENCY_RATES
    )
    return quality.audit_constraints(*tables)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that are likely scraping errors, such as zeros and values inflated 100x."""
    return quality.price_outliers(read_table(spark, data_dir, PRICES))


def stale_listings(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Find products with a stale current price or no price observations."""
    return current.find_stale_listings(
        *read_tables(spark, data_dir, PRODUCTS, PRICES), NOW, max_age_days
    )


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, returning and dropped listings per shop and week to detect loss of collector coverage."""
    return current.assortment_changes(*read_tables(spark, data_dir, PRODUCTS, PRICES))
