"""Time-series queries over each product's observations."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import timelines
from pricetrail.sources.warehouse import read_table, read_tables
from pricetrail.tables import OFFERS, PRICES, PRODUCTS


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical price changes that reached the alert threshold."""
    return timelines.alert_history(read_table(spark, data_dir, PRICES))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive observations into intervals of constant price."""
    return timelines.price_spells(read_table(spark, data_dir, PRICES))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's out-of-stock intervals, with the price before and after."""
    return timelines.stockout_spells(read_table(spark, data_dir, PRICES))


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each large price cut as a real discount or the reversal of a markup."""
    return timelines.inflated_discounts(read_table(spark, data_dir, PRICES))


def product_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the name, category and brand history that in-place product updates overwrite."""
    return timelines.attribute_versions(read_table(spark, data_dir, OFFERS))


def repricing_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each shop changes its prices, as a guide to collection frequency."""
    return timelines.repricing_cadence(*read_tables(spark, data_dir, PRODUCTS, PRICES))
