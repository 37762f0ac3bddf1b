"""Queries for cross-shop product matching, price comparison and catalogue enrichment."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models import category, price_levels, same_goods, tiers
from pricetrail.operators import articles
from pricetrail.operators.similarity import find_similar_names
from pricetrail.queries.defaults import MAIN_SHOP
from pricetrail.sources.warehouse import read_table, read_tables
from pricetrail.tables import OFFERS, PRICES, PRODUCTS


def cross_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current prices for each article sold by multiple shops and identify the cheapest."""
    return articles.compare_prices_across_sources(
        *read_tables(spark, data_dir, PRODUCTS, PRICES)
    )


def source_price_levels(
    spark: SparkSession, data_dir: str, reference_source: str = MAIN_SHOP
) -> DataFrame:
    """Estimate each shop's relative price level, controlling for differences in assortment."""
    return price_levels.estimate_source_price_levels(
        *read_tables(spark, data_dir, PRODUCTS, PRICES), reference_source
    )


def similar_listing_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate name pairs that may be the same article listed with reordered or extra words."""
    return find_similar_names(read_table(spark, data_dir, PRODUCTS), threshold)


def listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that have ever shared a normalised name, following renames transitively."""
    return articles.cluster_listings(read_table(spark, data_dir, OFFERS))


def match_same_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared article ID to listings that a model matches on name, brand and price."""
    return same_goods.match_products(*read_tables(spark, data_dir, PRODUCTS, PRICES))


def infer_missing_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing brands by matching known brands against product names."""
    return articles.infer_missing_brands(read_table(spark, data_dir, PRODUCTS))


def predict_category(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict a category from the name of each product that is uncategorised or held out of training."""
    return category.predict_category(
        read_table(spark, data_dir, PRODUCTS), train_before
    )


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category's products into budget, middle and premium tiers by current price."""
    return tiers.compute_price_tiers(*read_tables(spark, data_dir, PRODUCTS, PRICES))
