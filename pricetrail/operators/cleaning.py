"""Cleaned views of the catalogue and price observations, used to build the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.text import clean_label
from pricetrail.functions.times import to_utc_date


def clean_products(products: DataFrame) -> DataFrame:
    """Trim names; trim and lower-case categories, brands and sources."""
    cleaned_labels = {
        column: clean_label(column) for column in ("category", "brand", "source")
    }
    return products.withColumns({"name": F.trim("name"), **cleaned_labels})


def clean_prices(prices: DataFrame) -> DataFrame:
    """Fill null `price_rub` with the quoted price, upper-case the currency and add the UTC `collected_date`."""
    return prices.select(
        "price_id",
        "product_id",
        "price",
        F.coalesce("price_rub", "price").alias("price_rub"),
        F.upper("currency").alias("currency"),
        to_utc_date("collected_at").alias("collected_date"),
        "collected_at",
        "availability",
    )
