"""Faceted browsing of the catalogue by source, brand and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.current import with_latest_observation
from pricetrail.operators.grouping import running_total
from pricetrail.operators.totals import merge_totals_exprs, mean_price, aggregate_totals

FACETS = ("source", "brand", "category")


def filter_by_facets(
    products: DataFrame,
    source: str | None = None,
    brand: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Filter products by exact match on each given facet. None leaves a facet unfiltered."""
    for facet, value in zip(FACETS, (source, brand, category)):
        if value is not None:
            products = products.filter(F.col(facet) == value)
    return products


def distinct_facets(products: DataFrame) -> DataFrame:
    """Return the distinct combinations of source, brand and category, sorted with nulls last."""
    return products.select(*FACETS).distinct().orderBy(*map(F.asc_nulls_last, FACETS))


def facet_values(products: DataFrame) -> DataFrame:
    """Return each facet's distinct values with their rank (`place`) in code point order."""
    distinct_values = (
        products.unpivot([], list(FACETS), "facet", "facet_value").dropna().distinct()
    )
    first_code_point = F.ascii("facet_value")
    ranked = running_total(
        distinct_values,
        ["facet"],
        "facet_value",
        band=first_code_point,
        weight=F.lit(1),
    )
    return ranked.select(
        "facet", "facet_value", F.col("running_total").cast("int").alias("place")
    )


def price_history_series(products: DataFrame, history: DataFrame) -> DataFrame:
    """Return the daily price history of `products` with their attributes, oldest day first."""
    product_cols = ("name", "source", "brand", "category")
    series = history.join(products, "product_id")
    series = series.select(
        "history_date",
        *product_cols,
        "avg_price",
        "min_price",
        "max_price",
        "product_id",
    )
    # Including product_id in the sort key lets one day's rows span multiple partitions.
    return series.orderBy("history_date", "product_id")


def facet_price_summary(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarise current prices and availability for every facet combination, including 'all' subtotals.

    Products are pre-aggregated per combination, so the cube expands one row per combination, not per product.
    """
    current = with_latest_observation(products, prices, "price_rub", "availability")
    facet_totals = aggregate_totals(current, *FACETS)
    cube = facet_totals.cube(*FACETS).agg(
        (F.grouping("source") == 1).alias("all_sources"),
        (F.grouping("brand") == 1).alias("all_brands"),
        (F.grouping("category") == 1).alias("all_categories"),
        *merge_totals_exprs(),
    )
    return cube.select(
        "all_sources",
        "all_brands",
        "all_categories",
        *FACETS,
        F.col("observations").alias("products"),
        F.col("available").alias("in_stock"),
        F.col("lowest").alias("min_price"),
        F.col("highest").alias("max_price"),
        mean_price().alias("avg_price"),
    )
