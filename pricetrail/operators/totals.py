"""Mergeable partial aggregates of prices.

Reports pre-aggregate observations per product before joining the catalogue, which shrinks the join and
removes its skew. Streams merge each batch's totals into the running totals. Means stay exact in both cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.money import money_per_item
from pricetrail.tables import MONEY

TOTAL_COLUMNS = {
    "observations": "bigint",
    "available": "bigint",
    "priced": "bigint",
    "total": "decimal(24,2)",
    "lowest": MONEY,
    "highest": MONEY,
}


def aggregate_totals(observations: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate `price_rub` and `availability` into `TOTAL_COLUMNS`, grouped by `keys`."""
    return observations.groupBy(*keys).agg(
        F.count("*").alias("observations"),
        F.count_if("availability").alias("available"),
        F.count("price_rub").alias("priced"),
        F.sum("price_rub").alias("total"),
        F.min("price_rub").alias("lowest"),
        F.max("price_rub").alias("highest"),
    )


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    counts = [
        F.sum(name).alias(name) for name in ("observations", "available", "priced")
    ]
    total = F.sum("total").cast(TOTAL_COLUMNS["total"]).alias("total")
    return [
        *counts,
        total,
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]


def merge_totals(
    totals: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Merge partial totals grouped by `keys`, computing any `extra_aggs` alongside them."""
    return totals.groupBy(*keys).agg(
        *merge_totals_exprs(), *(expr.alias(name) for name, expr in extra_aggs.items())
    )


def mean_price() -> Column:
    """Return the exact mean price for a row of totals, or null if none of its observations had a price."""
    return money_per_item(F.col("total"), F.col("priced"))
