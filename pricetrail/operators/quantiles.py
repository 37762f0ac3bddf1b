"""Exact price quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.grouping import running_total

# The money type has 10^12 positive values. This width gives a million buckets of a million values
# each, so no task has to sort more than a million rows per group.
_BUCKET_WIDTH = 10_000


def price_quantiles(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's `observations` count and the lowest price that reaches each of `percentiles`.

    `counts` holds each group's distinct `price_rub` values with their `count`.
    """
    price = F.col("price_rub")
    bucket = F.floor(price.cast("double") / _BUCKET_WIDTH)
    cumulative_counts = running_total(counts, keys, "price_rub", bucket, F.col("count"))
    quantiles = [
        F.min(
            F.when(
                F.col("running_total") * 100 >= F.col("group_total") * percentile, price
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("observations"), *quantiles
    )
