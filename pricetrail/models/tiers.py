"""Assign budget, mid-range and premium tiers per category using k-means (k=3) on log prices.

Spark aggregates each category's products into narrow price bins. The money type's range allows
fewer than 7,000 bins regardless of product count, so the optimal split can be found exactly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.cleaning import clean_products
from pricetrail.operators.current import with_latest_observation
from pricetrail.operators.joins import Lookup
from pricetrail.session import checkpoint_rows, register_module_by_value

register_module_by_value(__name__)

# Prices within a bin differ by at most 0.4%.
_BIN_WIDTH = 0.004


def compute_price_tiers(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the `tier` (1 to 3) and its geometric mean price for each product with a positive current price."""
    price = F.col("price_rub")
    current = with_latest_observation(
        clean_products(products), prices, "price_rub"
    ).where(price > 0)
    current = checkpoint_rows(current.select("product_id", "category", price))

    # The min and max get their own bins, so three distinct prices yield three tiers however close they are.
    price_bounds = current.groupBy("category").agg(
        F.min(price).alias("lowest"), F.max(price).alias("highest")
    )
    price_bin = (
        F.when(price == F.col("lowest"), float("-inf"))
        .when(price == F.col("highest"), float("inf"))
        .otherwise(F.floor(F.log(price) / _BIN_WIDTH))
    )
    binned = (
        Lookup.of(price_bounds)
        .join_to(current, ["category"], "product_id")
        .withColumn("cell", price_bin)
    )
    bin_totals = binned.groupBy("category", "cell").agg(
        F.count("*").alias("size"), F.sum(F.log(price)).alias("log_sum")
    )
    tiers = bin_totals.groupBy("category").applyInPandas(
        _assign_tiers, "category string, cell double, tier int, tier_center double"
    )
    tiered = Lookup.of(tiers).join_to(binned, ["category", "cell"], "product_id")
    return tiered.select("product_id", "category", price, "tier", "tier_center")


def _assign_tiers(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("cell")
    breaks = _find_optimal_breaks(
        cells["size"].cumsum().to_numpy(), cells["log_sum"].cumsum().to_numpy()
    )
    cells["tier"] = 1 + np.searchsorted(breaks, np.arange(len(cells)))
    totals = cells.groupby("tier")[["log_sum", "size"]].transform("sum")
    cells["tier_center"] = np.exp(totals["log_sum"] / totals["size"])
    return cells[["category", "cell", "tier", "tier_center"]]


def _find_optimal_breaks(
    cum_counts: np.ndarray, cum_sums: np.ndarray
) -> tuple[int, int]:
    """Return the last bin index of each of the first two tiers, given cumulative counts and sums.

    Maximising the total of sum^2 / count across tiers minimises the within-tier squared error.
    """
    best_score, best_breaks = -np.inf, (0, 1)
    for first in range(len(cum_counts) - 2):
        second = slice(first + 1, -1)
        scores = (
            cum_sums[first] ** 2 / cum_counts[first]
            + (cum_sums[second] - cum_sums[first]) ** 2
            / (cum_counts[second] - cum_counts[first])
            + (cum_sums[-1] - cum_sums[second]) ** 2
            / (cum_counts[-1] - cum_counts[second])
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_breaks = (first, first + 1 + int(scores.argmax()))
    return best_breaks
