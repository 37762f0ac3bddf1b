"""Current product prices, based on each product's latest observation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.text import clean_label
from pricetrail.functions.times import DAY_SECONDS, to_utc_date
from pricetrail.operators.grouping import keep_last
from pricetrail.session import checkpoint_with_metric

# Order observations by timestamp, breaking ties by load order.
RECENCY_ORDER = ("collected_at", "price_id")


def get_latest_observations(prices: DataFrame, *columns: str) -> DataFrame:
    """Return `product_id`, `collected_at` and `columns` from each product's latest observation."""
    return keep_last(
        prices.select("product_id", *RECENCY_ORDER, *columns),
        ["product_id"],
        RECENCY_ORDER,
    ).drop("price_id")


def with_latest_observation(
    products: DataFrame, prices: DataFrame, *columns: str
) -> DataFrame:
    """Add `collected_at` and `columns` from each product's latest observation, dropping unobserved products."""
    return products.join(get_latest_observations(prices, *columns), "product_id")


def latest_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each observed product with its latest price, both as quoted and in roubles."""
    current = with_latest_observation(
        products, prices, "price", "price_rub", "currency", "availability"
    )
    product_cols = ("product_id", "name", "category", "brand", "source")
    return current.select(
        *product_cols, "price", "price_rub", "currency", "collected_at", "availability"
    )


def current_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each observed product's rouble price and availability, most recently observed first."""
    current = with_latest_observation(products, prices, "price_rub", "availability")
    product_cols = ("product_id", "name", "brand", "category", "source")
    result = current.select(*product_cols, "price_rub", "availability", "collected_at")
    return result.orderBy(F.desc("collected_at"), "product_id")


def find_stale_listings(
    products: DataFrame, prices: DataFrame, now: datetime, max_age_days: int = 7
) -> DataFrame:
    """Return products with no observation in the last `max_age_days`, including those never observed."""
    joined = products.join(
        get_latest_observations(prices, "price_rub"), "product_id", "left"
    )
    last_seen = F.col("collected_at")
    age_micros = F.unix_micros(F.lit(now)) - F.unix_micros(last_seen)
    return joined.filter(
        last_seen.isNull() | (last_seen < F.lit(now - timedelta(days=max_age_days)))
    ).select(
        "product_id",
        "source",
        last_seen.alias("last_seen_at"),
        F.col("price_rub").alias("last_price_rub"),
        F.floor(age_micros / (DAY_SECONDS * 1e6)).cast("int").alias("days_silent"),
    )


def assortment_changes(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the products `seen` per cleaned source and week, along with week-over-week changes.

    Additions are `first_seen` or `returned`; products observed the previous week but not this one are `vanished`.
    Each source has a row for every week from its first to the latest of any source, even without observations.
    """
    week_start = F.trunc(to_utc_date("collected_at"), "week")
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    product_weeks = prices.select(
        "product_id", week_start.alias("week_start")
    ).distinct()
    with_gaps = product_weeks.withColumn(
        "gap", F.datediff("week_start", F.lag("week_start").over(product_window))
    )
    source_weeks = with_gaps.join(products, "product_id").groupBy(
        clean_label("source").alias("source"), "week_start"
    )
    weekly_counts, max_unix_date = checkpoint_with_metric(
        source_weeks.agg(
            F.count("*").alias("seen"),
            F.count_if(F.col("gap").isNull()).alias("first_seen"),
            F.count_if(F.col("gap") > 7).alias("returned"),
        ),
        F.max(F.unix_date("week_start")),
    )
    source_window = Window.partitionBy("source").orderBy("week_start")
    latest_week = F.date_from_unix_date(F.lit(max_unix_date).cast("int"))
    interval_end = F.coalesce(
        F.date_sub(F.lead("week_start").over(source_window), 7), latest_week
    )
    intervals = weekly_counts.withColumn("days", F.datediff(interval_end, "week_start"))
    gap_filled = intervals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "days", F.lit(7)))
    ).select(
        "source",
        F.date_add("week_start", "later").alias("week_start"),
        *(
            F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name)
            for name in weekly_counts.columns[2:]
        ),
    )
    retained_count = F.col("seen") - F.col("first_seen") - F.col("returned")
    return gap_filled.withColumn(
        "vanished", F.lag("seen", default=0).over(source_window) - retained_count
    )
