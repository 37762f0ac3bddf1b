"""Daily price history and the statistics derived from it.

A product has at most one history row per day, so per-product windows are bounded by the
number of days, however often the product is observed.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.money import money_per_item
from pricetrail.functions.times import date_range, to_utc_date
from pricetrail.operators.current import RECENCY_ORDER
from pricetrail.operators.grouping import keep_last
from pricetrail.operators.totals import mean_price, aggregate_totals
from pricetrail.tables import MONEY_DIFFERENCE

IN_STOCK = "in_stock"
OUT_OF_STOCK = "out_of_stock"


def with_history_date(prices: DataFrame) -> DataFrame:
    """Add the `history_date` used for daily rollups: the UTC date of `collected_at`."""
    return prices.withColumn("history_date", to_utc_date("collected_at"))


def daily_totals(prices: DataFrame) -> DataFrame:
    """Aggregate observations by product and `history_date`."""
    return aggregate_totals(with_history_date(prices), "product_id", "history_date")


def history_rows(totals: DataFrame) -> DataFrame:
    """Convert daily totals to history rows. A day is in stock if any observation was."""
    return totals.select(
        "product_id",
        "history_date",
        F.col("lowest").alias("min_price"),
        F.col("highest").alias("max_price"),
        mean_price().alias("avg_price"),
        F.when(F.col("available") > 0, IN_STOCK)
        .otherwise(OUT_OF_STOCK)
        .alias("availability_status"),
        F.col("observations").alias("observations_count"),
    )


def daily_history(prices: DataFrame) -> DataFrame:
    """Build one history row per product and day on which it was observed."""
    return history_rows(daily_totals(prices))


def revised_days(old_history: DataFrame, new_history: DataFrame) -> DataFrame:
    """Count each product's days whose average price differs between the histories, omitting unchanged products."""
    old_prices = old_history.select(
        "product_id", "history_date", F.col("avg_price").alias("earlier")
    )
    revised = old_prices.join(new_history, ["product_id", "history_date"]).filter(
        ~F.equal_null("earlier", "avg_price")
    )
    return revised.groupBy("product_id").agg(F.count("*").alias("revised_days"))


def price_trends(history: DataFrame) -> DataFrame:
    """Add the change in average price since the product's previous row, regardless of date gaps."""
    previous_avg = F.lag("avg_price").over(
        Window.partitionBy("product_id").orderBy("history_date")
    )
    return history.withColumn(
        "avg_price_day_over_day",
        (F.col("avg_price") - previous_avg).cast(MONEY_DIFFERENCE),
    )


def rolling_price_stats(history: DataFrame) -> DataFrame:
    """Compute the rolling 7-day mean and the 30-day low, high, count of priced days and standard deviation."""
    window = Window.partitionBy("product_id").orderBy("day")
    window_7d = window.rangeBetween(-6, 0)
    window_30d = window.rangeBetween(-29, 0)
    # Sliding frames are re-aggregated for every row, so cast once up front.
    prepared = history.withColumns(
        {"day": F.unix_date("history_date"), "level": F.col("avg_price").cast("double")}
    )
    return prepared.select(
        "product_id",
        "history_date",
        money_per_item(
            F.sum("avg_price").over(window_7d), F.count("avg_price").over(window_7d)
        ).alias("avg_7d"),
        F.min("min_price").over(window_30d).alias("low_30d"),
        F.max("max_price").over(window_30d).alias("high_30d"),
        F.count("level").over(window_30d).cast("int").alias("days_30d"),
        F.stddev_samp("level").over(window_30d).alias("stddev_30d"),
    )


def daily_price_fill(prices: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Forward-fill each product's end-of-day price over a date range, with the price's age in days."""
    observed_on = to_utc_date("collected_at")
    priced = prices.filter(
        F.col("price_rub").isNotNull() & (observed_on <= F.lit(end_date))
    )
    # Clamp earlier observations to the start date so that the latest one can seed the fill.
    priced = priced.select(
        "product_id",
        F.greatest(observed_on, F.lit(start_date)).alias("from_day"),
        *RECENCY_ORDER,
        "price_rub",
        "availability"
    )
    closing_prices = keep_last(priced, ["product_id", "from_day"], RECENCY_ORDER)
    next_from_day = F.lead("from_day").over(
        Window.partitionBy("product_id").orderBy("from_day")
    )
    intervals = closing_prices.withColumn(
        "to_day", F.coalesce(F.date_sub(next_from_day, 1), F.lit(end_date))
    )
    return intervals.withColumn(
        "price_date", F.explode(date_range(F.col("from_day"), F.col("to_day")))
    ).select(
        "product_id",
        "price_date",
        "price_rub",
        "availability",
        F.col("collected_at").alias("observed_at"),
        F.datediff("price_date", observed_on).alias("age_days"),
    )
