"""Price and assortment metrics per category.

Where it is cheaper, observations are pre-aggregated per product before joining the catalogue, so
frequently observed products do not skew the join.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.times import date_range, to_utc_date, is_in_date_range
from pricetrail.operators.cleaning import clean_prices, clean_products
from pricetrail.operators.current import RECENCY_ORDER
from pricetrail.operators.grouping import keep_last
from pricetrail.operators.joins import Lookup
from pricetrail.operators.totals import merge_totals_exprs, mean_price, aggregate_totals

# A day-over-day price change of at least this factor is treated as a scraping error.
PRICE_ERROR_FACTOR = 10


def category_avg_prices(
    products: DataFrame, prices: DataFrame, now: datetime, days: int = 30
) -> DataFrame:
    """Return the mean price and product count per raw category and source since `days` ago, highest price first."""
    recent = prices.filter(F.col("collected_at") >= F.lit(now - timedelta(days=days)))
    product_totals = aggregate_totals(recent, "product_id").join(products, "product_id")
    totals = product_totals.groupBy("category", "source").agg(
        *merge_totals_exprs(), F.count("*").alias("products_count")
    )
    averages = totals.select(
        "category", "source", mean_price().alias("avg_price_rub"), "products_count"
    )
    return averages.orderBy(F.desc_nulls_first("avg_price_rub"))


def category_totals(
    products: DataFrame, prices: DataFrame, period: Column, period_alias: str
) -> DataFrame:
    """Aggregate cleaned observations by `period` (as `period_alias`) and cleaned category and source.

    Most products have only one or two observations per period, so pre-aggregating would add a
    shuffle for little gain. The labels are joined first instead.
    """
    label_lookup = Lookup.of(
        clean_products(products).select("product_id", "category", "source")
    )
    enriched = label_lookup.join_to(
        clean_prices(prices), ["product_id"], spread_by="price_id"
    )
    return aggregate_totals(enriched, period.alias(period_alias), "category", "source")


def with_price_stats(totals: DataFrame) -> DataFrame:
    """Add the mean, min and max rouble price to aggregated totals."""
    return totals.withColumns(
        {
            "avg_price_rub": mean_price(),
            "min_price_rub": F.col("lowest"),
            "max_price_rub": F.col("highest"),
        }
    )


def daily_category_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the daily mean, min and max price per cleaned category and source."""
    totals = category_totals(
        products, prices, F.col("collected_date"), "collected_date"
    )
    return with_price_stats(totals).select(
        "collected_date",
        "category",
        "source",
        "avg_price_rub",
        "min_price_rub",
        "max_price_rub",
        "observations",
    )


def category_price_index(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute a chained daily price index per category from products priced on two consecutive days.

    Each day's ratio is the geometric mean of those products' price ratios (a Jevons index), so
    products entering or leaving the assortment do not affect it.
    """
    priced = prices.filter(F.col("price_rub") > 0)
    priced = priced.select(
        "product_id",
        to_utc_date("collected_at").alias("index_date"),
        *RECENCY_ORDER,
        "price_rub"
    )
    product_window = Window.partitionBy("product_id").orderBy("index_date")
    closing_prices = keep_last(
        priced, ["product_id", "index_date"], RECENCY_ORDER
    ).withColumns(
        {
            "day_before": F.lag("index_date").over(product_window),
            "price_before": F.lag("price_rub").over(product_window),
        }
    )
    price = F.col("price_rub")
    previous_price = F.col("price_before")
    is_plausible = (price < previous_price * PRICE_ERROR_FACTOR) & (
        previous_price < price * PRICE_ERROR_FACTOR
    )
    matched = closing_prices.filter(
        (F.datediff("index_date", "day_before") == 1) & is_plausible
    )
    ratios = (
        matched.join(clean_products(products), "product_id")
        .groupBy("category", "index_date")
        .agg(
            F.count("*").alias("matched_products"),
            F.avg(F.log(price.cast("double") / previous_price.cast("double"))).alias(
                "log_ratio"
            ),
        )
    )
    cum_log_ratio = F.sum("log_ratio").over(
        Window.partitionBy("category").orderBy("index_date")
    )
    return ratios.withColumns(
        {"day_ratio": F.exp("log_ratio"), "price_index": 100 * F.exp(cum_log_ratio)}
    ).drop("log_ratio")


def weekly_price_bands(
    products: DataFrame, prices: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Return the approximate 10th, 50th and 90th percentiles of positive prices per cleaned category and week.

    Each percentile is an observed price whose rank is off by at most `relative_error` times the group size.
    """
    label_lookup = Lookup.of(clean_products(products).select("product_id", "category"))
    enriched = label_lookup.join_to(
        prices.filter(F.col("price_rub") > 0), ["product_id"], spread_by="price_id"
    )
    weekly_stats = enriched.groupBy(
        "category", F.trunc(to_utc_date("collected_at"), "week").alias("week_start")
    ).agg(
        F.count("*").alias("observations"),
        F.percentile_approx(
            "price_rub", [0.1, 0.5, 0.9], round(1 / relative_error)
        ).alias("bands"),
    )
    percentiles = {
        name: F.col("bands")[index] for index, name in enumerate(("p10", "p50", "p90"))
    }
    return weekly_stats.withColumns(percentiles).drop("bands")


def rolling_product_counts(
    products: DataFrame,
    prices: DataFrame,
    start_date: date,
    end_date: date,
    days: int = 30,
) -> DataFrame:
    """Count distinct products observed in the trailing `days` per `report_date`, raw category and source.

    A product is counted continuously while its observations are less than `days` apart, so each one
    reduces to a few disjoint intervals of report dates. Counting the intervals that cover each date
    gives an exact distinct count with less state than an approximate sketch would need.
    """
    day = to_utc_date("collected_at")
    prices_in_range = prices.filter(
        is_in_date_range(
            F.col("collected_at"), start_date - timedelta(days=days - 1), end_date
        )
    )
    date_buckets = prices_in_range.groupBy(
        "product_id", F.floor(F.unix_date(day) / days)
    ).agg(F.min(day).alias("first_seen"), F.max(day).alias("last_seen"))
    next_first_seen = F.lead("first_seen").over(
        Window.partitionBy("product_id").orderBy("first_seen")
    )
    intervals = date_buckets.select(
        "product_id",
        F.greatest("first_seen", F.lit(start_date)).alias("from_day"),
        F.least(
            F.date_add("last_seen", days - 1),
            F.date_sub(next_first_seen, 1),
            F.lit(end_date),
        ).alias("to_day"),
    )
    interval_counts = (
        intervals.join(products, "product_id")
        .groupBy("category", "source", "from_day", "to_day")
        .count()
    )
    daily_counts = interval_counts.withColumn(
        "report_date", F.explode(date_range(F.col("from_day"), F.col("to_day")))
    )
    return daily_counts.groupBy("report_date", "category", "source").agg(
        F.sum("count").alias("products")
    )
