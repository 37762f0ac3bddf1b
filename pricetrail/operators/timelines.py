"""Per-product timelines: price changes, constant-price intervals, stock-outs and attribute changes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.money import percent_change
from pricetrail.functions.text import clean_label, is_missing
from pricetrail.functions.times import period_number, to_utc_date
from pricetrail.operators.current import RECENCY_ORDER
from pricetrail.operators.grouping import running_total
from pricetrail.operators.joins import Lookup
from pricetrail.operators.movers import ALERT_THRESHOLD, meets_change_threshold
from pricetrail.operators.series import SLICE_SECONDS, EventSeries
from pricetrail.session import checkpoint_rows
from pricetrail.tables import LISTING_KEY


def alert_history(prices: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Return every price change of at least `threshold` percent between consecutive observations."""
    with_previous = _build_observation_series(prices, "price_rub").steps()
    price_changes = with_previous.filter(
        F.col("price_rub") != F.col("previous.price_rub")
    ).select(
        "product_id",
        "collected_at",
        F.col("previous.collected_at").alias("prev_collected_at"),
        F.col("previous.price_rub").alias("price_prev"),
        F.col("price_rub").alias("price_latest"),
        percent_change(F.col("previous.price_rub"), F.col("price_rub")).alias(
            "change_pct"
        ),
    )
    return price_changes.filter(meets_change_threshold(threshold))


def price_spells(prices: DataFrame) -> DataFrame:
    """Return the validity interval of each price. Observations without a rouble price are skipped."""
    return _get_constant_price_intervals(prices).select(
        "product_id",
        F.col("first.collected_at").alias("valid_from"),
        F.col("after.collected_at").alias("valid_to"),
        F.col("last.collected_at").alias("last_seen_at"),
        "first.price_rub",
        F.col("events").alias("observations"),
    )


def stockout_spells(prices: DataFrame) -> DataFrame:
    """Return each product's out-of-stock intervals, with the price immediately before and after."""
    intervals = _build_observation_series(
        prices, "availability", "price_rub"
    ).stretches("availability")
    return intervals.filter(~F.col("first.availability")).select(
        "product_id",
        F.col("first.collected_at").alias("out_from"),
        F.col("after.collected_at").alias("back_at"),
        F.col("events").alias("observations"),
        F.col("before.price_rub").alias("price_before"),
        F.col("after.price_rub").alias("price_after"),
    )


def inflated_discounts(
    prices: DataFrame, min_discount_pct: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compare each discount of at least `min_discount_pct` percent with the lowest price of the preceding 30 days."""
    price = F.col("price_rub")
    series = _build_observation_series(prices, "price_rub", keep=price > 0)
    day = F.unix_date(to_utc_date("collected_at")).alias("day")
    with_previous = series.steps().select(
        "*", day, F.col("previous.price_rub").alias("price_prev")
    )
    discounts = checkpoint_rows(
        with_previous.filter(
            price * 100
            <= F.col("price_prev") * F.lit(100 - Decimal(str(min_discount_pct)))
        )
    )

    daily_lows = (
        series.events().groupBy("product_id", day).agg(F.min(price).alias("low"))
    )
    lookback_window = (
        Window.partitionBy("product_id").orderBy("day").rangeBetween(-30, -1)
    )
    rolling_lows = daily_lows.select(
        "product_id", "day", F.min("low").over(lookback_window).alias("low_30d")
    )

    low_30d = F.col("low_30d")
    classification = (
        F.when(low_30d.isNull(), "unknown")
        .when(price < low_30d, "real")
        .otherwise("inflated")
    )
    join_keys = ["product_id", "day"]
    with_lows = Lookup.of(
        rolling_lows.join(discounts.select(join_keys).distinct(), join_keys)
    ).join_to(discounts, join_keys, spread_by="collected_at")
    return with_lows.select(
        "product_id",
        "collected_at",
        "price_prev",
        price,
        low_30d,
        classification.alias("verdict"),
    )


def repricing_cadence(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return price increase and decrease counts and the mean price duration in hours per normalized source."""
    intervals = _get_constant_price_intervals(prices)
    old_price = F.col("first.price_rub")
    new_price = F.col("after.price_rub")
    duration_seconds = F.unix_seconds("after.collected_at") - F.unix_seconds(
        "first.collected_at"
    )
    per_product = intervals.groupBy("product_id").agg(
        F.count_if(new_price > old_price).alias("rises"),
        F.count_if(new_price < old_price).alias("falls"),
        F.sum(duration_seconds).alias("seconds"),
    )
    change_count = F.col("rises") + F.col("falls")
    by_source = per_product.join(products, "product_id").groupBy(
        clean_label("source").alias("source")
    )
    return by_source.agg(
        F.count("*").alias("products"),
        F.count_if(change_count > 0).alias("repriced_products"),
        F.sum("rises").alias("rises"),
        F.sum("falls").alias("falls"),
        F.try_divide(F.sum("seconds") / 3600, F.sum(change_count)).alias(
            "mean_hours_held"
        ),
    )


def attribute_versions(offers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each listing's name, category and brand."""
    attributes = ("name", "category", "brand")
    is_incomplete = (
        is_missing(F.col("external_id"))
        | is_missing(F.col("source"))
        | is_missing(F.col("name"))
    )
    valid_offers = offers.filter(
        F.col("collected_at").isNotNull() & ~is_incomplete
    ).fillna("", ["category", "brand"])
    series = EventSeries(
        valid_offers.select(*LISTING_KEY, "collected_at", "offer_id", *attributes),
        LISTING_KEY,
        "offer_id",
    )
    versions = series.stretches(*attributes).select(
        *LISTING_KEY,
        *(f"first.{name}" for name in attributes),
        F.col("first.collected_at").alias("valid_from"),
        F.col("after.collected_at").alias("valid_to"),
        F.col("events").alias("sightings"),
    )
    time_bucket = period_number("valid_from", SLICE_SECONDS)
    numbered = running_total(
        checkpoint_rows(versions),
        LISTING_KEY,
        "valid_from",
        time_bucket,
        weight=F.lit(1),
    )
    version_no = F.col("running_total").cast("int").alias("version_no")
    return numbered.select(
        *LISTING_KEY, version_no, *attributes, "valid_from", "valid_to", "sightings"
    )


def _get_constant_price_intervals(prices: DataFrame) -> DataFrame:
    return _build_observation_series(
        prices, "price_rub", keep=F.col("price_rub").isNotNull()
    ).stretches("price_rub")


def _build_observation_series(
    prices: DataFrame, *columns: str, keep: Column | None = None
) -> EventSeries:
    """Build a time-ordered series of observations per product, keeping the last loaded of any duplicates."""
    return EventSeries(
        prices.select("product_id", *RECENCY_ORDER, *columns),
        ["product_id"],
        "price_id",
        keep,
    )
