"""Forecast prices with a mean-reversion model pooled across all products.

Small changes tend to persist, while promotions and scraping errors revert within days. The model
buckets observations by the gap between the price and the product's recent median, the product's
volatility, and the forecast horizon. For each bucket it fits one reversion coefficient across all
products: the fraction of the gap to close that minimizes the absolute log error.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.bands import bucketize
from pricetrail.functions.times import date_range
from pricetrail.models.trend import HORIZON_DAYS, MIN_POINTS
from pricetrail.operators.joins import Lookup
from pricetrail.session import checkpoint_rows

_RECENT_ROWS = 9
_GAP_EDGES = (-0.25, -0.15, -0.08, -0.03, 0.03, 0.08, 0.15, 0.25)
_HORIZON_EDGES = (2, 4)
_CANDIDATE_COEFFICIENTS = tuple(tenths / 10 for tenths in range(11))
_MIN_EXAMPLES = 10
_FEATURE_COLUMNS = ["gap_band", "restless", "ahead_band"]


def pooled_price_forecast(
    history: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Train on history through `cutoff` and forecast the next `horizon_days` days, with `actual_price` where known."""
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    training_df = history.filter(
        (F.col("history_date") <= F.lit(cutoff)) & (F.col("avg_price") > 0)
    )
    point = F.struct(
        F.unix_date("history_date").alias("day"), F.log("avg_price").alias("level")
    )
    # A product has at most one history row per day, which bounds the size of these arrays.
    series = checkpoint_rows(
        training_df.groupBy("product_id").agg(
            F.sort_array(F.collect_list(point)).alias("series")
        )
    )
    model = Lookup.of(_fit_coefficients(series, horizon_days))

    start_date, end_date = (
        F.lit(cutoff + timedelta(days=offset)) for offset in (1, horizon_days)
    )
    latest_features = _with_features(
        series.withColumn("known", F.size("series")).filter(
            F.col("known") >= MIN_POINTS
        )
    )
    targets = latest_features.withColumn(
        "forecast_date", F.explode(date_range(start_date, end_date))
    )
    targets = targets.withColumn(
        "ahead_band", _horizon_bucket(F.unix_date("forecast_date"))
    )
    targets_with_coefficients = model.join_to(
        targets, _FEATURE_COLUMNS, "product_id", "left"
    )
    predicted_price = F.exp(
        F.col("level") + F.coalesce("share", F.lit(0.0)) * F.col("gap")
    )
    forecasts = targets_with_coefficients.select(
        "product_id", "forecast_date", predicted_price.alias("predicted_price")
    )

    actuals = history.filter(
        F.col("history_date").between(start_date, end_date)
    ).select(
        "product_id",
        F.col("history_date").alias("forecast_date"),
        F.col("avg_price").alias("actual_price"),
    )
    return forecasts.join(actuals, ["product_id", "forecast_date"], "left")


def _with_features(series: DataFrame) -> DataFrame:
    """Add `day`, log price `level`, `gap` and bucket features, using only the first `known` points of each series."""
    n_observed = F.col("known")
    window_size = F.least(n_observed, F.lit(_RECENT_ROWS))
    latest_point = F.element_at("series", n_observed)
    recent_log_prices = F.sort_array(
        F.slice("series", n_observed - window_size + 1, window_size)["level"]
    )
    median = F.expr(
        "(recent[(size(recent) - 1) div 2] + recent[size(recent) div 2]) / 2"
    )
    return (
        series.withColumns(
            {
                "day": latest_point["day"],
                "level": latest_point["level"],
                "recent": recent_log_prices,
            }
        )
        .withColumns(
            {
                "gap": median - F.col("level"),
                "restless": F.size(F.array_distinct("recent")) == window_size,
            }
        )
        .withColumn("gap_band", bucketize(F.col("gap"), _GAP_EDGES))
    )


def _horizon_bucket(target_day: Column) -> Column:
    return bucketize(target_day - F.col("day"), _HORIZON_EDGES)


def _fit_coefficients(series: DataFrame, horizon_days: int) -> DataFrame:
    """Grid-search the reversion coefficient for each feature bucket, using every observed day as a forecast origin."""
    origins = _with_features(
        series.withColumn("known", F.explode(F.sequence(F.lit(1), F.size("series"))))
    )
    origins_with_outcomes = origins.withColumn(
        "outcome", F.explode(F.slice("series", F.col("known") + 1, horizon_days))
    )
    examples = origins_with_outcomes.filter(
        F.col("outcome.day") <= F.col("day") + horizon_days
    )
    examples = examples.withColumn("ahead_band", _horizon_bucket(F.col("outcome.day")))
    log_change = F.col("outcome.level") - F.col("level")

    def score_coefficient(coefficient: float) -> Column:
        # Sum errors in fixed point (millionths) so that the result is independent of row order.
        error = F.sum(
            (F.abs(log_change - coefficient * F.col("gap")) * 1e6).cast("bigint")
        )
        return F.struct(error.alias("error"), F.lit(coefficient).alias("share"))

    best_coefficient = F.when(
        F.count("*") >= _MIN_EXAMPLES,
        F.least(*map(score_coefficient, _CANDIDATE_COEFFICIENTS))["share"],
    )
    return examples.groupBy(*_FEATURE_COLUMNS).agg(best_coefficient.alias("share"))
