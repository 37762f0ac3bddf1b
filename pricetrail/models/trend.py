"""Fit a least-squares trend line to each product's daily average prices.

The fit needs only a few sums. They are stored as exact integers, so one partial aggregation fits
all products at once, and the result is independent of row order and micro-batch boundaries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_POINTS = 3
HORIZON_DAYS = 7

# Sufficient statistics for a product's regression, where t is the day and y is the price in cents.
REGRESSION_SUMS = {
    "points": "bigint",
    "sum_t": "bigint",
    "sum_y": "bigint",
    "sum_tt": "bigint",
    "sum_ty": "decimal(30,0)",
    "sum_yy": "decimal(38,0)",
}


def fit_trend_lines(history: DataFrame, *group_cols: str) -> DataFrame:
    """Fit a trend line per product and `group_cols`, for groups with at least `MIN_POINTS` priced days.

    Each row has points, first_date, last_date, last_price, the daily `slope` and `r_squared`, and can
    be evaluated with `predict_price_on`. `history` may be a streaming DataFrame.
    """
    sums = (
        history.filter(F.col("avg_price").isNotNull())
        .groupBy("product_id", *group_cols)
        .agg(
            F.min("history_date").alias("first_date"),
            F.max("history_date").alias("last_date"),
            F.max_by("avg_price", "history_date").alias("last_price"),
            *(F.sum(term).alias(name) for name, term in regression_terms().items()),
        )
    )
    return fit_trend_lines_from_sums(sums)


def regression_terms() -> dict[str, Column]:
    """Return a priced history row's contribution to each of the `REGRESSION_SUMS`."""
    day = F.unix_date("history_date").cast("bigint")
    cents = (F.col("avg_price") * 100).cast("bigint")
    return dict(
        zip(
            REGRESSION_SUMS,
            (
                F.lit(1),
                day,
                cents,
                day * day,
                _to_wide_decimal(day * cents),
                _to_wide_decimal(cents) * cents,
            ),
        )
    )


def compute_regression_sums(history: DataFrame) -> DataFrame:
    """Aggregate each product's priced days into `REGRESSION_SUMS`, `last_date` and `last_avg_price`."""
    return _sum_regression_terms(_to_regression_terms(_select_priced_days(history, 1)))


def update_regression_sums(
    sums: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Update `compute_regression_sums` output with `added` history rows, subtracting the `removed` rows they replace.

    `last_date` and `last_avg_price` go stale if that day loses its price while other days remain priced.
    """
    existing_sums = sums.withColumn("rank", F.lit(0))
    changes = _select_priced_days(added, 1).unionByName(
        _select_priced_days(removed, -1)
    )
    return _sum_regression_terms(
        existing_sums.unionByName(_to_regression_terms(changes))
    )


def fit_trend_lines_from_sums(sums: DataFrame) -> DataFrame:
    """Return the `REGRESSION_SUMS` rows with at least `MIN_POINTS` points, adding `slope` and `r_squared`."""
    return with_regression_fit(sums.filter(F.col("points") >= MIN_POINTS)).drop(
        "sum_tt", "sum_ty", "sum_yy"
    )


def with_regression_fit(sums: DataFrame) -> DataFrame:
    """Add `slope` and `r_squared` to rows of `REGRESSION_SUMS`. Both are null below `MIN_POINTS`."""

    def scaled_covariance(a: str, b: str) -> Column:
        sum_a, sum_b, sum_ab = (F.col(f"sum_{suffix}") for suffix in (a, b, a + b))
        return (
            _to_wide_decimal(F.col("points")) * sum_ab - _to_wide_decimal(sum_a) * sum_b
        ).cast("double")

    s_tt = scaled_covariance("t", "t")
    s_ty = scaled_covariance("t", "y")
    s_yy = scaled_covariance("y", "y")
    fit_exprs = {
        "slope": F.try_divide(s_ty, s_tt) / 100,
        "r_squared": F.try_divide(s_ty * s_ty, s_tt * s_yy),
    }
    return sums.withColumns(
        {
            name: F.when(F.col("points") >= MIN_POINTS, expr)
            for name, expr in fit_exprs.items()
        }
    )


def with_price_forecast(trend_lines: DataFrame) -> DataFrame:
    """Add `price_in_1_day` and `price_in_7_days`, relative to each trend line's `last_date`."""
    price_1d, price_7d = (
        predict_price_on(F.date_add("last_date", days_ahead)) for days_ahead in (1, 7)
    )
    return trend_lines.withColumns(
        {"price_in_1_day": price_1d, "price_in_7_days": price_7d}
    )


def predict_price_on(day: Column | str) -> Column:
    """Predict the price on `day` from a `fit_trend_lines` row. The result is not clipped and can be negative."""
    scaled_day_offset = F.unix_date(day) * F.col("points") - F.col("sum_t")
    return (F.col("sum_y") / 100 + F.col("slope") * scaled_day_offset) / F.col("points")


def fit_price_trend(history: DataFrame) -> DataFrame:
    """Return each product's intercept (the fitted price on its first day), daily slope and R-squared."""
    return fit_trend_lines(history).select(
        "product_id",
        "points",
        "first_date",
        F.datediff("last_date", "first_date").alias("last_t"),
        predict_price_on("first_date").alias("intercept"),
        "slope",
        "r_squared",
    )


def forecast_prices(history: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast prices for `horizon_days` after each product's `last_date`; `t` is days since `first_date`."""
    if horizon_days < 1:
        raise ValueError("horizon_days must be at least 1")
    steps = fit_trend_lines(history).withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
    )
    return steps.withColumn("forecast_date", F.date_add("last_date", "ahead")).select(
        "product_id",
        F.datediff("forecast_date", "first_date").alias("t"),
        "forecast_date",
        predict_price_on("forecast_date").alias("predicted_price"),
    )


def backtest_forecast(
    history: DataFrame, cutoffs: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the mean absolute error of the trend and a naive last-price baseline per cutoff and horizon."""
    folds = history.withColumn("cutoff", F.explode(F.lit(sorted(set(cutoffs)))))
    folds = folds.withColumn("days_ahead", F.datediff("history_date", "cutoff"))
    trend_lines = fit_trend_lines(folds.filter(F.col("days_ahead") <= 0), "cutoff")
    actual = F.col("avg_price")
    holdout = folds.filter(
        F.col("days_ahead").between(1, horizon_days) & actual.isNotNull()
    )
    return (
        holdout.join(trend_lines, ["product_id", "cutoff"])
        .groupBy("cutoff", "days_ahead")
        .agg(
            F.count("*").alias("cases"),
            F.avg(F.abs(actual - predict_price_on("history_date"))).alias("line_mae"),
            F.avg(F.abs(actual - F.col("last_price")).cast("double")).alias(
                "naive_mae"
            ),
        )
    )


def _select_priced_days(history: DataFrame, sign: int) -> DataFrame:
    priced_days = history.dropna(subset="avg_price")
    return priced_days.select(
        "product_id", "history_date", "avg_price", F.lit(sign).alias("rank")
    )


def _to_regression_terms(priced_days: DataFrame) -> DataFrame:
    """Compute each priced day's regression terms, negated if its `rank` is negative.

    A large history is stored by day, so each task has too few rows per product for partial aggregation
    to help. Repartition by product first, so the shuffle happens before the terms widen the rows.
    """
    signed = {
        name: F.when(F.col("rank") > 0, term).otherwise(-term)
        for name, term in regression_terms().items()
    }
    terms = (
        term.cast(REGRESSION_SUMS[name]).alias(name) for name, term in signed.items()
    )
    latest_cols = (
        F.col("history_date").alias("last_date"),
        F.col("avg_price").alias("last_avg_price"),
    )
    return priced_days.repartition("product_id").select(
        "product_id", *latest_cols, "rank", *terms
    )


def _sum_regression_terms(terms: DataFrame) -> DataFrame:
    """Sum the terms per product. If the latest day has several prices, use the one with the highest `rank`."""
    latest = F.when(
        F.sum("points") > 0, F.max(F.struct("last_date", "rank", "last_avg_price"))
    ).alias("last")
    sums = terms.groupBy("product_id").agg(
        latest, *(F.sum(name).alias(name) for name in REGRESSION_SUMS)
    )
    return sums.select(
        "product_id", "last.last_date", "last.last_avg_price", *REGRESSION_SUMS
    )


def _to_wide_decimal(integer_col: Column) -> Column:
    return integer_col.cast("decimal(20,0)")
