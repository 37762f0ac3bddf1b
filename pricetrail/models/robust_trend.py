"""Fit an outlier-robust price trend per product with least absolute deviations (LAD) regression."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.models.trend import MIN_POINTS
from pricetrail.session import register_module_by_value

register_module_by_value(__name__)

# Enough iterations to narrow the widest possible slope interval to a millionth of a cent per day.
_BISECTION_STEPS = 61


def fit_robust_price_trend(history: DataFrame) -> DataFrame:
    """Regress each product's price on days since its first observation, returning points, intercept, slope and abs_error.

    A product has at most one history row per day, which bounds the size of the collected arrays.
    """
    point = F.struct(
        F.unix_date("history_date").alias("day"),
        F.col("avg_price").cast("double").alias("price"),
    )
    priced_history = history.where(F.col("avg_price").isNotNull())
    series = priced_history.groupBy("product_id").agg(
        F.sort_array(F.collect_list(point)).alias("series")
    )
    fit_udf = F.pandas_udf(
        _fit_batch, "intercept double, slope double, abs_error double"
    )
    fitted = series.where(F.size("series") >= MIN_POINTS).withColumn(
        "line", fit_udf("series.day", "series.price")
    )
    return fitted.select(
        "product_id", F.size("series").cast("bigint").alias("points"), "line.*"
    )


def _fit_batch(days: pd.Series, prices: pd.Series) -> pd.DataFrame:
    """Fit a batch of series, stacking those of equal length into a matrix to vectorize the fit."""
    results = np.empty((len(days), 3))
    lengths = days.map(len).to_numpy()
    for length in np.unique(lengths):
        mask = lengths == length
        t = np.stack(days.to_numpy()[mask]).astype(float)
        results[mask] = _fit_lad_regression(
            t - t[:, :1], np.stack(prices.to_numpy()[mask])
        )
    return pd.DataFrame(results, columns=["intercept", "slope", "abs_error"])


def _fit_lad_regression(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit a LAD regression line to each row by bisection on the slope.

    For a given slope the optimal intercept is the median residual, and the remaining error is convex in
    the slope. It decreases as the slope increases if the points above the line are later than those below.
    """
    half = t.shape[1] // 2
    slope = np.zeros((len(t), 1))
    step_size = np.ptp(y, axis=1, keepdims=True)
    for _ in range(_BISECTION_STEPS):
        t_by_residual = np.take_along_axis(t, np.argsort(y - slope * t, axis=1), axis=1)
        step_size = step_size / 2
        slope += step_size * np.sign(
            (t_by_residual[:, -half:] - t_by_residual[:, :half]).sum(
                axis=1, keepdims=True
            )
        )
    residuals = y - slope * t
    intercept = np.median(residuals, axis=1, keepdims=True)
    return np.hstack(
        [intercept, slope, np.abs(residuals - intercept).sum(axis=1, keepdims=True)]
    )
