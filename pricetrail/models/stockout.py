"""Predict a product's daily stockout probability with a Markov chain extended by history features.

The features are the previous stock status, the days since the previous observation, and the
historical stockout rate. Each feature combination's rate is estimated from the training days and
smoothed towards the rate of its parent group, which keeps estimates for sparse groups stable.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.bands import bucketize
from pricetrail.operators.history import IN_STOCK, OUT_OF_STOCK

_DAYS_SINCE_EDGES = (2, 3, 4, 6)
_SHARE_EDGES = (0.01, 0.15, 0.4)
_PRIOR_EXAMPLES = 20

# Ordered from coarse to fine: each prefix defines one rollup level.
_FEATURE_COLUMNS = ("was_out", "days_since", "share_so_far")


def predict_stockout(history: DataFrame, train_before: date) -> DataFrame:
    """Train on days before `train_before`; return the `probability` and actual outcome for the remaining days.

    Each product's first day is excluded because it has no prior observation.
    """
    examples = _build_examples(history)
    is_training = F.col("history_date") < F.lit(train_before)
    rates = _fit_stockout_rates(examples.filter(is_training))
    rate_map = F.create_map(*(F.lit(part) for entry in rates.items() for part in entry))
    backoff_keys = (
        _feature_key(depth) for depth in range(len(_FEATURE_COLUMNS), -1, -1)
    )
    probability = F.coalesce(*(F.try_element_at(rate_map, key) for key in backoff_keys))
    predictions = examples.filter(~is_training).withColumn("probability", probability)
    return predictions.select(
        "product_id", "history_date", "out_of_stock", "probability"
    )


def _build_examples(history: DataFrame) -> DataFrame:
    status = F.col("availability_status")
    product_window = Window.partitionBy("product_id").orderBy("history_date")
    preceding_window = product_window.rowsBetween(Window.unboundedPreceding, -1)
    is_out_of_stock = (status == OUT_OF_STOCK).cast("int")
    examples = history.filter(status.isin(IN_STOCK, OUT_OF_STOCK)).select(
        "product_id",
        "history_date",
        (status == OUT_OF_STOCK).alias("out_of_stock"),
        F.lag(is_out_of_stock).over(product_window).alias("was_out"),
        bucketize(
            F.datediff("history_date", F.lag("history_date").over(product_window)),
            _DAYS_SINCE_EDGES,
        ).alias("days_since"),
        bucketize(F.avg(is_out_of_stock).over(preceding_window), _SHARE_EDGES).alias(
            "share_so_far"
        ),
    )
    return examples.filter(F.col("was_out").isNotNull())


def _feature_key(depth: int) -> Column:
    """Concatenate the first `depth` features into a lookup key, one digit per feature."""
    return F.concat_ws("", *_FEATURE_COLUMNS[:depth])


def _fit_stockout_rates(examples: DataFrame) -> dict[str, float]:
    """Return the smoothed stockout rate per observed feature key. Bucketing limits these to a few dozen."""
    counts = examples.rollup(*_FEATURE_COLUMNS).agg(
        F.count("*").alias("examples"), F.count_if("out_of_stock").alias("outs")
    )
    rates = {"": 0.5}
    for key, example_count, stockout_count in sorted(
        counts.select(_feature_key(len(_FEATURE_COLUMNS)), "examples", "outs").collect()
    ):
        rates[key] = (stockout_count + _PRIOR_EXAMPLES * rates[key[:-1]]) / (
            example_count + _PRIOR_EXAMPLES
        )
    return rates
