"""Price changes between consecutive observations: top movers, alerts and alert messages."""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.money import percent_change
from pricetrail.functions.text import clean_label, fill_template
from pricetrail.operators.current import RECENCY_ORDER
from pricetrail.operators.grouping import top_n_per_group
from pricetrail.tables import MONEY_DIFFERENCE

# Minimum percent change that triggers an alert, and the number of top movers checked by default.
ALERT_THRESHOLD = 15
ALERT_CANDIDATES = 50

# Alert message template, and the words for a price increase and decrease.
ALERT_TEMPLATE = (
    "Цена {direction} на {percent}%\n{name} ({source})\nБыло: {old} ₽ → Сейчас: {new} ₽"
)
DIRECTION_WORDS = ("выросла", "упала")

Order = Literal["rise", "fall", "absolute"]


def rank_by_recency(prices: DataFrame, limit: int) -> DataFrame:
    """Return each product's latest `limit` observations, with `place` 1 for the most recent."""
    return top_n_per_group(
        prices, ["product_id"], [F.desc(name) for name in RECENCY_ORDER], limit
    )


def last_two_prices(prices: DataFrame) -> DataFrame:
    """Return the rouble prices of each product's two latest observations and the change between them.

    Columns: product_id, observed_at, price_latest, price_prev, price_delta and change_pct.
    """
    ranked = rank_by_recency(
        prices.select("product_id", *RECENCY_ORDER, "price_rub"), 2
    )
    latest = F.col("price_latest")
    previous = F.col("price_prev")
    price_pairs = ranked.groupBy("product_id").agg(
        F.max("collected_at").alias("observed_at"),
        F.max(F.when(F.col("place") == 1, F.col("price_rub"))).alias("price_latest"),
        F.max(F.when(F.col("place") == 2, F.col("price_rub"))).alias("price_prev"),
    )
    return price_pairs.withColumns(
        {
            "price_delta": (latest - previous).cast(MONEY_DIFFERENCE),
            "change_pct": percent_change(previous, latest),
        }
    )


def get_latest_price_changes(prices: DataFrame) -> DataFrame:
    """Return the rows of `last_two_prices` where both prices are non-null, with no fallback to older prices."""
    return last_two_prices(prices).dropna(subset=["price_latest", "price_prev"])


def price_change_leaders(
    products: DataFrame, prices: DataFrame, limit: int = 10, order: Order = "rise"
) -> DataFrame:
    """Return the top `limit` products by their latest percent increase, decrease or absolute change."""
    change = F.col("change_pct")
    score = {"rise": change, "fall": -change, "absolute": F.abs(change)}[order]
    sort_keys = [score.isNull(), -score, "product_id"]
    output_cols = [
        "name",
        "brand",
        "category",
        "source",
        "price_latest",
        "price_prev",
        "price_delta",
        "change_pct",
    ]
    leaders = (
        get_latest_price_changes(prices)
        .join(products, "product_id")
        .orderBy(*sort_keys)
        .limit(limit)
    )
    collected = leaders.agg(
        F.sort_array(F.collect_list(F.struct(*sort_keys, *output_cols))).alias(
            "leaders"
        )
    )
    ranked = collected.select(F.posexplode("leaders").alias("index", "leader")).select(
        "index", "leader.*"
    )
    return ranked.select(
        (F.col("index") + 1).alias("place"), "product_id", *output_cols
    )


def category_movers(
    products: DataFrame, prices: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` price increases and the top `limit` decreases for each cleaned category."""
    change = F.col("change_pct")
    price_changes = (
        get_latest_price_changes(prices)
        .filter(change != 0)
        .join(products, "product_id")
    )
    labelled = price_changes.withColumns(
        {
            "category": clean_label("category"),
            "direction": F.when(change > 0, "rise").otherwise("fall"),
        }
    )
    ranked = top_n_per_group(
        labelled,
        ["category", "direction"],
        [F.abs(change).desc(), F.col("product_id")],
        limit,
    )
    return ranked.select(
        "category",
        "direction",
        "place",
        "product_id",
        "price_prev",
        "price_latest",
        "change_pct",
    )


def meets_change_threshold(threshold: float) -> Column:
    """Check whether a row's rounded `change_pct` is at least `threshold` in either direction."""
    return F.abs("change_pct") >= F.lit(Decimal(str(threshold)))


def format_alert_message(
    template: str = ALERT_TEMPLATE, directions: tuple[str, str] = DIRECTION_WORDS
) -> Column:
    """Format the alert message for a price change. Requires the product's `name` and `source` columns."""
    increase_word, decrease_word = directions
    fields = {
        "direction": F.when(F.col("change_pct") > 0, increase_word).otherwise(
            decrease_word
        ),
        "percent": F.round(F.abs("change_pct"), 1),
        "name": F.col("name"),
        "source": F.col("source"),
        "old": F.col("price_prev"),
        "new": F.col("price_latest"),
    }
    return fill_template(template, fields)


def price_alerts(
    products: DataFrame,
    prices: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    limit: int | None = ALERT_CANDIDATES,
) -> DataFrame:
    """Return the latest price changes that meet `threshold`, each with an alert `message`.

    With a `limit`, only that many top increases are checked, which misses decreases in a large
    catalogue. Pass None to check every product.
    """
    if limit is None:
        price_changes = get_latest_price_changes(prices).join(products, "product_id")
    else:
        price_changes = price_change_leaders(products, prices, limit)
    return price_changes.filter(meets_change_threshold(threshold)).withColumn(
        "message", format_alert_message()
    )
