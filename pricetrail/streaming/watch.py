"""Streaming jobs for price alerts, trend forecasts and missed ingestion runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.models.trend import (
    REGRESSION_SUMS,
    fit_trend_lines_from_sums,
    update_regression_sums,
    with_price_forecast,
)
from pricetrail.operators.catalog import semi_join_on_product
from pricetrail.operators.grouping import keep_last
from pricetrail.operators.ingestion_log import delivered_runs, missed_runs
from pricetrail.operators.movers import (
    ALERT_THRESHOLD,
    get_latest_price_changes,
    price_alerts,
    rank_by_recency,
)
from pricetrail.plans.analytics import PRICE_ALERTS
from pricetrail.plans.upsert import upsert
from pricetrail.session import checkpoint_rows
from pricetrail.sources.warehouse import Warehouse, checkpoint_with_days
from pricetrail.streaming.runner import start_stream
from pricetrail.tables import (
    MONEY,
    OBSERVATION_KEY,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
    Table,
)

RAISED_ALERTS = Table(
    "raised_alerts",
    {"product_id": "bigint", "observed_at": "timestamp", **PRICE_ALERTS.columns},
    key=("product_id", "observed_at", "price_prev", "price_latest"),
    dated_by="observed_at",
)

TREND_FORECASTS = Table(
    "trend_forecasts",
    {
        "product_id": "bigint",
        "points": "bigint",
        "last_date": "date",
        "price_in_1_day": "double",
        "price_in_7_days": "double",
    },
    key=("product_id",),
)

MISSED_RUNS = Table(
    "missed_runs",
    {
        "source": "string",
        "missed_from": "timestamp",
        "resumed_at": "timestamp",
        "missed_runs": "int",
    },
)

_OBSERVATION_COLUMNS = {
    name: PRICES.columns[name] for name in (*OBSERVATION_KEY, "price_id", "price_rub")
}
_LAST_TWO_PRICES = Table(
    "last_two_prices",
    {**_OBSERVATION_COLUMNS, "place": "int"},
    key=("product_id", "place"),
)
_TREND_SUMS = Table(
    "trend_sums",
    {
        "product_id": "bigint",
        "last_date": "date",
        "last_avg_price": MONEY,
        **REGRESSION_SUMS,
    },
    ("product_id",),
)
_TREND_POINTS = Table(
    "trend_points",
    {"product_id": "bigint", "history_date": "date", "avg_price": MONEY},
    key=PRICE_HISTORY.key,
    dated_by="history_date",
)


def start_price_alerts(
    warehouse: Warehouse,
    prices: DataFrame,
    every: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Append one alert to `RAISED_ALERTS` whenever a product's two latest prices differ by `threshold` percent.

    The two prices are stored in a table. A per-key stateful function would send all rows for a hot
    key to one task; this approach prunes them before the shuffle. Each micro-batch ranks and writes
    only its own products and deduplicates alerts only against those from the same days.
    """

    def write_batch(batch: DataFrame, _: str) -> None:
        raise_alerts(warehouse, batch, threshold=threshold)

    return start_stream(
        warehouse,
        "price_alerts",
        prices.select(*_OBSERVATION_COLUMNS),
        write_batch,
        every,
    )


def raise_alerts(
    warehouse: Warehouse,
    prices: DataFrame,
    whole: bool = False,
    threshold: float = ALERT_THRESHOLD,
) -> int:
    """Process one micro-batch for `start_price_alerts` and return the number of new alerts.

    Set `whole` for a full refresh, where `prices` contains all observations.
    """
    candidates = prices.select(*_OBSERVATION_COLUMNS)
    if not whole:
        candidates = candidates.unionByName(
            semi_join_on_product(warehouse.read(_LAST_TWO_PRICES), prices).drop("place")
        )
    latest_prices = checkpoint_rows(
        rank_by_recency(keep_last(candidates, OBSERVATION_KEY, ["price_id"]), 2)
    )
    (warehouse.replace if whole else warehouse.patch)(_LAST_TWO_PRICES, latest_prices)
    alerts = price_alerts(
        warehouse.read(PRODUCTS), latest_prices, threshold, limit=None
    )
    alerts, days = checkpoint_with_days(alerts, RAISED_ALERTS)
    existing_alerts = warehouse.read_days(RAISED_ALERTS, days)
    return warehouse.append(
        RAISED_ALERTS,
        alerts.join(existing_alerts, list(RAISED_ALERTS.key), "left_anti"),
    )


def standing_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts that have not been superseded by a later observation."""
    latest_changes = get_latest_price_changes(warehouse.read(_LAST_TWO_PRICES))
    return warehouse.read(RAISED_ALERTS).join(
        latest_changes, list(RAISED_ALERTS.key), "left_semi"
    )


def start_forecast_refresh(
    warehouse: Warehouse, history: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally refresh `TREND_FORECASTS` from a stream of new and updated history rows.

    State consists of per-product regression sums and the price each day contributed to them. Updating
    a day subtracts its previous price to avoid double counting. Within a micro-batch, rows are
    deduplicated by keeping the latest `delivery`.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        deduplicated = keep_last(batch, PRICE_HISTORY.key, ["delivery"]).drop(
            "delivery"
        )
        points, days = checkpoint_with_days(deduplicated, _TREND_POINTS)
        previous_points = warehouse.read_days(_TREND_POINTS, days).join(
            points, list(PRICE_HISTORY.key), "left_semi"
        )
        existing_sums = semi_join_on_product(warehouse.read(_TREND_SUMS), points)
        warehouse.patch(
            _TREND_SUMS,
            update_regression_sums(existing_sums, points, previous_points),
            label,
        )
        upsert(warehouse, _TREND_POINTS, points, days)

        trend_lines = fit_trend_lines_from_sums(
            semi_join_on_product(warehouse.read(_TREND_SUMS), points)
        )
        warehouse.patch(TREND_FORECASTS, with_price_forecast(trend_lines))

    delivery = F.col("delivery") if "delivery" in history.columns else F.lit(0)
    priced_history = history.filter(F.col("avg_price").isNotNull()).select(
        *_TREND_POINTS.columns, delivery.alias("delivery")
    )
    return start_stream(
        warehouse, "forecast_refresh", priced_history, write_batch, every
    )


def start_missed_runs(
    warehouse: Warehouse, ingestion_log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each source's ingestion gaps in `MISSED_RUNS`. State holds four counts per source and day."""

    def write_batch(deliveries: DataFrame, _: str) -> None:
        warehouse.replace(MISSED_RUNS, missed_runs(deliveries))

    return start_stream(
        warehouse,
        "missed_runs",
        delivered_runs(ingestion_log),
        write_batch,
        every,
        "complete",
    )
