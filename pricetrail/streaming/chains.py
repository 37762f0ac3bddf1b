"""Multi-stage streaming pipelines that process each micro-batch against a single warehouse.

A chain shares its checkpoint with the standalone stream for its first stage, so it can resume where
that stream stopped. Downstream stages track the last table version they processed and catch up when stale.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.models.trend import (
    REGRESSION_SUMS,
    MIN_POINTS,
    compute_regression_sums,
    update_regression_sums,
    with_regression_fit,
    with_price_forecast,
)
from pricetrail.operators.catalog import semi_join_on_product
from pricetrail.operators.movers import ALERT_THRESHOLD
from pricetrail.plans.analytics import (
    backfill_price_history,
    refresh_latest_prices,
    revise_price_history,
)
from pricetrail.plans.upsert import Upsert
from pricetrail.session import run_concurrently
from pricetrail.sources.warehouse import Warehouse
from pricetrail.streaming.offers import OFFER_LOAD, load_files
from pricetrail.streaming.rollups import DAILY_HISTORY, ROLLUP_COLUMNS, roll_up
from pricetrail.streaming.runner import process_new_rows, start_stream
from pricetrail.streaming.watch import raise_alerts
from pricetrail.tables import MONEY, PRICE_HISTORY, PRICES, Table

_FORECAST = {
    "last_date": "date",
    "last_avg_price": MONEY,
    "price_in_1_day": "double",
    "price_in_7_days": "double",
}

# Products with too few priced days retain their regression sums but have null forecasts.
LIVE_FORECASTS = Table(
    "live_forecasts",
    {"product_id": "bigint", **_FORECAST, **REGRESSION_SUMS},
    key=("product_id",),
)


def start_load_chain(
    warehouse: Warehouse,
    files: DataFrame,
    every: str | None = None,
    now: datetime | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Load raw batch files like `start_offer_load`, updating history and alerts after each micro-batch.

    Both are first backfilled from the observations already in the warehouse. They then process only
    the rows appended by each load and rewrite only the affected days and products.
    """

    def update_history(new_prices: DataFrame, full_refresh: bool) -> Upsert:
        return (
            backfill_price_history(warehouse)
            if full_refresh
            else revise_price_history(warehouse, new_prices)
        )

    def update_downstream_tables() -> None:
        check_alerts = partial(raise_alerts, warehouse, threshold=threshold)
        run_concurrently(
            warehouse.spark,
            lambda: process_new_rows(
                warehouse, PRICES, "chained_history", update_history
            ),
            lambda: process_new_rows(warehouse, PRICES, "chained_alerts", check_alerts),
            # Precompute the latest prices for the next load.
            lambda: refresh_latest_prices(warehouse, few_changes=True),
        )

    def write_batch(batch: DataFrame, label: str) -> None:
        load_files(warehouse, batch, label, now)
        update_downstream_tables()

    update_downstream_tables()
    return start_stream(warehouse, OFFER_LOAD, files, write_batch, every)


def start_forecast_chain(
    warehouse: Warehouse, prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the price history like `start_daily_history` and keep `LIVE_FORECASTS` in sync with it.

    For each updated day, a micro-batch subtracts the old price from the product's regression sums and
    adds the new one. A full refit runs only on the first start, after a failure between the two
    writes, or after another job has modified the history.
    """

    def write_forecasts(sums: DataFrame, full_refresh: bool) -> None:
        (warehouse.replace if full_refresh else warehouse.patch)(
            LIVE_FORECASTS, with_price_forecast(with_regression_fit(sums))
        )
        warehouse.annotate(
            LIVE_FORECASTS, history_version=warehouse.version(PRICE_HISTORY)
        )

    def refit_if_stale() -> None:
        if warehouse.facts(LIVE_FORECASTS).get("history_version") != warehouse.version(
            PRICE_HISTORY
        ):
            write_forecasts(
                compute_regression_sums(warehouse.read(PRICE_HISTORY)),
                full_refresh=True,
            )

    def write_batch(batch: DataFrame, label: str) -> None:
        refit_if_stale()
        write_forecasts(
            _compute_updated_sums(
                warehouse, roll_up(warehouse, batch, label, keep=True).merged
            ),
            full_refresh=False,
        )

    refit_if_stale()
    return start_stream(
        warehouse, DAILY_HISTORY, prices.select(*ROLLUP_COLUMNS), write_batch, every
    )


def read_active_forecasts(warehouse: Warehouse) -> DataFrame:
    """Return the forecasts from `start_forecast_chain` that have enough data, with their `points` count."""
    forecasts = warehouse.read(LIVE_FORECASTS).select(
        "product_id", "points", *_FORECAST
    )
    return forecasts.filter(F.col("points") >= MIN_POINTS)


def _compute_updated_sums(warehouse: Warehouse, merged_history: DataFrame) -> DataFrame:
    """Return updated regression sums for products whose average price changed in `merged_history`."""
    changed_rows = merged_history.filter(
        ~F.col("avg_price").eqNullSafe(F.col("old.avg_price"))
    )
    previous_rows = changed_rows.withColumn("avg_price", F.col("old.avg_price"))
    existing_sums = semi_join_on_product(
        warehouse.read(LIVE_FORECASTS), changed_rows
    ).drop("price_in_1_day", "price_in_7_days")
    updated_sums = update_regression_sums(existing_sums, changed_rows, previous_rows)
    null_price_rows = changed_rows.filter(F.col("avg_price").isNull())
    if null_price_rows.isEmpty():
        return updated_sums
    # A price that became null may have been the product's latest. Recompute from history to find the previous one.
    recomputed_sums = compute_regression_sums(
        semi_join_on_product(warehouse.read(PRICE_HISTORY), null_price_rows)
    )
    return updated_sums.join(recomputed_sums, "product_id", "left_anti").unionByName(
        recomputed_sums
    )
