"""Post-load jobs that build the daily history, alerts, marts and views."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pricetrail.functions.times import to_utc_date
from pricetrail.operators.catalog import semi_join_on_product
from pricetrail.operators.categories import daily_category_prices
from pricetrail.operators.cleaning import clean_prices, clean_products
from pricetrail.operators.current import RECENCY_ORDER, latest_prices
from pricetrail.operators.history import daily_history, price_trends, with_history_date
from pricetrail.operators.movers import (
    ALERT_CANDIDATES,
    ALERT_THRESHOLD,
    price_alerts,
    rank_by_recency,
)
from pricetrail.plans.upsert import Upsert, upsert
from pricetrail.sources.warehouse import Warehouse, checkpoint_with_days
from pricetrail.tables import (
    MONEY,
    MONEY_DIFFERENCE,
    PERCENT,
    PRICE_ARCHIVE,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
    QUARANTINED_PRICES,
    Table,
)

logger = logging.getLogger(__name__)

PRICE_ALERTS = Table(
    "price_alerts",
    {
        "product_id": "bigint",
        "price_prev": MONEY,
        "price_latest": MONEY,
        "change_pct": PERCENT,
        "message": "string",
    },
    key=("product_id",),
)

DAILY_CATEGORY_PRICES = Table(
    "daily_category_prices",
    {
        "collected_date": "date",
        "category": "string",
        "source": "string",
        "avg_price_rub": MONEY,
        "min_price_rub": MONEY,
        "max_price_rub": MONEY,
        "observations": "bigint",
    },
)

PRICE_TRENDS = Table(
    "price_trends",
    {**PRICE_HISTORY.columns, "avg_price_day_over_day": MONEY_DIFFERENCE},
)

CLEAN_PRODUCTS_VIEW = "stg_products"
CLEAN_PRICES_VIEW = "stg_prices"
LATEST_PRICES_VIEW = "latest_prices"


def read_observations_for_days(
    warehouse: Warehouse, days: Collection[date]
) -> DataFrame:
    """Read live and archived observations for `days`, deduplicating rows that are in both tables during archival."""
    live = warehouse.read_days(PRICES, days)
    if not warehouse.has(PRICE_ARCHIVE):
        return live
    return live.unionByName(
        warehouse.read_days(PRICE_ARCHIVE, days).join(live, "price_id", "left_anti")
    )


def refresh_price_history(warehouse: Warehouse, day: date) -> Upsert:
    """Aggregate one day's observations and upsert them into the history. Only that day is read and rewritten."""
    result = upsert(
        warehouse,
        PRICE_HISTORY,
        daily_history(read_observations_for_days(warehouse, [day])),
        [day],
    )
    logger.info("Refreshed %d history rows for %s", result.rows, day)
    return result


def backfill_price_history(warehouse: Warehouse, keep: bool = False) -> Upsert:
    """Rebuild the history for every observed day, retaining rows with no remaining observations. See `upsert` for `keep`."""
    days = [
        day
        for (day,) in warehouse.read(PRICES)
        .select(to_utc_date("collected_at"))
        .distinct()
        .collect()
    ]
    result = upsert(
        warehouse,
        PRICE_HISTORY,
        daily_history(read_observations_for_days(warehouse, days)),
        days,
        keep,
    )
    logger.info("Rebuilt %d history rows on %d days", result.rows, len(days))
    return result


def revise_price_history(warehouse: Warehouse, new_observations: DataFrame) -> Upsert:
    """Idempotently recompute the history rows affected by `new_observations`, which must already be stored."""
    join_keys = list(PRICE_HISTORY.key)
    affected_keys, days = checkpoint_with_days(
        with_history_date(new_observations).select(*join_keys).distinct(), PRICE_HISTORY
    )
    rollups = daily_history(read_observations_for_days(warehouse, days)).join(
        affected_keys, join_keys, "left_semi"
    )
    return upsert(warehouse, PRICE_HISTORY, rollups, days)


def get_latest_prices_table(warehouse: Warehouse) -> Table:
    """Return the table maintained by `refresh_latest_prices`. Each rewrite of the prices table starts a new one."""
    columns = {
        name: PRICES.columns[name]
        for name in ("product_id", *RECENCY_ORDER, "price_rub", "availability")
    }
    return Table(
        f"newest_prices_{warehouse.generation(PRICES)}",
        columns | {"place": "int"},
        ("product_id", "place"),
    )


def refresh_latest_prices(warehouse: Warehouse, few_changes: bool = False) -> DataFrame:
    """Incrementally refresh and return the table of each product's two latest observations.

    It is used instead of the prices table when only current prices and latest changes are needed. Only
    rows appended since the last refresh are read, and with `few_changes` only the affected products are
    written. The table's metadata records the maximum `price_id` and `product_id` across all observations.
    """
    table = get_latest_prices_table(warehouse)
    version = warehouse.version(PRICES)
    metadata = warehouse.facts(table)
    if metadata.get("prices_version") == version:
        return warehouse.read(table)

    id_columns = ("price_id", "product_id")
    id_metrics = Observation()
    new_prices = (
        warehouse.read_appended(PRICES, metadata["prices_version"])
        if metadata
        else warehouse.read(PRICES)
    )
    candidates = new_prices.select(*(name for name in table.columns if name != "place"))
    existing = warehouse.read(table).drop("place") if metadata else candidates.limit(0)
    write = warehouse.replace
    if metadata and few_changes:
        existing = semi_join_on_product(existing, new_prices)
        write = warehouse.patch
    candidates = candidates.unionByName(existing).observe(
        id_metrics, *(F.max(name).alias(name) for name in id_columns)
    )
    max_ids = id_metrics.get if write(table, rank_by_recency(candidates, 2)) else {}
    price_id_bounds = (
        _get_price_id_upper_bound(warehouse, other_table)
        for other_table in (PRICE_ARCHIVE, QUARANTINED_PRICES)
    )
    previous_max_ids = metadata or {"price_id": max(price_id_bounds)}
    max_ids = {
        name: max(max_ids.get(name, 0), previous_max_ids.get(name, 0))
        for name in id_columns
    }
    warehouse.annotate(table, prices_version=version, **max_ids)
    return warehouse.read(table)


def write_price_alerts(
    warehouse: Warehouse,
    prices: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    limit: int | None = ALERT_CANDIDATES,
) -> int:
    """Overwrite `PRICE_ALERTS` with the active alerts in `prices` and return their count. No notifications are sent."""
    return warehouse.replace(
        PRICE_ALERTS, price_alerts(warehouse.read(PRODUCTS), prices, threshold, limit)
    )


def publish_latest_prices(warehouse: Warehouse) -> None:
    """Register each product's latest observation as the temporary view `LATEST_PRICES_VIEW`."""
    latest_prices(
        warehouse.read(PRODUCTS), warehouse.read(PRICES)
    ).createOrReplaceTempView(LATEST_PRICES_VIEW)


def build_marts(warehouse: Warehouse) -> dict[str, int]:
    """Register the two cleaned staging views, rebuild the two marts, and return each mart's row count."""
    products = warehouse.read(PRODUCTS)
    prices = warehouse.read(PRICES)
    clean_products(products).createOrReplaceTempView(CLEAN_PRODUCTS_VIEW)
    clean_prices(prices).createOrReplaceTempView(CLEAN_PRICES_VIEW)
    category_row_count, trend_row_count = warehouse.replace_all(
        (DAILY_CATEGORY_PRICES, daily_category_prices(products, prices)),
        (PRICE_TRENDS, price_trends(warehouse.read(PRICE_HISTORY))),
    )
    return {
        DAILY_CATEGORY_PRICES.name: category_row_count,
        PRICE_TRENDS.name: trend_row_count,
    }


def _get_price_id_upper_bound(warehouse: Warehouse, table: Table) -> int:
    """Return an upper bound on `price_id` in `table`, scanning it only if its last writer did not record one."""
    if not warehouse.has(table):
        return 0
    return (
        warehouse.facts(table).get("price_id")
        or warehouse.read(table).agg(F.max("price_id")).first()[0]
        or 0
    )
