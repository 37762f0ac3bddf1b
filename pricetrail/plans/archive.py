"""Keep the prices table small by archiving old observations.

The archive and the history are written first and the prices table last. A failure in between leaves
some observations in both tables, and the next run completes the move without duplicating them.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.times import get_utc_date, start_of_day
from pricetrail.operators.history import daily_history, with_history_date
from pricetrail.operators.joins import Lookup
from pricetrail.plans.analytics import get_latest_prices_table, refresh_latest_prices
from pricetrail.plans.upsert import upsert
from pricetrail.sources.warehouse import Warehouse, checkpoint_with_days
from pricetrail.tables import PRICE_ARCHIVE, PRICE_HISTORY, PRICES

logger = logging.getLogger(__name__)

RETENTION_DAYS = 30

_PRODUCT_DAY_KEY = list(PRICE_HISTORY.key)


def archive_old_observations(
    warehouse: Warehouse, run_at: datetime, retention_days: int = RETENTION_DAYS
) -> dict[str, int]:
    """Archive days older than `retention_days`, aggregate them into the history, and compact the prices table.

    Each product-day is archived as a unit. It is retained if it contains one of the product's two latest observations,
    so current prices and latest changes are unaffected. Returns the archived and history row counts.
    """
    if retention_days < 0:
        raise ValueError("days_kept must not be negative")
    is_expired = F.col("collected_at") < F.lit(
        start_of_day(get_utc_date(run_at) - timedelta(days=retention_days))
    )
    prices = warehouse.read(PRICES)
    expired = with_history_date(prices.filter(is_expired))
    retained_keys = Lookup.of(
        with_history_date(refresh_latest_prices(warehouse).filter(is_expired))
        .select(*_PRODUCT_DAY_KEY)
        .distinct()
    )
    eligible_keys = (
        expired.select(*_PRODUCT_DAY_KEY)
        .distinct()
        .join(retained_keys.table, _PRODUCT_DAY_KEY, "left_anti")
    )
    keys_to_archive, days = checkpoint_with_days(eligible_keys, PRICE_HISTORY)
    if not days:
        return {"archived": 0, "history_rows": 0}

    max_price_id = warehouse.facts(get_latest_prices_table(warehouse))["price_id"]
    rows_to_archive = retained_keys.join_to(
        expired, _PRODUCT_DAY_KEY, "price_id", "left_anti"
    )
    already_archived = warehouse.read_days(PRICE_ARCHIVE, days)
    archived_count = warehouse.append(
        PRICE_ARCHIVE, rows_to_archive.join(already_archived, "price_id", "left_anti")
    )
    warehouse.annotate(PRICE_ARCHIVE, price_id=max_price_id)

    # Aggregate from the archive so that days with late-arriving observations include rows archived by earlier runs.
    rollups = daily_history(warehouse.read_days(PRICE_ARCHIVE, days)).join(
        keys_to_archive, _PRODUCT_DAY_KEY, "left_semi"
    )
    history_row_count = upsert(warehouse, PRICE_HISTORY, rollups, days).rows

    retained_rows = retained_keys.join_to(expired, _PRODUCT_DAY_KEY, "price_id").drop(
        "history_date"
    )
    live_count = warehouse.replace(
        PRICES, prices.filter(~is_expired).unionByName(retained_rows)
    )
    logger.info(
        "Archived %d observations of %d days, and %d stay",
        archived_count,
        len(days),
        live_count,
    )
    return {"archived": archived_count, "history_rows": history_row_count}


def archive_report(warehouse: Warehouse) -> DataFrame:
    """Return `live_rows` and `archived_rows` counts per product and observed day, joined to the history row if any."""
    live, archived = (
        with_history_date(warehouse.read(table)).select(
            *_PRODUCT_DAY_KEY, F.lit(table is PRICES).alias("live")
        )
        for table in (PRICES, PRICE_ARCHIVE)
    )
    counts = (
        F.count_if("live").alias("live_rows"),
        F.count_if(~F.col("live")).alias("archived_rows"),
    )
    return (
        live.union(archived)
        .groupBy(*_PRODUCT_DAY_KEY)
        .agg(*counts)
        .join(warehouse.read(PRICE_HISTORY), _PRODUCT_DAY_KEY, "left")
    )
