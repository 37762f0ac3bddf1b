"""Incremental rollups of price observations.

Without a watermark, a streaming aggregation would retain state for every past day. These jobs store
running totals in tables instead and merge each micro-batch into them exactly once. A micro-batch
reads and rewrites only the affected days.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.functions.times import run_start, to_utc_date
from pricetrail.operators.catalog import semi_join_on_product
from pricetrail.operators.categories import category_totals, with_price_stats
from pricetrail.operators.history import daily_totals, history_rows
from pricetrail.operators.totals import TOTAL_COLUMNS, merge_totals
from pricetrail.plans.upsert import Upsert, upsert
from pricetrail.sources.warehouse import Warehouse, checkpoint_with_days
from pricetrail.streaming.runner import start_stream
from pricetrail.tables import MONEY, OBSERVATION_KEY, PRICE_HISTORY, PRODUCTS, Table

# Checkpoint name and required input columns for the daily history stream.
DAILY_HISTORY = "daily_history"
ROLLUP_COLUMNS = (*OBSERVATION_KEY, "price_rub", "availability")

_CATEGORY_KEY = {"run_start": "timestamp", "category": "string", "source": "string"}

RUN_CATEGORY_PRICES = Table(
    "run_category_prices",
    {
        **_CATEGORY_KEY,
        "observations": "bigint",
        "available": "bigint",
        "min_price_rub": MONEY,
        "max_price_rub": MONEY,
        "avg_price_rub": MONEY,
    },
    dated_by="run_start",
)

# `touched` flags the rows inserted or updated by the last micro-batch that wrote their day.
_TOTALS = {**TOTAL_COLUMNS, "touched": "boolean"}
_CATEGORY_TOTALS = Table(
    "run_category_totals",
    {**_CATEGORY_KEY, **_TOTALS},
    tuple(_CATEGORY_KEY),
    "run_start",
)
_DAILY_TOTALS = replace(
    PRICE_HISTORY,
    name="daily_totals",
    columns={"product_id": "bigint", "history_date": "date", **_TOTALS},
)


def start_daily_history(
    warehouse: Warehouse, prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily history from a stream of observations."""
    return start_stream(
        warehouse,
        DAILY_HISTORY,
        prices.select(*ROLLUP_COLUMNS),
        partial(roll_up, warehouse),
        every,
    )


def roll_up(
    warehouse: Warehouse, prices: DataFrame, label: str, keep: bool = False
) -> Upsert:
    """Process one micro-batch for `start_daily_history`. Idempotent per `label`. See `upsert` for `keep`."""
    days = [
        day
        for (day,) in prices.select(to_utc_date("collected_at").alias("day"))
        .dropna()
        .distinct()
        .collect()
    ]
    _add_totals(warehouse, _DAILY_TOTALS, daily_totals(prices), days, label)
    # Totals stored without the `touched` flag may have changed, so include nulls.
    updated_totals = (
        warehouse.read_days(_DAILY_TOTALS, days)
        .filter("touched IS NOT FALSE")
        .dropna(subset="product_id")
    )
    return upsert(warehouse, PRICE_HISTORY, history_rows(updated_totals), days, keep)


def start_category_prices(
    warehouse: Warehouse, prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain price and availability statistics per run, normalised category and shop in `RUN_CATEGORY_PRICES`."""

    def write_batch(batch: DataFrame, label: str) -> None:
        products = semi_join_on_product(warehouse.read(PRODUCTS), batch)
        batch_totals = category_totals(
            products, batch, run_start("collected_at"), "run_start"
        )
        batch_totals, days = checkpoint_with_days(batch_totals, _CATEGORY_TOTALS)
        _add_totals(warehouse, _CATEGORY_TOTALS, batch_totals, days, label)
        warehouse.replace_days(
            RUN_CATEGORY_PRICES,
            with_price_stats(warehouse.read_days(_CATEGORY_TOTALS, days)),
        )

    return start_stream(
        warehouse,
        "category_prices",
        prices.drop("raw_payload", "delivery"),
        write_batch,
        every,
    )


def _add_totals(
    warehouse: Warehouse,
    table: Table,
    batch_totals: DataFrame,
    days: list[date],
    label: str,
) -> None:
    """Merge `batch_totals` into the stored totals for `days`. The aggregation and the write share one shuffle."""
    existing_totals = warehouse.read_days(table, days).withColumn(
        "touched", F.lit(False)
    )
    combined = table.conform(
        batch_totals.withColumn("touched", F.lit(True))
    ).unionByName(existing_totals)
    totals = merge_totals(
        combined.repartitionByRange(*table.key_by_day),
        *table.key_by_day,
        touched=F.max("touched")
    )
    warehouse.replace_days(table, totals, label, by_day=True)
