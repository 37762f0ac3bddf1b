"""Streaming ingestion of offers."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetrail.operators.grouping import top_n_per_group
from pricetrail.operators.offers import (
    filter_accepted,
    validate_offers,
    get_latest_offers,
    filter_rejected,
)
from pricetrail.plans.load import load_observations
from pricetrail.plans.staging import REJECTED_RECORDS
from pricetrail.session import checkpoint_rows, run_concurrently
from pricetrail.sources.raw_files import validate_records, scan_batch_files
from pricetrail.sources.warehouse import Warehouse
from pricetrail.streaming.runner import start_stream, start_upserts
from pricetrail.tables import LISTING_KEY, OFFERS, Table

# Name of the checkpoint that tracks which files a warehouse has loaded.
OFFER_LOAD = "offer_load"

LATEST_OFFERS = Table(
    "latest_offers",
    {
        name: OFFERS.columns[name]
        for name in (
            *LISTING_KEY,
            "offer_id",
            "collected_at",
            "name",
            "price",
            "currency",
            "availability",
        )
    },
    key=LISTING_KEY,
)


def start_offer_load(
    warehouse: Warehouse,
    files: DataFrame,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Stream raw batch files into the products and prices tables, loading each observation exactly once.

    `files` is a stream from the `RAW_BATCHES` table, `read_batch_folder` or `RawLayer.stream`.
    Observations are deduplicated by keeping the last matching record in the earliest file.
    Unreadable files and records that are invalid or lack a timestamp are appended to `REJECTED_RECORDS`.
    `now` overrides the current time used to select exchange rates and timestamp products.
    """
    return start_stream(
        warehouse, OFFER_LOAD, files, partial(load_files, warehouse, now=now), every
    )


def load_files(
    warehouse: Warehouse, files: DataFrame, label: str, now: datetime | None = None
) -> None:
    """Load one micro-batch for `start_offer_load`. Retries with the same `label` are idempotent."""
    validated = checkpoint_rows(
        validate_records(scan_batch_files(files), require_time=True)
    )
    dedup_order = [F.col("landed_at"), F.col("raw_file"), F.desc("record_index")]
    deduplicated = top_n_per_group(
        filter_accepted(validated).drop("url"),
        [*LISTING_KEY, "collected_at"],
        dedup_order,
        1,
    )
    run_concurrently(
        warehouse.spark,
        lambda: load_observations(warehouse, deduplicated, now or datetime.now(UTC)),
        lambda: warehouse.append(REJECTED_RECORDS, filter_rejected(validated), label),
    )


def start_latest_offers(
    warehouse: Warehouse, offers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each listing's latest valid offer into `LATEST_OFFERS`. State holds one offer per listing."""
    latest_offers = get_latest_offers(
        filter_accepted(validate_offers(offers)).select(*LATEST_OFFERS.columns)
    )
    return start_upserts(warehouse, LATEST_OFFERS, latest_offers, every)
