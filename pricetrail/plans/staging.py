"""Transform stage: validate, deduplicate and enrich raw records into one load-ready offer per listing."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.times import get_utc_date
from pricetrail.operators.currency import get_rates_as_of
from pricetrail.operators.offers import (
    filter_accepted,
    validate_offers,
    enrich_offers,
    get_latest_offers,
    filter_rejected,
)
from pricetrail.plans.screening import quarantine
from pricetrail.session import checkpoint_with_metric, materialize, run_concurrently
from pricetrail.sources.raw_files import (
    extract_batch_records,
    validate_records,
    read_batch_folder,
    scan_batch_files,
)
from pricetrail.sources.warehouse import Warehouse
from pricetrail.tables import CURRENCY_RATES, LISTING_KEY, MONEY, OFFER_FIELDS, Table

logger = logging.getLogger(__name__)

STAGING = Table(
    "staging",
    {
        **{name: OFFER_FIELDS[name] for name in (*LISTING_KEY, *OFFER_FIELDS)},
        "raw_file": "string",
        "collected_at": "timestamp",
        "price_rub": MONEY,
        "name_normalized": "string",
    },
    key=LISTING_KEY,
)

REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "raw_file": "string",
        "record_index": "int",
        "collected_at": "timestamp",
        **OFFER_FIELDS,
        "reject_reason": "string",
    },
    sparse=True,
)

FILE_ORDER = ("raw_file", "record_index")


class NoRecordsError(ValueError):
    """Raised when the raw batches contain no records, which suggests a wrong folder or failed ingestion."""


def prepare_for_load(
    warehouse: Warehouse, offers: DataFrame, run_at: datetime
) -> DataFrame:
    """Convert accepted offers to roubles using the rates as of `run_at`, and normalise their names."""
    if "raw_file" not in offers.columns:
        offers = offers.withColumn("raw_file", F.lit(None).cast("string"))
    return enrich_offers(
        offers, get_rates_as_of(warehouse.read(CURRENCY_RATES), get_utc_date(run_at))
    )


def stage_offers(warehouse: Warehouse, offers: DataFrame, run_at: datetime) -> int:
    """Overwrite `STAGING` with the latest valid offer per listing and return the row count."""
    latest_offers = get_latest_offers(
        filter_accepted(validate_offers(offers.drop("collector")))
    )
    return warehouse.replace(
        STAGING, prepare_for_load(warehouse, latest_offers, run_at)
    )


def stage_records(
    warehouse: Warehouse,
    records: DataFrame,
    run_at: datetime,
    tiebreakers: Sequence[str] = FILE_ORDER,
) -> int:
    """Overwrite `STAGING` with the latest valid raw record per listing and return the row count.

    `records` come from `scan_batch_files` or `unpack_batches`. Unreadable files and invalid
    records are quarantined in `REJECTED_RECORDS`.
    """
    validated, record_count = checkpoint_with_metric(
        validate_records(records), F.count("record_index")
    )

    def write_staging() -> int:
        if not record_count:
            raise NoRecordsError(
                "The raw batches hold no records, so staging was left as it is"
            )
        latest_offers = get_latest_offers(filter_accepted(validated), tiebreakers)
        return warehouse.replace(
            STAGING, prepare_for_load(warehouse, latest_offers, run_at)
        )

    staged_count, rejected_count = run_concurrently(
        warehouse.spark,
        write_staging,
        lambda: quarantine(
            warehouse, REJECTED_RECORDS, filter_rejected(validated), run_at
        ),
    )
    logger.info(
        "Staged %d listings and set %d records or files aside",
        staged_count,
        rejected_count,
    )
    return staged_count


def recover_offers(warehouse: Warehouse, folder: str, run_at: datetime) -> DataFrame:
    """Return all raw records under `folder`, unvalidated, with their file, collector and collection time.

    Standalone batch files and landing output are both read in a single pass. Unreadable files are
    quarantined in `REJECTED_RECORDS`.
    """
    files = read_batch_folder(warehouse.spark, folder, by_batch=False)
    scanned = materialize(scan_batch_files(files, "collector"), "recovered")
    unreadable = validate_records(scanned.filter(F.col("record_index").isNull()))
    rejected_count = quarantine(warehouse, REJECTED_RECORDS, unreadable, run_at)
    logger.info("Set %d unreadable files of %s aside", rejected_count, folder)
    return extract_batch_records(scanned).drop("record_index")
