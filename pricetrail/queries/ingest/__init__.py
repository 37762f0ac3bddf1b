"""Offer ingestion queries for collector output, raw batch files, CSV price lists and shop pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.offers import (
    filter_accepted,
    fill_runs_with_fallbacks,
    union_offers,
)
from pricetrail.queries.defaults import NOW, create_scratch_warehouse
from pricetrail.session import checkpoint_rows
from pricetrail.sources.embedded_catalog import catalog_offers, catalog_source
from pricetrail.sources.raw_files import (
    extract_batch_records,
    read_batch_folder,
    scan_batch_files,
    unreadable_files,
)
from pricetrail.sources.raw_layer import BATCH_KEY
from pricetrail.sources.warehouse import has_table, read_table, read_tables
from pricetrail.tables import (
    CSV_UPLOADS,
    FX_RESPONSES,
    LISTING_KEY,
    OFFERS,
    RAW_BATCHES,
    SEARCH_PAGES,
    SUBSTITUTE_OFFERS,
)


def scan_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw batch records with their source file, record index and collection time."""
    return extract_batch_records(scan_batch_files(_read_batch_files(spark, data_dir)))


def unreadable_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw batch files that yield no records because they are not a single complete JSON object."""
    return unreadable_files(_read_batch_files(spark, data_dir))


def fallback_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all collected offers, plus flagged fallback offers for shops with no data in a run."""
    with_fallbacks = fill_runs_with_fallbacks(
        *read_tables(spark, data_dir, OFFERS, SUBSTITUTE_OFFERS)
    )
    offer_columns = ("external_id", "name", "price", "currency", "availability")
    return with_fallbacks.select(
        "run_start", "collector", *offer_columns, "is_fallback"
    )


def _read_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `RAW_BATCHES` table if `folder` has one, otherwise read its JSON files recursively."""
    if has_table(spark, folder, RAW_BATCHES):
        return read_table(spark, folder, RAW_BATCHES)
    return read_batch_folder(spark, folder)
