"""Warehouse load queries: staging, loading, end-to-end runs and repairs."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.money import to_money
from pricetrail.functions.text import normalize_name
from pricetrail.operators.offers import (
    filter_accepted,
    validate_offers,
    get_latest_offers,
)
from pricetrail.plans import archive, load, maintenance, repair, runs
from pricetrail.plans.analytics import refresh_latest_prices
from pricetrail.plans.staging import STAGING, stage_offers, stage_records
from pricetrail.queries.defaults import NOW, TODAY, create_scratch_warehouse
from pricetrail.session import checkpoint_rows, run_concurrently
from pricetrail.sources.raw_files import scan_batch_files
from pricetrail.sources.warehouse import Warehouse, read_table, read_tables
from pricetrail.tables import (
    CSV_UPLOADS,
    FX_RESPONSES,
    LISTING_KEY,
    MONEY_TOTAL,
    OFFERS,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
    RAW_BATCHES,
    SEARCH_PAGES,
    Table,
)

RECOVERY_RUN_TIMES = (
    datetime(2024, 3, 29, 6, tzinfo=UTC),
    datetime(2024, 3, 31, 18, tzinfo=UTC),
)


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from collected offers to alerts and return the staged listing report."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    runs.run_end_to_end(
        warehouse,
        read_table(spark, data_dir, OFFERS),
        read_table(spark, data_dir, FX_RESPONSES),
        NOW,
    )
    return runs.staged_listing_report(warehouse, TODAY)


def run_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from stored shop pages and price lists and return the staged listing report."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    pages, uploads, responses = read_tables(
        spark, data_dir, SEARCH_PAGES, CSV_UPLOADS, FX_RESPONSES
    )
    runs.run_from_sources(
        warehouse, NOW, pages=pages, uploads=uploads, responses=responses
    )
    return runs.staged_listing_report(warehouse, TODAY)


class _FailOnceWarehouse(Warehouse):
    """A warehouse whose first load fails between writing products and appending observations."""

    has_failed = False

    def append(self, table: Table, rows: DataFrame, label: str = "") -> int:
        if table is PRICES and not self.has_failed:
            self.has_failed = True
            raise InterruptedError("the recovery drill stopped this load")
        return super().append(table, rows, label)


def scheduled_runs_with_retry(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = RECOVERY_RUN_TIMES,
) -> DataFrame:
    """Simulate scheduled runs as raw files arrive, failing the last run mid-load to exercise retries.

    Returns one row per appended observation, with the `run_at` of the run that appended it.
    """
    files = read_table(spark, data_dir, RAW_BATCHES)
    warehouse = create_scratch_warehouse(spark, data_dir)
    failing_warehouse = _FailOnceWarehouse(spark, warehouse.root, warehouse.seed)
    appended_per_run = []
    for run_at in run_times:
        existing_prices = warehouse.without_seed().read(PRICES)
        runs.process_batch_files(
            failing_warehouse if run_at == run_times[-1] else warehouse, files, run_at
        )
        appended = (
            warehouse.without_seed()
            .read(PRICES)
            .join(existing_prices, "price_id", "left_anti")
        )
        appended_per_run.append(appended.withColumn("run_at", F.lit(run_at)))
    observations = reduce(DataFrame.unionByName, appended_per_run).join(
        warehouse.read(PRODUCTS), "product_id"
    )
    return observations.select(
        *LISTING_KEY, "collected_at", "run_at", "price_rub", "availability"
    )


def raw_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the latest valid raw record per listing, with its rouble price and normalised name."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stage_records(
        warehouse, scan_batch_files(read_table(spark, data_dir, RAW_BATCHES)), NOW
    )
    return warehouse.read(STAGING)


def load_staged_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load collected offers, returning each staged offer with its upserted product and `appended` flag."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    raw_offers = read_table(spark, data_dir, OFFERS)
    run_concurrently(
        spark,
        lambda: stage_offers(warehouse, raw_offers, NOW),
        lambda: refresh_latest_prices(warehouse),
    )
    offers = load.load_staging(warehouse, NOW).offers
    attributes = ("name", "category", "brand")
    loaded = offers.drop(*attributes).join(
        warehouse.read(PRODUCTS).select("product_id", *attributes), "product_id"
    )
    return loaded.select(
        *LISTING_KEY,
        "product_id",
        "new_product",
        *attributes,
        "collected_at",
        to_money(F.col("price")).alias("price"),
        "price_rub",
        "currency",
        "availability",
        F.col("unseen").alias("appended"),
    )


def trace_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, log and load collected offers, returning the logged, found and loaded row counts per batch."""
    return runs.load_with_trace(
        create_scratch_warehouse(spark, data_dir),
        read_table(spark, data_dir, OFFERS),
        NOW,
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert collected listings into `PRODUCTS`, returning products that have an external ID with their `outcome`."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    valid_offers = filter_accepted(validate_offers(read_table(spark, data_dir, OFFERS)))
    latest_offers = checkpoint_rows(
        get_latest_offers(
            valid_offers.select(
                *LISTING_KEY, "collected_at", "offer_id", "name", "category", "brand"
            )
        )
    )
    merged = load.upsert_products(
        warehouse, load.plan_load(warehouse, latest_offers, NOW), NOW
    )
    products = merged.filter(F.col("external_id").isNotNull())
    return products.select(
        "product_id",
        *LISTING_KEY,
        "name",
        "category",
        "brand",
        "created_at",
        "updated_at",
        "outcome",
    )


def backfill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all collected offers missing from the warehouse, not just the latest, and return the new observations."""
    load_result = load.backfill_prices(
        create_scratch_warehouse(spark, data_dir),
        read_table(spark, data_dir, OFFERS),
        NOW,
    )
    appended = load_result.offers.filter("unseen").withColumn(
        "price", to_money(F.col("price"))
    )
    return appended.select(
        *LISTING_KEY,
        "collected_at",
        "new_product",
        "price",
        "price_rub",
        "currency",
        "availability",
    )


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest collected offer per listing, without validation or transformation."""
    return get_latest_offers(read_table(spark, data_dir, OFFERS).drop("collector"))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collected offer's name alongside a version with normalised case, whitespace and punctuation."""
    names = read_table(spark, data_dir, OFFERS).select("offer_id", "name").distinct()
    return names.withColumn("name_normalized", normalize_name("name"))


def cascade_delete_products(
    spark: SparkSession, data_dir: str, source: str = "shop_damson"
) -> DataFrame:
    """Delete a closed shop's products, observations and history, and summarise deleted and remaining rows per table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    deleted_counts = maintenance.delete_products(warehouse, F.col("source") == source)
    summaries = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(deleted_counts[table.name]).cast("bigint").alias("rows_deleted"),
            F.count("*").alias("rows_left"),
            F.count_distinct("product_id").alias("products_left"),
            F.sum(amount).cast(MONEY_TOTAL).alias("money_left"),
        )
        for table, amount in (
            (PRODUCTS, F.lit(None)),
            (PRICES, F.col("price_rub")),
            (PRICE_HISTORY, F.col("avg_price")),
        )
    )
    return reduce(DataFrame.unionByName, summaries)


def remove_repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prices table, returning each retained observation with a summary of its removed duplicates."""
    return maintenance.remove_duplicate_observations(
        create_scratch_warehouse(spark, data_dir)
    ).drop("raw_payload")


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates, recompute failed currency conversions and quarantine price outliers.

    Returns the repairs and updated history per product and day.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    repairs = repair.repair_warehouse(warehouse)
    return repairs.join(warehouse.read(PRICE_HISTORY), list(PRICE_HISTORY.key), "left")


def archive_old_observations(
    spark: SparkSession, data_dir: str, days_kept: int = archive.RETENTION_DAYS
) -> DataFrame:
    """Archive observations past the retention period, and report row locations and history per product and day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    archive.archive_old_observations(warehouse, NOW, days_kept)
    return archive.archive_report(warehouse)
