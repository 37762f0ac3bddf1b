"""End-to-end pipeline runs, from ingestion to price history and alerts. Callable from any scheduler."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.money import percent_change
from pricetrail.functions.times import get_utc_date
from pricetrail.operators.ingestion_log import trace_batches
from pricetrail.plans.analytics import (
    PRICE_ALERTS,
    get_latest_prices_table,
    refresh_latest_prices,
    refresh_price_history,
    write_price_alerts,
)
from pricetrail.plans.ingest import (
    ingest_all_sources,
    land_offers,
    log_batches,
    write_batches,
)
from pricetrail.plans.load import load_staging
from pricetrail.plans.rates import ingest_rates
from pricetrail.plans.staging import FILE_ORDER, STAGING, NoRecordsError, stage_records
from pricetrail.session import run_concurrently
from pricetrail.sources.offer_sources import OfferSource
from pricetrail.sources.raw_files import scan_batch_files
from pricetrail.sources.raw_layer import unpack_batches
from pricetrail.sources.warehouse import Warehouse
from pricetrail.tables import (
    INGESTION_LOG,
    LISTING_KEY,
    OFFER_FIELDS,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
)

logger = logging.getLogger(__name__)

_BY_ARRIVAL_THEN_CONTENT = (
    "offer_id",
    "arrival",
    *(name for name in OFFER_FIELDS if name not in LISTING_KEY),
)


def run_end_to_end(
    warehouse: Warehouse, offers: DataFrame, responses: DataFrame, run_at: datetime
) -> dict[str, int]:
    """Land collected offers, save exchange rates, and process the batches into price history and alerts.

    Returns the row count of each stage. Rerunning adds no duplicate products or observations.
    """
    documents, rates, _ = run_concurrently(
        warehouse.spark,
        lambda: write_batches(warehouse, offers, run_at),
        lambda: ingest_rates(warehouse, responses),
        lambda: refresh_latest_prices(warehouse),
    )
    batch_count, counts = run_concurrently(
        warehouse.spark,
        lambda: log_batches(warehouse, documents, run_at),
        lambda: process_landing(warehouse, documents, run_at),
    )
    return {"batches": batch_count, "rates": rates.rows} | counts


def run_from_sources(
    warehouse: Warehouse,
    run_at: datetime,
    *,
    pages: DataFrame,
    uploads: DataFrame,
    responses: DataFrame,
    extra_sources: Sequence[OfferSource] = (),
) -> dict[str, int]:
    """Run the full pipeline from stored shop pages and price lists.

    Only the last offer received for each listing in a run is kept. Offers without a price are landed
    but excluded from the load, and placeholder offers are never loaded.
    """
    report = ingest_all_sources(
        warehouse,
        run_at,
        pages=pages,
        uploads=uploads,
        responses=responses,
        extra_sources=extra_sources,
        for_loading=True,
    )
    ingest_counts = {"batches": report.landing.batches, "rates": report.rates_saved}
    return ingest_counts | process_landing(warehouse, report.landing.documents, run_at)


def load_with_trace(
    warehouse: Warehouse, offers: DataFrame, run_at: datetime
) -> DataFrame:
    """Land, log, stage and load collected offers, and return per-batch lineage from `trace_batches`.

    Existing observations cannot reference a new batch, so only newly appended rows are read.
    """
    log_version = warehouse.version(INGESTION_LOG)
    prices_version = warehouse.version(PRICES)
    landing, _ = run_concurrently(
        warehouse.spark,
        lambda: land_offers(warehouse, offers, run_at),
        lambda: refresh_latest_prices(warehouse),
    )
    if landing.batches:
        stage_records(
            warehouse,
            unpack_batches(landing.documents),
            run_at,
            _BY_ARRIVAL_THEN_CONTENT,
        )
        load_staging(warehouse, run_at)
    log_entries = warehouse.read_appended(INGESTION_LOG, log_version)
    return trace_batches(
        log_entries, landing.documents, warehouse.read_appended(PRICES, prices_version)
    )


def process_landing(
    warehouse: Warehouse, documents: DataFrame, run_at: datetime, retries: int = 1
) -> dict[str, int]:
    """Stage and load raw-layer documents, refresh the day's price history and check for alerts.

    A record's position in these files depends on Spark's partitioning, so ties between offers are
    broken by arrival order, or by content when no arrival order is available.
    """
    return _run_pipeline(
        warehouse, unpack_batches(documents), _BY_ARRIVAL_THEN_CONTENT, run_at, retries
    )


def process_batch_files(
    warehouse: Warehouse, files: DataFrame, run_at: datetime, retries: int = 1
) -> dict[str, int]:
    """Process batch files landed before `run_at` into price history and alerts, as one six-hourly run."""
    records = scan_batch_files(files.filter(F.col("landed_at") < F.lit(run_at)))
    return _run_pipeline(warehouse, records, FILE_ORDER, run_at, retries)


def staged_listing_report(warehouse: Warehouse, day: date) -> DataFrame:
    """Report each staged listing's observation count, mean price on `day`, last change and alert flag after a run."""
    latest_prices = warehouse.read(get_latest_prices_table(warehouse))
    rank = F.col("place")
    price = F.col("price_rub")
    price_columns = {
        "price_latest": F.when(rank == 1, price),
        "price_prev": F.when(rank == 2, price),
    }
    staged_products = warehouse.read(PRODUCTS).join(
        warehouse.read(STAGING), list(LISTING_KEY), "left_semi"
    )
    metric_dfs = (
        staged_products.select("product_id", *LISTING_KEY, "name"),
        warehouse.read(PRICES)
        .groupBy("product_id")
        .agg(F.count("*").alias("observations")),
        warehouse.read_days(PRICE_HISTORY, [day]).select(
            "product_id", F.col("avg_price").alias("day_avg_price")
        ),
        latest_prices.withColumns(price_columns).select("product_id", *price_columns),
        warehouse.read(PRICE_ALERTS).select("product_id", F.lit(True).alias("alerted")),
    )
    # Each DataFrame populates its own columns, so a union and one aggregation replace four joins.
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
    report = rows.groupBy("product_id").agg(
        *(F.max(name).alias(name) for name in rows.columns[1:])
    )
    change = percent_change(F.col("price_prev"), F.col("price_latest")).alias(
        "change_pct"
    )
    return (
        report.dropna(subset="external_id")
        .select(*rows.columns[1:-1], change, "alerted")
        .fillna({"alerted": False})
    )


def _run_pipeline(
    warehouse: Warehouse,
    records: DataFrame,
    order_columns: tuple[str, ...],
    run_at: datetime,
    retries: int,
) -> dict[str, int]:
    def together(**stages: Callable[[], int]) -> dict[str, int]:
        tasks = (
            partial(_run_with_retries, stage, retries) for stage in stages.values()
        )
        return dict(zip(stages, run_concurrently(warehouse.spark, *tasks)))

    counts = together(
        staged=lambda: stage_records(warehouse, records, run_at, order_columns)
    )
    counts |= together(appended=lambda: load_staging(warehouse, run_at).appended)
    counts |= together(
        history_rows=lambda: refresh_price_history(
            warehouse, get_utc_date(run_at)
        ).rows,
        alerts=lambda: write_price_alerts(
            warehouse, refresh_latest_prices(warehouse), limit=None
        ),
    )
    logger.info("Run of %s finished: %s", run_at.isoformat(), counts)
    return counts


def _run_with_retries(stage: Callable[[], int], retries: int) -> int:
    """Run a stage with retries. Stages pass data through tables, so upstream stages need not be rerun."""
    for _ in range(retries):
        try:
            return stage()
        except NoRecordsError:
            raise
        except Exception as error:
            logger.warning("A stage failed and is tried again: %s", error)
    return stage()
