"""Streaming jobs that each run until all available input from a data folder table is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.history import revised_days
from pricetrail.operators.joins import Lookup
from pricetrail.queries.defaults import NOW, create_scratch_warehouse
from pricetrail.sources.warehouse import read_table, stream_table
from pricetrail.streaming import chains, offers, rollups, watch
from pricetrail.streaming.runner import replay
from pricetrail.tables import (
    INGESTION_LOG,
    LISTING_KEY,
    OFFERS,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
    RAW_BATCHES,
)


def stream_load_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw batch files and return each appended observation with its product's final attributes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    offers.start_offer_load(
        warehouse, stream_table(spark, data_dir, RAW_BATCHES), now=NOW
    ).awaitTermination()
    product_lookup = Lookup.of(
        warehouse.read(PRODUCTS).drop("created_at", "updated_at")
    )
    appended = product_lookup.join_to(
        warehouse.without_seed().read(PRICES), ["product_id"], spread_by="price_id"
    )
    raw_file = F.get_json_object("raw_payload", "$.raw_file").alias("raw_file")
    return appended.select(
        *LISTING_KEY,
        "collected_at",
        "price_rub",
        "availability",
        raw_file,
        "name",
        "category",
        "brand"
    )


def stream_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest offer per listing from a stream with duplicate and late rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    offers.start_latest_offers(
        warehouse, stream_table(spark, data_dir, OFFERS)
    ).awaitTermination()
    return warehouse.read(offers.LATEST_OFFERS)


def stream_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily price history as observations arrive and return the result."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rollups.start_daily_history(
        warehouse, stream_table(spark, data_dir, PRICES)
    ).awaitTermination()
    return warehouse.read(PRICE_HISTORY)


def stream_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate price and stock metrics per six-hour run, category and shop."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    rollups.start_category_prices(
        warehouse, stream_table(spark, data_dir, PRICES)
    ).awaitTermination()
    return warehouse.read(rollups.RUN_CATEGORY_PRICES)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts as observations arrive and return those still active when the stream finishes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    watch.start_price_alerts(
        warehouse, stream_table(spark, data_dir, PRICES)
    ).awaitTermination()
    return watch.standing_alerts(warehouse)


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each product's trend forecast as history rows arrive and return the result."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    watch.start_forecast_refresh(
        warehouse, stream_table(spark, data_dir, PRICE_HISTORY)
    ).awaitTermination()
    return warehouse.read(watch.TREND_FORECASTS)


def stream_missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in the ingestion log: consecutive six-hourly runs with no data from a source."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    watch.start_missed_runs(
        warehouse, stream_table(spark, data_dir, INGESTION_LOG)
    ).awaitTermination()
    return warehouse.read(watch.MISSED_RUNS)


def stream_end_to_end(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Load raw files in batches, update history and alerts, and return the history joined to active alerts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    files = read_table(spark, data_dir, RAW_BATCHES)
    existing = warehouse.read(PRODUCTS).select(
        "product_id", F.lit(False).alias("created")
    )
    start_chain = partial(chains.start_load_chain, warehouse, now=NOW)
    replay(files, RAW_BATCHES, F.unix_micros("landed_at"), start_chain, batches)

    alerts = watch.standing_alerts(warehouse).select(
        "product_id", F.col("change_pct").alias("alert_pct")
    )
    listings = warehouse.read(PRODUCTS).select("product_id", *LISTING_KEY)
    products = (
        listings.join(existing, "product_id", "left")
        .fillna({"created": True})
        .join(alerts, "product_id", "left")
    )
    history = warehouse.read(PRICE_HISTORY)
    stored_id = (
        F.when(F.col("created"), None)
        .otherwise(F.col("product_id"))
        .alias("stored_product_id")
    )
    return history.join(products, "product_id", "left").select(
        stored_id, *LISTING_KEY, *history.columns[1:], "alert_pct"
    )


def stream_prices_to_forecasts(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay observations in batches to update history and forecasts, counting each revised day once."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    initial_history = warehouse.read(PRICE_HISTORY)
    prices = read_table(spark, data_dir, PRICES).drop("raw_payload")
    replay(
        prices,
        PRICES,
        F.col("price_id"),
        partial(chains.start_forecast_chain, warehouse),
        batches,
    )

    forecasts = chains.read_active_forecasts(warehouse)
    with_revisions = forecasts.join(
        revised_days(initial_history, warehouse.read(PRICE_HISTORY)),
        "product_id",
        "left",
    )
    return with_revisions.fillna({"revised_days": 0}).select(
        "product_id", "points", "revised_days", *forecasts.columns[2:]
    )
