"""Run the jobs and queries from a shell, a scheduler or spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import tables
from pricetrail.plans import (
    analytics,
    dashboard,
    ingest,
    load,
    maintenance,
    relational_sync,
    runs,
)
from pricetrail.plans.archive import RETENTION_DAYS, archive_old_observations
from pricetrail.plans.repair import repair_warehouse
from pricetrail.queries import all_queries
from pricetrail.session import build_session
from pricetrail.sources.raw_files import read_batch_folder
from pricetrail.sources.relational import Database
from pricetrail.sources.warehouse import (
    Warehouse,
    has_table,
    read_table,
    read_tables,
    stream_table,
)
from pricetrail.streaming import chains, offers, rollups, watch

STREAMS = {
    "load": (offers.start_offer_load, tables.RAW_BATCHES),
    "load-to-alerts": (chains.start_load_chain, tables.RAW_BATCHES),
    "prices-to-forecasts": (chains.start_forecast_chain, tables.PRICES),
    "latest-offers": (offers.start_latest_offers, tables.OFFERS),
    "history": (rollups.start_daily_history, tables.PRICES),
    "category-prices": (rollups.start_category_prices, tables.PRICES),
    "alerts": (watch.start_price_alerts, tables.PRICES),
    "forecasts": (watch.start_forecast_refresh, tables.PRICE_HISTORY),
    "missed-runs": (watch.start_missed_runs, tables.INGESTION_LOG),
}


def import_tables(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Import the warehouse tables found in a data directory, overwriting existing data."""
    available = [
        table
        for table in tables.WAREHOUSE_TABLES
        if has_table(warehouse.spark, args.data, table)
    ]
    return {
        table.name: warehouse.replace(
            table, read_table(warehouse.spark, args.data, table)
        )
        for table in available
    }


def run_offers(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Process collected offers and FX responses from a data directory into price history and alerts."""
    offers_df, responses_df = read_tables(
        warehouse.spark, args.data, tables.OFFERS, tables.FX_RESPONSES
    )
    return runs.run_end_to_end(warehouse, offers_df, responses_df, args.at)


def run_sources(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Process shop pages, price lists and FX responses from a data directory into price history and alerts."""
    input_tables = (tables.SEARCH_PAGES, tables.CSV_UPLOADS, tables.FX_RESPONSES)
    pages_df, uploads_df, responses_df = read_tables(
        warehouse.spark, args.data, *input_tables
    )
    return runs.run_from_sources(
        warehouse, args.at, pages=pages_df, uploads=uploads_df, responses=responses_df
    )


def run_files(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Log a directory of raw JSON batch files and process them into price history and alerts."""
    files_df = read_batch_folder(warehouse.spark, args.data)
    ingest.log_new_files(warehouse, files_df, args.at)
    return runs.process_batch_files(warehouse, files_df, args.at)


def backfill(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Load all collected offers missing from the warehouse, then rebuild the price history."""
    load_result = load.backfill_prices(
        warehouse, read_table(warehouse.spark, args.data, tables.OFFERS), args.at
    )
    return {
        "appended": load_result.appended,
        "history_rows": analytics.backfill_price_history(warehouse).rows,
    }


def publish(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Rebuild the marts and the dashboard tables."""
    panels = dashboard.publish_dashboard(warehouse, args.at)
    return analytics.build_marts(warehouse) | {"dashboard_panels": len(panels)}


def repair(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Deduplicate observations, retry failed conversions, quarantine price errors, and rebuild history and marts."""
    totals = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("repeats", "repriced", "quarantined")
    )
    return repair_warehouse(warehouse).agg(*totals).first().asDict()


def archive(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Roll up old observations into the price history, archive them, and compact the prices table."""
    return archive_old_observations(warehouse, args.at, args.days_kept)


def close_shop(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Delete a shop's products along with their observations and history."""
    return maintenance.delete_products(warehouse, F.col("source") == args.source)


def stream(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Run a streaming job that reads from a data directory, a warehouse or a directory of batch files."""
    start_query, table = STREAMS[args.job]
    if table is tables.RAW_BATCHES and not has_table(warehouse.spark, args.data, table):
        stream_df = read_batch_folder(warehouse.spark, args.data, streaming=True)
    else:
        stream_df = stream_table(warehouse.spark, args.data, table)
    query = start_query(warehouse, stream_df, args.every)
    query.awaitTermination()
    return {
        "rows_read": sum(progress.numInputRows for progress in query.recentProgress)
    }


def sync(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Pull products, observations and history from a relational database, or push changes to it."""
    database = Database(warehouse.spark, args.url)
    if args.direction == "pull":
        return relational_sync.pull_tables(database, warehouse)
    return relational_sync.push_tables(warehouse, database)


def sql(warehouse: Warehouse, args: argparse.Namespace) -> object:
    """Run SQL against the warehouse tables."""
    return warehouse.sql(
        args.text, **dict(parameter.split("=", 1) for parameter in args.parameter)
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricetrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_job(
        job: Callable[[Warehouse, argparse.Namespace], object],
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse's root folder"
        )
        subparser.set_defaults(
            action=lambda spark, args: job(Warehouse(spark, args.warehouse), args)
        )
        return subparser

    batch_parsers = [
        add_job(job) for job in (run_offers, run_sources, run_files, backfill)
    ]
    stream_parser = add_job(stream)
    sync_parser = add_job(sync)
    sql_parser = add_job(sql)
    archive_parser = add_job(archive)
    for subparser in (*batch_parsers, stream_parser, add_job(import_tables)):
        subparser.add_argument("--data", required=True, help="the folder to read from")
    for subparser in (*batch_parsers, archive_parser, add_job(publish)):
        subparser.add_argument(
            "--at",
            type=_instant,
            default=datetime.now(UTC),
            help="the run's time (default: now)",
        )
    add_job(repair)
    archive_parser.add_argument(
        "--days-kept", type=int, default=RETENTION_DAYS, help="default: %(default)s"
    )
    add_job(close_shop).add_argument("source")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    sync_parser.add_argument("direction", choices=("pull", "push"))
    sync_parser.add_argument("--url", required=True, help="the database's JDBC URL")
    sql_parser.add_argument("text")
    sql_parser.add_argument(
        "--parameter", action="append", default=[], metavar="NAME=VALUE"
    )

    queries = all_queries()
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument(
        "name", choices=sorted(queries), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="a data folder, or a warehouse's root folder"
    )
    query_parser.set_defaults(
        action=lambda spark, args: queries[args.name](spark, args.data)
    )
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in `argv` and print its result or write it as Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pricetrail").setLevel(logging.INFO)
    result = args.action(spark or build_session(), args)
    if not isinstance(result, DataFrame):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
