"""Schemas for the source data and the core warehouse tables.

Job-specific tables, such as marts and quarantine tables, are defined alongside their job.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(12,2)"
MONEY_DIFFERENCE = "decimal(13,2)"
MONEY_TOTAL = "decimal(28,2)"
PERCENT = "decimal(18,2)"
RATE = "decimal(18,8)"

# Reporting currency, and the default for offers that do not specify one.
ROUBLE = "RUB"

# A listing is one item at one shop, stored as a product in the warehouse.
LISTING_KEY = ("external_id", "source")

# An observation is a product's price at a point in time.
OBSERVATION_KEY = ("product_id", "collected_at")

# Common schema that all offer sources are normalised to.
OFFER_FIELDS = {
    "external_id": "string",
    "name": "string",
    "category": "string",
    "brand": "string",
    "source": "string",
    "price": "double",
    "currency": "string",
    "availability": "boolean",
    "url": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, key columns and date column.

    A `sparse` table receives a few rows from each of many tasks, so they are consolidated before writing.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    sparse: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return to_ddl(self.columns)

    @property
    def key_by_day(self) -> list[str]:
        """The key columns with the date column first, so each range partition spans few days."""
        return sorted(self.key, key=lambda name: name != self.dated_by)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_columns = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return spark.range(1).selectExpr(*null_columns).limit(0)


OFFERS = Table(
    "offers",
    {
        "offer_id": "bigint",
        "collector": "string",
        "collected_at": "timestamp",
        **OFFER_FIELDS,
    },
)

RAW_BATCHES = Table(
    "raw_batches",
    {"file_path": "string", "landed_at": "timestamp", "body": "string"},
    key=("file_path",),
)

CSV_UPLOADS = Table(
    "csv_uploads",
    {
        "upload_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "body": "string",
    },
    key=("upload_id",),
)

SEARCH_PAGES = Table(
    "search_pages",
    {
        "page_id": "bigint",
        "source": "string",
        "layout": "string",
        "url": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "html": "string",
    },
    key=("page_id",),
)

FX_RESPONSES = Table(
    "fx_responses",
    {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        "requested_base": "string",
        "http_status": "int",
        "body": "string",
    },
    key=("response_id",),
)

SUBSTITUTE_OFFERS = Table(
    "substitute_offers",
    {
        "external_id": "string",
        "name": "string",
        "category": "string",
        "brand": "string",
        "source": "string",
        "price": "double",
    },
)

PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        "external_id": "string",
        "name": "string",
        "category": "string",
        "brand": "string",
        "source": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("product_id",),
)

PRICES = Table(
    "prices",
    {
        "price_id": "bigint",
        "product_id": "bigint",
        "price": MONEY,
        "price_rub": MONEY,
        "currency": "string",
        "collected_at": "timestamp",
        "availability": "boolean",
        "raw_payload": "string",
    },
    key=("price_id",),
    dated_by="collected_at",
)

# Older observations that reports no longer read.
PRICE_ARCHIVE = replace(PRICES, name="price_archive")

# Observations that a repair job removed as scraping errors.
QUARANTINED_PRICES = Table(
    "quarantined_prices",
    {**PRICES.columns, "median_price": MONEY, "reason": "string"},
    PRICES.key,
    sparse=True,
)

PRICE_HISTORY = Table(
    "price_history",
    {
        "product_id": "bigint",
        "history_date": "date",
        "min_price": MONEY,
        "max_price": MONEY,
        "avg_price": MONEY,
        "availability_status": "string",
        "observations_count": "bigint",
    },
    key=("product_id", "history_date"),
    dated_by="history_date",
)

CURRENCY_RATES = Table(
    "currency_rates",
    {
        "base_currency": "string",
        "target_currency": "string",
        "rate": RATE,
        "rate_date": "date",
    },
    key=("base_currency", "target_currency", "rate_date"),
)

INGESTION_LOG = Table(
    "raw_ingestion_log",
    {
        "source": "string",
        "file_path": "string",
        "status": "string",
        "records_count": "bigint",
        "error_message": "string",
        "ingested_at": "timestamp",
        "metadata": "string",
    },
)

WAREHOUSE_TABLES = (
    PRODUCTS,
    PRICES,
    PRICE_ARCHIVE,
    QUARANTINED_PRICES,
    PRICE_HISTORY,
    CURRENCY_RATES,
    INGESTION_LOG,
)
