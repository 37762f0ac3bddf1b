"""Defaults shared by the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from pricetrail.session import new_scratch_path
from pricetrail.sources.warehouse import Warehouse

# A fixed reference time keeps query results reproducible.
NOW = datetime(2024, 3, 31, 23, tzinfo=UTC)
TODAY = NOW.date()
MONTH_START = TODAY.replace(day=1)

# Default shop and category filters for reports.
MAIN_SHOP = "shop_alder"
MAIN_CATEGORY = "Посуда"


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in the shared directory, seeded with the tables in `data_dir` without copying them."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), seed=data_dir)
