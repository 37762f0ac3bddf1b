"""Ad hoc maintenance jobs that rewrite entire warehouse tables."""

from functools import partial

from pyspark.sql import Column, DataFrame

from pricetrail.operators.joins import Lookup
from pricetrail.operators.quality import deduplicate_observations
from pricetrail.session import checkpoint_rows, run_concurrently
from pricetrail.sources.warehouse import Warehouse
from pricetrail.tables import (
    PRICE_ARCHIVE,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
    QUARANTINED_PRICES,
    Table,
)


def delete_products(warehouse: Warehouse, condition: Column) -> dict[str, int]:
    """Delete products matching `condition` with their observations and history. Returns deleted row counts per table.

    Products are deleted last, so a failure leaves no orphaned rows and the job can safely be rerun.
    """
    ids_to_delete = Lookup.of(
        warehouse.read(PRODUCTS).filter(condition).select("product_id")
    )

    def delete_from(table: Table) -> tuple[str, int]:
        rows = warehouse.read(table)
        retained_rows = ids_to_delete.join_to(
            rows, ["product_id"], spread_by=table.key[-1], how="left_anti"
        )
        return table.name, rows.count() - warehouse.replace(table, retained_rows)

    dependent_tables = [
        PRICES,
        PRICE_HISTORY,
        *filter(warehouse.has, [PRICE_ARCHIVE, QUARANTINED_PRICES]),
    ]
    deleted_counts = run_concurrently(
        warehouse.spark, *(partial(delete_from, table) for table in dependent_tables)
    )
    return dict([*deleted_counts, delete_from(PRODUCTS)])


def remove_duplicate_observations(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the prices table by product and timestamp. Returns the output of `deduplicate_observations`."""
    deduplicated = checkpoint_rows(deduplicate_observations(warehouse.read(PRICES)))
    warehouse.replace(PRICES, deduplicated)
    return deduplicated
