"""The load stage: upsert products, then append new observations.

Products are always written first, so a failure never leaves orphaned observations.
Observations are keyed by product and timestamp, so rerunning a load adds no duplicates.

Offers are compared with their product's two latest stored observations. The prices table
and its archive are read only for days with offers that are older than both.
"""

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.times import to_utc_date
from pricetrail.operators.catalog import (
    compare_with_latest,
    compare_with_quarantined,
    compare_with_stored,
    merge_products,
    build_new_observations,
    semi_join_on_product,
    resolve_product_ids,
    with_latest_timestamps,
)
from pricetrail.operators.grouping import keep_last
from pricetrail.operators.joins import Lookup
from pricetrail.operators.offers import (
    filter_accepted,
    validate_offers,
    filter_rejected,
)
from pricetrail.plans.analytics import (
    get_latest_prices_table,
    read_observations_for_days,
    refresh_latest_prices,
)
from pricetrail.plans.screening import REJECTED_OFFERS, quarantine
from pricetrail.plans.staging import STAGING, prepare_for_load
from pricetrail.session import checkpoint_rows, checkpoint_with_metric, run_concurrently
from pricetrail.sources.warehouse import Warehouse
from pricetrail.tables import (
    LISTING_KEY,
    OBSERVATION_KEY,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
    QUARANTINED_PRICES,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadPlan:
    """The `offers` to load, with product_id, new_product, unseen and outdated computed from the pre-load state.

    `appended` counts new observations. Their ids exceed `last_price_id`, and new product ids exceed
    `last_product_id`. `late_offers` counts unresolved late-arriving offers, and `late_days` lists their dates.
    """

    offers: DataFrame
    last_price_id: int
    last_product_id: int
    late_days: tuple[date, ...]
    late_offers: int
    appended: int = 0


def plan_load(
    warehouse: Warehouse,
    offers: DataFrame,
    run_at: datetime,
    one_per_listing: bool = True,
) -> LoadPlan:
    """Compute the changes from loading `offers` without applying them. Missing timestamps default to `run_at`.

    For offers older than their product's two latest observations, `unseen` is deferred to `resolve_late_offers`.
    """
    offers = offers.withColumn(
        "collected_at", F.coalesce("collected_at", F.lit(run_at))
    )
    latest_observations, max_product_id = run_concurrently(
        warehouse.spark,
        lambda: refresh_latest_prices(warehouse, few_changes=not one_per_listing),
        lambda: _get_max_product_id(warehouse),
    )
    max_ids = warehouse.facts(get_latest_prices_table(warehouse))
    # Avoid reusing a deleted product's id, which would attach its rows to a new product.
    last_product_id = max(max_product_id, max_ids["product_id"])

    products = warehouse.read(PRODUCTS)
    if one_per_listing:
        resolved = with_latest_timestamps(
            resolve_product_ids(offers, products, last_product_id), latest_observations
        )
    else:
        listings = Lookup.of(offers.select(*LISTING_KEY).distinct())
        product_ids = checkpoint_rows(
            resolve_product_ids(
                listings.table,
                listings.thin_out(products, LISTING_KEY),
                last_product_id,
            )
        )
        listing_lookup = Lookup.of(
            with_latest_timestamps(
                product_ids, semi_join_on_product(latest_observations, product_ids)
            )
        )
        resolved = listing_lookup.join_to(offers, LISTING_KEY, "collected_at")
    is_late = F.col("unseen").isNull()
    late_metrics = F.struct(
        F.collect_set(F.when(is_late, to_utc_date("collected_at").cast("string"))),
        F.count_if(is_late),
    )
    flagged_offers = compare_with_latest(resolved)
    if warehouse.has(QUARANTINED_PRICES):
        flagged_offers = compare_with_quarantined(
            flagged_offers, warehouse.read(QUARANTINED_PRICES)
        )
    flagged_offers, (late_days, late_count) = checkpoint_with_metric(
        flagged_offers, late_metrics
    )
    return LoadPlan(
        flagged_offers,
        max_ids["price_id"],
        last_product_id,
        tuple(map(date.fromisoformat, late_days)),
        late_count,
    )


def resolve_late_offers(warehouse: Warehouse, plan: LoadPlan) -> LoadPlan:
    """Resolve null `unseen` flags by comparing late-arriving offers with the observations stored for their days."""
    if not plan.late_offers:
        return plan
    late_offers = plan.offers.filter(F.col("unseen").isNull())
    late_keys = Lookup(
        late_offers.select(*OBSERVATION_KEY),
        size_in_bytes=16 * len(OBSERVATION_KEY) * plan.late_offers,
    )
    stored = late_keys.thin_out(
        read_observations_for_days(warehouse, plan.late_days), OBSERVATION_KEY
    )
    resolved = plan.offers.dropna(subset="unseen").unionByName(
        checkpoint_rows(compare_with_stored(late_offers, stored))
    )
    return replace(plan, offers=resolved, late_days=(), late_offers=0)


def upsert_products(
    warehouse: Warehouse, plan: LoadPlan, run_at: datetime
) -> DataFrame:
    """Merge the offers in `plan` into the products table and return all products with their `outcome`."""
    merged = merge_products(warehouse.read(PRODUCTS), plan.offers, run_at)
    warehouse.replace(PRODUCTS, merged)
    warehouse.annotate(PRODUCTS, last_product_id=plan.last_product_id)
    return merged


def load_staging(warehouse: Warehouse, run_at: datetime) -> LoadPlan:
    """Load the staging table: upsert the product for each staged listing and append new prices."""
    plan = plan_load(warehouse, warehouse.read(STAGING), run_at)
    resolved_plan, _ = run_concurrently(
        warehouse.spark,
        lambda: resolve_late_offers(warehouse, plan),
        lambda: upsert_products(warehouse, plan, run_at),
    )
    return _append_observations(warehouse, resolved_plan)


def load_observations(
    warehouse: Warehouse, offers: DataFrame, run_at: datetime
) -> LoadPlan:
    """Load accepted offers of any age, unique by listing and timestamp. Only products with new offers are written."""
    prepared = checkpoint_rows(prepare_for_load(warehouse, offers, run_at))
    plan = resolve_late_offers(
        warehouse, plan_load(warehouse, prepared, run_at, one_per_listing=False)
    )
    new_offers = plan.offers.filter("unseen")
    warehouse.patch(
        PRODUCTS,
        merge_products(
            semi_join_on_product(warehouse.read(PRODUCTS), new_offers),
            new_offers,
            run_at,
        ),
    )
    warehouse.annotate(PRODUCTS, last_product_id=plan.last_product_id)
    return _append_observations(warehouse, plan)


def backfill_prices(
    warehouse: Warehouse, offers: DataFrame, run_at: datetime
) -> LoadPlan:
    """Load all collected offers missing from the warehouse, quarantining those that are invalid or lack a timestamp."""
    validated = validate_offers(offers.drop("collector"), require_time=True)
    quarantine(
        warehouse, REJECTED_OFFERS, filter_rejected(validated).distinct(), run_at
    )
    deduplicated = keep_last(
        filter_accepted(validated).drop("url"),
        [*LISTING_KEY, "collected_at"],
        ["offer_id"],
    )
    return load_observations(warehouse, deduplicated, run_at)


def _append_observations(warehouse: Warehouse, plan: LoadPlan) -> LoadPlan:
    appended_count = warehouse.append(
        PRICES, build_new_observations(plan.offers, plan.last_price_id)
    )
    logger.info("Appended %d observations", appended_count)
    return replace(plan, appended=appended_count)


def _get_max_product_id(warehouse: Warehouse) -> int:
    """Return the maximum `product_id` across products and history. The history only needs scanning after an import."""
    recorded_max_id = warehouse.facts(PRODUCTS).get("last_product_id")
    product_ids = warehouse.read(PRODUCTS).select("product_id")
    if recorded_max_id is None:
        product_ids = product_ids.union(
            warehouse.read(PRICE_HISTORY).select("product_id")
        )
    return max(
        recorded_max_id or 0,
        0,
        *(row.product_id for row in product_ids.orderBy(F.desc("product_id")).take(1))
    )
