"""Repair the stored observations in one job, and update the history and marts to match.

The prices table is overwritten only after the quarantine and the history are written, so a rerun
after a failure detects the same issues. Detection excludes the raw payloads, which make up most
of the table's size and are only shuffled for writing.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.currency import retry_failed_conversions
from pricetrail.operators.history import daily_history, with_history_date
from pricetrail.operators.joins import Lookup
from pricetrail.operators.quality import with_outlier_reason, deduplicate_observations
from pricetrail.plans.analytics import build_marts
from pricetrail.session import materialize, materialize_with_metric, run_concurrently
from pricetrail.sources.warehouse import COMPRESSION, Warehouse
from pricetrail.tables import (
    CURRENCY_RATES,
    OBSERVATION_KEY,
    PRICE_ARCHIVE,
    PRICE_HISTORY,
    PRICES,
    QUARANTINED_PRICES,
)

logger = logging.getLogger(__name__)

_PRODUCT_DAY_KEY = list(PRICE_HISTORY.key)


def repair_warehouse(warehouse: Warehouse) -> DataFrame:
    """Deduplicate observations, retry failed currency conversions, then quarantine outliers from scraping errors.

    Returns one row per product and observed day, with `repeats`, `repriced` and `quarantined`
    counts. If all observations for a product-day are removed, its history row is deleted. Archived
    observations are unchanged and still contribute to the history.
    """
    prices = warehouse.read(PRICES)
    is_valid = F.col("reason").isNull()
    repair_results = _compute_repairs(
        prices.drop("raw_payload"), warehouse.read(CURRENCY_RATES)
    )
    new_outliers = _get_outlier_rows(prices, repair_results).join(
        warehouse.read(QUARANTINED_PRICES), "price_id", "left_anti"
    )

    def rebuild_history() -> DataFrame:
        summary, days = _summarize_daily_repairs(repair_results)
        archived = warehouse.read_days(PRICE_ARCHIVE, days).join(
            repair_results, "price_id", "left_anti"
        )
        matching_archived = PRICES.conform(
            with_history_date(archived).join(summary, _PRODUCT_DAY_KEY, "left_semi")
        )
        unaffected_history = warehouse.read(PRICE_HISTORY).join(
            summary, _PRODUCT_DAY_KEY, "left_anti"
        )
        observations = repair_results.filter(is_valid).unionByName(
            matching_archived, allowMissingColumns=True
        )
        warehouse.replace(
            PRICE_HISTORY, unaffected_history.unionByName(daily_history(observations))
        )
        return summary

    summary, quarantined_count = run_concurrently(
        warehouse.spark,
        rebuild_history,
        lambda: warehouse.append(QUARANTINED_PRICES, new_outliers),
    )
    retained_count = warehouse.replace(
        PRICES, _apply_repairs(prices, repair_results).filter(is_valid), by_day=True
    )
    logger.info(
        "Kept %d observations and quarantined %d", retained_count, quarantined_count
    )
    build_marts(warehouse)
    return summary


def _compute_repairs(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per observation with its deduplication, conversion and outlier detection results.

    Results are materialized range-partitioned by product and timestamp. This compresses well, allows
    partial aggregation before later shuffles, and still spreads a hot product across many tasks.
    """
    deduplicated = deduplicate_observations(
        prices.repartitionByRange(*OBSERVATION_KEY)
    ).drop("conflicting")
    converted = retry_failed_conversions(
        materialize(deduplicated, "unrepeated", compression=COMPRESSION), rates
    )
    return materialize(
        with_outlier_reason(converted.drop("price", "currency")),
        "judged",
        compression=COMPRESSION,
    )


def _apply_repairs(prices: DataFrame, repair_results: DataFrame) -> DataFrame:
    """Return each observation's last loaded row with its repaired price, plus `median_price` and `reason` for outliers.

    Rows and corrections are unioned and range-partitioned by time for writing. A join would scatter days across partitions.
    """
    key_columns = ("collected_at", "product_id")
    correction = F.struct("price_rub", "median_price", "reason")
    value_columns = [
        name for name in PRICES.columns if name not in (*key_columns, "price_id")
    ]
    rows = prices.select(
        *key_columns, F.struct("price_id", *value_columns).alias("row")
    )
    corrections = repair_results.filter(
        F.col("repriced") | F.col("reason").isNotNull()
    ).select(*key_columns, correction.alias("verdict"))
    combined = rows.unionByName(
        corrections, allowMissingColumns=True
    ).repartitionByRange(*key_columns)
    merged = combined.groupBy(*key_columns).agg(
        F.max("row").alias("row"), F.max("verdict").alias("verdict")
    )
    flattened = merged.select(
        *key_columns, "row.*", "verdict", "verdict.median_price", "verdict.reason"
    )
    return flattened.withColumn(
        "price_rub", F.coalesce("verdict.price_rub", "price_rub")
    ).drop("verdict")


def _get_outlier_rows(prices: DataFrame, repair_results: DataFrame) -> DataFrame:
    """Return the full rows of observations flagged as outliers in `repair_results`."""
    outliers = repair_results.dropna(subset="reason")
    key_hash = F.xxhash64(*OBSERVATION_KEY).alias("key_hash")
    candidates = Lookup.of(outliers.select(key_hash)).thin_out(
        prices.select("*", key_hash), ["key_hash"]
    )
    return _apply_repairs(candidates, outliers).dropna(subset="reason")


def _summarize_daily_repairs(repair_results: DataFrame) -> tuple[DataFrame, list[date]]:
    """Materialize repair counts per product and day, and return them with the dates they cover."""
    by_product_day = with_history_date(repair_results).groupBy(*_PRODUCT_DAY_KEY)
    summary = by_product_day.agg(
        F.sum("removed").alias("repeats"),
        F.count_if("repriced").alias("repriced"),
        F.count("reason").alias("quarantined"),
    )
    days_metric = F.collect_set(F.col("history_date").cast("string"))
    summary, days = materialize_with_metric(
        summary.sortWithinPartitions(*_PRODUCT_DAY_KEY),
        "repairs",
        days_metric,
        compression=COMPRESSION,
    )
    return summary, [date.fromisoformat(day) for day in days]
