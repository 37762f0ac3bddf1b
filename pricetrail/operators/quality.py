"""Data quality checks: constraint violations, duplicate observations and price outliers."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.money import fits_money_type
from pricetrail.operators.categories import PRICE_ERROR_FACTOR
from pricetrail.operators.joins import Lookup
from pricetrail.operators.quantiles import price_quantiles
from pricetrail.tables import (
    CURRENCY_RATES,
    LISTING_KEY,
    OBSERVATION_KEY,
    PRICE_HISTORY,
)

# Maximum string lengths, in code points, for the columns of a relational warehouse.
MAX_LENGTHS = {
    "name": 512,
    "external_id": 128,
    "category": 128,
    "brand": 128,
    "source": 64,
    "currency": 8,
}


def audit_constraints(
    offers: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    history: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Count rows `checked` and `violations` for each not-null, length, range, unique and foreign-key rule."""
    price = F.col("price")
    field_rules = {
        **{
            f"{name}_null": F.col(name).isNull() for name in ("name", "source", "price")
        },
        **{
            f"{name}_length": F.length(name) > limit
            for name, limit in MAX_LENGTHS.items()
        },
        "price_range": price.isNotNull() & ~fits_money_type(price),
    }
    has_key = F.col("external_id").isNotNull() & F.col("source").isNotNull()
    reports = [
        _aggregate_violations(
            offers.withColumn("rows", F.lit(1)),
            {name: F.when(rule, 1) for name, rule in field_rules.items()},
        ),
        _aggregate_violations(
            _count_rows_by_key(products, LISTING_KEY),
            {"listing_unique": F.when(has_key, F.col("repeated"))},
        ),
        _aggregate_violations(
            _count_rows_by_key(rates, CURRENCY_RATES.key),
            {"rate_unique": F.col("repeated")},
        ),
        _audit_product_rows(
            prices, OBSERVATION_KEY, products, "observation_unique", "price_orphan"
        ),
        _audit_product_rows(
            history, PRICE_HISTORY.key, products, "history_unique", "history_orphan"
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def deduplicate_observations(prices: DataFrame) -> DataFrame:
    """Keep the last loaded row per observation, with a count of duplicates `removed` and a `conflicting` flag."""
    other_cols = [
        name for name in prices.columns if name not in (*OBSERVATION_KEY, "price_id")
    ]
    has_conflict = (F.min("price") != F.max("price")) | (
        F.min("availability") != F.max("availability")
    )
    deduplicated = prices.groupBy(*OBSERVATION_KEY).agg(
        F.max(F.struct("price_id", *other_cols)).alias("kept"),
        (F.count("*") - 1).alias("removed"),
        has_conflict.alias("conflicting"),
    )
    return deduplicated.select(*OBSERVATION_KEY, "kept.*", "removed", "conflicting")


def price_outliers(prices: DataFrame, factor: int = PRICE_ERROR_FACTOR) -> DataFrame:
    """Return observations whose price is non-positive or differs from the product median by `factor` or more."""
    outliers = with_outlier_reason(prices, factor).dropna(subset="reason")
    return outliers.select(
        "price_id", "product_id", "price_rub", "median_price", "reason"
    )


def with_outlier_reason(
    prices: DataFrame, factor: int = PRICE_ERROR_FACTOR
) -> DataFrame:
    """Add the product's `median_price` and an outlier `reason`, which is null for non-outliers."""
    price = F.col("price_rub")
    median = F.col("median_price")
    counts = prices.filter(price > 0).groupBy("product_id", "price_rub").count()
    medians = Lookup.of(
        price_quantiles(counts, ["product_id"], {"median_price": 50}).drop(
            "observations"
        )
    )
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price >= median * factor, "too_high")
        .when(price * factor <= median, "too_low")
    )
    return medians.join_to(prices, ["product_id"], "price_id", "left").withColumn(
        "reason", reason
    )


def quarantine_summary(validated: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row counts and shares by origin, `collector` and `reject_reason`. A null reason means accepted."""
    tagged = (
        df.select(F.lit(name).alias("origin"), "collector", "reject_reason")
        for name, df in validated.items()
    )
    grouped = reduce(DataFrame.union, tagged).groupBy(
        "origin", "collector", "reject_reason"
    )
    collector_total = F.sum("records").over(Window.partitionBy("origin", "collector"))
    return grouped.agg(F.count("*").alias("records")).withColumn(
        "share", F.col("records") / collector_total
    )


def _count_rows_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count `rows` per `key`. `repeated` holds the same count for duplicate keys and is null otherwise."""
    row_count = F.count("*")
    return df.groupBy(*key).agg(
        row_count.alias("rows"), F.when(row_count > 1, row_count).alias("repeated")
    )


def _audit_product_rows(
    df: DataFrame,
    key: Sequence[str],
    products: DataFrame,
    unique_rule: str,
    orphan_rule: str,
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("rows", "repeated")]
    product_counts = _count_rows_by_key(df, key).groupBy("product_id").agg(*sums)
    joined = product_counts.join(
        products.select("product_id", F.lit(True).alias("known")), "product_id", "left"
    )
    orphan_count = F.when(F.col("known").isNull(), F.col("rows"))
    return _aggregate_violations(
        joined, {unique_rule: F.col("repeated"), orphan_rule: orphan_count}
    )


def _aggregate_violations(
    counts: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Sum the `rows` column and each rule's `violations` in a single pass, returning one row per rule."""
    metrics = {"checked": F.col("rows"), **violations}
    totals = counts.agg(
        *(
            F.coalesce(F.sum(metric), F.lit(0)).alias(name)
            for name, metric in metrics.items()
        )
    )
    return totals.unpivot(
        "checked", list(violations), "rule_name", "violations"
    ).select("rule_name", "checked", "violations")
