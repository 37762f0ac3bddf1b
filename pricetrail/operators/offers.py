"""Conform offers from any source to a common schema, validate them, and prepare them for loading."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.functions.money import fits_money_type
from pricetrail.functions.text import is_missing, normalize_name
from pricetrail.functions.times import RUN_SECONDS, period_number, run_start
from pricetrail.operators.currency import with_rouble_price
from pricetrail.operators.grouping import keep_last
from pricetrail.tables import LISTING_KEY, OFFER_FIELDS, ROUBLE

_DEFAULTS = {"currency": ROUBLE, "availability": True}


def conform_offers(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Conform `df` to the offer schema, keeping `passthrough_cols` as the leading columns.

    Currency defaults to roubles and availability defaults to true.
    """

    def conform_field(name: str, dtype: str) -> Column:
        value = (
            F.col(name).try_cast(dtype)
            if name in df.columns
            else F.lit(None).cast(dtype)
        )
        return (
            F.coalesce(value, F.lit(_DEFAULTS[name])) if name in _DEFAULTS else value
        ).alias(name)

    return df.select(
        *passthrough_cols,
        *(conform_field(name, dtype) for name, dtype in OFFER_FIELDS.items())
    )


def union_offers(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the offers from all `sources`, keeping duplicates and adding the source name as `origin`."""
    tagged = (
        conform_offers(df.withColumn("origin", F.lit(name)), "origin")
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def validate_offers(offers: DataFrame, require_time: bool = False) -> DataFrame:
    """Fill defaults and add `reject_reason`: the first failed validation rule, or null for a valid offer."""
    reason = (
        F.when(is_missing(F.col("external_id")), "no_id")
        .when(is_missing(F.col("name")), "no_name")
        .when(is_missing(F.col("source")), "no_source")
        .when(~fits_money_type(F.col("price")), "bad_price")
    )
    if require_time:
        reason = reason.when(F.col("collected_at").isNull(), "no_time")
    passthrough_cols = [name for name in offers.columns if name not in OFFER_FIELDS]
    return conform_offers(offers, *passthrough_cols).withColumn("reject_reason", reason)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the validated rows that have no `reject_reason`."""
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the validated rows that have a `reject_reason`."""
    return validated.filter(F.col("reject_reason").isNotNull())


def get_latest_offers(
    offers: DataFrame, tiebreakers: Sequence[str] = ("offer_id",)
) -> DataFrame:
    """Return the latest offer per listing. Null timestamps sort oldest; ties go to the highest `tiebreakers`."""
    return keep_last(offers, LISTING_KEY, ["collected_at", *tiebreakers])


def enrich_offers(offers: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the derived columns stored in the warehouse: `price_rub` and `name_normalized`."""
    return with_rouble_price(offers, rates).withColumn(
        "name_normalized", normalize_name("name")
    )


def build_fallback_offers(batches: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """Build the fallback offers for `batches` (collector, collected_at), flagged with `is_fallback`."""
    fallback_offers = batches.join(
        fallbacks.withColumn("collector", F.col("source")), "collector"
    )
    return conform_offers(fallback_offers, "collector", "collected_at").withColumn(
        "is_fallback", F.lit(True)
    )


def fill_runs_with_fallbacks(offers: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """Return all offers with their `run_start`, plus fallback offers for each shop missing from an observed run."""
    received = offers.select(
        "collector", period_number("collected_at", RUN_SECONDS).alias("run")
    ).distinct()
    fallback_shops = fallbacks.agg(F.collect_set("source")).scalar()
    expected = (
        received.select("run").dropna().distinct().withColumn("shops", fallback_shops)
    )
    missing = expected.select("run", F.explode("shops").alias("collector")).join(
        received, ["collector", "run"], "left_anti"
    )
    batches = missing.select(
        "collector",
        F.timestamp_seconds(F.col("run") * RUN_SECONDS).alias("collected_at"),
    )
    collected_offers = offers.withColumn("is_fallback", F.lit(False))
    all_offers = collected_offers.unionByName(
        build_fallback_offers(batches, fallbacks), allowMissingColumns=True
    )
    return all_offers.withColumn("run_start", run_start("collected_at"))
