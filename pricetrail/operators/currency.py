"""Select exchange rates and convert prices to roubles.

A rate is the number of target currency units per unit of the base currency. Conversion goes
through the base currency, so rouble-based and euro-based rates are handled the same way.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.money import convert_currency, to_money
from pricetrail.functions.times import run_start, to_utc_date
from pricetrail.operators.grouping import keep_last
from pricetrail.operators.joins import Lookup
from pricetrail.tables import MONEY_DIFFERENCE, ROUBLE

# The currencies whose rates are stored, and the base currencies for conversion in priority order.
TRACKED_CURRENCIES = ("USD", "EUR", "RUB")
PREFERRED_BASES = ("RUB", "EUR")


def currency_code() -> Column:
    """Return the upper-cased currency code used for rate lookups, defaulting to roubles if null."""
    return F.upper(F.coalesce("currency", F.lit(ROUBLE)))


def daily_rates(
    quotes: DataFrame, currencies: Sequence[str] = TRACKED_CURRENCIES
) -> DataFrame:
    """Return each day's latest rate per base and tracked currency, excluding base-to-base rates."""
    target = F.col("target_currency")
    tracked_quotes = quotes.filter(
        target.isin(list(currencies)) & (target != F.col("base_currency"))
    )
    return keep_last(
        tracked_quotes,
        ["base_currency", "target_currency", "rate_date"],
        ["fetched_at", "response_id"],
    )


def get_rates_as_of(
    currency_rates: DataFrame, as_of_date: date, base: str = ROUBLE
) -> DataFrame:
    """Build the conversion table from the latest `base` snapshot on or before `as_of_date`.

    Missing rates are not filled from older dates.
    """
    eligible_rates = currency_rates.filter(
        (F.col("base_currency") == base) & (F.col("rate_date") <= F.lit(as_of_date))
    )
    recency_rank = F.rank().over(
        Window.partitionBy("base_currency").orderBy(F.desc("rate_date"))
    )
    latest_rates = eligible_rates.withColumn("age", recency_rank).filter(
        F.col("age") == 1
    )
    return _build_conversion_table(latest_rates, "base_currency").drop("base_currency")


def with_rouble_price(
    offers: DataFrame, rates: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add `price_rub` and `fx_status` ('rub', 'converted' or 'no_rate') from a conversion table.

    A price without a usable rate passes through unconverted. `per` lists additional join keys.
    """
    joined = Lookup.of(rates).join_to(
        offers.withColumn("code", currency_code()), ["code", *per], "price", "left"
    )
    price = F.col("price")
    has_rate = F.col("rate").isNotNull()
    price_rub = F.when(
        has_rate, convert_currency(price, F.col("rate"), F.col("rouble_rate"))
    ).otherwise(to_money(price))
    status = (
        F.when(F.col("code") == ROUBLE, "rub")
        .when(has_rate, "converted")
        .otherwise("no_rate")
    )
    return joined.select(
        *offers.columns, price_rub.alias("price_rub"), status.alias("fx_status")
    )


def convert_at_run_rates(
    offers: DataFrame, quotes: DataFrame, bases: Sequence[str] = PREFERRED_BASES
) -> DataFrame:
    """Convert each offer using its run's latest rate response for the first available base in `bases`.

    Adds the `response_id` used and its base as `rate_basis`, or 'none' if the run has no such response.
    """
    preference = F.array_position(F.lit(list(reversed(bases))), F.col("base_currency"))
    responses = quotes.filter(preference > 0).select(
        run_start("fetched_at").alias("run_start"),
        preference.alias("preference"),
        "fetched_at",
        "response_id",
        F.col("base_currency").alias("rate_basis"),
    )
    preferred_responses = keep_last(
        responses, ["run_start"], ["preference", "fetched_at", "response_id"]
    )
    response_lookup = Lookup.of(
        preferred_responses.select("run_start", "response_id", "rate_basis")
    )
    joined = response_lookup.join_to(
        offers.withColumn("run_start", run_start("collected_at")),
        ["run_start"],
        "price",
        "left",
    )
    rates = _build_conversion_table(
        quotes.join(response_lookup.table, "response_id", "left_semi"), "response_id"
    )
    return with_rouble_price(
        joined.fillna({"rate_basis": "none"}), rates, per=["response_id"]
    )


def reprice_at_daily_rate(prices: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Reconvert each foreign-currency observation at the latest rouble-based rate on or before its date."""
    repriced = _convert_at_daily_rate(
        prices.filter(currency_code() != ROUBLE), currency_rates
    )
    difference = (
        (F.col("repriced_rub") - F.col("price_rub"))
        .cast(MONEY_DIFFERENCE)
        .alias("difference")
    )
    return repriced.select(
        "price_id",
        currency_code().alias("currency"),
        "rate_date",
        "repriced_rub",
        difference,
    )


def retry_failed_conversions(prices: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Reconvert observations whose `price_rub` is null or equals `price`, and flag changed rows as `repriced`.

    Observations with no rate on or before their date are left unchanged.
    """
    price = F.col("price")
    stored_rub = F.col("price_rub")
    converted_rub = F.when(currency_code() == ROUBLE, price).otherwise(
        F.col("repriced_rub")
    )
    price_rub = F.coalesce(
        F.when(stored_rub.isNull() | (stored_rub == price), converted_rub), stored_rub
    )
    updates = {"price_rub": price_rub, "repriced": ~price_rub.eqNullSafe(stored_rub)}
    return (
        _convert_at_daily_rate(prices, currency_rates)
        .withColumns(updates)
        .select(*prices.columns, "repriced")
    )


def _convert_at_daily_rate(prices: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Add `rate_date` and `repriced_rub`.

    The as-of lookup is done once per currency and day, so that observations need only an equi-join.
    """
    keyed_prices = prices.withColumns(
        {"code": currency_code(), "day": to_utc_date("collected_at")}
    )
    quotes = currency_rates.filter(
        (F.col("base_currency") == ROUBLE) & (F.col("rate") > 0)
    ).select(
        F.col("target_currency").alias("code"),
        F.col("rate_date").alias("day"),
        F.struct("rate_date", "rate").alias("quote"),
    )
    timeline = quotes.unionByName(
        keyed_prices.select("code", "day").distinct(), allowMissingColumns=True
    )
    forward_filled = timeline.withColumn(
        "valid", F.max("quote").over(Window.partitionBy("code").orderBy("day"))
    )
    as_of_rates = forward_filled.filter(F.col("quote").isNull()).select(
        "code", "day", "valid.*"
    )
    prices_with_rates = Lookup.of(as_of_rates).join_to(
        keyed_prices, ["code", "day"], "price_id", "left"
    )
    repriced_rub = convert_currency(F.col("price"), F.col("rate"), F.lit(1))
    return prices_with_rates.select(
        *prices.columns, "rate_date", repriced_rub.alias("repriced_rub")
    )


def _build_conversion_table(quotes: DataFrame, snapshot_col: str) -> DataFrame:
    """Return `rate` and `rouble_rate` per `snapshot_col` and foreign currency `code`, where both are non-zero."""
    base = F.col("base_currency")
    target = F.col("target_currency")
    rouble_rate = F.max(F.when(target == ROUBLE, F.col("rate"))).over(
        Window.partitionBy(snapshot_col)
    )
    # Roubles need no conversion, so reuse their row for the base currency, whose rate is 1.
    rates = quotes.filter(target != base).select(
        snapshot_col,
        F.when(target == ROUBLE, base).otherwise(target).alias("code"),
        F.when(target == ROUBLE, 1).otherwise(F.col("rate")).alias("rate"),
        F.when(base == ROUBLE, 1).otherwise(rouble_rate).alias("rouble_rate"),
    )
    return rates.filter((F.col("rate") != 0) & (F.col("rouble_rate") != 0))
