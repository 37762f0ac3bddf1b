"""Exchange rate and currency conversion queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.money import fits_money_type
from pricetrail.operators import currency
from pricetrail.queries.defaults import TODAY, create_scratch_warehouse
from pricetrail.sources.warehouse import read_table, read_tables
from pricetrail.tables import CURRENCY_RATES, FX_RESPONSES, OFFERS, PRICES, ROUBLE


def convert_currency(
    spark: SparkSession, data_dir: str, base: str = ROUBLE
) -> DataFrame:
    """Convert offer prices to roubles at the latest stored rates and report each offer's conversion status."""
    offers, stored_rates = read_tables(spark, data_dir, OFFERS, CURRENCY_RATES)
    converted = currency.with_rouble_price(
        _get_distinct_priced_offers(offers),
        currency.get_rates_as_of(stored_rates, TODAY, base),
    )
    return converted.select(
        "offer_id", currency.currency_code().alias("currency"), "price_rub", "fx_status"
    )


def convert_cross_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert offer prices to roubles using EUR cross rates."""
    return convert_currency(spark, data_dir, base="EUR")


def reprice_at_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconvert stored foreign-currency prices at their observation date's rate to detect conversion errors."""
    return currency.reprice_at_daily_rate(
        *read_tables(spark, data_dir, PRICES, CURRENCY_RATES)
    )


def _get_distinct_priced_offers(offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated offers whose price fits the money type."""
    return (
        offers.filter(fits_money_type(F.col("price")))
        .select("offer_id", "price", "currency", *extra_columns)
        .distinct()
    )
