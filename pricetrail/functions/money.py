"""Exact decimal arithmetic for money. Results are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.tables import MONEY, PERCENT

_THOUSANDTH = Decimal("0.001")
_MONEY_OVERFLOW_BOUND = Decimal(10**11)
_ROUNDING_OVERFLOW_THRESHOLD = 9_999_999_999.995


def to_money(amount: Column) -> Column:
    """Round to two decimal places, returning null for NaN, infinity or overflow.

    Doubles are rounded from their shortest decimal representation, so 2.675 becomes 2.68.
    """
    return amount.try_cast(MONEY)


def fits_money_type(amount: Column) -> Column:
    """Check whether the double `amount` is non-null, finite and within the range of the `MONEY` type."""
    return amount.isNotNull() & (F.abs(amount) < _ROUNDING_OVERFLOW_THRESHOLD)


def convert_currency(amount: Column, from_rate: Column, to_rate: Column) -> Column:
    """Convert `amount` between two currencies whose rates are quoted against the same base.

    Decimal division would cause double rounding. Truncating to thousandths instead
    never moves a result across a half-cent boundary. Returns null on overflow.
    """
    scaled = amount.try_cast("decimal(28,18)") * to_rate
    thousandths = F.call_function("div", scaled, from_rate * F.lit(_THOUSANDTH))
    in_range = F.abs(scaled) < F.abs(from_rate) * F.lit(_MONEY_OVERFLOW_BOUND)
    return F.when(in_range, to_money(thousandths * F.lit(_THOUSANDTH)))


def money_per_item(total: Column, item_count: Column) -> Column:
    """Return `total / item_count` to two decimal places, or null if `item_count` is zero."""
    return F.try_divide(total, item_count).cast(MONEY)


def percent_change(old: Column, new: Column) -> Column:
    """Return the percent change from `old` to `new` to two decimal places, or null if `old` is zero."""
    return F.try_divide((new - old) * 100, old).cast(PERCENT)
