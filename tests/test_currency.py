"""Tests for exchange rate responses, stored rates and conversion to roubles."""

from datetime import date

import pytest

from pricetrail.operators.currency import (
    get_rates_as_of,
    reprice_at_daily_rate,
    with_rouble_price,
)
from pricetrail.tables import CURRENCY_RATES, FX_RESPONSES, OFFERS, PRICES
from tests.builders import make_df, march, money, observation, offer, rate, response
from tests.compare import assert_same_rows

STORED_RATES = [
    rate("RUB", "USD", "0.0125"),
    rate("RUB", "EUR", 0),
    rate("RUB", "GBP", "0.01", date(2024, 2, 29)),
    rate("RUB", "USD", "0.5", date(2024, 3, 9)),
    rate("EUR", "USD", "1.25"),
    rate("EUR", "RUB", 100),
    rate("USD", "EUR", "0.8"),
]


@pytest.mark.parametrize(
    ("base", "converted"),
    [
        ("RUB", {"usd": 800}),
        ("EUR", {"usd": 800, "EUR": 1000}),
        ("USD", {}),
        ("JPY", {}),
    ],
)
def test_conversion_uses_only_latest_rate_snapshot(spark, base, converted):
    currencies = ["usd", "EUR", "GBP", " usd", "rub", None]
    offers_df = make_df(
        spark,
        OFFERS,
        [offer(1, None, price=10.0, currency=code) for code in currencies],
    )
    rates = get_rates_as_of(
        make_df(spark, CURRENCY_RATES, STORED_RATES), date(2024, 3, 5), base
    )
    statuses = {"rub": "rub", None: "rub"} | dict.fromkeys(converted, "converted")
    expected = [
        (code, money(converted.get(code, 10)), statuses.get(code, "no_rate"))
        for code in currencies
    ]
    assert_same_rows(
        with_rouble_price(offers_df, rates).select(
            "currency", "price_rub", "fx_status"
        ),
        expected,
    )


def test_repricing_ignores_future_rates(spark):
    rows = [observation(day, 1, 10, march(day), currency="usd") for day in (0, 8, 9)]
    rows += [
        observation(10, 1, 10, march(8), currency="EUR"),
        observation(11, 1, 10, march(8), currency="rub"),
    ]
    repriced_df = reprice_at_daily_rate(
        make_df(spark, PRICES, rows), make_df(spark, CURRENCY_RATES, STORED_RATES)
    )
    expected = [(0, None, None), (8, 800, 790), (9, 20, 10), (10, None, None)]
    assert_same_rows(
        repriced_df.select("price_id", "repriced_rub", "difference"), expected
    )
