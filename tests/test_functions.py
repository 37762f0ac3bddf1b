"""Tests for the text, money, time and JSON column expressions."""

import json
import math
import random
import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetrail.functions.json_text import is_json_object, extract_string_field
from pricetrail.functions.money import (
    convert_currency,
    fits_money_type,
    money_per_item,
    percent_change,
    to_money,
)
from pricetrail.functions.text import (
    parse_digits,
    clean_label_or_null,
    parse_price_label,
    normalize_name,
    is_nonblank_after_normalization,
)
from pricetrail.functions.times import parse_iso_timestamp, run_start, to_utc_date
from tests.builders import evaluate, march, money

NAME_CHARACTERS = 'aZßẞİéЁёж新款𝐚²½7_-|$\\"&!🔥 \t\n\xa0\N{NARROW NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}'


@pytest.fixture(scope="module")
def value(spark):
    return F.col("value")


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def normalized_by_hand(name):
    result = " "
    for character in " ".join(name.lower().split()):
        if unicodedata.category(character)[0] in "LN" or character in "_- ":
            follows_cased = unicodedata.category(result[-1]) in ("Ll", "Lu", "Lt")
            result += character if follows_cased else character.title()
    return result[1:]


def test_normalizes_names(spark, value):
    cases = {
        "  usb-c   HUB 1TB ": "Usb-C Hub 1Tb",
        'Экран 24" 75HZ': "Экран 24 75Hz",
        "8GB/256GB": "8Gb256Gb",
        "чай & кофе": "Чай  Кофе",
        "ёрш !": "Ёрш ",
        "a_b": "A_B",
        "新款lamp м²x": "新款Lamp М²X",
        "???": "",
        None: None,
    }
    assert_expression_results(spark, normalize_name(value), cases)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(NAME_CHARACTERS, max_size=12), min_size=60, max_size=60))
def test_name_normalization_matches_reference_implementation(spark, value, names):
    results = evaluate(
        spark,
        F.struct(normalize_name(value), is_nonblank_after_normalization(value)),
        names,
    )
    expected = map(normalized_by_hand, names)
    assert [tuple(result.values()) for result in results] == [
        (name, bool(name.strip())) for name in expected
    ]


def test_blank_and_placeholder_labels_become_null(spark, value):
    cases = {
        "\tACME\xa0": "acme",
        " Unknown\n": None,
        "unknown brand": "unknown brand",
        " ": None,
        None: None,
    }
    assert_expression_results(spark, clean_label_or_null(value), cases)


def test_parses_price_labels_as_digits_and_decimal_amounts(spark, value):
    assert_expression_results(
        spark,
        parse_digits(value),
        {"2 490 ₽": 2490, "1 299,50 ₽": 129950, "n/a": 0, None: 0},
    )
    amounts = {
        "1\xa0299,50 ₽": "1299.50",
        "от 990 руб.": "990",
        "240 – 360 ₽": "240",
        "1,299": "1",
        "7,5": "7.5",
        "12345678901": None,
        "n/a": None,
    }
    assert_expression_results(
        spark,
        parse_price_label(value),
        {label: money(amount) for label, amount in amounts.items()},
    )
    assert_expression_results(
        spark,
        parse_price_label(value, "."),
        {"$12.34": money("12.34"), "12x34": money(12)},
    )


def test_rounds_doubles_using_decimal_representation(spark, value):
    cases = {
        2.675: "2.68",
        -2.675: "-2.68",
        0.004: "0",
        9999999999.994: "9999999999.99",
        9999999999.995: None,
    }
    cases |= {-9999999999.995: None, math.nan: None, math.inf: None, None: None}
    assert_expression_results(
        spark,
        to_money(value),
        {amount: money(rounded) for amount, rounded in cases.items()},
        "double",
    )
    assert_expression_results(
        spark,
        fits_money_type(value),
        {amount: rounded is not None for amount, rounded in cases.items()},
        "double",
    )


def test_currency_conversion_matches_exact_arithmetic(spark, value):
    rng = random.Random(1)
    rates = [
        Decimal(rng.randint(1, 10 ** rng.randint(1, 11))).scaleb(-8)
        for _ in range(2000)
    ]
    cases = [
        (round(rng.uniform(-1, 10 ** rng.randint(0, 9)), 3), rates.pop(), rates.pop())
        for _ in range(1000)
    ]
    cases += [
        (0.01, Decimal(2), Decimal(1)),
        (-0.01, Decimal(2), Decimal(1)),
        (9e9, Decimal("1e-8"), Decimal(10**9)),
    ]
    cases += [(0.01, Decimal("2000000.00000001"), Decimal(10**6))]

    def compute_expected(amount, from_rate, to_rate):
        exact = Fraction(str(amount)) * Fraction(to_rate) / Fraction(from_rate)
        cents = math.floor(abs(exact) * 100 + Fraction(1, 2))
        return (
            Decimal(cents if exact > 0 else -cents).scaleb(-2)
            if cents < 10**12
            else None
        )

    converted = convert_currency(value.amount, value.old, value.new)
    data_type = "struct<amount double, old decimal(18,8), new decimal(18,8)>"
    assert_expression_results(
        spark, converted, {case: compute_expected(*case) for case in cases}, data_type
    )


def test_means_and_percentages_are_rounded_once(spark, value):
    data_type = "struct<a decimal(12,2), b decimal(12,2)>"
    means = {
        (money("200.01"), 2): money("100.01"),
        (money("4999.99"), 1_000_000): money(0),
        (None, 0): None,
    }
    assert_expression_results(
        spark, money_per_item(value.a, value.b.cast("bigint")), means, data_type
    )
    changes = {(200, 170): money(-15), (800, 799): money("-0.13"), (0, 50): None}
    changes[money("0.01"), money("9999999999.99")] = money("99999999999800")
    assert_expression_results(
        spark, percent_change(value.a, value.b), changes, data_type
    )


def test_dates_and_run_starts_use_utc(spark, value):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    assert_expression_results(
        spark,
        to_utc_date(value),
        {march(2): date(2024, 3, 2), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    assert_expression_results(
        spark,
        run_start(value),
        {march(2, 6): march(2, 6), march(2, 5.999): march(2), None: None},
        "timestamp",
    )


def test_parses_iso_timestamps_as_instants(spark, value):
    cases = {
        "2024-03-02T06:00:00.000123+00:00": march(2, 6).replace(microsecond=123),
        "2024-03-02T09:00:00+03:00": march(2, 6),
        "2024-03-02T01:00-0500": march(2, 6),
        "2024-03-02 06:00:00": march(2, 6),
        "20240302T060000Z": march(2, 6),
        "2024-03-02": march(2),
    }
    assert_expression_results(
        spark,
        parse_iso_timestamp(value),
        cases | dict.fromkeys(["2024-02-30T00:00:00Z", "2024", "now", "", None]),
    )


def test_is_json_object_requires_single_complete_object(spark, value):
    # The invalid documents are synthetic test data.
    valid_docs = ["{}", ' \n{"a": [NaN, -Infinity]}\n', '{"complete": false}']
    invalid_docs = [
        '{"a": 1',
        '{"a": {"b": 1}',
        '{"a": 1}}',
        '{"a": 1} x',
        "{}{}",
        '{"a": [1,]}',
        "{'a': 1}",
        "[{}]",
        "",
        None,
    ]
    invalid_docs += ['{}, "b": 2', '{}, "complete": true}']
    assert_expression_results(
        spark,
        is_json_object(value),
        dict.fromkeys(valid_docs, True) | dict.fromkeys(invalid_docs, False),
    )


def test_string_field_extraction_is_consistent_across_code_paths(spark, value):
    # The invalid payloads are synthetic test data.
    cases = {
        '{"file": "a/b.json"}': "a/b.json",
        '{"file":"a","name":null}': "a",
        '{"file": "a", "file": "b"}': "b",
        json.dumps({"other": 1, "file": 'ёж "1"'}, indent=2): 'ёж "1"',
    }
    invalid_payloads = [
        '{"file": null}',
        '{"file": 7}',
        '{"file": ["a"]}',
        '{"x": {"file": "a"}}',
        '{"file": "a"',
        "[]",
        None,
    ]
    assert_expression_results(
        spark,
        extract_string_field(value, "file"),
        cases | dict.fromkeys(invalid_payloads, ""),
    )
