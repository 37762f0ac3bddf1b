"""Tests for reports, using a small warehouse with hand-computed expected results."""

import math

import pytest

from pricetrail.operators import (
    categories,
    current,
    facets,
    history,
    movers,
    quality,
    timelines,
)
from pricetrail.plans.dashboard import publish_dashboard
from pricetrail.tables import CURRENCY_RATES, OFFERS, PRICE_HISTORY, PRICES, PRODUCTS
from tests.builders import (
    make_df,
    history_row,
    march,
    money,
    observation,
    offer,
    product,
    rate,
)
from tests.compare import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def products(spark):
    rows = [
        product(1, "Kettle", category="Home", brand="Acme"),
        product(2, "Lamp", category=" home ", brand="Acme"),
        product(3, "Kettle", category="Home", brand="Acme", source="shop_b"),
        product(4, "Cable", category="Tech", brand="", source="shop_b"),
        product(5, "Plug", category="Tech", source="shop_b"),
    ]
    return make_df(spark, PRODUCTS, rows)


@pytest.fixture(scope="module")
def prices(spark):
    rows = [
        observation(1, 1, "100.00", march(1)),
        observation(2, 1, "100.01", march(1, 6), availability=False),
        observation(3, 1, "110.01", march(2)),
        observation(4, 1, "130.01", march(4)),
        observation(5, 2, 200, march(1), availability=False),
        observation(6, 2, 170, march(1, 6), availability=False),
        observation(7, 3, 0, march(1)),
        observation(8, 3, 50, march(2)),
        observation(9, 4, None, march(1), price=money(9), currency="usd"),
    ]
    return make_df(spark, PRICES, rows)


def test_leaders_are_ordered_by_signed_change_with_nulls_last(products, prices):
    leaders = movers.price_change_leaders(products, prices).select(
        "place", "product_id", "price_delta", "change_pct"
    )
    assert collect_tuples(leaders) == [
        (1, 1, 20, money("18.18")),
        (2, 2, -30, -15),
        (3, 3, 50, None),
    ]
    assert (
        movers.price_change_leaders(products, prices, 1, "fall").first().product_id == 2
    )
    assert (
        movers.price_change_leaders(products, prices, 1, "absolute").first().product_id
        == 1
    )


def test_alert_threshold_is_inclusive_and_limit_prioritizes_increases(products, prices):
    increase_message = (
        "Цена выросла на 18.2%\nKettle (shop_a)\nБыло: 110.01 ₽ → Сейчас: 130.01 ₽"
    )
    decrease_message = (
        "Цена упала на 15.0%\nLamp (shop_a)\nБыло: 200.00 ₽ → Сейчас: 170.00 ₽"
    )
    assert_same_rows(
        movers.price_alerts(products, prices, limit=None).select("message"),
        [(increase_message,), (decrease_message,)],
    )
    assert_same_rows(
        movers.price_alerts(products, prices, limit=1).select("message"),
        [(increase_message,)],
    )
    assert_same_rows(
        movers.price_alerts(products, prices, threshold=15.01).select("message"),
        [(increase_message,)],
    )


def test_price_changes_break_ties_by_load_order_and_do_not_forward_fill_nulls(spark):
    rows = [
        observation(9, 1, 5, march(1)),
        observation(1, 1, 10, march(2)),
        observation(2, 1, 20, march(2)),
    ]
    rows += [
        observation(3, 2, 5, march(1)),
        observation(4, 2, None, march(2)),
        observation(5, 2, 20, march(3)),
    ]
    assert_same_rows(
        movers.get_latest_price_changes(make_df(spark, PRICES, rows)),
        [(1, march(2), 20, 10, 10, 100)],
    )


def test_current_prices_sort_latest_first_and_all_facet_filters_apply(products, prices):
    latest_prices = current.current_prices(products, prices).select(
        "product_id", "price_rub"
    )
    assert collect_tuples(latest_prices) == [
        (1, money("130.01")),
        (3, 50),
        (2, 170),
        (4, None),
    ]
    assert_same_rows(
        facets.filter_by_facets(products, "shop_a", category="Home").select(
            "product_id"
        ),
        [(1,)],
    )
    assert_same_rows(
        facets.filter_by_facets(products, brand="").select("product_id"), [(4,)]
    )


def test_listing_is_stale_after_more_than_seven_days(products, prices):
    stale_listings = current.find_stale_listings(
        products, prices, now=march(8, 6)
    ).select("product_id", "days_silent")
    assert_same_rows(stale_listings, [(4, 7), (5, None)])


def test_facets_are_sorted_with_nulls_last(products):
    assert collect_tuples(facets.distinct_facets(products))[2:] == [
        ("shop_b", "", "Tech"),
        ("shop_b", "Acme", "Home"),
        ("shop_b", None, "Tech"),
    ]
    brands = facets.facet_values(products).filter("facet = 'brand'")
    assert_same_rows(brands, [("brand", "", 1), ("brand", "Acme", 2)])


def test_category_averages_use_raw_labels_and_mart_uses_normalized_labels(
    products, prices
):
    assert collect_tuples(
        categories.category_avg_prices(products, prices, march(5))
    ) == [
        ("Tech", "shop_b", None, 1),
        (" home ", "shop_a", 185, 1),
        ("Home", "shop_a", money("110.01"), 1),
        ("Home", "shop_b", 25, 1),
    ]
    first_day = categories.daily_category_prices(products, prices).filter(
        "collected_date = '2024-03-01'"
    )
    assert_same_rows(
        first_day.drop("collected_date"),
        [
            ("home", "shop_a", money("142.5"), 100, 200, 4),
            ("home", "shop_b", 0, 0, 0, 1),
            ("tech", "shop_b", 9, 9, 9, 1),
        ],
    )


def test_history_aggregates_by_day_and_trends_span_date_gaps(products, prices):
    daily_prices = history.daily_history(prices)
    assert_same_rows(
        daily_prices.filter("history_date = '2024-03-01'").drop("history_date"),
        [
            (1, 100, money("100.01"), money("100.01"), "in_stock", 2),
            (2, 170, 200, 185, "out_of_stock", 2),
            (3, 0, 0, 0, "in_stock", 1),
            (4, None, None, None, "in_stock", 1),
        ],
    )
    changes = (
        history.price_trends(daily_prices)
        .filter("product_id = 1")
        .select("avg_price_day_over_day")
    )
    assert_same_rows(changes, [(None,), (10,), (20,)])
    dates = [
        row.history_date
        for row in facets.price_history_series(products, daily_prices).collect()
    ]
    assert dates == sorted(dates)


def test_rolling_count_includes_only_products_observed_within_window(spark, products):
    rows = [observation(day, 1, 5, march(day)) for day in (1, 2, 3, 9)] + [
        observation(20, 3, 5, march(-9))
    ]
    counts = categories.rolling_product_counts(
        products,
        make_df(spark, PRICES, rows),
        march(2).date(),
        march(10).date(),
        days=3,
    )
    assert_same_rows(
        counts.select("report_date", "products"),
        [(march(day).date(), 1) for day in (2, 3, 4, 5, 9, 10)],
    )


def test_discounts_are_compared_with_prior_30_day_low(spark):
    price_series = [(1, 50), (1.5, 40), (2, 100), (3, 85), (4, 100), (32, 84)]
    rows = [
        observation(index, 1, price, march(1, 24 * (day - 1)))
        for index, (day, price) in enumerate(price_series)
    ]
    verdicts = timelines.inflated_discounts(make_df(spark, PRICES, rows)).select(
        "price_rub", "low_30d", "verdict"
    )
    assert_same_rows(
        verdicts, [(40, None, "unknown"), (85, 40, "inflated"), (84, 85, "real")]
    )


def test_outlier_detection_uses_lower_median(spark):
    amounts = [0, None, 2_000, 2_001, 20_000, 30_000, 199_999, 200_000]
    rows = [
        observation(index, 1, amount, march(1)) for index, amount in enumerate(amounts)
    ] + [observation(9, 2, -1, march(1))]
    assert_same_rows(
        quality.price_outliers(make_df(spark, PRICES, rows)).select(
            "price_id", "median_price", "reason"
        ),
        [
            (0, 20_000, "not_positive"),
            (2, 20_000, "too_low"),
            (7, 20_000, "too_high"),
            (9, None, "not_positive"),
        ],
    )


def test_constraint_audit_counts_all_violating_rows(spark):
    report = quality.audit_constraints(
        make_df(
            spark,
            OFFERS,
            [
                offer(1, None, name="я" * 513, price=math.nan),
                offer(2, None, name=None, price=None),
            ],
        ),
        make_df(
            spark,
            PRODUCTS,
            [
                product(index, external_id=external_id)
                for index, external_id in enumerate(["a", "a", None, None])
            ],
        ),
        make_df(
            spark,
            PRICES,
            [
                observation(index, 9, 5, march(day))
                for index, day in enumerate([1, 1, 2])
            ],
        ),
        make_df(
            spark,
            PRICE_HISTORY,
            [history_row(1, 1, 5), history_row(1, 1, 6), history_row(9, 1, 5)],
        ),
        make_df(spark, CURRENCY_RATES, [rate("RUB", "USD", 1)] * 3),
    ).collect()
    assert len(report) == 16
    assert {
        row.rule_name: (row.checked, row.violations) for row in report if row.violations
    } == {
        **dict.fromkeys(
            ["name_null", "price_null", "name_length", "price_range"], (2, 1)
        ),
        "listing_unique": (4, 2),
        "observation_unique": (3, 2),
        "price_orphan": (3, 3),
        "history_unique": (3, 2),
        "history_orphan": (3, 1),
        "rate_unique": (3, 3),
    }


def test_assortment_changes_include_empty_weeks_and_exclude_future_weeks(
    spark, products
):
    mondays = {1: (4, 18), 2: (4,), 3: (11, 18, 25), 4: (18, 25)}
    rows = [
        observation(100 * key + day, key, 5, march(day, 30))
        for key, days in mondays.items()
        for day in days
    ]
    expected = [
        ("shop_a", 4, 2, 2, 0, 0),
        ("shop_a", 11, 0, 0, 0, 2),
        ("shop_a", 18, 1, 0, 1, 0),
        ("shop_a", 25, 0, 0, 0, 1),
        ("shop_b", 11, 1, 1, 0, 0),
        ("shop_b", 18, 2, 1, 0, 0),
        ("shop_b", 25, 2, 0, 0, 0),
    ]
    changes = current.assortment_changes(products, make_df(spark, PRICES, rows))
    assert changes.columns[2:] == ["seen", "first_seen", "returned", "vanished"]
    assert_same_rows(
        changes, [(shop, march(day).date(), *counts) for shop, day, *counts in expected]
    )
    assert current.assortment_changes(products, PRICES.empty(spark)).isEmpty()


def test_repricing_cadence_averages_only_completed_price_intervals(spark, products):
    # Product 1 is priced at 10 for 12 hours, then 12 for 6 hours; product 2 at 7 for 30 hours. Product 3 never changes.
    prices_by_hour = {
        1: {0: 10, 6: 10, 9: None, 12: 12, 18: 9, 90: 9},
        2: {0: 7, 30: 6},
        3: {0: 4, 50: 4},
    }
    observations = [
        (key, price, march(1, hour))
        for key in prices_by_hour
        for hour, price in prices_by_hour[key].items()
    ]
    rows = [observation(index, *fields) for index, fields in enumerate(observations)]
    cadence = timelines.repricing_cadence(products, make_df(spark, PRICES, rows))
    assert_same_rows(
        cadence, [("shop_a", 2, 2, 1, 2, 16.0), ("shop_b", 1, 0, 0, 0, None)]
    )


def test_dashboard_filters_apply_only_to_current_prices_series_and_forecasts(
    spark, warehouse
):
    product_rows = [
        product(1, brand="Acme", category="Home"),
        product(2, "Lamp", brand="Lux", category="Home"),
    ]
    product_rows += [
        product(3, brand="Acme", category="Home", source="shop_b"),
        product(4, brand="Acme", category="Tech"),
    ]
    price_pairs = {1: (100, 110), 2: (100, 150), 3: (100, 80), 4: (10, 12)}
    price_rows = [
        observation(10 * key + day, key, price_pairs[key][day - 1], march(day))
        for key in price_pairs
        for day in (1, 2)
    ]
    history_rows = [
        history_row(key, day, 10 * key * day)
        for key in price_pairs
        for day in (1, 2, 3)
    ]
    tables = (
        (PRODUCTS, product_rows),
        (PRICES, price_rows),
        (PRICE_HISTORY, history_rows),
    )
    warehouse.replace_all(
        *((table, make_df(spark, table, rows)) for table, rows in tables)
    )

    published_tables = publish_dashboard(
        warehouse, march(5), source="shop_a", brand="Acme", category="Home"
    )
    panels = {
        table.name.removeprefix("dashboard_"): warehouse.read(table)
        for table in published_tables
    }
    assert_same_rows(
        panels["current_prices"].select("product_id", "price_rub", "collected_at"),
        [(1, 110, march(2))],
    )
    assert_same_rows(
        panels["series"].select("product_id", "avg_price"), [(1, 10), (1, 20), (1, 30)]
    )
    assert_same_rows(
        panels["forecasts"].select("product_id", "predicted_price"),
        [(1, 10.0 * t) for t in range(4, 11)],
    )
    assert_same_rows(
        panels["filters"].select("facet_value"),
        zip(["shop_a", "shop_b", "Acme", "Lux", "Home", "Tech"]),
    )
    movers_panel = panels["movers"].select("place", "product_id", "change_pct")
    assert_same_rows(movers_panel, [(1, 2, 50), (2, 4, 20), (3, 1, 10), (4, 3, -20)])
    expected_means = [
        ("Home", "shop_a", 115, 2),
        ("Home", "shop_b", 90, 1),
        ("Tech", "shop_a", 11, 1),
    ]
    assert_same_rows(panels["category_means"], expected_means)
