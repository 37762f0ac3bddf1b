"""Tests for forecasts and other fitted models, validated against brute-force solutions or held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from itertools import combinations
from statistics import fmean, geometric_mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.models.category import predict_category
from pricetrail.models.pooled_forecast import pooled_price_forecast
from pricetrail.models.price_levels import estimate_source_price_levels
from pricetrail.models.robust_trend import fit_robust_price_trend
from pricetrail.models.stockout import predict_stockout
from pricetrail.models.tiers import compute_price_tiers
from pricetrail.models.trend import fit_price_trend, forecast_prices
from pricetrail.operators import joins
from pricetrail.queries import forecasts, matching
from pricetrail.sources.warehouse import read_table
from pricetrail.tables import PRICE_HISTORY, PRICES, PRODUCTS
from tests import by_hand
from tests.builders import make_df, history_row, march, observation, product
from tests.compare import assert_same_rows

CUTOFF = date(2024, 2, 4)


@pytest.fixture(scope="module")
def series(data_dir):
    """Return each product's history rows, sorted by date."""
    rows = defaultdict(list)
    for row in sorted(
        by_hand.read_stored_rows(data_dir, "price_history"),
        key=lambda row: row["history_date"],
    ):
        rows[row["product_id"]].append(row)
    return rows


def make_catalogue(spark, listings):
    """Build product and price DataFrames from (price, product fields) pairs, with one observation per product."""
    products = [product(index, **fields) for index, (_, fields) in enumerate(listings)]
    prices = [
        observation(index, index, price, march(1))
        for index, (price, _) in enumerate(listings)
    ]
    return make_df(spark, PRODUCTS, products), make_df(spark, PRICES, prices)


def test_linear_trend_accounts_for_date_gaps_and_requires_three_prices(spark):
    prices = {
        1: ["100.01", "110.01", None, "130.01"],
        2: ["9999999999.99"] * 3,
        3: [1, None, 2],
        4: [None, 20, 10, 0],
    }
    rows = [
        history_row(key, day, price)
        for key, values in prices.items()
        for day, price in enumerate(values, 1)
    ]
    history = make_df(spark, PRICE_HISTORY, rows)
    assert_same_rows(
        fit_price_trend(history).drop("first_date"),
        [
            (1, 3, 3, 100.01, 10.0, 1.0),
            (2, 3, 2, 9999999999.99, 0.0, None),
            (4, 3, 2, 20.0, -10.0, 1.0),
        ],
    )
    expected = [
        (1, 4, date(2024, 3, 5), 140.01),
        (2, 3, date(2024, 3, 4), 9999999999.99),
        (4, 3, date(2024, 3, 5), -10.0),
    ]
    assert_same_rows(forecast_prices(history, horizon_days=1), expected)
    with pytest.raises(ValueError):
        forecast_prices(history, horizon_days=0)


def test_robust_trend_minimizes_absolute_error(spark, data_dir, series):
    trends = {
        row.product_id: row
        for row in forecasts.robust_price_trend(spark, data_dir).collect()
    }
    for product_id, rows in series.items():
        points = [
            (row["history_date"].toordinal(), float(row["avg_price"]))
            for row in rows
            if row["avg_price"] is not None
        ]
        assert (product_id in trends) == (len(points) >= 3)
        if trend := trends.get(product_id):
            t, y = np.array(points).T
            t -= t[0]
            slopes = (
                (i, (y[j] - y[i]) / (t[j] - t[i]))
                for i, j in combinations(range(len(t)), 2)
            )
            min_error = min(
                np.abs(y - y[i] - slope * (t - t[i])).sum() for i, slope in slopes
            )
            assert trend.points == len(points)
            assert trend.abs_error == pytest.approx(
                np.abs(y - trend.intercept - trend.slope * t).sum(), abs=1e-6
            )
            assert trend.abs_error == pytest.approx(min_error, abs=1e-4)


def test_robust_trend_is_unaffected_by_outliers(spark):
    prices = [100, 102, 104, "9999999999.99", 108, 0, 112, 114]
    rows = [history_row(1, day, price) for day, price in enumerate(prices)] + [
        history_row(2, day, 7) for day in range(3)
    ]
    trends = fit_robust_price_trend(make_df(spark, PRICE_HISTORY, rows)).select(
        "product_id", "intercept", "slope"
    )
    assert_same_rows(trends, [(1, 100.0, 2.0), (2, 7.0, 0.0)])


def test_pooled_forecast_outperforms_last_price_baseline(spark, data_dir, series):
    train_prices = {
        product_id: [
            row["avg_price"]
            for row in rows
            if row["history_date"] <= CUTOFF and (row["avg_price"] or 0) > 0
        ]
        for product_id, rows in series.items()
    }
    predictions = forecasts.pooled_price_forecast(spark, data_dir).collect()
    assert Counter(row.product_id for row in predictions) == {
        key: 7 for key, prices in train_prices.items() if len(prices) >= 3
    }
    assert all(0 < row.predicted_price < math.inf for row in predictions)
    scored = [row for row in predictions if (row.actual_price or 0) > 0]
    error = fmean(
        abs(math.log(row.predicted_price / float(row.actual_price))) for row in scored
    )
    assert error < 0.9 * fmean(
        abs(math.log(train_prices[row.product_id][-1] / row.actual_price))
        for row in scored
    )


def test_pooled_forecast_distinguishes_outliers_from_level_shifts(spark):
    def make_prices(outlier_day, shift_day):
        return [
            10_000 if day == outlier_day else 105 if day >= shift_day else 100
            for day in range(12)
        ]

    price_series = [make_prices(outlier_day=5, shift_day=9)] * 30 + [
        make_prices(11, 99),
        make_prices(99, 11),
        [0, None, 5, 5],
    ]
    rows = [
        history_row(key, day, price)
        for key, prices in enumerate(price_series)
        for day, price in enumerate(prices)
    ]
    predictions = pooled_price_forecast(
        make_df(spark, PRICE_HISTORY, rows), march(11).date(), horizon_days=1
    )
    assert_same_rows(
        predictions.filter("product_id >= 30").drop("forecast_date"),
        [(30, 100.0, None), (31, 105.0, None)],
    )


def test_pooled_forecast_does_not_leak_future_data(spark, small_dir):
    history = read_table(spark, small_dir, PRICE_HISTORY)
    train_history = history.filter(F.col("history_date") <= CUTOFF)
    assert_same_rows(
        *(
            pooled_price_forecast(df, CUTOFF).drop("actual_price")
            for df in (history, train_history)
        )
    )


def test_stockout_model_outperforms_base_rate(spark, data_dir, series):
    examples = [
        row
        for rows in series.values()
        for row in [row for row in rows if row["availability_status"]][1:]
    ]
    outcomes = [
        (
            row["product_id"],
            row["history_date"],
            row["availability_status"] == "out_of_stock",
        )
        for row in examples
    ]
    base_rate = fmean(
        is_out_of_stock for _, day, is_out_of_stock in outcomes if day <= CUTOFF
    )
    predictions = forecasts.predict_stockout(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in predictions],
        [outcome for outcome in outcomes if outcome[1] > CUTOFF],
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    brier_score = fmean(
        (row.probability - row.out_of_stock) ** 2 for row in predictions
    )
    assert brier_score <= 0.8 * fmean(
        (base_rate - row.out_of_stock) ** 2 for row in predictions
    )


def test_stockout_model_ignores_same_day_status_and_handles_empty_training_set(spark):
    statuses = {
        1: ["in_stock", None, "in_stock"],
        2: ["in_stock", "sold out", "out_of_stock"],
    }
    rows = [
        history_row(key, day, 5, availability_status=status)
        for key in statuses
        for day, status in enumerate(statuses[key], 1)
    ]
    predictions = predict_stockout(
        make_df(spark, PRICE_HISTORY, rows), date(2024, 1, 1)
    ).drop("history_date")
    assert_same_rows(predictions, [(1, False, 0.5), (2, True, 0.5)])


def test_category_model_meets_held_out_accuracy_threshold(spark, data_dir):
    held_out = [
        row for row in matching.predict_category(spark, data_dir).collect() if row.label
    ]
    assert len(held_out) >= 100
    assert fmean(row.label == row.predicted_category for row in held_out) >= 0.75


def test_held_out_labels_do_not_leak_into_category_model(spark):
    train_rows = [
        product(1, "Steel pan", category="\tKitchen"),
        product(2, "Pot", category="kitchen"),
        product(3, "Drill", category="Tools"),
    ]
    test_rows = [
        product(4, "Big DRILL", category="Garden", created_at=None),
        product(5, "Big DRILL", category="unknown"),
        product(6, "???", category="Garden", created_at=march(1)),
    ]
    products = make_df(spark, PRODUCTS, train_rows + test_rows)
    assert_same_rows(
        predict_category(products, march(1)),
        [(4, "garden", "tools"), (5, None, "tools"), (6, "garden", "kitchen")],
    )
    untrained_predictions = predict_category(products, datetime(2000, 1, 1, tzinfo=UTC))
    assert [row.predicted_category for row in untrained_predictions.collect()] == [
        None
    ] * 6


def assert_tiers_converged(tiers):
    rows_by_category = defaultdict(list)
    for row in sorted(tiers.collect(), key=lambda row: row.price_rub):
        rows_by_category[row.category].append(row)
    assert rows_by_category
    for rows in rows_by_category.values():
        assignments = sorted({(row.price_rub, row.tier) for row in rows})
        assert len(assignments) == len(dict(assignments))
        assert [tier for _, tier in assignments] == sorted(
            tier for _, tier in assignments
        )
        centroids = {
            tier: geometric_mean(row.price_rub for row in rows if row.tier == tier)
            for tier in range(1, min(3, len(assignments)) + 1)
        }
        for row in rows:
            distances = {
                tier: abs(math.log(float(row.price_rub) / centroid))
                for tier, centroid in centroids.items()
            }
            assert row.tier_center == pytest.approx(centroids[row.tier])
            assert distances[row.tier] <= min(distances.values()) + 0.01


def test_products_are_assigned_to_nearest_tier_centroid(spark, data_dir):
    assert_tiers_converged(matching.price_tiers(spark, data_dir))


def test_tiers_converge_for_few_close_or_extreme_prices(spark):
    prices = {
        None: [5, 5],
        "two": [5, 9, 9],
        "close": ["1000.01", "1000.02", "1000.03"],
        "wide": ["0.01", 5, 6, 7, "9999999999.99"],
    }
    listings = [
        (price, {"category": category})
        for category, values in prices.items()
        for price in [*values, 0, None]
    ]
    tiers = compute_price_tiers(*make_catalogue(spark, listings))
    assert tiers.count() == 13
    assert_tiers_converged(tiers)


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["fetched", "a job per step"]
)
def test_source_price_levels_match_dense_least_squares_fit(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(6)
    item_shop_pairs = [
        (item, shop)
        for item in range(30)
        for shop in (item % 3, item % 3 + 1, item % 3 + rng.randint(0, 1))
    ]
    prices = [rng.randint(100, 200) * (shop + 1) for _, shop in item_shop_pairs]
    design_matrix = np.array(
        [[*np.eye(4)[shop][1:], *np.eye(30)[item]] for item, shop in item_shop_pairs]
    )
    effects = [0, *np.linalg.lstsq(design_matrix, np.log(prices))[0][:3]]

    listings = [
        (price, {"name": f"item {item}", "source": f" Shop{shop}"})
        for price, (item, shop) in zip(prices, item_shop_pairs)
    ]
    disconnected_pairs = [
        ("island", "x"),
        ("island", "y"),
        ("alone", "shop0"),
        ("alone", "shop0"),
        ("?", "shop0"),
        ("?", "x"),
    ]
    products, observations = make_catalogue(
        spark,
        listings
        + [(5, {"name": name, "source": shop}) for name, shop in disconnected_pairs],
    )
    listing_counts = Counter(shop for _, shop in item_shop_pairs)
    expected = [
        (f"shop{shop}", listing_counts[shop], math.exp(effect))
        for shop, effect in enumerate(effects)
    ]
    assert_same_rows(
        estimate_source_price_levels(products, observations, "shop0"), expected
    )
    assert estimate_source_price_levels(products, observations, "absent").isEmpty()


def test_source_price_levels_handle_long_chain_of_sources(spark):
    listings = [
        (
            (item % 7 + 1) * (100 + shop),
            {"name": f"item {item}", "source": f"shop{shop}"},
        )
        for item in range(2499)
        for shop in (item, item + 1)
    ]
    levels = estimate_source_price_levels(
        *make_catalogue(spark, listings), "shop0"
    ).drop("listings")
    assert_same_rows(levels, [(f"shop{shop}", 1 + shop / 100) for shop in range(2500)])
