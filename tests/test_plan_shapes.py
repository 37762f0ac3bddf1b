"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from pricetrail.models.trend import compute_regression_sums
from pricetrail.operators.joins import merge_range_partitioned, merge_rows
from pricetrail.queries import forecasts, ingest, loading, rates, reports
from pricetrail.streaming.rollups import roll_up
from pricetrail.tables import PRICE_HISTORY, PRICES
from tests.builders import make_df, history_row, march, observation
from tests.compare import assert_same_rows, get_physical_plan


def test_price_change_leaders_apply_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(reports.price_change_leaders(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(product_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan and "raw_payload" not in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.latest_prices,
        reports.approx_price_quantiles,
        loading.deduplicate_latest,
        forecasts.forecast_prices,
    ],
)
def test_query_uses_partial_aggregation_and_single_hash_shuffle(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_", plan)


@pytest.mark.parametrize(
    "query", [reports.category_avg_prices, reports.warehouse_sql_lookup]
)
def test_time_range_filters_are_pushed_down(spark, small_dir, query):
    assert "GreaterThanOrEqual(collected_at" in get_physical_plan(
        query(spark, small_dir)
    )


@pytest.mark.parametrize("query", [ingest.scan_raw_batches])
def test_documents_are_read_once_and_never_shuffled(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == (query is not ingest.scan_raw_batches)


def test_rate_join_uses_broadcast_without_shuffling_observations(spark, small_dir):
    plan = get_physical_plan(rates.reprice_at_daily_rate(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_incremental_rollup_merges_into_history_with_single_shuffle(spark, warehouse):
    roll_up(
        warehouse,
        make_df(
            spark,
            PRICES,
            [observation(1, 1, 10, march(1)), observation(2, 2, 70, march(1))],
        ),
        "a",
    )
    late_prices = make_df(
        spark,
        PRICES,
        [observation(3, 1, 30, march(1, 6)), observation(4, 3, 5, march(1))],
    )
    merged = roll_up(warehouse, late_prices, "b").merged
    assert re.findall(r"Exchange (\w+)", get_physical_plan(merged)) == [
        "rangepartitioning"
    ]
    expected = [(1, 20, "updated", 10), (2, 70, "kept", 70), (3, 5, "inserted", None)]
    assert_same_rows(
        merged.selectExpr(
            "product_id", "avg_price", "outcome", "old.avg_price AS earlier"
        ),
        expected,
    )


def test_range_partitioned_merge_matches_join_with_null_keys_and_existing_duplicates(
    spark,
):
    existing = [
        history_row(*row)
        for row in [(1, 1, 5), (1, 1, 5), (1, 2, 6), (2, 1, 7), (None, 1, 8)]
    ]
    incoming = [
        history_row(*row) for row in [(1, 1, 9), (2, 1, None), (3, 1, 4), (None, 1, 3)]
    ]
    inputs = [make_df(spark, PRICE_HISTORY, rows) for rows in (existing, incoming)]
    assert_same_rows(
        merge_range_partitioned(*inputs, PRICE_HISTORY.key_by_day),
        merge_rows(*inputs, PRICE_HISTORY.key),
    )


def test_regression_terms_are_computed_after_shuffle(spark):
    history = make_df(spark, PRICE_HISTORY, [history_row(1, 1, 5)])
    after_shuffle, before_shuffle = get_physical_plan(
        compute_regression_sums(history)
    ).split("Exchange")
    assert "sum_yy" in after_shuffle and "sum_yy" not in before_shuffle
