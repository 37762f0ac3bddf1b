"""Tests for warehouse archiving and repair, using hand-computed cases and failures injected at each write."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricetrail.cli import main
from pricetrail.operators import joins
from pricetrail.operators.movers import last_two_prices
from pricetrail.plans.analytics import (
    DAILY_CATEGORY_PRICES,
    PRICE_TRENDS,
    refresh_price_history,
)
from pricetrail.plans.archive import archive_old_observations, archive_report
from pricetrail.plans.load import backfill_prices
from pricetrail.plans.maintenance import delete_products
from pricetrail.plans.repair import repair_warehouse
from pricetrail.queries import loading, reports
from pricetrail.queries.defaults import NOW
from pricetrail.queries.statements import render_statement
from pricetrail.session import get_shared_folder
from pricetrail.sources.warehouse import read_table
from pricetrail.tables import (
    CURRENCY_RATES,
    OFFERS,
    PRICE_ARCHIVE,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
    QUARANTINED_PRICES,
)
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
from tests.compare import assert_same_rows, run_sql
from tests.drills import FailOnceAfterWrite

# The retention cutoff is 1 March, 30 days before the end of the month. Day 0 is 29 February.
OBSERVATIONS_TO_ARCHIVE = [
    observation(1, 1, 10, march(0, 1), raw_payload="{}"),
    observation(9000, 1, 20, march(0, 23.9)),
    observation(5, 2, 50, march(-2)),
]
OBSERVATIONS_TO_RETAIN = [
    observation(2, 1, 25, march(1)),
    observation(3, 1, 30, march(2)),
    observation(4, 1, 40, march(3)),
    observation(6, 2, 60, march(-1, 1)),
    observation(7, 2, 70, march(-1, 2)),
    observation(8, 2, 80, march(5)),
]

OBSERVATIONS_TO_REPAIR = [
    observation(1, 1, 999, march(1)),
    observation(2, 1, 100, march(1), raw_payload="{}"),
    observation(3, 1, 2, march(2), currency="usd"),
    observation(4, 1, None, march(2, 1), price=money(110), currency="rub"),
    observation(5, 1, 0, march(3)),
    observation(6, 1, 90, march(4), currency="USD"),
    observation(7, 1, 120, march(4, 1), currency="KZT"),
    observation(8, 1, 130, march(4, 2), price=money(1), currency="USD"),
]


def make_populated_warehouse(spark, root_dir, prices, history=()):
    warehouse = FailOnceAfterWrite(spark, str(root_dir))
    table_rows = [
        (PRODUCTS, [product(1), product(2)]),
        (PRICES, prices),
        (PRICE_HISTORY, history),
        (CURRENCY_RATES, [rate("RUB", "USD", 0.01)]),
    ]
    warehouse.replace_all(
        *((table, make_df(spark, table, rows)) for table, rows in table_rows)
    )
    return warehouse


def read_daily_averages(warehouse):
    return warehouse.read(PRICE_HISTORY).select(
        "product_id", "history_date", "avg_price", "observations_count"
    )


@pytest.mark.parametrize(
    "stop_after", [PRICE_ARCHIVE, PRICE_HISTORY, PRICES], ids=lambda table: table.name
)
def test_archive_moves_whole_days_idempotently_and_retains_latest_prices(
    spark, tmp_path, stop_after
):
    warehouse = make_populated_warehouse(
        spark,
        tmp_path,
        OBSERVATIONS_TO_ARCHIVE + OBSERVATIONS_TO_RETAIN,
        [history_row(1, 0, 1), history_row(2, -1, 2)],
    )
    warehouse.stop_after = stop_after
    with pytest.raises(ConnectionError):
        archive_old_observations(warehouse, NOW)
    archive_old_observations(warehouse, NOW)

    assert_same_rows(
        warehouse.read(PRICE_ARCHIVE), make_df(spark, PRICES, OBSERVATIONS_TO_ARCHIVE)
    )
    assert_same_rows(
        warehouse.read(PRICES), make_df(spark, PRICES, OBSERVATIONS_TO_RETAIN)
    )
    expected = [
        (1, march(0).date(), 15, 2),
        (2, march(-2).date(), 50, 1),
        (2, march(-1).date(), 2, 1),
    ]
    assert_same_rows(read_daily_averages(warehouse), expected)

    versions = [
        warehouse.version(table) for table in (PRICES, PRICE_ARCHIVE, PRICE_HISTORY)
    ]
    assert archive_old_observations(warehouse, NOW) == {
        "archived": 0,
        "history_rows": 0,
    }
    assert versions == [
        warehouse.version(table) for table in (PRICES, PRICE_ARCHIVE, PRICE_HISTORY)
    ]


def test_loads_rollups_and_deletes_account_for_archived_observations(spark, tmp_path):
    warehouse = make_populated_warehouse(
        spark, tmp_path, OBSERVATIONS_TO_ARCHIVE + OBSERVATIONS_TO_RETAIN
    )
    day = march(0).date()
    archive_old_observations(warehouse, NOW)
    redelivered_offer = offer(1, march(0, 1))
    late_offer = offer(2, march(0, 5), price=60.0)
    assert (
        backfill_prices(
            warehouse, make_df(spark, OFFERS, [redelivered_offer, late_offer]), NOW
        ).appended
        == 1
    )
    assert warehouse.read_days(PRICES, [day]).first().price_id > 9000

    refresh_price_history(warehouse, day)
    assert_same_rows(
        read_daily_averages(warehouse).filter("product_id = 1"), [(1, day, 30, 3)]
    )
    repair_warehouse(warehouse)
    assert_same_rows(
        read_daily_averages(warehouse).filter(F.col("history_date") == day),
        [(1, day, 30, 3)],
    )
    assert archive_old_observations(warehouse, NOW) == {
        "archived": 1,
        "history_rows": 1,
    }
    report = archive_report(warehouse).filter(F.col("history_date") == day)
    assert_same_rows(
        report.select("live_rows", "archived_rows", "avg_price"), [(0, 3, 30)]
    )

    assert delete_products(warehouse, F.col("product_id") == 1)[PRICE_ARCHIVE.name] == 3


def test_retention_period_is_configurable(spark, tmp_path, capsys):
    warehouse = make_populated_warehouse(
        spark, tmp_path, OBSERVATIONS_TO_ARCHIVE + OBSERVATIONS_TO_RETAIN
    )
    prices_before = last_two_prices(warehouse.read(PRICES))
    main(
        [
            "archive",
            "--warehouse",
            warehouse.root,
            "--at",
            "2024-03-31T23:00",
            "--days-kept",
            "0",
        ],
        spark,
    )
    assert "'archived': 4" in capsys.readouterr().out
    assert_same_rows(last_two_prices(warehouse.read(PRICES)), prices_before)
    with pytest.raises(ValueError, match="days_kept"):
        archive_old_observations(warehouse, NOW, -1)


def test_archive_does_not_change_reports(spark, small_dir, warehouse):
    warehouse.replace_all(
        *((table, read_table(spark, small_dir, table)) for table in (PRODUCTS, PRICES))
    )
    assert archive_old_observations(warehouse, NOW)["archived"] > 0
    for report in (
        reports.current_prices,
        reports.price_change_leaders,
        reports.category_avg_prices,
    ):
        assert_same_rows(report(spark, warehouse.root), report(spark, small_dir))


@pytest.mark.parametrize(
    "stop_after", [QUARANTINED_PRICES, PRICE_HISTORY], ids=lambda table: table.name
)
def test_repairs_apply_in_order_and_propagate_to_history_and_marts(
    spark, tmp_path, stop_after
):
    warehouse = make_populated_warehouse(
        spark,
        tmp_path,
        OBSERVATIONS_TO_REPAIR,
        [history_row(1, -9, 7), history_row(1, 1, 7), history_row(1, 3, 0)],
    )
    warehouse.stop_after = stop_after
    with pytest.raises(ConnectionError):
        repair_warehouse(warehouse)
    repairs = repair_warehouse(warehouse)

    # After currency conversion, the prices are 100, 200, 110, 0, 9000, 120 and 130, with a median of 120.
    expected_counts = {1: (1, 0, 0), 2: (0, 2, 0), 3: (0, 0, 1), 4: (0, 1, 1)}
    assert_same_rows(
        repairs,
        [(1, march(day).date(), *counts) for day, counts in expected_counts.items()],
    )
    expected_prices = [
        (2, 100, "{}"),
        (3, 200, None),
        (4, 110, None),
        (7, 120, None),
        (8, 130, None),
    ]
    assert_same_rows(
        warehouse.read(PRICES).select("price_id", "price_rub", "raw_payload"),
        expected_prices,
    )
    quarantined = warehouse.read(QUARANTINED_PRICES).select(
        "price_id", "price_rub", "reason"
    )
    assert_same_rows(quarantined, [(5, 0, "not_positive"), (6, 9000, "too_high")])
    expected_history = {-9: (7, 1), 1: (100, 1), 2: (155, 2), 4: (125, 2)}
    assert_same_rows(
        read_daily_averages(warehouse),
        [(1, march(day).date(), *metrics) for day, metrics in expected_history.items()],
    )
    assert_same_rows(
        warehouse.read(DAILY_CATEGORY_PRICES).select("avg_price_rub"),
        zip([100, 155, 125]),
    )
    assert_same_rows(
        warehouse.read(PRICE_TRENDS).select("avg_price_day_over_day"),
        zip([None, 93, 55, -30]),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["few slips", "many slips"]
)
def test_repair_preserves_payloads_without_intermediate_copies(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    # Each synthetic payload encodes 100 KB of random bytes, so compression cannot hide a copy.
    payloads = {
        row["price_id"]: random.Random(row["price_id"]).randbytes(100_000).hex()
        for row in OBSERVATIONS_TO_REPAIR
    }
    rows = [
        row | {"raw_payload": payloads[row["price_id"]]}
        for row in OBSERVATIONS_TO_REPAIR
    ]
    warehouse = make_populated_warehouse(spark, tmp_path, rows * 2)
    shared_dir = Path(get_shared_folder(spark))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    existing_files = set(shared_dir.glob("*/*.parquet"))
    repair_warehouse(warehouse)

    assert (
        sum(
            file.stat().st_size
            for file in set(shared_dir.glob("*/*.parquet")) - existing_files
        )
        < 100_000
    )
    expected = [
        (PRICES, {2: 100, 3: 200, 4: 110, 7: 120, 8: 130}),
        (QUARANTINED_PRICES, {5: 0, 6: 9000}),
    ]
    for table, prices in expected:
        stored = warehouse.read(table).select("price_id", "price_rub", "raw_payload")
        assert_same_rows(
            stored,
            [
                (price_id, price, payloads[price_id])
                for price_id, price in prices.items()
            ],
        )


def test_quarantined_observation_is_not_reloaded_and_its_id_is_not_reused(
    spark, tmp_path, capsys
):
    warehouse = make_populated_warehouse(
        spark,
        tmp_path,
        [observation(1, 1, 100, march(1)), observation(9000, 1, 0, march(2))],
    )
    main(["repair", "--warehouse", warehouse.root], spark)
    assert "{'repeats': 0, 'repriced': 0, 'quarantined': 1}" in capsys.readouterr().out
    incoming_offers = [offer(1, march(2), price=0.0), offer(2, march(3))]
    assert (
        backfill_prices(
            warehouse, make_df(spark, OFFERS, incoming_offers), NOW
        ).appended
        == 1
    )
    assert warehouse.read_days(PRICES, [march(3).date()]).first().price_id > 9000
    assert (
        delete_products(warehouse, F.col("product_id") == 1)[QUARANTINED_PRICES.name]
        == 1
    )


@pytest.mark.parametrize(
    "query", [loading.archive_old_observations, loading.repair_warehouse]
)
def test_maintenance_matches_reference_sql_with_broadcast_disabled(
    spark, small_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(
        query(spark, small_dir), run_sql(small_dir, render_statement(query.__name__))
    )


def test_maintenance_is_noop_on_empty_warehouse(warehouse):
    assert archive_old_observations(warehouse, NOW) == {
        "archived": 0,
        "history_rows": 0,
    }
    assert repair_warehouse(warehouse).isEmpty() and archive_report(warehouse).isEmpty()
