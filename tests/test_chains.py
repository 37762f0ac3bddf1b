"""Chained streams match the batch result after a failure at any stage and write only the rows a batch affects."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from pricetrail.plans.repair import repair_warehouse
from pricetrail.plans.staging import REJECTED_RECORDS
from pricetrail.queries import streams
from pricetrail.queries.defaults import NOW
from pricetrail.queries.statements import render_statement
from pricetrail.sources.warehouse import stream_table
from pricetrail.streaming import chains, watch
from pricetrail.streaming.runner import replay, start_stream
from pricetrail.tables import PRICE_HISTORY, PRICES, PRODUCTS, RAW_BATCHES
from tests.builders import (
    make_arrow_table,
    make_df,
    history_row,
    march,
    observation,
    product,
    record,
)
from tests.compare import assert_same_rows, run_sql
from tests.drills import WriteCounter, FailOnceAfterWrite, append_stream_file


def batch_file(name, collected_at, *records):
    body = json.dumps({"collected_at": collected_at.isoformat(), "records": records})
    return {"file_path": f"shop_a/{name}.json", "landed_at": NOW, "body": body}


def feed(warehouse, source_dir, table, rows):
    """Append `rows` to the table's streaming source and run its chain until all available data is processed."""
    append_stream_file(source_dir, table, make_arrow_table(table, rows))
    start_chain = (
        partial(chains.start_load_chain, now=NOW)
        if table is RAW_BATCHES
        else chains.start_forecast_chain
    )
    start_chain(
        warehouse, stream_table(warehouse.spark, str(source_dir), table)
    ).awaitTermination()


def read_daily_averages(warehouse):
    return warehouse.read(PRICE_HISTORY).select(
        F.day("history_date"), "avg_price", "observations_count"
    )


@pytest.mark.parametrize(
    "stop_after",
    [PRICES, PRICE_HISTORY, watch.RAISED_ALERTS],
    ids=lambda table: table.name,
)
def test_history_and_alerts_reflect_existing_and_new_observations_after_restart(
    spark, tmp_path, stop_after
):
    warehouse = FailOnceAfterWrite(spark, str(tmp_path / "warehouse"))
    existing_rows = [observation(1, 1, 100, march(1)), observation(2, 1, 200, march(2))]
    warehouse.replace_all(
        (PRODUCTS, make_df(spark, PRODUCTS, [product(1)])),
        (PRICES, make_df(spark, PRICES, existing_rows)),
    )
    (tmp_path / "raw_batches.parquet").mkdir()
    chains.start_load_chain(
        warehouse, stream_table(spark, str(tmp_path), RAW_BATCHES)
    ).awaitTermination()
    assert_same_rows(read_daily_averages(warehouse), [(1, 100, 1), (2, 200, 1)])

    warehouse.stop_after = stop_after
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        feed(
            warehouse,
            tmp_path,
            RAW_BATCHES,
            [batch_file("a", march(2, 6), record(price=300.0), record(None))],
        )
    feed(
        warehouse,
        tmp_path,
        RAW_BATCHES,
        [batch_file("late", march(1, 6), record(price=50.0))],
    )

    assert_same_rows(read_daily_averages(warehouse), [(1, 75, 2), (2, 250, 2)])
    assert_same_rows(
        warehouse.read(watch.RAISED_ALERTS).select("change_pct"), [(100,), (50,)]
    )
    assert_same_rows(watch.standing_alerts(warehouse).select("change_pct"), [(50,)])
    assert_same_rows(
        warehouse.read(REJECTED_RECORDS).select("reject_reason"), [("no_id",)]
    )


def test_load_writes_only_affected_rows_and_repair_retracts_alert(spark, tmp_path):
    warehouse = WriteCounter(spark, str(tmp_path / "warehouse"))
    catalogue = [record(f"A-{i}") for i in range(30)]
    feed(
        warehouse,
        tmp_path,
        RAW_BATCHES,
        [batch_file(day, march(day), *catalogue) for day in (1, 2)],
    )
    warehouse.written.clear()
    feed(
        warehouse,
        tmp_path,
        RAW_BATCHES,
        [batch_file("slip", march(3), record(price=10000.0))],
    )
    assert max(warehouse.written.values()) <= 2
    assert watch.standing_alerts(warehouse).count() == 1

    repair_warehouse(warehouse)
    chains.start_load_chain(
        warehouse, stream_table(spark, str(tmp_path), RAW_BATCHES)
    ).awaitTermination()
    assert watch.standing_alerts(warehouse).isEmpty()


def test_forecast_counts_revised_days_once_and_skips_unpriced_days(spark, tmp_path):
    warehouse = WriteCounter(spark, str(tmp_path / "warehouse"))
    days = {1: (1, 2, 3), 2: (1, 2, 3), 3: (1, 2, 3, 4), 4: (1, 2, 3), 5: (9,)}
    existing_rows = [
        history_row(product_id, day, 100 * day)
        for product_id in days
        for day in days[product_id]
    ]
    warehouse.replace(PRICE_HISTORY, make_df(spark, PRICE_HISTORY, existing_rows))
    last_date = march(3).date()
    baseline = (3, march(3).date(), 300, 400.0, 1000.0)

    unpriced_rows = [
        observation(i, i, None, march(day)) for i, day in ((2, 3), (3, 4), (5, 9))
    ]
    feed(
        warehouse, tmp_path, PRICES, [observation(1, 1, 600, march(3)), *unpriced_rows]
    )
    # The linear fit of 100, 200 and 600 has a slope of 250 per day. Product 2 is left with two priced days.
    expected = [(1, 3, last_date, 600, 800.0, 2300.0), (3, *baseline), (4, *baseline)]
    assert_same_rows(chains.read_active_forecasts(warehouse), expected)

    warehouse.written.clear()
    late_rows = [observation(10 + day, 5, 100 * day, march(day)) for day in (1, 2, 3)]
    feed(
        warehouse,
        tmp_path,
        PRICES,
        [
            observation(6, 1, 0, march(3, 1)),
            observation(7, 2, 300, march(3)),
            *late_rows,
        ],
    )
    assert_same_rows(
        chains.read_active_forecasts(warehouse),
        [(product_id, *baseline) for product_id in days],
    )
    assert warehouse.written[chains.LIVE_FORECASTS.name] == 3


def test_external_correction_persists_across_batches_and_updates_forecast(
    spark, warehouse, tmp_path
):
    prices = {1: 100, 2: 200, 3: 30000}
    feed(
        warehouse,
        tmp_path,
        PRICES,
        [observation(day, 1, price, march(day)) for day, price in prices.items()],
    )
    warehouse.replace_days(
        PRICE_HISTORY, make_df(spark, PRICE_HISTORY, [history_row(1, 3, 300)])
    )
    feed(warehouse, tmp_path, PRICES, [observation(4, 2, 50, march(3))])
    assert_same_rows(
        read_daily_averages(warehouse),
        [(1, 100, 1), (2, 200, 1), (3, 300, 1), (3, 50, 1)],
    )
    assert_same_rows(
        chains.read_active_forecasts(warehouse),
        [(1, 3, march(3).date(), 300, 400.0, 1000.0)],
    )


@pytest.mark.parametrize(
    "stop_after", [PRICE_HISTORY, chains.LIVE_FORECASTS], ids=lambda table: table.name
)
def test_forecasts_are_independent_of_arrival_order_and_restarts(
    spark, small_dir, tmp_path, stop_after
):
    rows = pq.read_table(f"{small_dir}/prices.parquet").to_pylist()
    warehouse = FailOnceAfterWrite(spark, str(tmp_path / "warehouse"), seed=small_dir)
    feed(warehouse, tmp_path, PRICES, rows[1::2])
    warehouse.stop_after = stop_after
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        feed(warehouse, tmp_path, PRICES, rows[::2])
    feed(warehouse, tmp_path, PRICES, [])
    expected = run_sql(
        small_dir, render_statement("stream_prices_to_forecasts")
    ).drop_columns("revised_days")
    assert_same_rows(chains.read_active_forecasts(warehouse), expected)


@pytest.mark.parametrize(
    ("ids", "batches", "expected"),
    [
        ([6, 5, 4, 3, 2, 1], 3, [[1, 2], [3, 4], [5, 6]]),
        ([2, 1], 1, [[1, 2]]),
        ([], 3, [[]]),
    ],
)
def test_replay_delivers_rows_exactly_once_in_order(
    spark, warehouse, ids, batches, expected
):
    received_batches = []

    def start_query(stream_df):
        return start_stream(
            warehouse,
            "seen",
            stream_df,
            lambda df, _: received_batches.append(df.collect()),
            None,
        )

    prices_df = make_df(
        spark, PRICES, [observation(price_id, 1, 1, march(1)) for price_id in ids]
    )
    replay(prices_df, PRICES, F.col("price_id"), start_query, batches)
    assert [
        sorted(row.price_id for row in batch) for batch in received_batches
    ] == expected


@pytest.mark.parametrize(
    "query", [streams.stream_end_to_end, streams.stream_prices_to_forecasts]
)
def test_chain_raises_on_missing_source(spark, tmp_path, query):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        query(spark, str(tmp_path))
