"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricetrail.operators.history import daily_history
from pricetrail.operators.movers import price_alerts
from pricetrail.queries.defaults import NOW
from pricetrail.queries.statements import render_statement
from pricetrail.sources.warehouse import stream_table
from pricetrail.streaming import offers, rollups, watch
from pricetrail.tables import (
    INGESTION_LOG,
    OFFERS,
    PRICE_HISTORY,
    PRICES,
    PRODUCTS,
    RAW_BATCHES,
)
from tests.builders import make_arrow_table, make_df, march, observation, product
from tests.compare import assert_same_rows, run_sql
from tests.drills import FailOnceAfterWrite, append_stream_file


def start_offer_load(warehouse, raw_batches):
    return offers.start_offer_load(warehouse, raw_batches, now=NOW)


def loaded_observations(warehouse):
    appended = (
        warehouse.without_seed()
        .read(PRICES)
        .join(warehouse.read(PRODUCTS), "product_id")
    )
    return appended.withColumn(
        "raw_file", F.get_json_object("raw_payload", "$.raw_file")
    )


@pytest.mark.parametrize(
    ("statement", "start", "source", "target", "read_result"),
    [
        (
            "stream_load_offers",
            start_offer_load,
            RAW_BATCHES,
            PRODUCTS,
            loaded_observations,
        ),
        (
            "stream_latest_offers",
            offers.start_latest_offers,
            OFFERS,
            offers.LATEST_OFFERS,
            None,
        ),
        (
            "stream_daily_history",
            rollups.start_daily_history,
            PRICES,
            PRICE_HISTORY,
            None,
        ),
        (
            "stream_category_prices",
            rollups.start_category_prices,
            PRICES,
            rollups.RUN_CATEGORY_PRICES,
            None,
        ),
        (
            "stream_price_alerts",
            watch.start_price_alerts,
            PRICES,
            watch.RAISED_ALERTS,
            watch.standing_alerts,
        ),
        (
            "stream_forecast_refresh",
            watch.start_forecast_refresh,
            PRICE_HISTORY,
            watch.TREND_FORECASTS,
            None,
        ),
        (
            "stream_missed_runs",
            watch.start_missed_runs,
            INGESTION_LOG,
            watch.MISSED_RUNS,
            None,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_stream_matches_batch_after_late_data_and_restart(
    spark, small_dir, tmp_path, statement, start, source, target, read_result
):
    rows = pq.read_table(f"{small_dir}/{source.name}.parquet")
    rows = rows.take(random.Random(7).sample(range(len(rows)), len(rows)))
    if source is RAW_BATCHES:
        rows = rows.sort_by([("landed_at", "ascending"), ("file_path", "ascending")])
    warehouse = FailOnceAfterWrite(spark, str(tmp_path / "warehouse"), seed=small_dir)
    warehouse.stop_after = target

    append_stream_file(tmp_path, source, rows[: len(rows) // 2])
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        start(warehouse, stream_table(spark, str(tmp_path), source)).awaitTermination()
    append_stream_file(tmp_path, source, rows[len(rows) // 2 :])
    restarted_query = start(
        warehouse, stream_table(spark, str(tmp_path), source, files_per_batch=1)
    )
    restarted_query.awaitTermination()

    assert [progress.batchId for progress in restarted_query.recentProgress] == [0, 1]
    expected = run_sql(small_dir, render_statement(statement))
    result = read_result(warehouse) if read_result else warehouse.read(target)
    assert_same_rows(result.select(expected.schema.names), expected)


def test_alert_is_raised_once_and_stays_active_until_superseded(
    spark, warehouse, tmp_path
):
    warehouse.replace(PRODUCTS, make_df(spark, PRODUCTS, [product(1)]))
    batches = [
        ([observation(1, 1, 100, march(2)), observation(2, 1, 150, march(3))], 1),
        ([observation(3, 1, 150, march(3)), observation(4, 1, 10, march(1))], 1),
        ([observation(5, 1, 151, march(4))], 0),
    ]
    for rows, expected_active_count in batches:
        append_stream_file(tmp_path, PRICES, make_arrow_table(PRICES, rows))
        watch.start_price_alerts(
            warehouse, stream_table(spark, str(tmp_path), PRICES)
        ).awaitTermination()
        assert_same_rows(
            warehouse.read(watch.RAISED_ALERTS).drop("message"),
            [(1, march(3), 100, 150, 50)],
        )
        assert watch.standing_alerts(warehouse).count() == expected_active_count


def test_missing_source_raises_file_not_found(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), PRICES)
    with pytest.raises(FileNotFoundError):
        warehouse.stream(PRICES)
