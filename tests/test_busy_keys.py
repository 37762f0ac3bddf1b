"""Splitting a hot key across multiple tasks must not change the result."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from pricetrail.operators import joins, skew
from pricetrail.operators.grouping import generate_surrogate_id, running_total
from pricetrail.operators.joins import Lookup
from pricetrail.operators.series import EventSeries
from pricetrail.tables import PRICES
from tests.builders import make_df, march, observation
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples


@pytest.fixture(scope="module")
def observations():
    """Generate frequent observations of three products, with duplicates, nulls, and short and long price runs."""
    rng = random.Random(3)
    rows = []
    for product_id, count in ((1, 900), (2, 40), (3, 1)):
        minute, price = 0, 5
        for i in range(count):
            minute += rng.choice([0, 1, 1, 2, 45])
            price = (
                rng.choice([5, 6, None])
                if rng.random() < (0.6 if i % 300 < 150 else 0.02)
                else price
            )
            rows.append(
                observation(
                    rng.randrange(10**12), product_id, price, march(1, minute / 60)
                )
            )
    return rows


def reference_events(observations):
    latest = {
        (row["product_id"], row["collected_at"]): row
        for row in sorted(observations, key=lambda row: row["price_id"])
    }
    for product_id, keys in groupby(sorted(latest), key=lambda key: key[0]):
        yield product_id, [
            (timestamp, latest[product_id, timestamp]["price_rub"])
            for _, timestamp in keys
        ]


def make_series(spark, observations, hot_key_threshold):
    df = make_df(spark, PRICES, observations).select(
        "product_id", "collected_at", "price_id", "price_rub"
    )
    return EventSeries(df, ["product_id"], "price_id", busy_rows=hot_key_threshold)


@pytest.mark.parametrize(
    "busy_rows", [0, 100, 10_000], ids=["all busy", "one busy", "none busy"]
)
def test_steps_pair_each_event_with_previous_event(spark, observations, busy_rows):
    expected = [
        (key, *curr, *prev)
        for key, events in reference_events(observations)
        for prev, curr in pairwise(events)
    ]
    steps_df = make_series(spark, observations, busy_rows).steps()
    assert_same_rows(
        steps_df.select("product_id", "collected_at", "price_rub", "previous.*"),
        expected,
    )


@pytest.mark.parametrize(
    "busy_rows", [0, 100, 10_000], ids=["all busy", "one busy", "none busy"]
)
def test_equal_value_runs_are_merged_across_slices(spark, observations, busy_rows):
    expected = []
    for key, events in reference_events(observations):
        timestamps = [
            [None],
            *(
                [timestamp for timestamp, _ in run]
                for _, run in groupby(events, key=lambda event: event[1])
            ),
            [None],
        ]
        expected += [
            (
                key,
                len(current_run),
                current_run[0],
                current_run[-1],
                previous_run[-1],
                next_run[0],
            )
            for previous_run, current_run, next_run in zip(
                timestamps, timestamps[1:], timestamps[2:]
            )
        ]
    runs_df = make_series(spark, observations, busy_rows).stretches("price_rub")
    timestamps = (
        F.col(f"{event}.collected_at").alias(event)
        for event in ("first", "last", "before", "after")
    )
    assert_same_rows(runs_df.select("product_id", "events", *timestamps), expected)


def test_hot_key_filter_matches_all_keys_when_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_NAMED_KEYS", 2)
    df = spark.range(16).select(F.floor(F.sqrt("id")).alias("key"))

    def get_hot_keys(threshold):
        return {
            row.key
            for row in df.filter(
                skew.build_hot_key_filter(df, ["key"], 1, threshold)
            ).collect()
        }

    assert get_hot_keys(threshold=5) == {2, 3}
    assert get_hot_keys(threshold=2) == {0, 1, 2, 3}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, monkeypatch, how):
    df = spark.range(9_000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 1 WHEN id >= 6000 THEN id END key"
    )
    lookup = Lookup.of(
        spark.range(7_000).selectExpr("nullif(id, 0) key", "string(id) label")
    )
    broadcast_df = lookup.join_to(df, ["key"], "id", how)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", lookup.size_in_bytes - 1)
    salted_df = lookup.join_to(df, ["key"], "id", how)
    assert "salt" in get_physical_plan(salted_df) and "salt" not in get_physical_plan(
        broadcast_df
    )
    assert salted_df.count() == {"inner": 7_000, "left": 9_000}[how]
    assert_same_rows(salted_df, broadcast_df)


def test_running_totals_accumulate_across_buckets(spark):
    df = spark.range(200).selectExpr("id", "nullif(id % 2, 0) key")
    totals_df = running_total(
        df, ["key"], "id", band=F.floor(F.col("id") / 7), weight=F.col("id")
    )
    expected = [
        (row_id, total, sum(ids))
        for ids in (range(0, 200, 2), range(1, 200, 2))
        for row_id, total in zip(ids, accumulate(ids))
    ]
    assert_same_rows(totals_df.select("id", "running_total", "group_total"), expected)


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        dict(
            collect_tuples(
                spark.range(20_000)
                .repartition(num_partitions)
                .select("id", generate_surrogate_id(77, ["id"]))
            )
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_ids == multi_partition_ids
    assert (
        len(set(single_partition_ids.values())) == 20_000
        and min(single_partition_ids.values()) > 77
    )
