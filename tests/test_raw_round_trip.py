"""Tests that landed data is recoverable from the raw folder and loaded rows are traceable to their batch."""

import json
import math
from pricetrail.plans.runs import load_with_trace
from pricetrail.queries import loading
from pricetrail.queries.defaults import NOW
from pricetrail.queries.statements import render_statement
from pricetrail.tables import INGESTION_LOG, OFFERS
from tests.builders import make_df, march, offer
from tests.compare import assert_same_rows, run_sql


def test_each_load_traces_only_its_own_batches(spark, warehouse):
    rows = [
        offer(1, march(1)),
        *[offer(2, march(2), price=7.0)] * 2,
        offer(3, march(2), "B"),
        offer(4, None, "C"),
    ]
    first_trace, second_trace = (
        load_with_trace(warehouse, make_df(spark, OFFERS, rows), NOW) for _ in range(2)
    )
    expected = [
        (march(1), 1, 1, 0, None),
        (march(2), 3, 3, 2, 107),
        (None, 1, 1, 1, 100),
    ]
    assert_same_rows(first_trace.drop("collector", "file_path"), expected)
    assert_same_rows(
        second_trace.select("found_count", "loaded"), [(1, 0), (3, 0), (1, 0)]
    )
    assert warehouse.read(INGESTION_LOG).select("file_path").distinct().count() == 6
    assert load_with_trace(warehouse, OFFERS.empty(spark), NOW).isEmpty()


def test_traced_batches_match_reference_sql_ignoring_file_paths(spark, data_dir):
    traced_batches = loading.trace_landed_batches(spark, data_dir).toArrow()
    file_paths = traced_batches["file_path"].to_pylist()
    assert None not in file_paths and len(set(file_paths)) == len(file_paths)
    assert_same_rows(
        traced_batches.drop_columns("file_path"),
        run_sql(data_dir, render_statement("loads_per_batch")),
    )
