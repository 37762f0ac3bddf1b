"""Tests for raw batch files, the raw layer and the ingest stage."""

import json
import math

import pytest
from pyspark.sql import functions as F
from pricetrail.operators.offers import (
    validate_offers,
    fill_runs_with_fallbacks,
    union_offers,
)
from pricetrail.operators.quality import quarantine_summary
from pricetrail.queries import ingest
from pricetrail.session import checkpoint_rows
from pricetrail.sources.raw_files import (
    extract_batch_records,
    read_batch_folder,
    scan_batch_files,
    unreadable_files,
)
from pricetrail.sources.raw_layer import pack_batches
from pricetrail.tables import (
    CSV_UPLOADS,
    FX_RESPONSES,
    INGESTION_LOG,
    OFFERS,
    RAW_BATCHES,
    SEARCH_PAGES,
    SUBSTITUTE_OFFERS,
)
from tests.builders import make_df, march, offer, record
from tests.compare import assert_same_rows, get_physical_plan, collect_dicts

# Synthetic test files, most of them intentionally malformed.
EDGE_CASE_FILES = {
    "a/fields.json": json.dumps(
        {
            "collected_at": "2024-03-02T09:00:00+03:00",
            "records_count": 4,
            "records": [
                record(7, "12", availability="true"),
                record("b", math.inf),
                record("c", "NaN"),
                record("d", {}),
            ],
        }
    ),
    "a/retry/elements.json": json.dumps(
        {"collected_at": "soon", "records_count": 2.0, "records": [5, record("e", 3)]}
    ),
    "a/none.json": '{"records_count": 0, "records": "none"}',
    "b/cut.json": '{"records": [{"external_id": "x"}',
    "b/list.json": '[{"records": [{"external_id": "x"}]}]',
    "b/partial.json.tmp": '{"records": [{"external_id": "x"}]}',
}
EDGE_CASE_RECORDS = [
    ("a/fields.json", 0, march(2, 6), "7", None, None),
    ("a/fields.json", 1, march(2, 6), "b", math.inf, None),
    ("a/fields.json", 2, march(2, 6), "c", None, None),
    ("a/fields.json", 3, march(2, 6), "d", None, None),
    ("a/retry/elements.json", 0, None, None, None, None),
    ("a/retry/elements.json", 1, None, "e", 3.0, None),
]


def edge_case_files(spark):
    rows = [
        {"file_path": path, "landed_at": march(3), "body": body}
        for path, body in EDGE_CASE_FILES.items()
    ]
    return make_df(spark, RAW_BATCHES, rows)


def start_of_run(timestamp):
    return timestamp.replace(
        hour=timestamp.hour // 6 * 6, minute=0, second=0, microsecond=0
    )


def test_malformed_field_does_not_drop_record_or_file(spark, tmp_path):
    raw_dir = tmp_path / "raw files+1"
    for path, body in EDGE_CASE_FILES.items():
        (raw_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / path).write_text(body)
    for files_df in (edge_case_files(spark), read_batch_folder(spark, str(raw_dir))):
        columns = (
            "raw_file",
            "record_index",
            "collected_at",
            "external_id",
            "price",
            "availability",
        )
        assert_same_rows(
            extract_batch_records(scan_batch_files(files_df)).select(*columns),
            EDGE_CASE_RECORDS,
        )
        assert_same_rows(
            unreadable_files(files_df).select("raw_file"),
            [("b/cut.json",), ("b/list.json",)],
        )


def test_string_prices_parse_as_null_despite_unicode_escapes(spark):
    fields = [
        r'"price": "N\u0061N"',
        r'"pr\u0069ce": "Infinity"',
        '"price": NaN',
        '"price": 1e2',
        '"price": true',
    ]
    body = '{"records": [{' + "}, {".join(fields) + "}]}"
    files_df = make_df(
        spark,
        RAW_BATCHES,
        [{"file_path": "a.json", "landed_at": march(1), "body": body}],
    )
    prices_df = scan_batch_files(files_df).select("record_index", "price")
    assert_same_rows(prices_df, enumerate([None, None, math.nan, 100.0, None]))


def test_scans_hidden_files_and_reports_empty_files_as_unreadable(spark, tmp_path):
    valid_paths = [
        "shop/a.json",
        "shop/_b.json",
        "_late/c.json",
        ".d.json",
        "_e=1/f.json",
    ]
    for path in (*valid_paths, "shop/empty.json", "shop/_temporary/unfinished.json"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(
            "" if "empty" in path else json.dumps({"records": [record()]})
        )
    assert_same_rows(
        ingest.scan_raw_batches(spark, str(tmp_path)).select("raw_file"),
        zip(valid_paths),
    )
    assert_same_rows(
        ingest.unreadable_raw_files(spark, str(tmp_path)).select("raw_file"),
        [("shop/empty.json",)],
    )


def test_small_batch_is_not_split_among_many_large_batches(spark):
    rows = [offer(i, march(1, i % 1100)) for i in range(6600)] + [offer(-1, None)] * 4
    documents_df = pack_batches(
        make_df(spark, OFFERS, rows).repartition(4), records_per_document=5
    )
    sizes_df = documents_df.groupBy(
        F.col("collected_at").isNull(), "first_record_index", "records_count"
    ).count()
    assert_same_rows(
        sizes_df, [(True, 0, 4, 1), (False, 0, 5, 1100), (False, 5, 1, 1100)]
    )


def test_splits_only_large_batches_even_with_duplicate_rows(spark):
    rows = [offer(1, march(1))] * 100 + [offer(i, march(2)) for i in range(2, 12)]
    documents = collect_dicts(
        pack_batches(
            make_df(spark, OFFERS, rows).repartition(3), records_per_document=10
        )
    )
    sizes = {
        day: [
            row["records_count"]
            for row in documents
            if row["collected_at"] == march(day)
        ]
        for day in (1, 2)
    }
    assert sum(sizes[1]) == 100 and max(sizes[1]) <= 10
    assert sizes[2] == [10]


def test_recomputed_partition_splits_deterministically(spark):
    offers_df = make_df(
        spark, OFFERS, [offer(i % 40, march(1)) for i in range(100)]
    ).repartition(3, "offer_id")

    def pack_in_order(sort_col):
        packed_df = pack_batches(
            checkpoint_rows(offers_df.sortWithinPartitions(sort_col)),
            records_per_document=10,
        )
        return packed_df.select(F.sort_array("records.offer_id"))

    assert_same_rows(pack_in_order(F.rand(1)), pack_in_order(F.rand(2)))


def test_adds_fallbacks_only_to_observed_runs(spark):
    substitutes_df = make_df(
        spark, SUBSTITUTE_OFFERS, [record("S"), record("S", source="shop_b")]
    )
    rows = [
        offer(1, None),
        offer(2, march(1, 1)),
        offer(3, march(2, 7), collector="shop_b"),
    ]
    filled_df = fill_runs_with_fallbacks(make_df(spark, OFFERS, rows), substitutes_df)
    fallbacks_df = filled_df.filter("is_fallback").select("run_start", "collector")
    assert_same_rows(fallbacks_df, [(march(1), "shop_b"), (march(2, 6), "shop_a")])
    assert (
        fill_runs_with_fallbacks(
            make_df(spark, OFFERS, rows[:1]), substitutes_df
        ).count()
        == 1
    )
    far_future_df = fill_runs_with_fallbacks(
        make_df(spark, OFFERS, [*rows, offer(4, march(1).replace(year=9999))]),
        substitutes_df,
    )
    assert far_future_df.filter(
        "is_fallback"
    ).count() == 3 and "sequence" not in get_physical_plan(far_future_df)


def test_union_fills_defaults_and_quarantine_summary_counts_duplicates(spark):
    offers_df = make_df(
        spark,
        OFFERS,
        [offer(1, None, None, currency="")] * 3 + [offer(2, None, availability=False)],
    )
    union_df = union_offers(
        {"rows": offers_df, "bare": spark.range(1).selectExpr("'free' price")}
    )
    expected = [("rows", 100.0, "", True)] * 3 + [
        ("rows", 100.0, "RUB", False),
        ("bare", None, "RUB", True),
    ]
    assert_same_rows(
        union_df.select("origin", "price", "currency", "availability"), expected
    )
    summary_df = quarantine_summary({"rows": validate_offers(offers_df)})
    assert_same_rows(
        summary_df,
        [("rows", "shop_a", "no_id", 3, 0.75), ("rows", "shop_a", None, 1, 0.25)],
    )
