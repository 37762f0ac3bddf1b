"""Tests for warehouse table operations and the shared folder."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pricetrail.queries import reports
from pricetrail.session import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from pricetrail.sources import warehouse as storage
from pricetrail.sources.warehouse import Warehouse
from pricetrail.tables import PRICE_HISTORY, PRICES, PRODUCTS
from tests.builders import make_df, history_row, march, observation, product
from tests.compare import assert_same_rows


def collect_sorted_ids(df):
    return sorted(row[0] for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    products_df = make_df(spark, PRODUCTS, [product(1), product(2)])
    assert warehouse.read(PRODUCTS).isEmpty()
    assert warehouse.replace(PRODUCTS, products_df) == 2
    snapshot_df = warehouse.read(PRODUCTS)
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            PRODUCTS, snapshot_df.withColumn("name", F.raise_error("disk full"))
        )
    assert collect_sorted_ids(warehouse.read(PRODUCTS)) == [1, 2]

    warehouse.replace(PRODUCTS, snapshot_df.filter("product_id = 2"))
    assert collect_sorted_ids(warehouse.read(PRODUCTS)) == [2]
    assert collect_sorted_ids(snapshot_df) == [1, 2]


def test_labelled_append_is_idempotent_and_reads_prune_partitions(spark, warehouse):
    prices_df = make_df(
        spark, PRICES, [observation(day, 1, 5, march(day, 1)) for day in (1, 2, 3)]
    )
    assert [warehouse.append(PRICES, prices_df, "batch-1") for _ in range(2)] == [3, 0]
    assert warehouse.append(PRICES, prices_df.limit(0)) == 0
    single_day_df = warehouse.read_days(PRICES, [march(2).date()])
    assert (
        collect_sorted_ids(single_day_df) == [2]
        and len(single_day_df.inputFiles()) == 1
    )
    assert [
        collect_sorted_ids(warehouse.read_appended(PRICES, version))
        for version in (0, 1)
    ] == [[1, 2, 3], []]


def test_read_days_makes_one_list_call_regardless_of_append_count(
    spark, warehouse, monkeypatch
):
    for day in range(1, 9):
        warehouse.append(
            PRICES, make_df(spark, PRICES, [observation(day, 1, 5, march(day))])
        )
    spies = {
        name: Mock(wraps=getattr(storage, name)) for name in ("list_names", "exists")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(storage, name, spy)
    assert collect_sorted_ids(warehouse.read_days(PRICES, [march(3).date()])) == [3]
    assert [spy.call_count for spy in spies.values()] == [1, 0]


def test_sql_lookup_reads_only_the_requested_partition(spark, warehouse):
    warehouse.replace(PRODUCTS, make_df(spark, PRODUCTS, [product(1)]))
    warehouse.append(
        PRICES,
        make_df(
            spark, PRICES, [observation(day, 1, 5, march(day, 23)) for day in (1, 2)]
        ),
    )
    # Corrupt the other day's partition so that the query fails if it is not pruned.
    next(Path(warehouse.root).glob("prices/*/day=2024-03-01/*.parquet")).write_text(
        "unreadable"
    )
    assert collect_sorted_ids(
        reports.warehouse_sql_lookup(
            spark, warehouse.root, march(2).date(), None, None, None
        )
    ) == [2]


def test_patches_upsert_by_key_and_are_compacted_at_the_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PATCHES", 3)
    warehouse.replace(
        PRODUCTS, make_df(spark, PRODUCTS, [product(1, "a"), product(2, "a")])
    )
    expected_names = {1: "a", 2: "a"}
    for changes in ({2: "z", 3: "z"}, {3: "b"}, {1: "c"}):
        warehouse.patch(
            PRODUCTS,
            make_df(spark, PRODUCTS, [product(*change) for change in changes.items()]),
        )
        expected_names |= changes
        assert_same_rows(
            warehouse.read(PRODUCTS).select("product_id", "name"),
            expected_names.items(),
        )
    assert not any("-patch/" in file for file in warehouse.read(PRODUCTS).inputFiles())


def test_metadata_is_scoped_to_the_annotated_version(spark, warehouse):
    warehouse.replace(PRODUCTS, PRODUCTS.empty(spark))
    warehouse.annotate(PRODUCTS, highest=3)
    assert warehouse.facts(PRODUCTS) == {"highest": 3}
    warehouse.replace(PRODUCTS, PRODUCTS.empty(spark))
    assert warehouse.facts(PRODUCTS) == {}


def test_writes_overlay_the_seed_without_modifying_it(spark, warehouse, tmp_path):
    warehouse.replace(
        PRICE_HISTORY,
        make_df(spark, PRICE_HISTORY, [history_row(day, day, 5) for day in (1, 2, 3)]),
    )
    files_before = sorted(Path(warehouse.root).rglob("*"))
    overlay = Warehouse(spark, str(tmp_path / "copy"), seed=warehouse.root)

    overlay.replace_days(
        PRICE_HISTORY,
        make_df(spark, PRICE_HISTORY, [history_row(12, 2, 5), history_row(13, 3, 5)]),
    )
    overlay.replace_days(
        PRICE_HISTORY, make_df(spark, PRICE_HISTORY, [history_row(23, 3, 5)])
    )
    assert collect_sorted_ids(overlay.read(PRICE_HISTORY)) == [1, 12, 23]
    assert collect_sorted_ids(overlay.without_seed().read(PRICE_HISTORY)) == [12, 23]
    overlay.replace(PRICE_HISTORY, PRICE_HISTORY.empty(spark))
    assert overlay.read(PRICE_HISTORY).isEmpty()
    assert sorted(Path(warehouse.root).rglob("*")) == files_before


def test_missing_seed_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path), seed=str(tmp_path / "absent"))


def test_sql_parameters_prevent_injection(spark, warehouse):
    # Synthetic SQL injection payload for this test.
    payload = "x' OR '1'='1"
    warehouse.replace(
        PRODUCTS, make_df(spark, PRODUCTS, [product(1), product(2, payload)])
    )
    assert_same_rows(
        warehouse.sql(
            "SELECT product_id FROM products WHERE name = :name", name=payload
        ),
        [(2,)],
    )


def test_scratch_path_is_under_the_configured_folder(spark):
    assert new_scratch_path(spark, "job").startswith(
        f"{spark.conf.get(CHECKPOINT_SETTING)}/job-"
    )


def test_cluster_requires_a_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)
