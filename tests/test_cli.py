"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from pricetrail.cli import main
from pricetrail.queries.statements import render_statement
from pricetrail.tables import PRICES
from tests.builders import record
from tests.compare import assert_same_rows, collect_tuples, run_sql


def test_import_run_and_query_workflow(spark, small_dir, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    main(["import-tables", "--warehouse", root, "--data", small_dir], spark)
    main(
        [
            "query",
            "latest_prices",
            "--data",
            root,
            "--output",
            str(tmp_path / "latest"),
        ],
        spark,
    )
    assert_same_rows(
        collect_tuples(pq.read_table(tmp_path / "latest")),
        run_sql(small_dir, render_statement("latest_prices")),
    )

    main(
        [
            "run-offers",
            "--warehouse",
            root,
            "--data",
            small_dir,
            "--at",
            "2024-03-31T23:00",
        ],
        spark,
    )
    assert (
        f"'staged': {len(run_sql(small_dir, render_statement('run_end_to_end')))},"
        in capsys.readouterr().out
    )

    main(["stream", "missed-runs", "--warehouse", root, "--data", small_dir], spark)
    assert (
        f"'rows_read': {len(run_sql(small_dir, 'FROM raw_ingestion_log'))}"
        in capsys.readouterr().out
    )

    query = "SELECT DISTINCT source FROM products WHERE source = :shop"
    main(["sql", query, "--warehouse", root, "--parameter", "shop=shop_alder"], spark)
    assert "shop_alder" in capsys.readouterr().out


def test_unknown_query_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--data", "."])
    assert "price_change_leaders" in capsys.readouterr().err


def test_load_stream_reads_batch_files_from_directory(spark, tmp_path, warehouse):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.json").write_text(
        json.dumps({"collected_at": "2024-03-01T00:00:00Z", "records": [record()]})
    )
    main(
        [
            "stream",
            "load",
            "--warehouse",
            warehouse.root,
            "--data",
            str(tmp_path / "raw"),
        ],
        spark,
    )
    assert [row.price_rub for row in warehouse.read(PRICES).collect()] == [100]
