import pyarrow.parquet as pq

from pricetrail.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, small_dir, tmp_path):
    main(
        [
            "nearest_neighbours",
            "--data",
            small_dir,
            "--output",
            str(tmp_path / "found"),
        ],
        spark,
    )
    assert set(pq.read_table(tmp_path / "found")["rank"].to_pylist()) == {1, 2, 3, 4, 5}
