import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricetrail.llm import queries
from pricetrail.llm.hnsw import NO_NODE, Graph
from pricetrail.llm.neighbours import build_index, search_index
from tests.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(rows: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@5 for `rows`, asserting that scores are exact cosine similarities. IDs index into `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert all(
        row.score
        == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-12
        )
        for row in rows
    )
    ground_truth = set()
    for query_id in query_ids:
        ranked_ids = np.argsort(
            -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth |= {
            (query_id, vec_id)
            for vec_id in ranked_ids[ranked_ids != query_id][:5].tolist()
        }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


def test_hnsw_layers_are_nested_with_valid_links():
    vectors = np.random.default_rng(0).normal(size=(700, 8)).astype(np.float32)
    graph = Graph.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        degree=4,
        beam=20,
        seed=0,
    )
    layers = graph.layers()
    assert len(layers) > 2 and [layer.shape[1] for layer in layers[:2]] == [8, 4]
    for layer in layers:
        for node, links in enumerate(layer.tolist()):
            links = [link for link in links if link != NO_NODE]
            assert (
                node not in links
                and len(set(links)) == len(links)
                and all(link < len(layer) for link in links)
            )
    assert (graph.search(graph.vectors, 10)[0][:, 0] == np.arange(700)).mean() > 0.98


def test_sharded_search_has_high_recall_with_clustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 32))
    vectors[1::3] = vectors[rng.integers(8, size=2000) * 3 + 2] + 0.02 * vectors[1::3]
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(6000), "embedding": vectors.tolist()})
    )
    index = build_index(df, shard_rows=2000)
    shards = [row.members for row in index.select("members").collect()]
    assert len(shards) == 3 and sorted(
        vec_id for shard in shards for vec_id in shard
    ) == list(range(6000))
    rows = search_index(index, df.filter("vec_id % 20 = 0"), block_rows=200).collect()
    assert len(rows) == 1500 and recall(rows, vectors, range(0, 6000, 20)) >= 0.97
    assert [row.vec_id for row in sorted(rows) if row.query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_high_dimensional_vectors_keep_recall_with_byte_limited_shards_and_blocks(
    spark,
):
    vectors = np.random.default_rng(0).normal(size=(512, 1024))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(512), "embedding": vectors.tolist()})
    )
    index = build_index(df, shard_bytes=vectors.nbytes // 8)
    sizes = [size for (size,) in index.selectExpr("size(vectors)").collect()]
    assert (
        len(sizes) == 8 <= len(index.inputFiles())
        and sum(sizes) == vectors.size
        and max(sizes) < vectors.size / 5
    )
    rows = search_index(
        index, df.filter("vec_id % 16 = 0"), block_bytes=vectors.nbytes // 48
    ).collect()
    assert len(rows) == 160 and recall(rows, vectors, range(0, 512, 16)) >= 0.97


def test_graph_build_has_bounded_peak_memory_on_high_dimensional_vectors():
    vectors = np.random.default_rng(0).normal(size=(600, 2048)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tracemalloc.start()
    Graph.build(vectors, degree=20, beam=48, seed=0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 100 << 20


def test_nearest_neighbours_query_meets_recall_target(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall(
            queries.nearest_neighbours(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.95
    )


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (5, [0.0, 2.0]),
        (4, [0.0, -1.0]),
        (4, [0.0, -1.0]),
        (3, [-1e300, 0.0]),
        (2, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        VECTOR_SCHEMA,
    )
    df = df.selectExpr("*", "'mine' AS shard", "'mine' AS score")
    result = search_index(
        build_index(df), df.filter("vec_id < 3 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert_same_rows(result, [(1, 1, 4, 0.0), (1, 2, 5, 0.0), (1, 3, 3, -1.0)])


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert search_index(build_index(empty_df), empty_df).collect() == []
