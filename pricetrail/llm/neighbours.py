"""Approximate nearest neighbour search by cosine similarity: query one HNSW graph per shard and merge the results.

Vectors are rows of (vec_id, embedding). Rows with a null id are ignored, as are vectors that are null,
zero, or contain a null or non-finite component. Only vectors of the same dimension are compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricetrail.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from pricetrail.llm.hnsw import NO_NODE, Graph, get_batch_size
from pricetrail.session import materialize, get_shuffle_partitions

_INDEX_SCHEMA = (
    "dimensions int, shard long, vectors array<double>, layer_sizes array<long>, neighbours array<int>, "
    "member_offsets array<long>, members array<long>"
)
_INDEX_ARRAY_COLUMNS = [
    "vectors",
    "layer_sizes",
    "neighbours",
    "member_offsets",
    "members",
]
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_BYTES_PER_COMPONENT = 8
_SINGLE_PRECISION_ERROR = 1e-5


def build_index(
    vectors_df: DataFrame,
    degree: int = 20,
    beam_width: int = 48,
    shard_rows: int | None = None,
    seed: int = 0,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Build a sharded HNSW index with one row of flat arrays per shard, which can be stored as a table.

    Rows are hash-partitioned by id and embedding, so even a heavily duplicated vector is spread evenly.
    Within a shard, identical vectors are deduplicated into one node with several `members`. Each node
    links to `degree` of its `beam_width` nearest candidates.

    Each shard holds about `shard_rows` vectors. Because every query searches every shard, the default
    grows with the square root of the row count, from 2,048 up to the 65,536 that fit comfortably in a
    task. Regardless of dimension, a shard's vectors take at most about `shard_bytes`.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")

    def build_shard_index(shard: pa.Table) -> pa.Table:
        unique_vectors, node_ids = np.unique(
            _to_scaled_matrix(shard), axis=0, return_inverse=True
        )
        order = np.random.default_rng(seed).permutation(len(unique_vectors))
        node_ids, members = np.unique(
            np.stack([order.argsort()[node_ids], shard["vec_id"].to_numpy()]), axis=1
        )
        graph = Graph.build(
            _l2_normalize(unique_vectors[order]), degree, beam_width, seed
        )
        arrays = {
            "vectors": unique_vectors[order].ravel(),
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
            "member_offsets": lengths_to_offsets(np.bincount(node_ids)),
            "members": members,
        }
        shard_key = {name: shard[name][:1] for name in ("dimensions", "shard")}
        return pa.table(
            shard_key
            | {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )

    valid_df = _filter_valid_vectors(vectors_df)
    n_vectors, total_bytes = _get_count_and_bytes(valid_df)
    shard_rows = shard_rows or min(max(24 * math.isqrt(n_vectors), 2048), 65_536)
    n_shards = math.ceil(max(n_vectors / shard_rows, total_bytes / shard_bytes, 1))
    sharded_df = valid_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_shards))
    )
    index_df = _repartition_and_group(
        sharded_df, n_shards, "dimensions", "shard"
    ).applyInArrow(build_shard_index, _INDEX_SCHEMA)
    # Write one row per file: index rows are large, and Parquet buffers many rows on both read and write.
    return materialize(index_df, "vector-index", maxRecordsPerFile=1)


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    beam_width: int | None = None,
    exclude_self: bool = True,
    block_rows: int = 32_768,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as (query_id, rank, vec_id, score).

    `rank` starts at 1, and `score` is the exact cosine similarity.

    Queries are split into blocks of at most about `block_rows` and `block_bytes`, and each block is run
    against every shard. A larger `beam_width` improves recall but is slower; the default grows with the
    shard size and keeps recall above 0.95 even on unstructured 64-dimensional data.

    Ties are broken by the smaller vec_id. With `exclude_self`, a query never matches its own id.
    Duplicate query or candidate ids are deduplicated, keeping the best score for each pair.
    """
    valid_df = _filter_valid_vectors(queries_df)
    n_queries, total_bytes = _get_count_and_bytes(valid_df)
    n_blocks = math.ceil(max(n_queries / block_rows, total_bytes / block_bytes, 1))
    n_shards = (index_df.agg(F.max("shard")).first()[0] or 0) + 1
    group_cols = ["dimensions", "shard", "block"]
    n_groups = n_shards * n_blocks
    query_blocks_df = valid_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks))
    )
    query_blocks_df = query_blocks_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1)))
    )
    replicated_index_df = index_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))
    )

    def search_group(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        batches = (
            _search_shard(query_block, shard, k, beam_width, exclude_self)
            if len(query_block) and len(shard)
            else []
        )
        return pa.Table.from_batches(batches, _SEARCH_RESULT_SCHEMA)

    cogrouped = _repartition_and_group(query_blocks_df, n_groups, *group_cols).cogroup(
        _repartition_and_group(replicated_index_df, n_groups, *group_cols)
    )
    candidates_df = cogrouped.applyInArrow(
        search_group, "query_id long, vec_id long, score double"
    )
    deduplicated_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.withColumn("dimensions", F.size("embedding"))


def _get_count_and_bytes(valid_df: DataFrame) -> tuple[int, int]:
    """Return the number of valid vectors and their total size in bytes."""
    return tuple(
        valid_df.agg(
            F.count("*"), F.zeroifnull(F.sum("dimensions")) * _BYTES_PER_COMPONENT
        ).first()
    )


def _repartition_and_group(
    df: DataFrame, n_groups: int, *group_cols: str
) -> GroupedData:
    """Group with an explicit partition count, since groups that are small in bytes are still compute-intensive."""
    max_partitions = 4 * get_shuffle_partitions(df.sparkSession)
    return df.repartition(min(4 * n_groups, max_partitions), *group_cols).groupBy(
        *group_cols
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the embeddings as matrix rows, each scaled by a power of two.

    The scaling preserves cosine similarity and prevents overflow when components are squared.
    """
    vectors = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _search_shard(
    query_block: pa.Table,
    shard: pa.Table,
    k: int,
    beam_width: int | None,
    exclude_self: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` matches in one shard, rescored in double precision."""
    vectors, layer_sizes, neighbours, member_offsets, members = (
        column[0].values.to_numpy() for column in shard.select(_INDEX_ARRAY_COLUMNS)
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = Graph(_l2_normalize(vectors), layer_sizes, neighbours)
    beam_width = k + (beam_width or max(3 * math.isqrt(len(vectors)) // 2, 96))
    batch_size = get_batch_size(vectors.shape[1])
    for start in range(0, len(query_block), batch_size):
        batch = query_block.slice(start, batch_size)
        queries = _to_scaled_matrix(batch)
        query_ids = batch["vec_id"].to_numpy()
        nodes, approx_scores = graph.search(_l2_normalize(queries), beam_width)
        rows, columns = np.nonzero(
            (nodes != NO_NODE)
            & (approx_scores >= approx_scores[:, k, None] - _SINGLE_PRECISION_ERROR)
        )
        nodes = nodes[rows, columns]
        query_vectors = queries[rows]
        node_vectors = vectors[nodes]
        scores = (query_vectors * node_vectors).sum(axis=1) / (
            np.linalg.norm(query_vectors, axis=1) * np.linalg.norm(node_vectors, axis=1)
        )

        # A node's members share a score and are sorted by id, so only the first k + 1 are needed (one may be the query).
        member_counts = np.minimum(np.diff(member_offsets)[nodes], k + 1)
        rows = np.repeat(rows, member_counts)
        scores = np.repeat(scores, member_counts)
        candidate_ids = members[concat_ranges(member_offsets[nodes], member_counts)]
        order = np.lexsort((candidate_ids, -scores, rows))
        if exclude_self:
            order = order[candidate_ids[order] != query_ids[rows[order]]]
        query_starts = find_run_starts(rows[order])
        top_k = order[
            concat_ranges(
                query_starts, np.minimum(np.diff(query_starts, append=len(order)), k)
            )
        ]
        yield pa.record_batch(
            [query_ids[rows[top_k]], candidate_ids[top_k], scores[top_k]],
            schema=_SEARCH_RESULT_SCHEMA,
        )
