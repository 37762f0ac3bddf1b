"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints, using BK-trees.

Fingerprints that differ in few bits match on whole blocks of bits. Sharding on those blocks means
a fingerprint only has to probe the trees of its own shards, without missing any matching pair.
"""

import math
import re
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.bk_tree import BYTES_PER_NODE, BKTree
from pricetrail.llm.corpus import (
    DOCUMENT_KEY,
    MAX_DOC_ID,
    document_key,
    prepare_for_python_workers,
    text_or_empty,
)
from pricetrail.operators.graph import connected_components
from pricetrail.operators.grouping import top_n_per_group
from pricetrail.operators.joins import BROADCAST_BYTES, Lookup
from pricetrail.session import materialize, materialize_with_metric

HASH_SEED = 42
_SPACE = re.compile(rb"\s")
_CHUNK_BYTES = 1 << 18
_MAX_MASKS = 64


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: the bits that are set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. A null text, or one with no words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value or b"", shingle_words)
                for value in texts.to_pylist()
            ],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 1024,
) -> DataFrame:
    """Return each row's doc_id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are linked when their `simhash` differs in at most `max_distance` bits, so all texts
    without words are in one group. Rows with a null id are linked like any other; a group with only
    null ids gets a null `component_id`. `tree_size` only affects partitioning, not the result.
    """
    labeled_df = _with_canonical_key(docs, shingle_words, max_distance, tree_size)
    min_doc_id = F.coalesce(F.nullif("first.doc_order", F.lit(MAX_DOC_ID)), "doc_id")
    return labeled_df.select("doc_id", "fingerprint", min_doc_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group found by `find_near_duplicate_groups`.

    All columns are preserved. Only the keys of the rows to drop are joined to the documents, so no
    text is shuffled as long as those keys are few enough to broadcast.
    """
    labeled_df = _with_canonical_key(docs, shingle_words, max_distance, tree_size)
    key_counts_df = labeled_df.groupBy(
        "key", (F.col("key") == F.col("first")).alias("is_first")
    ).count()
    duplicate_lookup = Lookup.of(
        key_counts_df.filter(~F.col("is_first") | (F.col("count") > 1)).select(
            "key.*", "is_first"
        )
    )
    keyed_df = docs.select(*document_key(), F.struct("*").alias("row"))
    deduplicated_df = duplicate_lookup.join_to(
        keyed_df, DOCUMENT_KEY, "doc_digest", "left_anti"
    )

    repeated_canonical_df = duplicate_lookup.table.filter("is_first")
    if not repeated_canonical_df.isEmpty():
        canonical_df = top_n_per_group(
            keyed_df.join(repeated_canonical_df, DOCUMENT_KEY, "left_semi"),
            DOCUMENT_KEY,
            ["doc_order"],
            1,
        )
        deduplicated_df = deduplicated_df.unionByName(canonical_df.drop("place"))
    return deduplicated_df.select("row.*")


def link_fingerprints(
    fingerprints_df: DataFrame,
    n_fingerprints: int,
    max_distance: int,
    tree_size: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return edges (a, b) that form the same connected components as all pairs within `max_distance`.

    `fingerprints_df` holds `n_fingerprints` distinct values of `fingerprint`. Each shard is one BK-tree,
    probed locally by its members. An oversized shard is split into parts of about `tree_size`, and each
    part also probes the trees of the preceding parts. Those trees are broadcast if their total size
    fits in `broadcast_bytes`, and are otherwise shuffled to the parts that probe them.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    masks = _build_block_masks(n_fingerprints, max_distance, tree_size)
    n_shards = max(math.ceil(1.25 * n_fingerprints * len(masks) / tree_size), 1)
    block_hashes = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    shards = F.array_distinct(
        F.array(*(F.pmod(block_hash, F.lit(n_shards)) for block_hash in block_hashes))
    )
    members_df = fingerprints_df.select("fingerprint", F.explode(shards).alias("shard"))

    oversized_shards_df = (
        members_df.groupBy("shard")
        .agg(F.ceil(F.count("*") / tree_size).alias("parts"))
        .filter("parts > 1")
    )
    with_part_counts_df = (
        Lookup.of(oversized_shards_df)
        .join_to(members_df, ["shard"], "fingerprint", "left")
        .fillna({"parts": 1})
    )
    part = F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
    parts_df = with_part_counts_df.groupBy("shard", "parts", part).agg(
        F.collect_list("fingerprint").alias("members")
    )
    build_trees_udf = F.arrow_udf(_build_trees, "nodes array<long>, edges array<int>")
    trees_df = parts_df.withColumn("tree", build_trees_udf("members")).select(
        "shard", "parts", "part", "tree.*"
    )
    is_probe_target = F.col("part") < F.col("parts") - 1
    trees_df, n_target_nodes = materialize_with_metric(
        trees_df, "bk-trees", F.sum(F.when(is_probe_target, F.size("nodes")))
    )

    target_trees_df = trees_df.filter(is_probe_target)
    if (n_target_nodes or 0) * BYTES_PER_NODE <= broadcast_bytes:
        target_trees_df = F.broadcast(target_trees_df)
    probes = F.col("nodes").alias("probes")
    earlier_part = F.explode(F.sequence(F.lit(0), F.col("part") - 1))
    probes_df = trees_df.filter("part > 0").select(
        "shard", earlier_part.alias("part"), probes
    )
    cross_part_df = probes_df.join(target_trees_df, ["shard", "part"])
    searches_df = trees_df.select(probes, "nodes", "edges").union(
        cross_part_df.select("probes", "nodes", "edges")
    )
    return prepare_for_python_workers(searches_df).mapInArrow(
        lambda batches: _probe_trees(batches, max_distance), "a long, b long"
    )


def _with_canonical_key(
    docs: DataFrame, shingle_words: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return each row's doc_id, fingerprint and document `key`, with the smallest key in its group as `first`."""
    texts_df = prepare_for_python_workers(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        texts_df.select("doc_id", F.struct(*document_key()).alias("key"), fingerprint),
        "fingerprints",
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("key"), F.count("*").alias("copies")
    )
    distinct_df, n_fingerprints = materialize_with_metric(
        distinct_df, "distinct-fingerprints", F.count("*")
    )

    components_df = connected_components(
        link_fingerprints(distinct_df, n_fingerprints, max_distance, tree_size)
    )
    duplicates_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint",
            "key",
            F.coalesce("component", "fingerprint").alias("component"),
        ),
        "grouped-fingerprints",
    )
    canonical_lookup = Lookup.of(
        duplicates_df.groupBy("component").agg(F.min("key").alias("first"))
    )
    label_lookup = Lookup.of(
        canonical_lookup.join_to(duplicates_df, ["component"], "fingerprint").select(
            "fingerprint", "first"
        )
    )
    return label_lookup.join_to(
        fingerprints_df, ["fingerprint"], "key", "left"
    ).withColumn("first", F.coalesce("first", "key"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles of `text` in chunks to limit memory use on very long texts."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        space_match = _SPACE.search(text, start + _CHUNK_BYTES)
        end = space_match.end() if space_match else len(text)
        chunk_words = text[start:end].lower().split()
        words, start, n_words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk_words,
            end,
            n_words + len(chunk_words),
        )
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield [b" ".join(words)]


def _build_block_masks(
    n_fingerprints: int, max_distance: int, tree_size: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` are equal under at least one.

    The bits are split into blocks, and each mask excludes `max_distance` of them. A larger corpus
    gets more blocks and therefore wider masks, which keeps random collisions rare.
    """
    n_blocks = max_distance + 1
    while (
        n_fingerprints / 2 ** (64 * (n_blocks - max_distance) / n_blocks)
        > tree_size / 8
        and math.comb(n_blocks + 1, max_distance) <= _MAX_MASKS
    ):
        n_blocks += 1
    blocks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_trees(members: pa.Array) -> pa.Array:
    trees = [BKTree.build(part.values.to_numpy())._asdict() for part in members]
    return pa.array(
        trees, pa.struct({"nodes": pa.list_(pa.int64()), "edges": pa.list_(pa.int32())})
    )


def _probe_trees(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            probes, nodes, edges = (cell.values.to_numpy() for cell in row)
            probe_indices, node_indices = BKTree(nodes, edges).search(probes, radius)
            yield pa.record_batch(
                _reduce_to_spanning_edges(probes[probe_indices], nodes[node_indices]),
                ["a", "b"],
            )


def _reduce_to_spanning_edges(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to its component's minimum, keeping edge counts linear in dense groups."""
    nodes = np.union1d(src, dst)
    src = np.searchsorted(nodes, src)
    dst = np.searchsorted(nodes, dst)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    non_root_indices = np.flatnonzero(root != np.arange(len(nodes)))
    return [nodes[non_root_indices], nodes[root[non_root_indices]]]
