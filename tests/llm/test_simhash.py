import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from pricetrail.llm import queries
from pricetrail.llm.bk_tree import BKTree, hamming_distance
from pricetrail.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.builders import documents, make_edge_case_texts


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def make_near_duplicate_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of a previously generated one."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 3, 12, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = make_near_duplicate_fingerprints(400)
    tree = BKTree.build(fingerprints[::2])
    expected = np.argwhere(
        hamming_distance(fingerprints[:, None], tree.nodes) <= radius
    ).tolist()
    assert (
        sorted(np.column_stack(tree.search(fingerprints, radius)).tolist()) == expected
    )


@pytest.mark.parametrize("size", [1, 3])
def test_simhash_matches_reference_implementation(spark, size):
    rows = [
        *make_edge_case_texts(),
        (1, "One"),
        (2, "ONE\x0btwo"),
        (3, "a b c d"),
        (4, "É x\x1cy z z z z"),
    ]
    result = (
        documents(spark, rows).select("text", simhash(F.col("text"), size)).collect()
    )
    assert all(
        fingerprint % 2**64 == reference_simhash(text, size)
        for text, fingerprint in result
    )


@pytest.mark.parametrize(("tree_size", "broadcast_bytes"), [(1024, 2**20), (25, 0)])
def test_connected_components_match_all_pairs_comparison(
    spark, tree_size, broadcast_bytes
):
    fingerprints = make_near_duplicate_fingerprints(600)
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = link_fingerprints(df, len(fingerprints), 3, tree_size, broadcast_bytes)
    all_edges = fingerprints[
        np.argwhere(hamming_distance(fingerprints[:, None], fingerprints) <= 3)
    ].tolist()
    assert reference_connected_components(
        fingerprints.tolist(), edges.collect()
    ) == reference_connected_components(fingerprints.tolist(), all_edges)
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(edges))


def test_wider_masks_for_large_corpus_preserve_connected_components(spark):
    fingerprints = make_near_duplicate_fingerprints(60)
    edges = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 10**11, 3, 1024
    )
    all_edges = fingerprints[
        np.argwhere(hamming_distance(fingerprints[:, None], fingerprints) <= 3)
    ].tolist()
    assert reference_connected_components(
        fingerprints.tolist(), edges.collect()
    ) == reference_connected_components(fingerprints.tolist(), all_edges)


def test_near_duplicates_query_matches_all_pairs_comparison(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    edges = [
        (src, dst)
        for src in fingerprints
        for dst in fingerprints
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(list(fingerprints), edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in component_ids.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    docs = documents(
        spark, [*make_edge_case_texts(), (None, "no id at all")], clashing=True
    )
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    self_labelled_rows = [
        (doc_id, doc_id) for doc_id in (900, 903, 904, 904, 905, 905, -(2**63), None)
    ]
    assert_same_rows(
        groups, [*self_labelled_rows, (901, 900), (902, 900), (None, 900), (None, 904)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = (900, 903, 904, 905, 905, -(2**63), None)
    assert_same_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
