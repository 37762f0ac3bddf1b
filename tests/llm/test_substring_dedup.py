import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import queries
from pricetrail.llm.induced_sorting import build_plcp_array, build_suffix_array
from pricetrail.llm.substring_dedup import ShardingConfig, remove_repeated_substrings
from tests.compare import assert_same_rows
from tests.llm.builders import documents, make_edge_case_texts, prose


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, n_bytes, removed spans, retained bytes) per row by mapping each byte window to its first document."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window = {}
    for rank, _, body in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(body) - window_size + 1):
            first_rank_by_window.setdefault(body[start : start + window_size], rank)
    results = []
    for rank, doc_id, body in ranked:
        removed = np.zeros(len(body), bool)
        for start in range(len(body) - window_size + 1):
            if first_rank_by_window[body[start : start + window_size]] < rank:
                removed[start : start + window_size] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(body),
                spans,
                np.frombuffer(body, np.uint8)[~removed].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(
    spark,
    rows: list[tuple],
    window_size: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> None:
    result = remove_repeated_substrings(
        documents(spark, rows, clashing=True), window_size, sharding
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [list(span) for span in row.spans], bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window_size))


@settings(deadline=None)
@given(
    st.one_of(
        st.binary(max_size=200),
        st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff" * 9])).map(b"".join),
    )
)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    sorted_suffixes = [text[start:] for start in suffix_array]
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected


def test_suffix_array_recursion_handles_alphabet_larger_than_16_bits():
    block = random.Random(0).randbytes(250_000)
    text = block + block[:100]
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + 120]
    )


@pytest.mark.parametrize(
    ("size", "sharding"),
    [
        (50, ShardingConfig(20_000, 500, 100, 1000)),
        (50, ShardingConfig(9_000, 500, 2, 6)),
        (9, ShardingConfig(30_000, 5_000, 3, 20)),
    ],
)
def test_matches_brute_force_across_sharding_configs(spark, size, sharding):
    rng = random.Random(size)
    passages = [prose(seed, rng.randint(3, 40)) for seed in range(12)] + [
        "=" * 130,
        "ab" * 70,
        prose(99, 900),
    ]

    def make_fragment() -> str:
        return rng.choice(passages)[rng.randint(0, 9) :] + prose(
            rng.randrange(10**6), 2
        )

    rows = [
        (rng.randint(-20, 60), "".join(make_fragment() for _ in range(4)))
        for _ in range(90)
    ]
    assert_matches_brute_force(spark, rows, size, sharding)


def test_handles_edge_case_rows_and_match_boundaries(spark):
    text = prose(7, 30).encode("ascii", "ignore").decode()
    boundary_rows = [
        (1, text),
        (2, text[:49]),
        (3, text[10:60]),
        (4, text[70:100]),
        (5, text[100:130]),
        (6, prose(8, 20) * 3),
    ]
    periodic_rows = [(7, "word " * 30_000), (8, "word " * 20_000)]
    assert_matches_brute_force(
        spark,
        [
            *make_edge_case_texts(),
            (906, prose(2, 60_000)[5:]),
            *boundary_rows,
            *periodic_rows,
        ],
        50,
    )


def test_drops_partial_utf8_characters_from_text(spark):
    shared_text = "m" * 60
    result = remove_repeated_substrings(
        documents(spark, [(1, f"é{shared_text}ж"), (2, f"<©{shared_text}з>")])
    )
    assert {row.doc_id: row.text for row in result.collect()} == {
        1: f"é{shared_text}ж",
        2: "<>",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{small_dir}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_substring_dedup(
            rows, 50
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
