import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricetrail.llm import queries
from pricetrail.llm.configurations import (
    solve_unbounded_knapsack,
    pack_best_fit_decreasing,
    plan_sequences,
    solve_relaxation,
)
from pricetrail.llm.packing import assemble_sequences, pack_pieces
from pricetrail.llm.tokens import (
    CachingEncoder,
    tokenize_and_split,
    default_tokenizer_file,
)
from tests.compare import assert_same_rows
from tests.llm.builders import documents, make_edge_case_texts

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'sAé1  　\x85\x1c🙂",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_knapsack_matches_brute_force():
    prices = np.array([0, 0, 0.15, 0.35, 0, 0.52, 0, 0.9, 0, 0, 0, 0])
    best_values, solutions = solve_unbounded_knapsack(prices)
    candidates = [
        candidate
        for size in range(6)
        for candidate in combinations_with_replacement([2, 3, 5, 7], size)
    ]
    for capacity, lengths in enumerate(solutions):
        expected = max(
            prices[list(candidate)].sum()
            for candidate in candidates
            if sum(candidate) <= capacity
        )
        assert sum(lengths) <= capacity and [
            best_values[capacity],
            prices[list(lengths)].sum(),
        ] == pytest.approx([expected, expected])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_allocates_one_slot_per_piece(counts):
    histogram = np.array([0, *counts])
    plan, slots = plan_sequences(histogram), Counter()
    for lengths, n_sequences in plan.items():
        assert n_sequences > 0 and 0 < sum(lengths) <= len(counts)
        for length in lengths:
            slots[length] += n_sequences
    assert [slots[length] for length in range(len(histogram))] == histogram.tolist()
    assert solve_relaxation(histogram).lower_bound <= plan.total() * (1 + 1e-9)


def test_lp_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert pack_best_fit_decreasing(counts.tolist(), Counter()).total() == 11_000
    assert solve_relaxation(counts).lower_bound == pytest.approx(9000)
    assert plan_sequences(counts).total() <= 9005


def test_rounded_down_lp_solution_covers_most_of_large_histogram():
    counts = np.bincount(
        np.random.default_rng(0).lognormal(4.3, 1, 200_000).astype(int) % 256 + 1,
        minlength=257,
    )
    lower_bound = counts @ np.arange(257) / 256
    assert sum(map(int, solve_relaxation(counts).amounts.values())) == pytest.approx(
        lower_bound, rel=0.02
    )
    assert plan_sequences(counts).total() <= 1.0005 * lower_bound


def test_packed_pieces_query_packs_all_tokens_near_optimally(
    spark, small_dir, tokenizer
):
    rows = queries.packed_pieces(spark, small_dir).collect()
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        token_ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(token_ids), 0, -2048))]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        count_gapless_sequences(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, tokenizer):
    packed = pack_pieces(
        tokenize_and_split(
            documents(spark, make_edge_case_texts(), clashing=True),
            capacity=256,
            end_id=7,
        ),
        256,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    rows = packed.orderBy("piece").collect()
    long_doc_tokens = []
    assert count_gapless_sequences(rows, 256) == len(sequences)
    actual = [long_doc_tokens]
    for row in rows:
        token_ids = sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
        (long_doc_tokens.extend if row.doc_id == 903 else actual.append)(token_ids)
    expected = (
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for _, text in make_edge_case_texts()
    )
    assert sorted(actual) == sorted(expected)


def test_handles_skewed_and_invalid_piece_lengths(spark):
    length_expr = "CASE WHEN id < 3 THEN array(NULL, 0, 65)[id] WHEN id % 3 = 0 THEN 9 ELSE 1 + id % 64 END AS length"
    pieces = spark.range(6000).selectExpr(
        "id", length_expr, "'mine' AS offset", "map(1, 2) AS slot"
    )
    packed = pack_pieces(pieces, 64)
    rows = packed.collect()
    assert (
        sorted(row.id for row in rows if row.sequence_id is None) == [0, 1, 2]
        and len(rows) == 6000
    )
    count_gapless_sequences([row for row in rows if row.id > 2], 64)
    assert_same_rows(
        packed.drop("slot"), pack_pieces(pieces.repartition(3), 64).drop("slot")
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(documents(spark, [])))
        ).collect()
        == []
    )
