import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from pricetrail.llm import line_dedup
from pricetrail.llm.line_dedup import remove_repeated_lines
from pricetrail.llm.line_suffixes import build_suffix_array
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.builders import CONFLICTING_COLUMNS, documents, prose


def brute_force_line_dedup(
    rows: list[tuple[int, str]], min_lines: int, min_chars: int, min_documents: int
) -> list[tuple]:
    """Return (doc_id, deduplicated text, deleted line count) per document by tracking every run of lines seen."""
    seen, results = set(), []
    doc_frequency = Counter(line for _, text in rows for line in set(text.split("\n")))
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + min_lines, len(lines) + 1):
                run = tuple(lines[start:end])
                is_boilerplate = all(
                    doc_frequency[line] >= min_documents for line in run
                )
                if run in seen and (sum(map(len, run)) >= min_chars or is_boilerplate):
                    deleted.update(range(start, end))
                seen.add(run)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in deleted
                ),
                len(deleted),
            )
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    base = rng.choices([-5, 3, 8], k=27)
    sequences = [
        base,
        base,
        base[3:22] + [1],
        base[:13],
        [3] * 23,
        [3, 8] * 9,
        [1],
        rng.choices([3, 8], k=30),
    ]
    rows = [
        {
            "doc_order": doc,
            "doc_digest": 0,
            "line_no": line_no,
            "line": line,
            "stretch": len(lines),
            "rest": len(lines) - line_no,
        }
        for doc, lines in enumerate(sequences)
        for line_no, line in enumerate(lines)
    ]
    suffixes, count = build_suffix_array(
        spark.createDataFrame(pa.Table.from_pylist(rows)), seed_lines=2
    )

    sorted_suffixes = sorted(
        (lines[line_no:], doc, line_no)
        for doc, lines in enumerate(sequences)
        for line_no in range(len(lines))
    )
    expected = [
        (
            rank,
            doc,
            line_no,
            (
                len(os.path.commonprefix([suffix, sorted_suffixes[rank - 1][0]]))
                if rank
                else 0
            ),
        )
        for rank, (suffix, doc, line_no) in enumerate(sorted_suffixes)
    ]
    assert count == len(rows)
    assert_same_rows(
        suffixes.select("place", "doc_order", "line_no", "common"), expected
    )


@pytest.mark.parametrize(
    ("min_lines", "min_chars", "block_places"), [(1, 20, 16), (10, 60, 256)]
)
@pytest.mark.parametrize("min_documents", [50, 1000])
def test_deletions_match_brute_force(
    spark, monkeypatch, min_lines, min_chars, block_places, min_documents
):
    monkeypatch.setattr(line_dedup, "_BLOCK_PLACES", block_places)
    rng = random.Random(min_lines)
    common_lines = ["}", "ok", "Yes.", "see below", "All rights reserved.", prose(0, 9)]
    blocks = [rng.choices(common_lines, k=rng.randint(1, 14)) for _ in range(10)]
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    *rng.choice(blocks),
                    *[prose(doc_id, 5)] * rng.randint(0, 1),
                    *rng.choice(blocks)[1:],
                ]
            ),
        )
        for doc_id in rng.sample(range(1, 1000), 120)
    ]
    result = remove_repeated_lines(
        documents(spark, rows), min_lines, min_chars, min_documents=min_documents
    )
    expected = brute_force_line_dedup(rows, min_lines, min_chars, min_documents)
    assert_same_rows(result.select("doc_id", "text", "n_deleted"), expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_removes_short_lines_at_document_frequency_threshold(spark):
    # Synthetic pages: "Share" appears in 50 documents, "Yes." in 49, and "ok" 60 times in a single document.
    rows = [
        (doc_id, f"top {doc_id}\nShare\nend {doc_id}" + "\nYes." * (doc_id > 0))
        for doc_id in range(50)
    ]
    rows.append((50, "\n".join(f"ok\nstep {i}" for i in range(60))))
    expected = [
        (doc_id, text.replace("Share\n", "") if doc_id else text)
        for doc_id, text in rows
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_handles_edge_case_rows_and_blank_lines(spark):
    footer = "This footer is on every page."
    body_line = prose(1, 9)
    long_line = prose(2, 50_000)
    rows = [
        (1, f"\n{footer}\nYes."),
        (2, f"\nfirst\n\n  {footer}\r\n\n \nlast\nYes.\n"),
        (3, None),
        (4, ""),
        (5, "\n\n"),
        (6, body_line),
        (6, body_line),
        (7, f"{long_line}\n{long_line}"),
        (None, f"{body_line}\nrest"),
    ]
    result = remove_repeated_lines(
        documents(spark, rows, clashing=True).selectExpr("*", "'mine' AS n_lines")
    ).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                row.text,
                row.n_lines,
                [tuple(run) for run in row.deleted_runs],
            )
            for row in result
        ],
        [
            (1, f"\n{footer}\nYes.", 3, []),
            (2, "\nfirst\n\nlast\nYes.\n", 5, [(2, 3)]),
            (3, None, 0, []),
            (4, "", 0, []),
            (5, "\n\n", 1, []),
            (6, body_line, 1, []),
            (6, body_line, 1, []),
            (7, long_line, 2, [(1, 2)]),
            (None, "rest", 2, [(0, 1)]),
        ],
    )
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
