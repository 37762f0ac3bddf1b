import math
from collections import Counter

import pyarrow as pa
import pytest
import regex

from pricetrail.llm.imatch import LexiconSubsetConfig, build_lexicon
from pricetrail.llm.terms import count_terms
from tests.compare import assert_same_rows
from tests.llm.builders import documents, make_edge_case_texts, prose

CORPUS = [(doc_id, "the " + prose(doc_id, 150)) for doc_id in range(10, 310)]


def extract_terms(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


@pytest.fixture(scope="module")
def band() -> set[str]:
    doc_frequencies = Counter(
        term for _, text in CORPUS for term in set(extract_terms(text))
    )
    return {
        term
        for term, count in doc_frequencies.items()
        if count >= 2 and 2 <= math.log(len(CORPUS) / count) <= 11
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, CORPUS))


def test_term_counts_match_regex_reference():
    texts = [
        "",
        "Été, été! ÉTÉ—«ete»",
        "हिन्दी 42 a_b",
        "...",
        prose(0, 120_000),
        *["x y"] * 40_000,
    ]
    actual = [
        (sorted(counts.occurrences[counts.row == row].tolist()), counts.total[row])
        for counts in count_terms(pa.array(texts).cast(pa.binary()))
        for row in range(min(len(counts.total), 5))
    ]
    assert actual[:5] == [
        (sorted(Counter(extract_terms(text)).values()), len(extract_terms(text)))
        for text in texts[:5]
    ]
    assert all(row_counts == ([1, 1], 2) for row_counts in actual[5:])


def test_terms_are_independent_of_chunk_boundaries():
    text = f"{prose(0, 90_000)} {'z' * 600_000} end"
    baseline, shifted = (
        next(count_terms(pa.array([preceding_text, text]).cast(pa.binary())))
        for preceding_text in ("", "12345 67")
    )
    assert (
        baseline.term.tolist() == shifted.term[shifted.row == 1].tolist()
        and baseline.total[1] == shifted.total[1]
    )


def test_fingerprints_match_iff_terms_in_idf_band_match(spark, lexicon, band):
    assert lexicon.table.table.count() == len(band)
    text = CORPUS[0][1]
    removed_term = next(term for term in extract_terms(text) if term in band)
    equivalent_texts = [
        text,
        " ".join(reversed(text.upper().split())),
        f"{text}, unheardof {text}",
        text.removeprefix("the "),
    ]
    different_texts = [
        " ".join(word for word in text.split() if word != removed_term),
        CORPUS[1][1],
    ]
    rows = (
        lexicon.fingerprint(
            documents(spark, enumerate(equivalent_texts + different_texts))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint == rows[0].fingerprint for row in rows] == [True] * 4 + [
        False
    ] * 2


def test_likeness_estimates_jaccard_similarity(spark, lexicon, band):
    rows = []
    for prefix_length in (0, 60, 120, 151):
        for (doc_id, text), (_, other_text) in zip(CORPUS[:100], CORPUS[100:]):
            variant = " ".join(
                text.split()[:prefix_length] + other_text.split()[prefix_length:]
            )
            terms, variant_terms = (
                band & set(extract_terms(doc)) for doc in (text, variant)
            )
            rows.append(
                (
                    doc_id,
                    text,
                    variant,
                    prefix_length,
                    len(terms & variant_terms) / len(terms | variant_terms),
                )
            )
    pairs = spark.createDataFrame(
        rows, "doc_id long, text string, other string, kept int, share double"
    )
    fingerprinted = lexicon.fingerprint(lexicon.fingerprint(pairs), "other", "theirs")
    grouped = fingerprinted.withColumn(
        "likeness", LexiconSubsetConfig().likeness("fingerprint", "theirs")
    ).groupBy("kept")
    for _, jaccard, estimate in grouped.avg("share", "likeness").collect():
        assert estimate == pytest.approx(jaccard, abs=0.07)


def test_joined_and_broadcast_lexicon_fingerprints_match_including_edge_cases(spark):
    docs = documents(spark, CORPUS[:60] + make_edge_case_texts(), clashing=True)
    broadcast, joined = (
        build_lexicon(docs, broadcast_bytes=size).fingerprint(docs)
        for size in (2**20, 0)
    )
    assert_same_rows(joined, broadcast)
    rows = broadcast.collect()
    assert len(rows) == 60 + len(make_edge_case_texts()) and all(
        row.fingerprint != "mine" == row.key for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(
        {frozenset(extract_terms(row.text)) for row in rows}
    )


def test_fingerprint_falls_back_to_all_terms_when_lexicon_is_empty(spark):
    lexicon = build_lexicon(documents(spark, []))
    assert lexicon.fingerprint(documents(spark, [])).collect() == []
    rows = (
        lexicon.fingerprint(documents(spark, [(1, "a b"), (2, "B, a"), (3, "a c")]))
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
