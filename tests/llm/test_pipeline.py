from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from pricetrail.llm.corpus import read_table
from pricetrail.session import materialize
from tests.llm.builders import documents, make_edge_case_texts
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_simhash import reference_simhash


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    input_df = read_table(spark, small_dir, "documents")
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    }
    high_quality_words = max(
        (row.text for row in input_df.collect() if labels.get(row.doc_id)), key=len
    ).split()
    # Add two near-duplicates that share no line with any other document, so only SimHash can detect them.
    reversed_text = " ".join(reversed(high_quality_words))
    near_duplicates = [
        (1000, reversed_text, "en", "src0"),
        (1001, reversed_text.replace(" ", "  ", 1), "en", "src0"),
    ]
    docs = documents(
        spark,
        [
            *(row[:4] for row in input_df.collect()),
            *near_duplicates,
            *make_edge_case_texts(),
        ],
        clashing=True,
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, small_dir), name)
        assert name == "best_fit_packing" or result.dtypes == docs.dtypes
        docs, stage_outputs[name] = result, result.collect()
    doc_ids = {
        name: {row.doc_id for row in rows} for name, rows in stage_outputs.items()
    }

    retained_by_label = Counter(
        quality
        for doc_id, quality in labels.items()
        if doc_id in doc_ids["quality_classifier"]
    )
    assert retained_by_label[1] >= 0.95 * sum(labels.values()) and retained_by_label[
        0
    ] <= 0.3 * (len(labels) - sum(labels.values()))

    line_counts = Counter(
        line.strip()
        for row in set(stage_outputs["line_dedup"])
        for line in (row.text or "").split("\n")
    )
    assert all(count == 1 for line, count in line_counts.items() if len(line) >= 20)
    assert all(
        row.n_chars == len(row.text or "") and row.score == "mine"
        for row in stage_outputs["line_dedup"]
    )

    fingerprints = [
        reference_simhash(row.text) for row in stage_outputs["simhash_near_dedup"]
    ]
    assert all(
        (left ^ right).bit_count() > 3
        for i, left in enumerate(fingerprints)
        for right in fingerprints[:i]
    )
    assert {1000, 1001} <= doc_ids["line_dedup"] and {1000, 1001} & doc_ids[
        "simhash_near_dedup"
    ] == {1000}

    assert (
        doc_ids["best_fit_packing"]
        == doc_ids["source_mixing"]
        < doc_ids["simhash_near_dedup"]
        < doc_ids["line_dedup"]
    )
    assert count_gapless_sequences(stage_outputs["best_fit_packing"], 2048) > 0


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
