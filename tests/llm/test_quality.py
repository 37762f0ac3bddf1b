import zlib

import pyarrow.parquet as pq
import pytest

from pricetrail.llm import queries
from pricetrail.llm.corpus import stratified_sample
from pricetrail.llm.quality import fit_quality_classifier
from tests.llm.builders import documents, make_edge_case_texts, prose


def junk(seed: int, words: int) -> str:
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return prose(seed, words).upper().replace(" ", "!! ")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (doc_id, (prose if doc_id % 3 else junk)(doc_id, 20 + doc_id))
        for doc_id in range(240)
    ]
    return fit_quality_classifier(
        documents(spark, rows),
        labels(spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)]),
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in held_out_rows
    ) >= 0.95 * len(held_out_rows)
    assert sum(
        (row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows
    ) <= 0.04 * len(held_out_rows)


def test_classifier_uses_full_document_text(spark, classifier):
    rows = [
        (1, prose(500, 2000)),
        (2, prose(500, 2000) + junk(501, 20_000)),
        (3, junk(502, 300) + prose(503, 20_000)),
    ]
    assert sorted(
        row.doc_id for row in classifier.keep_good(documents(spark, rows)).collect()
    ) == [1, 3]


def test_edge_case_row_scores_depend_only_on_text(spark, classifier):
    docs = documents(spark, make_edge_case_texts(), clashing=True)
    rows = classifier.score(docs).collect()
    assert len(rows) == len(make_edge_case_texts()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.columns == docs.columns and {
        row.score for row in filtered_df.collect()
    } == {"mine"}


def test_training_ignores_invalid_labels(spark):
    docs = documents(spark, make_edge_case_texts(), clashing=True)
    labels_df = labels(
        spark,
        [
            (903, 1),
            (903, 1),
            (904, 0),
            (904, 1),
            (905, None),
            (901, 7),
            (None, 0),
            (12345, 0),
        ],
    )
    scores = [
        row.score
        for row in fit_quality_classifier(docs, labels_df).score(docs).collect()
    ]
    assert scores == pytest.approx([2 / 3] * len(make_edge_case_texts()))


def test_fits_with_one_short_example_per_class(spark):
    docs = documents(spark, [(1, "a"), (2, "B!"), (3, None)])
    scored_df = fit_quality_classifier(docs, labels(spark, [(1, 1), (2, 0)])).score(
        docs
    )
    assert all(0 <= row.score <= 1 for row in scored_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert (
        fit_quality_classifier(documents(spark, []), labels(spark, []))
        .score(documents(spark, []))
        .collect()
        == []
    )


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id AS doc_id", "int(id % 20 = 0) AS label")
    sample = stratified_sample(df, 400, seed=0).collect()
    assert len(sample) <= 400 and 160 < sum(row.label for row in sample) < 240
    assert sample == stratified_sample(df.repartition(3), 400, seed=0).collect()
