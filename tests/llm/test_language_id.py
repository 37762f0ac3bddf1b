import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricetrail.llm import queries
from pricetrail.llm.gru import PAD_TOKEN_ID, ByteGRU
from pricetrail.llm.language_id import TrainingConfig, fit_language_identifier
from tests.llm.builders import SYLLABLES, documents, make_edge_case_texts, prose


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, prose(seed, 50, lang), lang, None)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return fit_language_identifier(
        documents(spark, rows + make_edge_case_texts(), clashing=True),
        TrainingConfig(steps=80),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(*(param.astype(float) for param in ByteGRU.random(3, 2, rng)))
    token_ids = rng.integers(4, size=(7, 3))
    labels = np.array([0, 1, 1])
    token_ids[4:, 1] = PAD_TOKEN_ID

    def loss(model: ByteGRU) -> float:
        return -np.log(model.probabilities(token_ids)[:, labels, np.arange(3)])[
            token_ids != PAD_TOKEN_ID
        ].mean()

    for name, grad in network.gradient(token_ids, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=grad.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-5
        )


def test_gru_is_bidirectional_and_ignores_padding():
    network = ByteGRU.random(4, 3, np.random.default_rng(0))
    probs = network.probabilities(
        np.array(
            [[1, 2, 3, PAD_TOKEN_ID], [9, 2, 3, PAD_TOKEN_ID], [1, 2, 9, PAD_TOKEN_ID]]
        ).T
    )
    assert not np.allclose(probs[1, :, 0], probs[1, :, 1]) and not np.allclose(
        probs[1, :, 0], probs[1, :, 2]
    )
    assert np.allclose(
        probs[:3, :, :1], network.probabilities(np.array([[1], [2], [3]]))
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    rows = queries.languages(spark, data_dir).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_labels_every_byte_and_pools_over_full_document(spark, identifier):
    north_text = prose(100, 3000, "north")
    south_text = prose(101, 9000, "south")
    labels = identifier.label_bytes(north_text + south_text)
    boundary = len(north_text.encode())
    assert len(labels) == len((north_text + south_text).encode())
    assert labels[:boundary].count("north") + labels[boundary:].count(
        "south"
    ) > 0.97 * len(labels)
    row = identifier.identify(documents(spark, [(1, north_text + south_text)])).first()
    assert row.lang_pred == "south" and row.lang_probabilities[
        "north"
    ] == pytest.approx(boundary / len(labels), abs=0.03)


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = identifier.identify(
        documents(spark, make_edge_case_texts(), clashing=True)
    ).collect()
    assert len(rows) == len(make_edge_case_texts())
    for row in rows:
        expected = (
            "und"
            if not any(map(str.isalpha, row.text or ""))
            else "east" if "ж" in row.text else "north"
        )
        assert row.lang_pred == expected and (
            row.score == 0 if expected == "und" else 0.5 < row.score <= 1
        )


def test_handles_empty_and_single_language_training_sets(spark):
    docs = documents(spark, [(1, "some words", "en", None)])
    untrained_model = fit_language_identifier(documents(spark, []))
    assert untrained_model.identify(documents(spark, [])).collect() == []
    assert untrained_model.identify(docs).select("lang_pred", "score").collect() == [
        ("und", 0.0)
    ]
    assert fit_language_identifier(docs).identify(docs).select(
        "lang_pred", "score"
    ).collect() == [("en", 1.0)]
