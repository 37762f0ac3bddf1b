"""Score text quality by comparing compressed sizes under dictionaries trained on good and bad text."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.corpus import (
    stratified_sample,
    prepare_for_python_workers,
    sample_excerpts,
    text_or_empty,
)
from pricetrail.session import materialize_with_metric

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard compression settings.

    Each text is compressed in evenly sized chunks of at most `chunk_bytes`. Without chunking, a long
    text would act as its own dictionary, and its length would bias its score.
    """

    dictionary_bytes: int = 256 * 1024
    level: int = 3
    chunk_bytes: int = 1024

    def dictionary(self, texts: Sequence[bytes]) -> bytes:
        """Train a Zstandard dictionary of at most half the size of `texts`.

        Falls back to the raw text if there is too little to train on.
        """
        chunks = [chunk for text in texts for chunk in self._chunks(text)]
        dict_size = min(self.dictionary_bytes, sum(map(len, chunks)) // 2)
        try:
            return zstandard.train_dictionary(
                dict_size, chunks, k=200, d=8, level=self.level
            ).as_bytes()
        except zstandard.ZstdError:
            return b"".join(chunks)[: self.dictionary_bytes]

    def sizes(self, texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
        """Return the compressed size of each text, summed over its chunks."""
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(
            self.level, zstd_dict, write_content_size=False, write_dict_id=False
        ).compress
        return np.array(
            [
                sum(len(compress(chunk)) for chunk in self._chunks(text))
                for text in texts
            ],
            float,
        )

    def _chunks(self, text: bytes) -> Iterator[bytes]:
        n_chunks = -(-len(text) // self.chunk_bytes)
        return (
            text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
            for i in range(n_chunks)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression classifier over compression features.

    `good` and `bad` are the per-class dictionaries, and `curve` holds the coefficients of the `evidence` features.
    """

    good: bytes
    bad: bytes
    compression: CompressionConfig = CompressionConfig()
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return one feature row per text: size difference, log compression ratio, and 1 for the intercept.

        The size difference is the compressed size with the bad dictionary minus that with the good one,
        per byte of text. The ratio indicates how large a difference to expect, since repetitive text
        gains little from either dictionary.
        """
        good_sizes, bad_sizes = (
            self.compression.sizes(texts, dictionary)
            for dictionary in (self.good, self.bad)
        )
        lengths = np.maximum([len(text) for text in texts], 1)
        ratio = np.maximum(np.minimum(good_sizes, bad_sizes), 1) / lengths
        return np.column_stack(
            [(bad_sizes - good_sizes) / lengths, np.log(ratio), np.ones(len(texts))]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`: the probability that the full `text` is good.

        The score depends only on the text, so identical texts get identical scores. Null or empty
        text is scored as incompressible under both dictionaries.
        """

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid((self.evidence(texts.to_pylist()) * self.curve).sum(axis=1))
            )

        return prepare_for_python_workers(docs).withColumn(
            "score", predict_probability(text_or_empty().cast("binary"))
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving their columns unchanged."""
        scored_df = self.score(docs.select(F.struct("*").alias("row"), "text"))
        return scored_df.filter(F.col("score") >= threshold).select("row.*")


def fit_quality_classifier(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 4000,
    excerpt_chars: int = 2000,
    compression: CompressionConfig = CompressionConfig(),
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on the `docs` labelled 1 (good) or 0 (bad) in `labels_df` (doc_id, quality).

    The training sample is limited to `max_examples` excerpts of `excerpt_chars` characters, half from
    each class. The logistic regression is fitted on excerpts held out from dictionary training,
    reweighted to match the class prior.

    Other label values, null ids, empty texts and documents with conflicting labels are ignored. If either
    class has no examples, every text scores the smoothed share of good labels (0.5 with no labels).
    """
    valid_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("mean"))
        .filter(F.col("mean").isin(0, 1))
        .select("doc_id", F.col("mean").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels_df, (n_good, n_labels) = materialize_with_metric(
        valid_labels_df,
        "labels",
        F.array(F.count_if(F.col("label") == 1), F.count("*")),
    )
    good_prior = (n_good + 1) / (n_labels + 2)

    sampled_labels_df = F.broadcast(
        stratified_sample(valid_labels_df, max_examples, seed)
    )
    excerpts_by_label = sample_excerpts(
        docs.select("doc_id", "text").join(sampled_labels_df, "doc_id"),
        max_examples,
        excerpt_chars,
        seed,
    )
    if len(excerpts_by_label) < 2:
        return QualityClassifier(
            b"", b"", compression, (0.0, 0.0, math.log(good_prior / (1 - good_prior)))
        )
    return _fit_calibrated_classifier(
        excerpts_by_label[1], excerpts_by_label[0], good_prior, compression
    )


def _fit_calibrated_classifier(
    good_texts: list[bytes],
    bad_texts: list[bytes],
    good_prior: float,
    compression: CompressionConfig,
) -> QualityClassifier:
    """Train the dictionaries on two thirds of the examples, and calibrate the probabilities on the rest."""

    def split_holdout(texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
        n_holdout = len(texts) // 3
        return texts[n_holdout:], texts[:n_holdout] or texts

    (good_texts, good_holdout), (bad_texts, bad_holdout) = split_holdout(
        good_texts
    ), split_holdout(bad_texts)
    classifier = QualityClassifier(
        compression.dictionary(good_texts),
        compression.dictionary(bad_texts),
        compression,
    )
    coefficients = _fit_platt_scaling(
        classifier.evidence(good_holdout), classifier.evidence(bad_holdout), good_prior
    )
    return replace(classifier, curve=coefficients)


def _fit_platt_scaling(
    good_features: np.ndarray, bad_features: np.ndarray, good_prior: float
) -> tuple[float, ...]:
    """Fit logistic regression coefficients to the features of good and bad texts using Newton's method.

    Targets are smoothed to lie inside (0, 1), which keeps the coefficients finite when the classes are separable.
    """
    features = np.concatenate([good_features, bad_features])
    class_counts = [len(good_features), len(bad_features)]
    targets = np.repeat(
        [
            (len(good_features) + 1) / (len(good_features) + 2),
            1 / (len(bad_features) + 2),
        ],
        class_counts,
    )
    sample_weights = np.repeat(
        [good_prior / len(good_features), (1 - good_prior) / len(bad_features)],
        class_counts,
    )

    def log_loss(coefficients: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, features @ coefficients)
            - targets * (features @ coefficients)
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features
        step = (
            np.linalg.pinv(hessian)
            @ features.T
            @ (sample_weights * (probabilities - targets))
        )
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return tuple(coefficients.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
