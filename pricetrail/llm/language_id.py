"""Language identification with a recurrent network that classifies every byte of a text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.arrays import flatten_to_bytes, lengths_to_offsets, concat_ranges
from pricetrail.llm.corpus import (
    prepare_for_python_workers,
    sample_excerpts,
    text_or_empty,
)
from pricetrail.llm.gru import PAD_TOKEN_ID, ByteGRU, train

UNDETERMINED = "und"
_VALUES_PER_STEP = 16_384


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    The training sample is capped at `max_examples` excerpts of `excerpt_chars` characters. Each of the
    `steps` trains on `batch_windows` windows of `window_bytes` bytes, sampled uniformly across languages.
    """

    max_examples: int = 8000
    excerpt_chars: int = 1000
    hidden: int = 16
    steps: int = 300
    batch_windows: int = 96
    window_bytes: int = 48
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its class labels, `languages`.

    Texts are split into consecutive windows of `window_bytes` so that inference can be batched.
    """

    languages: tuple[str, ...]
    network: ByteGRU
    window_bytes: int = 128

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_probabilities`, mean-pooled over the bytes of `text`, the prediction `lang_pred`, and its `score`.

        Null texts and texts with no letters are labelled 'und' with score 0. Ties are broken by language
        sort order. The prediction depends only on the text, regardless of its length.
        """

        @F.arrow_udf("array<double>")
        def predict_udf(texts: pa.Array) -> pa.Array:
            probs = self.pooled_probabilities(texts)
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * probs.shape[1],
                probs.ravel(),
            )

        labels = F.lit(list(self.languages))
        probs = predict_udf(text_or_empty())
        max_prob = F.array_max(probs)
        has_letter = text_or_empty().rlike(r"\p{L}")
        prediction = F.element_at(labels, F.array_position(probs, max_prob).cast("int"))
        return prepare_for_python_workers(docs).withColumns(
            {
                "lang_pred": F.when(has_letter, prediction).otherwise(UNDETERMINED),
                "score": F.when(
                    has_letter & (prediction != UNDETERMINED), max_prob
                ).otherwise(0.0),
                "lang_probabilities": F.map_from_arrays(labels, probs),
            }
        )

    def label_bytes(self, text: str) -> list[str]:
        """Predict the language of each byte in `text`, showing where a mixed-language text switches."""
        batches = self._read(*flatten_to_bytes(pa.array([text], pa.string())))
        return [
            self.languages[label]
            for _, mask, probs in batches
            for label in probs.argmax(axis=1).T[mask.T]
        ]

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities averaged over its bytes, or zeros for an empty text."""
        data, offsets = flatten_to_bytes(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for rows, mask, probs in self._read(data, offsets):
            probs *= mask[:, None].astype(np.float32)
            np.add.at(totals, rows, probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def _read(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run inference on batches of windows, yielding (text indices, non-padding mask, probabilities)."""
        window_counts = -(-np.diff(offsets) // self.window_bytes)
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[rows] + self.window_bytes * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        batch_size = _VALUES_PER_STEP // sum(self.network.outputs.shape[1:]) + 1
        for batch_start in range(0, len(rows), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            token_ids = _extract_windows(
                data, starts[batch], offsets[rows[batch] + 1], self.window_bytes
            )
            yield rows[batch], token_ids != PAD_TOKEN_ID, self.network.probabilities(
                token_ids
            )


def fit_language_identifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train a model to predict `lang` from `text` on a bounded sample drawn using `doc_id`.

    Rows with a null language or no text are ignored. If no rows remain, the model always predicts 'und'.
    """
    examples = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.col("lang").cast("string").alias("label"),
    )
    excerpts = sample_excerpts(
        examples, config.max_examples, config.excerpt_chars, config.seed
    )
    rng = np.random.default_rng(config.seed)
    languages = tuple(sorted(excerpts)) or (UNDETERMINED,)
    network = ByteGRU.random(config.hidden, len(languages), rng)
    if len(languages) > 1:
        batches = _iter_training_batches(
            [_augment_with_uppercase(excerpts[lang]) for lang in languages], config, rng
        )
        train(network, batches, config.steps, config.rate)
    return LanguageIdentifier(languages, network)


def _augment_with_uppercase(texts: list[bytes]) -> list[bytes]:
    """Add an uppercase copy of every tenth text, since uppercase bytes are underrepresented in samples."""
    return texts + [
        text.decode(errors="replace").upper().encode() for text in texts[::10]
    ]


def _iter_training_batches(
    excerpts: list[list[bytes]], config: TrainingConfig, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and labels indefinitely. Some windows are truncated to simulate short texts."""
    data, offsets = flatten_to_bytes(
        pa.array([text for texts in excerpts for text in texts], pa.binary())
    )
    label_offsets = lengths_to_offsets(np.array([len(texts) for texts in excerpts]))
    window_bytes = config.window_bytes
    while True:
        labels = rng.integers(len(excerpts), size=config.batch_windows)
        rows = rng.integers(label_offsets[labels], label_offsets[labels + 1])
        starts = rng.integers(
            offsets[rows],
            np.maximum(offsets[rows + 1] - window_bytes, offsets[rows]) + 1,
        )
        ends = np.minimum(
            offsets[rows + 1], starts + rng.integers(1, 6 * window_bytes, len(rows))
        )
        yield _extract_windows(data, starts, ends, window_bytes), labels


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return one column of `window_bytes` token ids per window, padded from its end offset onwards."""
    positions = starts + np.arange(window_bytes)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PAD_TOKEN_ID)
    )
