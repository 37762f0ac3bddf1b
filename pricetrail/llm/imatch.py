"""I-Match fingerprints: hashes of a document's mid-frequency terms.

Very common terms are uninformative and very rare ones are often noise, so a hash of the remaining
terms is robust to small edits (Chowdhury et al., 2002). Hashing random subsets of that lexicon
adds robustness to larger edits (Kołcz, Chowdhury and Alspector, 2004).
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.arrays import splitmix64
from pricetrail.llm.corpus import prepare_for_python_workers, text_or_empty
from pricetrail.llm.terms import TermCounts, count_terms
from pricetrail.operators.joins import BROADCAST_BYTES, Lookup
from pricetrail.session import materialize_with_metric

_SEPARATOR = ":"
_BYTES_PER_TERM = 8


@dataclass(frozen=True)
class LexiconSubsetConfig:
    """Settings for random lexicon subsets: `per_size` subsets at each of `sizes` sampling rates (1/2, 1/4, ...).

    For any document length, some subsets contain few enough of its terms that an edit may leave them
    unchanged. A document with fewer than `min_terms` lexicon terms falls back to using all of its terms.
    """

    sizes: int = 12
    per_size: int = 5
    min_terms: int = 5
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.sizes * self.per_size < 64:
            raise ValueError("There must be between 1 and 63 subsets")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

        Returns 1 if the primary signatures match. Otherwise solves for the similarity J, given that
        -log2(1 - J) subsets are expected to match per series of sizes. Returns null if either input is null.
        """
        left_hashes = F.split(left, _SEPARATOR)
        right_hashes = F.split(right, _SEPARATOR)
        n_matches = F.array_size(F.array_intersect(left_hashes, right_hashes))
        return F.when(left_hashes[0] == right_hashes[0], 1.0).otherwise(
            1 - F.pow(0.5, n_matches / self.per_size)
        )

    def sign(self, texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
        """Compute the fingerprints of UTF-8 `texts`. The terms in `lexicon` must be sorted."""
        return pa.array(
            [fp for counts in count_terms(texts) for fp in self._sign(counts, lexicon)],
            pa.string(),
        )

    def _sign(self, counts: TermCounts, lexicon: np.ndarray) -> list[str]:
        n_texts = len(counts.total)
        term_mask = np.zeros(len(counts.term), bool)
        if len(lexicon):
            term_mask = (
                lexicon.take(np.searchsorted(lexicon, counts.term), mode="clip")
                == counts.term
            )
        term_mask |= (
            np.bincount(counts.row[term_mask], minlength=n_texts) < self.min_terms
        )[counts.row]
        terms = counts.term[term_mask]
        offsets = np.searchsorted(counts.row[term_mask], np.arange(n_texts + 1))

        signatures = [
            [hashlib.sha1(data).hexdigest()]
            for data in _split_terms_by_text(terms, offsets)
        ]
        memberships = self._memberships(terms)
        for subset in range(self.sizes * self.per_size):
            indices = np.flatnonzero(memberships & (1 << subset) != 0)
            for hashes, data in zip(
                signatures,
                _split_terms_by_text(terms[indices], np.searchsorted(indices, offsets)),
            ):
                if data:
                    hashes.append(xxhash.xxh32_hexdigest(data, subset))
        return [_SEPARATOR.join(hashes) for hashes in signatures]

    def _memberships(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's subset membership bitmask. Each round halves the subsets still above their target size."""
        bitmasks = np.full(len(terms), -1)
        random_bits = terms + self.seed
        for level in range(self.sizes):
            random_bits = splitmix64(random_bits)
            bitmasks &= random_bits | (1 << level * self.per_size) - 1
        return bitmasks


@dataclass(frozen=True)
class Lexicon:
    """The terms within the IDF band, stored as a lookup `table` and, if small enough, a broadcast `array`."""

    table: Lookup
    array: Broadcast | None

    def fingerprint(
        self,
        docs: DataFrame,
        text_col: str = "text",
        output_col: str = "fingerprint",
        subsets: LexiconSubsetConfig = LexiconSubsetConfig(),
    ) -> DataFrame:
        """Add a fingerprint of each full text: a SHA-1 of its sorted lexicon terms, then a short hash per subset.

        Subsets containing none of its terms are skipped. Identical texts get the same fingerprint, as do
        all texts with no terms, including nulls. The texts need not come from the lexicon's corpus.
        """
        body = text_or_empty(text_col).cast("binary")
        lexicon_bc = self.array
        if lexicon_bc is not None:
            sign_udf = F.arrow_udf(
                lambda texts: subsets.sign(texts, lexicon_bc.value), "string"
            )
            return docs.withColumn(output_col, sign_udf(body))

        keyed = docs.select(
            F.struct("*").alias("row"),
            body.alias("body"),
            F.xxhash64("doc_id", body).alias("key"),
        )
        terms = keyed.select(
            "key",
            F.explode(F.arrow_udf(_extract_term_lists, "array<long>")("body")).alias(
                "term"
            ),
        )
        matched = (
            self.table.join_to(terms, ["term"], "key")
            .groupBy("key")
            .agg(F.collect_set("term").alias("known"))
        )
        sign_udf = F.arrow_udf(
            lambda texts, term_ids: subsets.sign(
                texts, np.unique(term_ids.flatten().to_numpy())
            ),
            "string",
        )
        fingerprinted = keyed.join(matched, "key", "left").withColumn(
            "signed", sign_udf("body", "known")
        )
        return fingerprinted.select(
            F.col("row").withField(output_col, F.col("signed")).alias("row")
        ).select("row.*")


def build_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = (2.0, 11.0),
    min_documents: int = 2,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> Lexicon:
    """Build a lexicon of terms whose inverse document frequency, ln(rows / rows with the term), is in `idf_band`.

    All rows are counted, including duplicates and rows without text. A term must occur in at least
    `min_documents` rows. A lexicon larger than `broadcast_bytes` is joined to the documents' terms
    instead of being broadcast, with the same result.
    """
    n_docs = docs.count()
    max_doc_freq, min_doc_freq = (n_docs * math.exp(-idf) for idf in idf_band)
    texts = prepare_for_python_workers(
        docs.select(text_or_empty().cast("binary").alias("body"))
    )
    by_term = texts.mapInArrow(
        _count_document_frequencies, "term long, documents long"
    ).groupBy("term")
    band_terms = by_term.agg(F.sum("documents").alias("documents")).filter(
        F.col("documents").between(max(min_doc_freq, min_documents), max_doc_freq)
    )
    table, n_terms = materialize_with_metric(
        band_terms.select("term"), "lexicon", F.count("*")
    )
    size_bytes = n_terms * _BYTES_PER_TERM
    if size_bytes > broadcast_bytes:
        return Lexicon(Lookup(table, size_bytes), None)
    sorted_terms = np.sort(table.toArrow()["term"].to_numpy())
    return Lexicon(
        Lookup(table, size_bytes),
        docs.sparkSession.sparkContext.broadcast(sorted_terms),
    )


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        terms = np.concatenate([counts.term for counts in count_terms(batch["body"])])
        yield pa.record_batch(
            list(np.unique(terms, return_counts=True)), ["term", "documents"]
        )


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    term_lists = []
    for counts in count_terms(texts):
        term_lists += np.split(
            counts.term, np.searchsorted(counts.row, np.arange(1, len(counts.total)))
        )
    return pa.array(term_lists, pa.list_(pa.int64()))


def _split_terms_by_text(terms: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize `terms` and split them at `offsets` into one byte string per text."""
    data = terms.astype("<i8", copy=False).tobytes()
    byte_offsets = (offsets * _BYTES_PER_TERM).tolist()
    return [data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]
