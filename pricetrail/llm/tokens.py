"""Tokenize whole documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricetrail.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    iter_text_chunks,
    concat_ranges,
)
from pricetrail.llm.corpus import prepare_for_python_workers, text_or_empty

ID_TYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 16 << 20


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return one row per piece: doc_id, piece, start, length and ids.

    Only documents longer than `capacity` are split. The first piece holds the remainder, so all others
    are full. `ids` holds little-endian unsigned 32-bit integers. A null or empty text yields only
    `end_id`, invalid UTF-8 is replaced, and duplicate rows and null ids get no special handling.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = CachingEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        for batch in filter(len, batches):
            ids, offsets = encoder.encode(batch["text"])
            yield _build_pieces_batch(
                batch["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )

    texts_df = prepare_for_python_workers(
        docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
    )
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word when doing so cannot change the output.

    This is safe for plain byte-level tokenizers, whose tokens never extend from a word into a following
    space, period or comma.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all `texts` and the offsets that delimit each text's ids."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = (
            _word_start_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `words`, caching new words if they fit in the cache."""
        # The extra last slot absorbs writes for cached words that were not requested (index -1).
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(self._words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(self._words))
        )
        miss_indices = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        uncached_words = words.take(miss_indices)
        ids = pa.concat_arrays(
            [
                self._ids,
                *map(
                    self._tokenize,
                    iter_text_chunks(uncached_words, size=1 << 14, max_rows=1 << 14),
                ),
            ]
        )
        if self._words.nbytes + uncached_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return _to_binary_array(
            np.array(encoding.ids, ID_TYPE), lengths_to_offsets(token_counts)
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            set(token["content"]) & set(" .,") or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token starts, with one entry per byte plus one for the end.

    A token always starts at a period or comma after an ASCII letter, and at a space that does not follow
    whitespace. In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    is_start = np.append(data == ord(" "), False)
    is_start[1:] &= data > ord(" ")
    is_start[2:] &= data[:-1] != 0xC2
    is_start[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    follows_letter = (data[:-1] | 0x20) - ord("a") < 26
    is_start[1:-1] |= follows_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return is_start


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of `values`, split at `offsets`."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": _to_binary_array(token_ids, lengths_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )
