"""Split texts into terms: lowercased runs of letters, marks and digits, each identified by a 48-bit hash."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricetrail.llm.arrays import (
    lengths_to_offsets,
    iter_text_chunks,
    find_run_starts,
    splitmix64,
)

_TERM_BITS = 48
_TERM_MASK = (1 << _TERM_BITS) - 1
_CHUNK_SIZE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class TermCounts(NamedTuple):
    """Term frequencies for a batch of texts, sorted by `row` and `term`, with each text's `total` term count."""

    row: np.ndarray
    term: np.ndarray
    occurrences: np.ndarray
    total: np.ndarray


def count_terms(texts: pa.Array, min_length: int = 1) -> Iterator[TermCounts]:
    """Count the terms in consecutive batches of the non-null UTF-8 `texts`. Row indices are relative to the batch.

    Terms shorter than `min_length` count only towards the totals.
    """
    max_chunk_length = min(_CHUNK_SIZE, texts.nbytes + len(texts))
    powers, inverse_powers = (
        np.full(max_chunk_length + 1, base, np.uint64).cumprod()
        for base in (_BASE, _INVERSE_BASE)
    )
    for batch in iter_text_chunks(texts, _CHUNK_SIZE, max_rows=1 << (63 - _TERM_BITS)):
        strings = [text.decode(errors="replace") + " " for text in batch.to_pylist()]
        offsets = lengths_to_offsets(np.array([len(string) for string in strings]))
        totals = np.zeros(len(strings), np.int64)
        key_chunks = []
        for starts, lengths, hashes in _find_terms(
            "".join(strings), powers, inverse_powers
        ):
            terms_per_row = np.diff(np.searchsorted(starts, offsets))
            keys = (
                np.repeat(np.arange(len(strings)) << _TERM_BITS, terms_per_row)
                | hashes & _TERM_MASK
            )
            totals += terms_per_row
            key_chunks.append(keys[lengths >= min_length])
        keys = np.sort(np.concatenate(key_chunks))
        group_starts = find_run_starts(keys)
        occurrences = np.diff(group_starts, append=len(keys))
        yield TermCounts(
            keys[group_starts] >> _TERM_BITS,
            keys[group_starts] & _TERM_MASK,
            occurrences,
            totals,
        )


def _find_terms(
    text: str, powers: np.ndarray, inverse_powers: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start offsets, lengths and hashes of the terms in each chunk. Terms longer than a chunk are split."""
    offset = 0
    while chunk := text[offset : offset + _CHUNK_SIZE]:
        code_points = _fold_case(np.frombuffer(f"{chunk} ".encode("utf-32-le"), "<u4"))
        starts, ends = (
            np.flatnonzero(np.diff(code_points != 0, prepend=False)).reshape(-1, 2).T
        )
        n_consumed = len(chunk)
        if code_points[n_consumed - 1] and starts[-1]:
            n_consumed = starts[-1]
            starts = starts[:-1]
            ends = ends[:-1]
        # A term's polynomial hash is the difference of two prefix sums, normalized to position 0.
        prefix_sums = (code_points * powers[: len(code_points)]).cumsum()
        yield offset + starts, ends - starts, splitmix64(
            np.diff(prefix_sums[ends], prepend=np.uint64(0)) * inverse_powers[starts]
        )
        offset += n_consumed


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the code points, mapping term separators to 0."""
    lookup_table = np.zeros(max(code_points.max() + 1, 128), np.uint32)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points >= 128]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lookup_table[code_point] = ord(chr(code_point).lower()[0])
    return lookup_table.take(code_points)
