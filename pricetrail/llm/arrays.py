"""Array helpers for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all `texts` end to end, and the offsets between which each lies. Null counts as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(texts: pa.Array, size: int, max_rows: int) -> Iterator[pa.Array]:
    """Cut `texts` into consecutive slices of about `size` bytes and at most `max_rows`. A longer text stays whole."""
    starts = find_run_starts(
        flatten_to_bytes(texts)[1][:-1] // size, np.arange(len(texts)) // max_rows
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the equally long `columns` changes its value, and position 0."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each of the `starts` on, as many as its length says, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The boundaries of pieces with these `lengths`, laid end to end from 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers: the output function of the SplitMix64 generator."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return (mixed ^ (mixed >> 31)).view(np.int64)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """For each position of `data` and for its end, the next eight bytes as one little-endian number, zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
