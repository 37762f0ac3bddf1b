"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest common prefix (PLCP) array.

Based on Nong, Zhang and Chan (2009), and Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

from pricetrail.llm.arrays import sliding_uint64_view

_EMPTY = -1
_SMALL_BLOCK = 96
_WORDS_PER_BATCH = 1 << 15


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array `data`, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int32)
    text[:-1] = np.cumsum(np.bincount(data, minlength=1) > 0, dtype=np.int32)[data]
    return _sort_suffixes(text)[1:]


def build_plcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position in `data`, the LCP length of its suffix and the previous one in `suffix_array`.

    If both suffixes are preceded by the same byte, the value is reducible: it is the previous position's
    value minus one. Only irreducible positions are compared, eight bytes at a time.
    """
    size = len(data)
    prev_suffix = np.full(size, size)
    prev_suffix.put(suffix_array[1:], suffix_array[:-1])
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        data[:-1] == data.take(prev_suffix[1:] - 1)
    )

    words = sliding_uint64_view(data).copy()
    match_end = np.zeros(size, np.int32)
    left = np.flatnonzero(~is_reducible)
    right, n_compared = prev_suffix[left], 0
    while len(left):
        # Compare more words per pair as the number of pairs that still match shrinks.
        offsets = (
            n_compared
            + 8 * np.arange(min(_WORDS_PER_BATCH // len(left), n_compared) + 1)[:, None]
        )
        diff_bits = words.take(left + offsets, mode="clip") ^ words.take(
            right + offsets, mode="clip"
        )
        first_mismatch = offsets + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3)
        n_compared += 8 * len(offsets)
        lcp = np.minimum(
            np.where(diff_bits, first_mismatch, n_compared).min(axis=0),
            size - np.maximum(left, right),
        )
        match_end[left] = left + lcp
        still_matching = np.flatnonzero(lcp == n_compared)
        left = left[still_matching]
        right = right[still_matching]
    return np.maximum.accumulate(match_end) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of `text`, which must use contiguous symbol ids and end with a unique 0 sentinel."""
    if text.max() == len(text) - 1:
        suffix_array = np.empty_like(text)
        suffix_array[text] = np.arange(len(text))
        return suffix_array
    is_s_type = _classify(text)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    buckets = _Buckets(text, is_s_type)
    substring_order = buckets.induce(
        lms_positions[_radix_argsort(text[lms_positions], len(buckets.ends))]
    )
    reduced_text = _rank_lms_substrings(text, lms_positions, substring_order)
    return buckets.induce(lms_positions[_sort_suffixes(reduced_text)])


def _classify(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix), determined by the first differing symbol."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat((text[1:] > text[:-1])[changes], np.diff(changes, prepend=-1)), True
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each leftmost S-type (LMS) substring with its dense rank."""
    lms_indices = np.full(len(text), _EMPTY, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices.take(substring_order)
    order = order.compress(order != _EMPTY)
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order]

    differs_from_prev = np.ones(len(order), bool)
    pending = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    while len(pending):
        pending = pending[
            text.take(starts[pending] + offset)
            == text.take(starts[pending - 1] + offset)
        ]
        at_end = lengths[pending] == offset
        differs_from_prev[pending[at_end]] = False
        pending, offset = pending[~at_end], offset + 1
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(differs_from_prev, dtype=np.int32) - 1
    return ranks


class _Buckets:
    """Bucket layout of a suffix array: one bucket per first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        type_counts = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
        sizes = type_counts[0::2] + type_counts[1::2]
        self.text = text
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.for_smaller = np.repeat(np.arange(len(type_counts)) % 2 == 1, type_counts)
        min_dtype = np.min_scalar_type(-len(sizes) - 1)
        prev_symbols = np.roll(text, 1).astype(min_dtype) + 1
        prev_is_s_type = np.roll(is_s_type, 1)
        prev_symbols[0] = 0
        self.larger_before = prev_symbols * ~prev_is_s_type + _EMPTY
        self.smaller_before = prev_symbols * prev_is_s_type + _EMPTY

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes.

        LMS suffixes are placed at their bucket tails. A forward scan then places the L-type suffixes and a
        backward scan the S-type ones. Suffix 0 induces nothing, so it is the placeholder for slots to skip.
        """
        suffix_array = self.for_smaller.astype(np.int32) + _EMPTY
        symbols = self.text[sorted_lms]
        lms_offsets = self.ends - np.cumsum(
            np.bincount(symbols, minlength=len(self.ends))
        )
        suffix_array[lms_offsets[symbols] + np.arange(len(sorted_lms))] = sorted_lms
        _scan(suffix_array, self.starts.copy(), self.larger_before)
        suffix_array[1:][self.for_smaller[1:]] = _EMPTY
        _scan(suffix_array[::-1], len(suffix_array) - self.ends, self.smaller_before)
        return suffix_array


def _scan(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan `suffix_array`, writing each suffix's predecessor to the next free slot of its bucket.

    All slots before the next empty one are final, so they are processed as one vectorized block. Small
    blocks, such as those within a run of one symbol, are faster to process with a scalar loop.
    """
    pos, lookahead = 0, 256
    index_range = np.arange(1 << 15)
    views = [memoryview(array) for array in (suffix_array, bucket_heads, prev_buckets)]
    while pos < len(suffix_array):
        block = suffix_array[pos : pos + lookahead].astype(np.intp)
        min_index = block.argmin()
        if block[min_index] == _EMPTY:
            block = block[:min_index]
        if len(block) < _SMALL_BLOCK:
            _scan_slots(*views, slice(pos, pos + _SMALL_BLOCK))
            pos, lookahead = pos + _SMALL_BLOCK, 256
            continue
        pos = pos + len(block)
        lookahead = min(2 * len(block) + 256, len(index_range))
        buckets = prev_buckets.take(block)
        inducing = (buckets != _EMPTY).nonzero()[0]
        if not len(inducing):
            continue
        inducing = inducing[_radix_argsort(buckets[inducing], len(bucket_heads))]
        buckets = buckets[inducing].astype(np.intp)
        indices = index_range[: len(inducing)]
        group_starts = indices.copy()
        group_starts[1:] *= buckets[1:] != buckets[:-1]
        suffix_array[
            bucket_heads[buckets] + indices - np.maximum.accumulate(group_starts)
        ] = (block[inducing] - 1)
        np.add.at(bucket_heads, buckets, 1)


def _scan_slots(
    suffix_array: memoryview,
    bucket_heads: memoryview,
    prev_buckets: memoryview,
    slots: slice,
) -> None:
    for suffix in suffix_array[slots]:
        if (bucket := prev_buckets[suffix]) != _EMPTY:
            suffix_array[bucket_heads[bucket]] = suffix - 1
            bucket_heads[bucket] += 1


def _radix_argsort(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return a stable argsort of `symbols` in linear time, relying on numpy's radix sort for 16-bit keys."""
    order = symbols.astype(np.uint8 if alphabet_size <= 1 << 8 else np.uint16).argsort(
        kind="stable"
    )
    if alphabet_size > 1 << 16:
        order = order[(symbols[order] >> 16).astype(np.uint16).argsort(kind="stable")]
    return order
