"""Content-defined anchors (minimizers) that route identical windows from different documents to the same shard.

A window's anchor is the minimum hash over its substrings of about half the window length. Identical
windows have the same anchor, and adjacent windows usually share one.
"""

from typing import NamedTuple

import numpy as np

from pricetrail.llm.arrays import (
    concat_ranges,
    find_run_starts,
    splitmix64,
    sliding_uint64_view,
)

SEGMENT_BYTES = 4096
_CHUNK_BYTES = 1 << 15
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor. Each covers window offsets [`start`, `end`) in text `row`."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray

    def pick(self, indexer: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(column[indexer] for column in self))


def compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Runs:
    """Group the windows of each text delimited by `offsets` into runs, split at multiples of `SEGMENT_BYTES`."""
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_BYTES):
        chunk_anchors = _compute_window_anchors(
            data[chunk_start : chunk_start + _CHUNK_BYTES + window_size], window_size
        )
        run_starts = find_run_starts(chunk_anchors)[1 if chunk_start else 0 :]
        change_points.append(run_starts + chunk_start)
        anchors.append(chunk_anchors[run_starts])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    n_windows = np.maximum(np.diff(offsets) - window_size + 1, 0)
    n_segments = -(-n_windows // SEGMENT_BYTES)
    splits = np.repeat(offsets[:-1], n_segments) + SEGMENT_BYTES * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    insert_idx = np.searchsorted(change_points, splits, "right")
    starts = np.insert(change_points, insert_idx, splits)
    anchors = np.insert(anchors, insert_idx, anchors[insert_idx - 1])

    rows = np.repeat(
        np.arange(len(n_windows)), np.diff(np.searchsorted(starts, offsets))
    )
    ends = np.minimum(np.append(starts, len(data))[1:] - offsets[rows], n_windows[rows])
    runs = Runs(rows, starts - offsets[rows], ends, splitmix64(anchors))
    return runs.pick(runs.start < runs.end)


def _compute_window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the anchor of every complete sliding window in `data`."""
    shingle_size = 8 * max(window_size // 16, 1)
    words = sliding_uint64_view(data) * _ODD_MULTIPLIER
    words ^= words >> 32
    hashes = np.zeros(len(data) - shingle_size + 1, np.uint64)
    for offset in range(0, shingle_size, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
    span = 1
    target_span = window_size - shingle_size + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
