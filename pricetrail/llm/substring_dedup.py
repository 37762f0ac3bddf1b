"""Exact substring deduplication: remove passages found in an earlier document, using one suffix array per shard.

A suffix array of the whole corpus would not fit in one task, so the text is sharded by content such
that all occurrences of a window of `min_bytes` bytes end up in the same shard:

1. Emit the distinct anchors of each block of documents (see `anchors`). A window whose anchor occurs
   in only one document cannot be a duplicate, so most of the text skips the remaining steps.
2. Assign each shared anchor to a shard. A passage's anchors map to the same shard, so it is shuffled intact.
3. Build each shard's suffix array. Adjacent suffixes with a common prefix of `min_bytes` start with the same window.
4. Cogroup the duplicate spans with their documents and remove them.

Hashes are only used for partitioning. Equality is always determined by comparing bytes.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetrail.llm.anchors import SEGMENT_BYTES, Runs, compute_anchor_runs
from pricetrail.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from pricetrail.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    prepare_for_python_workers,
    text_or_empty,
)
from pricetrail.llm.induced_sorting import build_plcp_array, build_suffix_array

_LONG = pa.int64()
_KEY_FIELDS = dict.fromkeys(DOCUMENT_KEY, _LONG)
_SPAN_FIELDS = {"start": _LONG, "end": _LONG}
_SPANS_SCHEMA = pa.schema(_KEY_FIELDS | _SPAN_FIELDS)
_PIECES_SCHEMA = pa.schema(
    {
        "shard": _LONG,
        **_KEY_FIELDS,
        "starts": pa.list_(_LONG),
        "size": _LONG,
        "body": pa.binary(),
        "common": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "n_bytes": _LONG,
        "spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "kept": pa.binary(),
    }
)
_ANCHORS_SCHEMA = (
    "block long, bucket long, anchor array<int>, home array<long>, runs array<long>"
)
_BYTES_PER_ROW = 64
_BLOCKS_PER_BUCKET = 4
_SPANS_PER_BATCH = 50_000


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and skew settings. None of them affects the result.

    A task loads `block_bytes` of documents, or sorts `shard_bytes` of passages, at a time. An anchor
    with over `common_runs` occurrences gets a dedicated shard, and its pieces are deduplicated
    before the shuffle. Above `split_runs` occurrences, its windows are sharded individually.
    """

    block_bytes: int = 4 << 20
    shard_bytes: int = 1 << 19
    common_runs: int = 100
    split_runs: int = 50_000


class _Piece(NamedTuple):
    """A substring at each of `starts` in a document. `body` is None if it is known to occur in an earlier document."""

    shard: int
    doc_order: int
    doc_digest: int
    starts: list[int]
    size: int
    body: bytes | None
    common: bool


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: doc_id, n_bytes, the maximal removed `spans` (start, end) of the
    UTF-8 text, the `kept` bytes, and their decoded `text`, excluding characters split by a span boundary.

    Matches are computed on the original input and never cross document boundaries. Null text is treated
    as empty, and texts may have any length. Duplicates within a document, or between rows with the
    same id, are retained. Rows with a null id are ordered last.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        *document_key(),
        text_or_empty().cast("binary").alias("body"),
    )
    total_bytes = texts_df.agg(F.sum(F.length("body") + _BYTES_PER_ROW)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / sharding.block_bytes)
    n_buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
    block_id = F.pmod("doc_digest", F.lit(n_blocks))
    texts_df = prepare_for_python_workers(texts_df)

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.withColumn("block", block_id).groupBy("block")

    block_anchors_df = group_by_block(texts_df).applyInArrow(
        lambda block: _emit_block_anchors(block, min_bytes, n_buckets),
        f"{_ANCHORS_SCHEMA}, shared array<boolean>",
    )
    shared_anchors_df = block_anchors_df.groupBy("bucket").applyInArrow(
        _find_shared_anchors, _ANCHORS_SCHEMA
    )
    pieces_df = (
        group_by_block(texts_df)
        .cogroup(shared_anchors_df.groupBy("block"))
        .applyInArrow(
            lambda block, anchors: _extract_shared_pieces(
                block, anchors, min_bytes, n_buckets, sharding
            ),
            from_arrow_schema(_PIECES_SCHEMA),
        )
    )
    spans_df = (
        pieces_df.repartition("shard")
        .sortWithinPartitions("shard", "body", "doc_order")
        .mapInArrow(
            lambda batches: _search_shards(batches, min_bytes, sharding.shard_bytes),
            from_arrow_schema(_SPANS_SCHEMA),
        )
    )
    result_df = (
        group_by_block(texts_df)
        .cogroup(group_by_block(spans_df))
        .applyInArrow(_remove_spans, from_arrow_schema(_RESULT_SCHEMA))
    )
    return result_df.withColumn(
        "text", F.udf(_decode_retained_bytes, "string", useArrow=True)("kept", "spans")
    )


def _compute_block_runs(block: pa.Table, window_size: int, n_buckets: int) -> Runs:
    """Compute a block's anchor runs, reducing each anchor to its bucket and low 32 bits, the only parts shuffled."""
    runs = compute_anchor_runs(*flatten_to_bytes(block["body"]), window_size)
    return runs._replace(anchor=runs.anchor % (n_buckets << 32))


def _emit_block_anchors(block: pa.Table, window_size: int, n_buckets: int) -> pa.Table:
    """Return the distinct anchors of a block, as one row of arrays per bucket.

    An anchor's `home` shard is the minimum hash of the document segments in which it occurs.
    """
    runs = _compute_block_runs(block, window_size, n_buckets)
    segment_hashes = splitmix64(
        block["doc_digest"].to_numpy()[runs.row] + runs.start // SEGMENT_BYTES
    )
    order = runs.anchor.argsort()
    group_starts = find_run_starts(runs.anchor[order])
    row_indices = runs.row[order]
    anchors = runs.anchor[order[group_starts]]
    columns = {
        "anchor": anchors.astype(np.int32),
        "home": np.minimum.reduceat(segment_hashes[order], group_starts),
        "runs": np.diff(group_starts, append=len(order)),
        "shared": np.minimum.reduceat(row_indices, group_starts)
        != np.maximum.reduceat(row_indices, group_starts),
    }
    anchors_by_bucket = _collect_lists_by_key(
        "bucket", anchors >> 32, order[group_starts], columns
    )
    return anchors_by_bucket.append_column(
        "block", pa.repeat(block["block"][0], len(anchors_by_bucket))
    )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's anchors that occur in multiple documents, with their corpus-wide home shards and counts."""
    anchors, home_shards, run_counts, is_shared_in_block = (
        _flatten_list_column(bucket, name)
        for name in ("anchor", "home", "runs", "shared")
    )
    block_ids = _repeat_per_anchor(bucket, "block")
    order = anchors.argsort()
    group_starts = find_run_starts(anchors[order])
    block_counts = np.diff(group_starts, append=len(order))
    is_shared = (block_counts > 1) | is_shared_in_block[order[group_starts]]
    block_counts = block_counts[is_shared]
    order = order[concat_ranges(group_starts[is_shared], block_counts)]
    group_starts = lengths_to_offsets(block_counts)[:-1]
    columns = {
        "anchor": anchors[order],
        "home": np.repeat(
            np.minimum.reduceat(home_shards[order], group_starts), block_counts
        ),
        "runs": np.repeat(
            np.add.reduceat(run_counts[order], group_starts), block_counts
        ),
    }
    anchors_by_block = _collect_lists_by_key("block", block_ids[order], order, columns)
    return anchors_by_block.append_column(
        "bucket", pa.repeat(bucket["bucket"][0], len(anchors_by_block))
    )


def _collect_lists_by_key(
    key_column: str,
    keys: np.ndarray,
    positions: np.ndarray,
    columns: dict[str, np.ndarray],
) -> pa.Table:
    """Collect `columns` into one row of lists per key, ordered by `positions` so equal `home` values compress well."""
    order = (keys << 32 | positions).argsort()
    group_starts = find_run_starts(keys[order])
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    list_columns = {
        column: pa.ListArray.from_arrays(offsets, values[order])
        for column, values in columns.items()
    }
    return pa.table({key_column: keys[order[group_starts]], **list_columns})


def _flatten_list_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _repeat_per_anchor(table: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        table[column].to_numpy(), pc.list_value_length(table["anchor"]).to_numpy()
    )


def _iter_rows(
    table: pa.Table | pa.RecordBatch, columns: Iterable[str]
) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _rows_to_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = [list(column) for column in zip(*rows)]
    return pa.table(columns, schema=schema) if columns else schema.empty_table()


def _extract_shared_pieces(
    block: pa.Table,
    shared_anchors: pa.Table,
    window_size: int,
    n_buckets: int,
    sharding: ShardingConfig,
) -> pa.Table:
    """Extract the windows with a shared anchor from a block's documents and assign them to shards."""
    if not len(shared_anchors):
        return _PIECES_SCHEMA.empty_table()
    block = block.sort_by("doc_order")
    keys = list(_iter_rows(block, DOCUMENT_KEY))
    bodies = block["body"].to_pylist()
    runs = _compute_block_runs(block, window_size, n_buckets)
    anchors = _repeat_per_anchor(shared_anchors, "bucket") << 32 | _flatten_list_column(
        shared_anchors, "anchor"
    ).view(np.uint32)
    anchor_indices = (
        pc.index_in(runs.anchor, pa.array(anchors)).fill_null(-1).to_numpy()
    )
    runs = runs.pick(anchor_indices >= 0)
    anchor_indices = anchor_indices[anchor_indices >= 0]
    home_shards = _flatten_list_column(shared_anchors, "home")[anchor_indices]
    run_counts = _flatten_list_column(shared_anchors, "runs")[anchor_indices]

    def iter_pieces(selected_runs: Runs, common: bool) -> Iterator[_Piece]:
        for row, start, end, shard in zip(
            *(column.tolist() for column in selected_runs)
        ):
            body = bodies[row][start : end + window_size - 1]
            yield _Piece(shard, *keys[row], [start], len(body), body, common)

    is_rare = run_counts <= sharding.common_runs
    needs_split = run_counts > max(sharding.split_runs, sharding.common_runs)
    rare_pieces = iter_pieces(
        _merge_adjacent_runs(runs._replace(anchor=home_shards).pick(is_rare)),
        common=False,
    )
    duplicates: list[_Piece] = []
    common_pieces = _deduplicate_pieces(
        iter_pieces(runs.pick(~is_rare & ~needs_split), common=True), duplicates
    )
    pieces_to_split = _deduplicate_pieces(
        iter_pieces(runs.pick(needs_split), common=True), duplicates
    )
    window_pieces = _deduplicate_pieces(
        (
            window
            for piece in pieces_to_split
            for window in _split_into_windows(piece, window_size)
        ),
        duplicates,
    )
    return _rows_to_table(
        [*rare_pieces, *common_pieces, *window_pieces, *duplicates], _PIECES_SCHEMA
    )


def _merge_adjacent_runs(runs: Runs) -> Runs:
    """Merge adjacent runs that have the same anchor and start in the same document segment."""
    island_ids = np.cumsum(runs.start != np.roll(runs.end, 1))
    group_starts = find_run_starts(
        runs.row, runs.anchor, runs.start // SEGMENT_BYTES, island_ids
    )
    return runs.pick(group_starts)._replace(
        end=np.maximum.reduceat(runs.end, group_starts)
    )


def _split_into_windows(piece: _Piece, window_size: int) -> Iterator[_Piece]:
    """Yield each sliding window of `piece`, sharded by its content hash."""
    for offset in range(piece.size - window_size + 1):
        body = piece.body[offset : offset + window_size]
        starts = [start + offset for start in piece.starts]
        yield piece._replace(
            shard=xxhash.xxh64_intdigest(body) >> 1,
            starts=starts,
            size=window_size,
            body=body,
        )


def _deduplicate_pieces(
    pieces: Iterable[_Piece], duplicates: list[_Piece]
) -> list[_Piece]:
    """Return the earliest document's copy of each piece and add later documents' copies to `duplicates`.

    `pieces` must be in document order.
    """
    first_order_by_body: dict[bytes, int] = {}
    unique_pieces: dict[tuple[bytes, int], _Piece] = {}
    for piece in pieces:
        if (
            first_order_by_body.setdefault(piece.body, piece.doc_order)
            == piece.doc_order
        ):
            existing = unique_pieces.setdefault((piece.body, piece.doc_digest), piece)
            if existing is not piece:
                existing.starts.extend(piece.starts)
        elif duplicates and _is_continuation(duplicates[-1], piece):
            previous = duplicates.pop()
            duplicates.append(
                previous._replace(
                    size=max(
                        previous.size, piece.starts[0] + piece.size - previous.starts[0]
                    )
                )
            )
        else:
            duplicates.append(piece._replace(shard=piece.doc_digest, body=None))
    return list(unique_pieces.values())


def _is_continuation(previous: _Piece, current: _Piece) -> bool:
    """Check whether both pieces occur once in the same document and `current` starts in or right after `previous`."""
    same_document = (previous.doc_order, previous.doc_digest) == (
        current.doc_order,
        current.doc_digest,
    )
    occur_once = len(previous.starts) == len(current.starts) == 1
    return (
        same_document
        and occur_once
        and 0 <= current.starts[0] - previous.starts[0] <= previous.size
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], window_size: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    pieces = (
        _Piece(*row) for batch in batches for row in _iter_rows(batch, _Piece._fields)
    )
    spans = _find_repeated_spans(pieces, window_size, shard_bytes)
    while span_batch := list(islice(spans, _SPANS_PER_BATCH)):
        yield from _rows_to_table(span_batch, _SPANS_SCHEMA).to_batches()


def _find_repeated_spans(
    pieces: Iterable[_Piece], window_size: int, shard_bytes: int
) -> Iterator[tuple]:
    """Yield the duplicate spans in `pieces`, which must be sorted by shard, body and document.

    Small shards are batched into a single suffix array.
    """
    buffer: list[_Piece] = []
    buffered_bytes = 0
    for piece in pieces:
        is_duplicate = (
            piece.common
            and buffer
            and buffer[-1].body == piece.body
            and buffer[-1].doc_order < piece.doc_order
        )
        if piece.body is None or is_duplicate:
            yield from _to_document_spans(piece, 0, piece.size)
            continue
        if buffered_bytes >= shard_bytes and piece.shard != buffer[-1].shard:
            yield from _search_suffix_array(buffer, window_size)
            buffer, buffered_bytes = [], 0
        buffer.append(piece)
        buffered_bytes += piece.size
    if buffer:
        yield from _search_suffix_array(buffer, window_size)


def _search_suffix_array(pieces: list[_Piece], window_size: int) -> Iterator[tuple]:
    """Yield the spans of `pieces` covered by windows that also occur in a piece of an earlier document."""
    data = np.frombuffer(b"".join(piece.body for piece in pieces), np.uint8)
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (build_plcp_array(data, suffix_array) < window_size)[suffix_array]
    )

    # A window that crosses the end of its piece gets a sentinel rank after all documents and is never a duplicate.
    sizes = np.array([piece.size for piece in pieces])
    offsets = lengths_to_offsets(sizes)
    sentinel_rank = len(pieces)
    ranks = np.repeat(
        np.unique([piece.doc_order for piece in pieces], return_inverse=True)[1].astype(
            np.int32
        ),
        sizes,
    )
    ranks[offsets[1:, None] - np.arange(1, window_size)] = sentinel_rank
    ranks = ranks[suffix_array]
    min_ranks = np.repeat(
        np.minimum.reduceat(ranks, group_starts),
        np.diff(group_starts, append=len(ranks)),
    )
    is_duplicate = np.zeros(len(data) + 1, bool)
    is_duplicate[suffix_array[(ranks > min_ranks) & (ranks < sentinel_rank)] + 1] = True

    starts, ends = (
        np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(-1, 2).T
    )
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    for piece_index, start, end in np.column_stack(
        [piece_indices, starts - offsets[piece_indices], ends - offsets[piece_indices]]
    ).tolist():
        yield from _to_document_spans(pieces[piece_index], start, end + window_size - 1)


def _to_document_spans(piece: _Piece, start: int, end: int) -> list[tuple]:
    return [
        (piece.doc_order, piece.doc_digest, offset + start, offset + end)
        for offset in piece.starts
    ]


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge each document's overlapping or adjacent `spans` and remove them from its text."""
    spans_by_doc: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for doc_order, doc_digest, start, end in _iter_rows(
        spans.sort_by("start"), _SPANS_SCHEMA.names
    ):
        doc_spans = spans_by_doc[doc_order, doc_digest]
        if doc_spans and start <= doc_spans[-1][1]:
            doc_spans[-1] = (doc_spans[-1][0], max(doc_spans[-1][1], end))
        else:
            doc_spans.append((start, end))
    rows = []
    for doc_id, doc_order, doc_digest, body in _iter_rows(
        block, ["doc_id", *DOCUMENT_KEY, "body"]
    ):
        doc_spans = spans_by_doc[doc_order, doc_digest]
        boundaries = [
            0,
            *(boundary for span in doc_spans for boundary in span),
            len(body),
        ]
        rows.append(
            (
                doc_id,
                len(body),
                doc_spans,
                b"".join(
                    body[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                ),
            )
        )
    return _rows_to_table(rows, _RESULT_SCHEMA)


def _decode_retained_bytes(kept: bytes, spans: list) -> str:
    """Decode each retained fragment separately so that partial UTF-8 sequences never combine into a new character."""
    boundaries, removed_bytes = [0], 0
    for span in spans:
        boundaries.append(span["start"] - removed_bytes)
        removed_bytes += span["end"] - span["start"]
    return "".join(
        kept[start:end].decode(errors="ignore")
        for start, end in zip(boundaries, [*boundaries[1:], len(kept)])
    )
