"""Bin-pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver. The packing plan built from it (see `configurations`)
defines numbered slots for each length, and the n-th piece of a length is assigned to the n-th slot.
"""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.configurations import Configuration, plan_sequences
from pricetrail.llm.corpus import uniform
from pricetrail.session import materialize, get_shuffle_partitions

_GROUPS_PER_PARTITION = 8
_SLOT_COLUMNS = [
    "length",
    "first_slot",
    "end_slot",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` so that no sequence's total `length` exceeds `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows each get their
    own slot, and the result does not depend on partitioning. Both columns are null for rows whose
    length is null or not between 1 and `capacity`.
    """
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
        .alias("length")
    )
    df = pieces_df.drop("sequence_id", "offset")
    hashable_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    df = materialize(
        df.select(
            F.struct("*").alias("row"),
            length,
            uniform(*hashable_cols, seed=0).alias("lot"),
        ),
        "pieces",
    )

    length_counts = np.zeros(capacity + 1, np.int64)
    for piece_length, count in df.groupBy("length").count().collect():
        length_counts[piece_length] = count
    numbered_df = _with_slot_numbers(df, length_counts)
    length_counts[0] = 0

    slots_df = df.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(length_counts))
    ).withColumnRenamed("length", "room")
    slot = F.col("slot")
    join_conditions = [
        F.col("length") == F.col("room"),
        slot >= F.col("first_slot"),
        slot < F.col("end_slot"),
    ]
    sequence_id = F.col("first_sequence") + F.expr(
        "(slot - first_slot) div per_sequence"
    )
    offset = F.col("first_offset") + (slot - F.col("first_slot")) % F.col(
        "per_sequence"
    ) * F.col("length")
    assigned_df = numbered_df.join(F.broadcast(slots_df), join_conditions, "left")
    return assigned_df.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated token `ids` and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _with_slot_numbers(df: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Add `slot`, a zero-based row number within each length, ordered by the pseudorandom `lot` column.

    To avoid skew, frequent lengths are split into groups whose row numbers are offset by the cumulative
    size of the preceding groups. The broadcast table has one row per group: at most one per length
    plus a few per partition.
    """
    rows_per_group = (
        length_counts.sum()
        // (_GROUPS_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
        + 1
    )
    n_groups_by_length = F.from_json(
        F.lit(str((length_counts // rows_per_group + 1).tolist())), "array<long>"
    )
    bucketed_df = df.withColumn(
        "group", F.floor(F.col("lot") * n_groups_by_length[F.col("length").cast("int")])
    )
    group_size = F.count("*")
    group_offset = (
        F.sum(group_size).over(Window.partitionBy("length").orderBy("group"))
        - group_size
    )
    offsets_df = bucketed_df.groupBy("length", "group").agg(
        group_offset.alias("before")
    )
    numbered_df = bucketed_df.withColumn(
        "within",
        F.row_number().over(Window.partitionBy("length", "group").orderBy("lot")) - 1,
    )
    return numbered_df.join(F.broadcast(offsets_df), ["length", "group"]).withColumn(
        "slot", F.col("before") + F.col("within")
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table with the slot range of each (configuration, length) pair in `plan`."""
    rows, next_slot, first_sequence = [], Counter(), 0
    for lengths, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            rows.append(
                (
                    length,
                    next_slot[length],
                    next_slot[length] + per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_slot[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
