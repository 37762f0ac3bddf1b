"""Per-group row selection and numbering that tolerate data skew."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.operators.joins import join_null_safe
from pricetrail.session import materialize

_ID_BUCKETS = 4096

# monotonically_increasing_id stores the row number in the lower bits and the partition id in the upper bits.
_ROW_BITS = 33


def prevent_recomputation(expr: Column) -> Column:
    """Wrap an expensive `expr` so that a downstream filter on it does not evaluate it again."""
    return F.explode(F.array(expr))


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row of each group by `order_by`, sorting nulls first. Null is a valid key.

    This is an aggregate, so each task shuffles one row per key. All columns are shuffled, so prune them first.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("last")
    )
    return last_rows.select(*keys, "last.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_by`, numbered from 1 in `place`.

    For limits up to 1000, Spark truncates each group before the shuffle (WindowGroupLimit).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, band: Column, weight: Column
) -> DataFrame:
    """Add each group's `running_total` and `group_total` of `weight`; `order_by` must be unique per group.

    `band` splits a group into ranges and must be non-decreasing in `order_by`. Each band is summed
    independently, and only the band totals are combined.
    """
    banded = df.withColumns({"band": band, "weight": weight})
    group_window = Window.partitionBy(*keys)
    band_totals = banded.groupBy(*keys, "band").agg(F.sum("weight").alias("band_total"))
    offsets = band_totals.select(
        *keys,
        "band",
        (
            F.sum("band_total").over(group_window.orderBy("band")) - F.col("band_total")
        ).alias("offset"),
        F.sum("band_total").over(group_window).alias("group_total"),
    )
    band_cumsum = F.sum("weight").over(
        Window.partitionBy(*keys, "band").orderBy(order_by)
    )
    joined = join_null_safe(banded, offsets, [*keys, "band"])
    return joined.withColumn("running_total", F.col("offset") + band_cumsum).drop(
        "band", "weight", "offset"
    )


def with_global_row_number(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort by the unique `order_by` and add a zero-based row number, `place`. Only partition sizes are collected."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("place", F.monotonically_increasing_id()),
        "sorted",
    )
    partition_id = F.shiftright("place", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    offset_array = F.from_json(F.lit(str(offsets)), "array<bigint>")
    return sorted_df.withColumn(
        "place", offset_array[partition_id] + F.col("place") % (1 << _ROW_BITS)
    )


def generate_surrogate_id(
    max_existing_id: int, key: Sequence[str], needs_id: Column | None = None
) -> Column:
    """Generate a unique id above `max_existing_id` for each row matching `needs_id`; `key` must be unique.

    Rows are hashed into buckets whose id sequences interleave. This avoids a global sort,
    cannot collide as a plain hash can, and is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_ID_BUCKETS))
    position = F.count_if(F.lit(True) if needs_id is None else needs_id).over(
        Window.partitionBy(bucket).orderBy(*key)
    )
    return (position - 1) * _ID_BUCKETS + bucket + F.lit(max_existing_id + 1)
