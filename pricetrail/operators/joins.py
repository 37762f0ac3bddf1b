"""Join helpers: skew-tolerant lookups, null-safe joins and upsert merges."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from pricetrail.session import checkpoint_with_metric, get_shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024
_MIN_HOT_KEY_ROWS = 100


@dataclass(frozen=True)
class Lookup:
    """A materialized table with few rows per key and a size estimate, for joining to skewed data.

    Spark's built-in skew handling does not apply to these joins because their input is an aggregate.
    """

    table: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Checkpoint `table` to shared storage and estimate its size in the same pass."""
        variable_width_cols = (
            name
            for name, dtype in table.dtypes
            if dtype in ("string", "binary") or "<" in dtype
        )
        string_cols = (F.col(name).cast("string") for name in variable_width_cols)
        row_bytes = sum(
            (F.zeroifnull(F.octet_length(col)) for col in string_cols),
            F.lit(16 * len(table.columns)),
        )
        return cls(
            *checkpoint_with_metric(table, F.coalesce(F.sum(row_bytes), F.lit(0)))
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, so that joining it needs no shuffle."""
        return self.size_in_bytes <= BROADCAST_BYTES

    def renamed(self, *columns: str) -> "Lookup":
        """Return this lookup with its columns renamed."""
        return Lookup(self.table.toDF(*columns), self.size_in_bytes)

    def thin_out(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter `rows` with a broadcast semi join if the table is small; otherwise defer to a later join."""
        return (
            rows.join(F.broadcast(self.table), list(keys), "left_semi")
            if self.is_small
            else rows
        )

    def join_to(
        self, rows: DataFrame, keys: Sequence[str], spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to this table with a null-safe inner, left or anti join.

        A small table is broadcast. Otherwise hot keys are salted by a hash of the `spread_by`
        column, and only those keys' lookup rows are replicated for each salt.
        """
        if self.is_small:
            return join_null_safe(rows, F.broadcast(self.table), keys, how)
        hot_keys = F.broadcast(_get_hot_key_salt_counts(rows, keys))
        key_hash = F.xxhash64(*keys)
        salt_count = F.coalesce("salts", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.withColumn("key_hash", key_hash).join(
                hot_keys, "key_hash", "left"
            )
            return joined.withColumn("salt", salt).drop("key_hash", "salts")

        salted_rows = add_salt(rows, F.pmod(F.hash(spread_by), salt_count))
        replicated_lookup = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return join_null_safe(
            salted_rows, replicated_lookup, [*keys, "salt"], how
        ).drop("salt")


def _get_hot_key_salt_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the number of `salts` for each `key_hash` that would fill more than a quarter of a partition.

    For any input, there are fewer than four such keys per shuffle partition.
    """
    metrics = Observation()
    counts = (
        rows.groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
        .observe(metrics, F.sum("count").alias("rows"))
    )
    candidates, n_candidates = checkpoint_with_metric(
        counts.filter(F.col("count") > _MIN_HOT_KEY_ROWS), F.count("*")
    )
    rows_per_salt = (metrics.get["rows"] if n_candidates else 0) // (
        4 * get_shuffle_partitions(rows.sparkSession)
    ) + 1
    salt_count = F.ceil(F.col("count") / rows_per_salt).cast("int")
    return candidates.filter(salt_count > 1).select(
        "key_hash", salt_count.alias("salts")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys` using null-safe equality."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def merge_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target`; each must be unique on the non-null `key`.

    The result has the target columns, the `outcome` ('inserted', 'updated' or 'kept'), and the
    row's previous values in the struct `old`. Nulls in the source overwrite existing values.
    """
    value_cols = [name for name in target.columns if name not in key]
    old = target.select(*key, F.struct(*value_cols).alias("old"))
    new = source.select(*key, F.struct(*value_cols).alias("new"))
    return _resolve_merge_outcome(old.join(new, list(key), "full"), target.columns, key)


def merge_range_partitioned(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert like `merge_rows`, using a single shuffle to both merge and range-partition by `key`."""
    value_cols = [name for name in target.columns if name not in key]
    combined = target.withColumn("is_new", F.lit(False)).unionByName(
        source.withColumn("is_new", F.lit(True))
    )
    is_new = F.col("is_new")
    row_values = F.struct(*value_cols)
    has_key = reduce(and_, map(F.isnotnull, key))
    # Sort each key's source row first so that it falls within the target row's window frame.
    key_window = Window.partitionBy(*key).orderBy(is_new.desc())
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    paired = combined.repartitionByRange(*key).withColumns(
        {
            "old": F.when(~is_new, row_values),
            "new": F.when(is_new, row_values).when(
                has_key, F.first(F.when(is_new, row_values)).over(running_window)
            ),
            "absorbed": is_new
            & has_key
            & F.lead(is_new).over(key_window).eqNullSafe(False),
        }
    )
    return _resolve_merge_outcome(
        paired.filter(~F.col("absorbed")), target.columns, key
    )


def _resolve_merge_outcome(
    paired: DataFrame, output_cols: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Resolve each key's `old` and `new` values into `output_cols` and add the merge `outcome`."""
    outcome = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    merged_values = F.coalesce("new", "old")
    columns = [
        name if name in key else merged_values[name].alias(name) for name in output_cols
    ]
    return paired.select(*columns, outcome.alias("outcome"), "old")
