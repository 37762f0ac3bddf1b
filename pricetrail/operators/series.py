"""Process each key's events in time order without sorting a hot key in a single task.

Regular keys take one shuffle and one window. A hot key is split into short time slices that
are processed independently; only the first and last rows of each slice's result are then merged
with those of adjacent slices. Both paths produce exactly the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetrail.functions.times import period_number
from pricetrail.operators.grouping import keep_last
from pricetrail.operators.skew import HOT_KEY_THRESHOLD, build_hot_key_filter

SLICE_SECONDS = 600


class EventSeries:
    """Events partitioned by `keys` and ordered by `collected_at`.

    Rows are deduplicated by key and timestamp, keeping the highest `tiebreaker`, and then filtered
    by `keep`. All other columns of `rows` are carried through the shuffle, so prune them first.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        tiebreaker: str,
        keep: Column | None = None,
        busy_rows: int = HOT_KEY_THRESHOLD,
    ) -> None:
        self._keys = list(keys)
        is_hot_key = build_hot_key_filter(rows, keys, busy_rows)
        event = F.struct(
            "collected_at",
            *(
                name
                for name in rows.columns
                if name not in (*keys, "collected_at", tiebreaker)
            ),
        )

        def to_events(deduplicated: DataFrame) -> DataFrame:
            filtered = deduplicated if keep is None else deduplicated.filter(keep)
            return filtered.select(*keys, "collected_at", event.alias("event"))

        # Downstream windows reuse this sort order.
        next_time = F.lead("collected_at").over(
            Window.partitionBy(*keys).orderBy("collected_at", tiebreaker)
        )
        regular_rows = rows.filter(~is_hot_key).withColumn(
            "repeated", next_time.eqNullSafe(F.col("collected_at"))
        )
        self._quiet = to_events(regular_rows.filter(~F.col("repeated")))
        hot_rows = keep_last(
            rows.filter(is_hot_key), [*keys, "collected_at"], [tiebreaker]
        )
        self._busy = to_events(hot_rows).withColumn(
            "slice", period_number("collected_at", SLICE_SECONDS)
        )

    def events(self) -> DataFrame:
        """Return the deduplicated events, one per key and timestamp."""
        return self._quiet.unionByName(self._busy.drop("slice")).select(
            *self._keys, "event.*"
        )

    def steps(self) -> DataFrame:
        """Return every event except each key's first, with the preceding event in the struct `previous`."""
        key_window = self._in_order()
        slice_window = self._in_order("slice")
        previous = F.col("previous")
        regular = self._quiet.withColumn("previous", F.lag("event").over(key_window))
        sliced = self._busy.withColumns(
            {
                "previous": F.lag("event").over(slice_window),
                "closes": F.lead("collected_at").over(slice_window).isNull(),
            }
        )
        boundaries = sliced.filter(previous.isNull() | F.col("closes"))
        slice_starts = boundaries.withColumn(
            "previous", F.when(previous.isNull(), F.lag("event").over(key_window))
        )
        regular, within_slice, slice_starts = (
            df.filter(previous.isNotNull()).select(*self._keys, "event.*", "previous")
            for df in (regular, sliced, slice_starts)
        )
        return regular.unionByName(within_slice).unionByName(slice_starts)

    def stretches(self, *columns: str) -> DataFrame:
        """Return the maximal runs of consecutive events with equal values in `columns` (gaps and islands).

        Each row has the keys, the number of `events`, and four event structs: the run's `first` and
        `last`, and those immediately `before` and `after` it, which are null at the ends of the series.
        """
        regular = self._local_stretches(self._quiet, columns)
        sliced = self._local_stretches(self._busy, columns, "slice")
        is_interior = F.col("before").isNotNull() & F.col("after").isNotNull()
        return regular.unionByName(sliced.filter(is_interior)).unionByName(
            self._stitch(sliced.filter(~is_interior), columns)
        )

    def _in_order(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*self._keys, *partition_cols).orderBy("collected_at")

    def _local_stretches(
        self, events: DataFrame, columns: Sequence[str], *partition_cols: str
    ) -> DataFrame:
        """Find runs within each slice given by `partition_cols`, or across the whole series if omitted."""
        window = self._in_order(*partition_cols)
        numbered = events.withColumns(
            {
                "position": F.row_number().over(window),
                "before": F.lag("event").over(window),
                "after": F.lead("event").over(window),
            }
        )
        is_start = _differs("before", "event", columns)
        is_end = _differs("after", "event", columns)
        end_struct = F.struct("position", "event", "after")
        boundaries = numbered.filter(is_start | is_end)
        boundaries = boundaries.withColumn(
            "end", F.when(is_end, end_struct).otherwise(F.lead(end_struct).over(window))
        )
        return boundaries.filter(is_start).select(
            *self._keys,
            (F.col("end.position") - F.col("position") + 1)
            .cast("bigint")
            .alias("events"),
            F.col("event").alias("first"),
            F.col("end.event").alias("last"),
            "before",
            "end.after",
        )

    def _stitch(self, partial_runs: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Merge the partial runs at slice boundaries, at most two per slice, into complete runs."""
        window = self._in_order()
        linked = partial_runs.withColumn(
            "collected_at", F.col("first.collected_at")
        ).withColumns(
            {
                "before": F.coalesce("before", F.lag("last").over(window)),
                "after": F.coalesce("after", F.lead("first").over(window)),
            }
        )
        numbered = linked.withColumn(
            "stretch", F.count_if(_differs("before", "first", columns)).over(window)
        )
        merged = numbered.groupBy(*self._keys, "stretch").agg(
            F.sum("events").alias("events"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min_by("before", "collected_at").alias("before"),
            F.max_by("after", "collected_at").alias("after"),
        )
        return merged.drop("stretch")


def _differs(neighbour: str, event: str, columns: Sequence[str]) -> Column:
    """Check whether the struct `neighbour` is null or differs from `event` in any of `columns`."""
    neighbour_values, event_values = (
        F.struct(*(f"{col}.{name}" for name in columns)) for col in (neighbour, event)
    )
    return F.col(neighbour).isNull() | ~neighbour_values.eqNullSafe(event_values)
