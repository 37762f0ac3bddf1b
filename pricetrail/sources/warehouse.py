"""The warehouse: a folder of Parquet tables with atomic writes.

Plain Parquet has no MERGE, and overwriting a table while reading it loses data on failure. Each
write therefore goes to a new numbered folder and becomes visible only once Spark has committed it:

    products/000000002-replace/                    overwrites the whole table
    prices/000000003-append/day=2024-03-31/        appends rows
    price_history/000000001-days/day=2024-03-26/   overwrites only those day partitions
    products/000000003-patch/                      upserts rows by key

An empty commit marker next to the folder, such as `prices/done-000000003_2024-03-27_2024-03-31`, also
records the commit and its date range, so a single listing determines which folders to read.

Files are never deleted, so previously read DataFrames stay valid. Concurrent writes to the same
table are not supported.
"""

import json
from collections.abc import Callable, Collection, Iterator
from datetime import date
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.times import to_utc_date, is_in_date_range
from pricetrail.operators.grouping import keep_last
from pricetrail.session import checkpoint_with_metric, run_concurrently
from pricetrail.sources.files import (
    exists,
    list_names,
    read_small_file,
    table_path,
    write_small_file,
)
from pricetrail.sources.raw_layer import RawLayer
from pricetrail.tables import WAREHOUSE_TABLES, Table

MAX_PATCHES = 24
COMPRESSION = "zstd"


class _Write(NamedTuple):
    path: str
    receipt: list[str] | None
    number: str
    mode: str
    label: str = ""

    def may_hold(self, day: date) -> bool:
        return self.receipt is None or (
            bool(self.receipt) and self.receipt[0] <= day.isoformat() <= self.receipt[1]
        )


class Warehouse:
    """Access to the tables and the `raw` layer under `root`.

    `seed` is a folder, in a layout `read_table` accepts, that provides the core tables' initial data.
    It is read in place and never copied or modified, so a job only writes its own changes.

    Every write returns its row count. Repeating a write with the same `label`, as when a stream
    replays a micro-batch, is a no-op. `by_day` indicates that the rows are already range-partitioned
    by time, so no extra shuffle is needed to keep the number of files per day low.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None) -> None:
        if seed is not None and not exists(spark, seed):
            raise FileNotFoundError(f"There is no data folder at {seed}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.raw = RawLayer(spark, f"{self.root}/raw")

    def without_seed(self) -> "Warehouse":
        """Return a view of this warehouse that excludes the seed data."""
        return Warehouse(self.spark, self.root)

    def has(self, table: Table) -> bool:
        """Return whether `table` has been written or exists in the seed."""
        return self.version(table) > 0 or self._is_seeded(table)

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of `table`, which is empty if it was never written or seeded."""
        return self._read(table).drop("day")

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the given `days` of a date-partitioned table without listing files in other partitions."""
        if not days:
            return table.empty(self.spark)
        rows = (
            self._read(table, set(days))
            .drop("day")
            .filter(_partition_date(table).isin(list(days)))
        )
        if table.columns[table.dated_by] == "timestamp":
            rows = rows.filter(
                is_in_date_range(F.col(table.dated_by), min(days), max(days))
            )
        return rows

    def read_appended(self, table: Table, after: int) -> DataFrame:
        """Read the rows appended to `table` since version `after`."""
        writes = self._completed(
            table, lambda write: write.mode == "append" and int(write.number) > after
        )
        return self._scan(table, [write.path for write in writes]).drop("day")

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows written to `table`. See `stream_table`.

        Later full overwrites are skipped because they only repair or compact existing data.
        """
        writes = list(self._completed(table))
        if not writes:
            raise FileNotFoundError(
                f"Nothing has been written to {self.root}/{table.name}"
            )
        pattern = f"{self.root}/{table.name}/{{{writes[-1].number}-*,*-append*,*-days*,*-patch*}}"
        return _stream_files(self.spark, pattern, table, files_per_batch)

    def sql(self, text: str, /, **parameters: object) -> DataFrame:
        """Run SQL over the core tables. `parameters` are bound to `:name` markers as values, never as SQL.

        Date-partitioned tables also expose a `day` column. Filtering on it prunes other days' files.
        """
        for table in WAREHOUSE_TABLES:
            self._read(table).createOrReplaceTempView(table.name)
        return self.spark.sql(text, args=parameters)

    def replace(
        self, table: Table, rows: DataFrame, label: str = "", by_day: bool = False
    ) -> int:
        """Overwrite `table` with `rows`."""
        return self._write(table, rows, "replace", label, by_day)

    def replace_all(self, *replacements: tuple[Table, DataFrame]) -> list[int]:
        """Overwrite several independent tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.replace, table, rows) for table, rows in replacements),
        )

    def replace_days(
        self, table: Table, rows: DataFrame, label: str = "", by_day: bool = False
    ) -> int:
        """Overwrite only the day partitions present in `rows`."""
        return self._write(table, rows, "days", label, by_day)

    def patch(self, table: Table, rows: DataFrame, label: str = "") -> int:
        """Upsert `rows` into an unpartitioned table by key, writing only those rows.

        Patches are merged on read, so the table is compacted once it reaches `MAX_PATCHES`.
        """
        row_count = self._write(table, rows, "patch", label)
        if (
            sum(
                1
                for _ in takewhile(
                    lambda write: write.mode == "patch", self._completed(table)
                )
            )
            >= MAX_PATCHES
        ):
            self.replace(table, self.read(table))
        return row_count

    def append(self, table: Table, rows: DataFrame, label: str = "") -> int:
        """Append `rows` to `table`."""
        return self._write(table, rows, "append", label)

    def generation(self, table: Table) -> int:
        """Return the version of the latest overwrite or upsert of `table`, or 0. Appends do not change it."""
        last_rewrite = next(
            self._completed(table, lambda write: write.mode != "append"), None
        )
        return int(last_rewrite.number) if last_rewrite else 0

    def version(self, table: Table) -> int:
        """Return the current version of `table`, which increases with every committed write."""
        return next((int(write.number) for write in self._completed(table)), 0)

    def annotate(self, table: Table, **metadata: int) -> None:
        """Store `metadata` for the version of `table` that the calling job has just written."""
        write_small_file(self.spark, self._facts_path(table), json.dumps(metadata))

    def facts(self, table: Table) -> dict[str, int]:
        """Return the metadata stored by `annotate`, or an empty dict if `table` has been written since."""
        return json.loads(read_small_file(self.spark, self._facts_path(table)) or "{}")

    def _is_seeded(self, table: Table) -> bool:
        return (
            self.seed is not None
            and table in WAREHOUSE_TABLES
            and has_table(self.spark, self.seed, table)
        )

    def _facts_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}/facts-{self.version(table):09d}"

    def _started(self, table: Table) -> list[_Write]:
        """List all writes to `table`, including uncommitted ones, newest first."""
        folder = f"{self.root}/{table.name}"
        names = list_names(self.spark, folder)
        markers = (
            name.removeprefix("done-").split("_")
            for name in names
            if name.startswith("done-")
        )
        date_ranges = {version: days for version, *days in markers}
        write_folders = (
            (name, name.split("-", 2)) for name in reversed(names) if name[0].isdigit()
        )
        return [
            _Write(f"{folder}/{name}", date_ranges.get(parts[0]), *parts)
            for name, parts in write_folders
        ]

    def _completed(
        self, table: Table, predicate: Callable[[_Write], bool] | None = None
    ) -> Iterator[_Write]:
        writes = filter(predicate, self._started(table))
        return (
            write
            for write in writes
            if write.receipt is not None or exists(self.spark, f"{write.path}/_SUCCESS")
        )

    def _days_in(self, write: _Write) -> set[date]:
        if write.receipt is not None and len(set(write.receipt)) < 2:
            return set(map(date.fromisoformat, write.receipt))
        names = list_names(self.spark, write.path)
        return {
            date.fromisoformat(name.removeprefix("day="))
            for name in names
            if name.startswith("day=")
        }

    def _read(self, table: Table, days: set[date] | None = None) -> DataFrame:
        """Read the current snapshot, with `day` if date-partitioned. `days` prunes warehouse writes only."""
        folders: list[str] = []
        patches: list[str] = []
        replaced_days: set[date] = set()
        include_seed = self._is_seeded(table)
        for write in self._completed(table):
            if not table.dated_by:
                (patches if write.mode == "patch" else folders).append(write.path)
            elif days is None or any(map(write.may_hold, days - replaced_days)):
                write_days = self._days_in(write)
                folders += [
                    f"{write.path}/day={day}"
                    for day in sorted(
                        (write_days & (days or write_days)) - replaced_days
                    )
                ]
                if write.mode == "days":
                    replaced_days |= write_days
            if write.mode == "replace":
                include_seed = False
                break

        rows = self._scan(table, folders)
        if include_seed:
            seed_df = self._read_seed(table, days)
            if replaced_days:
                seed_df = seed_df.filter(~F.col("day").isin(sorted(replaced_days)))
            rows = seed_df.unionByName(rows) if folders else seed_df
        return self._patched(table, rows, patches) if patches else rows

    def _read_seed(self, table: Table, days: set[date] | None) -> DataFrame:
        if exists(self.spark, f"{self.seed}/{table.name}"):
            return Warehouse(self.spark, self.seed)._read(table, days)
        return _with_day_partition(
            self.spark.read.schema(table.ddl).parquet(table_path(self.seed, table)),
            table,
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return _with_day_partition(table.empty(self.spark), table)
        rows = self.spark.read.schema(table.ddl).parquet(
            *folders, recursiveFileLookup=True
        )
        # Derive `day` from the file path so that Spark can prune files before opening them.
        partition_value = F.substring_index(
            F.substring_index("_metadata.file_path", "/day=", -1), "/", 1
        )
        return (
            rows.withColumn("day", partition_value.cast("date"))
            if table.dated_by
            else rows
        )

    def _patched(self, table: Table, rows: DataFrame, patches: list[str]) -> DataFrame:
        updates = self._scan(table, patches).withColumn(
            "path", F.col("_metadata.file_path")
        )
        unchanged = rows.join(updates, list(table.key), "left_anti")
        return (
            keep_last(updates, table.key, ["path"]).drop("path").unionByName(unchanged)
        )

    def _write(
        self, table: Table, rows: DataFrame, mode: str, label: str, by_day: bool = False
    ) -> int:
        if label and any(self._completed(table, lambda write: write.label == label)):
            return 0
        version = f"{1 + max((int(write.number) for write in self._started(table)), default=0):09d}"
        write = _Write(
            f"{self.root}/{table.name}/{version}-{mode}-{label}".removesuffix("-"),
            None,
            version,
            mode,
            label,
        )
        rows = _with_day_partition(table.conform(rows), table)
        if table.dated_by:
            # Rebalancing coalesces small day partitions into few files and splits large ones across tasks.
            rows = rows if by_day else rows.hint("rebalance", "day")
            # The writer sorts by day anyway, and rows in key order compress better.
            rows = rows.sortWithinPartitions("day", *table.key)
        elif table.sparse:
            rows = rows.hint("rebalance")
        observation = Observation()
        writer = rows.observe(observation, F.count("*").alias("rows")).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            write.path,
            partitionBy="day" if table.dated_by else None,
            compression=COMPRESSION,
        )
        days = self._days_in(write) if table.dated_by else None
        date_range_suffix = f"_{min(days)}_{max(days)}" if days else ""
        write_small_file(
            self.spark, f"{self.root}/{table.name}/done-{version}{date_range_suffix}"
        )
        return observation.get["rows"]


def has_table(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether `read_table` would find `table` in `folder`."""
    return exists(spark, table_path(folder, table)) or exists(
        spark, f"{folder}/{table.name}"
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `table` with its declared schema from a data folder or a warehouse root."""
    if exists(spark, f"{folder}/{table.name}"):
        return Warehouse(spark, folder).read(table)
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from one folder."""
    return [read_table(spark, folder, table) for table in tables]


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read `table` from a data folder or a warehouse as a stream that picks up new files.

    Adds a `delivery` column that orders rows by write time. The table must exist.
    """
    if exists(spark, f"{folder}/{table.name}"):
        return Warehouse(spark, folder).stream(table, files_per_batch)
    if not exists(spark, table_path(folder, table)):
        raise FileNotFoundError(f"There is no table {table.name} in {folder}")
    # The streaming file source rejects a single file path but accepts a glob that matches one file.
    return _stream_files(
        spark, f"{folder}/{{{table.name}}}.parquet", table, files_per_batch
    )


def checkpoint_with_days(rows: DataFrame, table: Table) -> tuple[DataFrame, list[date]]:
    """Checkpoint `rows` for a date-partitioned `table` and return them with their distinct partition dates."""
    rows, days = checkpoint_with_metric(
        rows, F.collect_set(_partition_date(table).cast("string"))
    )
    return rows, [date.fromisoformat(day) for day in days]


def _stream_files(
    spark: SparkSession, pattern: str, table: Table, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    write_order = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    return reader.parquet(pattern, recursiveFileLookup=True).withColumn(
        "delivery", write_order
    )


def _with_day_partition(rows: DataFrame, table: Table) -> DataFrame:
    return rows.withColumn("day", _partition_date(table)) if table.dated_by else rows


def _partition_date(table: Table) -> Column:
    """Return the partition date expression for a date-partitioned table."""
    column = F.col(table.dated_by)
    return column if table.columns[table.dated_by] == "date" else to_utc_date(column)
