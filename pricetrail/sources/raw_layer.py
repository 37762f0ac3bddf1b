"""The raw layer: unmodified offers stored as JSON batches, partitioned by collector.

A batch holds the offers from one collector at one collection time. It is stored as one JSON document,
or several if it is large. Files use JSON Lines to keep them splittable and the file count low.
The ingestion log and observations therefore identify a batch by its landing's file glob and its timestamp:

    collector=shop_a/landing=20240331_230000_1f3a9c2e/*.json#2024-03-31T18:00:00.000000Z
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.json_text import TIMESTAMP_OPTIONS, to_json_object
from pricetrail.operators.grouping import running_total
from pricetrail.operators.joins import Lookup
from pricetrail.session import checkpoint_rows
from pricetrail.sources.files import (
    exists,
    list_names,
    relative_file_path,
    read_text_files,
)
from pricetrail.tables import OFFER_FIELDS, Table, to_ddl

BATCH_KEY = ("collector", "collected_at")
RECORDS_PER_DOCUMENT = 5_000

# In addition to the offer fields, a record keeps its arrival order and fallback flag when present.
_RECORD_FIELDS = {
    "offer_id": "bigint",
    "arrival": "array<bigint>",
    **OFFER_FIELDS,
    "is_fallback": "boolean",
}
_DOCUMENTS = Table(
    "raw_documents",
    {
        "source": "string",
        "collected_at": "timestamp",
        "status": "string",
        "is_fallback": "boolean",
        "first_record_index": "int",
        "records_count": "bigint",
        "records": f"array<struct<{to_ddl(_RECORD_FIELDS)}>>",
    },
)


def pack_batches(
    offers: DataFrame,
    attempts: DataFrame | None = None,
    records_per_document: int = RECORDS_PER_DOCUMENT,
) -> DataFrame:
    """Group offers into batch documents of at most `records_per_document` records.

    `attempts` lists batches (collector, collected_at) that get a document even without offers.
    A document has `is_fallback` set if the attempt or any of its offers does. Only batches over
    the limit are split, and `first_record_index` gives each document's offset within its batch.
    """
    record = F.struct(*(name for name in _RECORD_FIELDS if name in offers.columns))
    records = offers.select(
        *BATCH_KEY, _get_fallback_flag(offers), record.alias("record")
    )
    if attempts is not None:
        distinct_attempts = attempts.select(
            *BATCH_KEY, _get_fallback_flag(attempts)
        ).distinct()
        records = records.unionByName(distinct_attempts, allowMissingColumns=True)

    batch_sizes = offers.groupBy(*BATCH_KEY).count()
    large_batches = Lookup.of(
        batch_sizes.filter(F.col("count") > records_per_document).select(*BATCH_KEY)
    )
    parts = _split_large_batches(records, large_batches, records_per_document)
    packed = parts.groupBy(*BATCH_KEY, "part").agg(
        F.sort_array(F.collect_list("record")).alias("records"),
        F.bool_or("is_fallback").alias("is_fallback"),
    )
    return packed.select(
        F.col("collector").alias("source"),
        "collected_at",
        F.lit("success").alias("status"),
        "is_fallback",
        (F.col("part") * records_per_document)
        .try_cast("int")
        .alias("first_record_index"),
        F.size("records").cast("bigint").alias("records_count"),
        "records",
    )


def _split_large_batches(
    records: DataFrame, large_batches: Lookup, chunk_size: int
) -> DataFrame:
    """Split `large_batches` into chunks of at most `chunk_size` records, numbered by `part`.

    Records are counted by row position, which also distinguishes duplicate rows. Sorting first
    keeps the positions deterministic if a partition is recomputed.
    """
    if not large_batches.size_in_bytes:
        return records.withColumn("part", F.lit(0))
    small_df = large_batches.join_to(
        records, BATCH_KEY, "record", "left_anti"
    ).withColumn("part", F.lit(0))
    large_df = large_batches.join_to(records, BATCH_KEY, "record").sortWithinPartitions(
        *records.columns
    )
    large_df = checkpoint_rows(
        large_df.withColumns(
            {
                "position": F.monotonically_increasing_id(),
                "task": F.spark_partition_id(),
            }
        )
    )
    numbered_df = running_total(
        large_df,
        BATCH_KEY,
        "position",
        F.col("task"),
        F.col("record").isNotNull().cast("int"),
    )
    part = F.expr(f"greatest(running_total - 1, 0) div {chunk_size}")
    return small_df.unionByName(
        numbered_df.withColumn("part", part).select(small_df.columns)
    )


def _get_fallback_flag(df: DataFrame) -> Column:
    return (
        F.col("is_fallback")
        if "is_fallback" in df.columns
        else F.lit(False).alias("is_fallback")
    )


def unpack_batches(documents: DataFrame) -> DataFrame:
    """Explode `RawLayer.documents` into one row per record, with its batch location, index and collection time."""
    records = documents.select("*", F.posexplode("records").alias("position", "record"))
    index = (F.zeroifnull("first_record_index") + F.col("position")).alias(
        "record_index"
    )
    return records.select("raw_file", index, "collected_at", "record.*")


def is_landed_file(path_col: str = "_metadata.file_path") -> Column:
    """Check whether the file in `path_col` (by default the row's source file) is in a raw layer landing folder."""
    return F.col(path_col).rlike(r"(\A|/)landing=\d{8}_\d{6}_\p{XDigit}{8}/[^/]+\z")


def is_landed_batch_location(path: Column) -> Column:
    """Check whether `path` is the location of a landed batch rather than a file."""
    return path.rlike(r"(\A|/)\*\.json#[^/]*\z")


def read_landed_documents(
    spark: SparkSession, folder: str, streaming: bool = False, by_batch: bool = True
) -> DataFrame:
    """Read the documents from all landings under `folder` with the `RAW_BATCHES` schema.

    `file_path` is the batch location if `by_batch` is set, and the source file path otherwise.
    """
    lines = read_text_files(
        spark, folder, "*.json", streaming, by_line=True, which=is_landed_file()
    )
    return (
        lines.withColumn(
            "file_path", _batch_location(F.col("file_path"), F.col("body"))
        )
        if by_batch
        else lines
    )


def _batch_location(path: Column, document: Column) -> Column:
    collected_at = F.regexp_extract(document, r'"collected_at":(?:null|"([^"]*)")', 1)
    return F.concat(F.regexp_replace(path, r"[^/]+\z", "*.json#"), collected_at)


class RawLayer:
    """Append-only raw storage at `root`. Each call to `land` adds files without changing existing ones."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def land(self, documents: DataFrame, run_at: datetime) -> str:
        """Write the documents from `pack_batches` and return the new landing's name."""
        landing = f"{run_at.astimezone(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        output_df = documents.withColumns(
            {"collector": F.col("source"), "landing": F.lit(landing)}
        )
        writer = output_df.write.mode("append").partitionBy("collector", "landing")
        writer.options(ignoreNullFields=False, **TIMESTAMP_OPTIONS).json(self.root)
        return landing

    def documents(self, landing: str | None = None) -> DataFrame:
        """Read documents from one or all landings, with `collector`, `file` and the batch location as `raw_file`."""
        folders = [
            f"{self.root}/{name}"
            for name in list_names(self.spark, self.root)
            if name.startswith("collector=")
        ]
        if landing:
            candidates = (f"{folder}/landing={landing}" for folder in folders)
            folders = [folder for folder in candidates if exists(self.spark, folder)]
        if folders:
            reader = self.spark.read.schema(_DOCUMENTS.ddl).options(
                recursiveFileLookup=True, **TIMESTAMP_OPTIONS
            )
            documents = reader.json(folders).withColumn(
                "file", relative_file_path(self.spark, self.root)
            )
        else:
            documents = _DOCUMENTS.empty(self.spark).withColumn(
                "file", F.lit(None).cast("string")
            )
        location = _batch_location(F.col("file"), to_json_object("collected_at"))
        return documents.withColumn("raw_file", location).withColumnRenamed(
            "source", "collector"
        )

    def stream(self) -> DataFrame:
        """Stream documents as they land, with the `RAW_BATCHES` schema. At least one must already exist."""
        return read_landed_documents(self.spark, self.root, streaming=True)
