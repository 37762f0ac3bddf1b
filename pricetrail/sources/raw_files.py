"""Read raw batch files, each a single JSON document containing an array of offers.

The input has the `RAW_BATCHES` schema and comes from that table or from `read_batch_folder`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.json_text import (
    is_json_object,
    extract_json_number,
    parse_json_object,
)
from pricetrail.functions.times import parse_iso_timestamp
from pricetrail.operators.grouping import prevent_recomputation
from pricetrail.operators.offers import validate_offers
from pricetrail.sources.files import read_hidden_and_empty_files, read_text_files
from pricetrail.sources.raw_layer import (
    is_landed_file,
    is_landed_batch_location,
    read_landed_documents,
)
from pricetrail.tables import OFFER_FIELDS, to_ddl

# Parse the price as a variant because a double would also accept the strings "NaN" and "Infinity".
_RECORD = to_ddl(OFFER_FIELDS | {"price": "variant"})
_HEADER = (
    "source string, collected_at string, first_record_index int, records_count bigint"
)
_DOCUMENT = f"{_HEADER}, records array<struct<{_RECORD}>>"


def read_batch_folder(
    spark: SparkSession, folder: str, streaming: bool = False, by_batch: bool = True
) -> DataFrame:
    """Recursively read all `.json` files under `folder` with the `RAW_BATCHES` schema.

    Raw layer files produce one row per document, as in `read_landed_documents`. Streaming reads
    skip empty files and names that start with '_' or '.'.
    """
    standalone_files = read_text_files(
        spark, folder, "*.json", streaming, which=~is_landed_file()
    )
    files = standalone_files.unionByName(
        read_landed_documents(spark, folder, streaming, by_batch)
    )
    if streaming:
        return files
    visible_files = files.filter(~F.col("file_path").rlike(r"(\A|/)[_.]"))
    return visible_files.unionByName(
        read_hidden_and_empty_files(spark, folder, ".json")
    )


def parse_batch_files(files: DataFrame) -> DataFrame:
    """Parse each `.json` file's document into one row.

    Columns: raw_file, landed_at, readable, collector, collected_at, first_index, declared_count, records.
    A field of the wrong type becomes null without invalidating its record or file.
    `records` is null for an unreadable file and empty for a readable file with no records.
    """
    body = F.col("body")
    parsed = files.filter(_is_batch()).withColumn(
        "document", prevent_recomputation(parse_json_object(body, _DOCUMENT))
    )
    # A non-object element nulls the whole typed array, so fall back to per-element parsing only in that case.
    per_element_records = F.transform(
        F.from_json(body, "records array<string>")["records"],
        lambda record: parse_json_object(record, _RECORD),
    )
    is_readable = F.col("document").isNotNull()
    return parsed.select(
        F.col("file_path").alias("raw_file"),
        "landed_at",
        is_readable.alias("readable"),
        F.col("document.source").alias("collector"),
        parse_iso_timestamp(F.col("document.collected_at")).alias("collected_at"),
        F.when(
            is_landed_batch_location(F.col("file_path")),
            F.col("document.first_record_index"),
        ).alias("first_index"),
        F.col("document.records_count").alias("declared_count"),
        F.when(
            is_readable, F.coalesce("document.records", per_element_records, F.array())
        ).alias("records"),
    )


def scan_batch_files(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per record, plus one row with a null `record_index` per unreadable file.

    This lets a job load records and report bad files while parsing each file only once.
    `extra_cols` names additional `parse_batch_files` columns to keep.
    """
    records = parse_batch_files(files).select(
        "*", F.posexplode_outer("records").alias("record_index", "record")
    )
    index = F.col("record_index") + F.zeroifnull("first_index")
    filtered = records.filter(F.col("record_index").isNotNull() | ~F.col("readable"))
    flat = filtered.select(
        "raw_file",
        "landed_at",
        index.alias("record_index"),
        *extra_cols,
        "collected_at",
        "record.*",
    )
    # The raw layer uses strict JSON, so NaN and infinite values are stored as strings.
    is_landed = is_landed_file("raw_file") | is_landed_batch_location(F.col("raw_file"))
    price = F.col("price")
    return flat.withColumn(
        "price",
        F.when(is_landed, price.try_cast("double")).otherwise(
            extract_json_number(price)
        ),
    )


def extract_batch_records(scanned_df: DataFrame) -> DataFrame:
    """Return the offer rows from `scan_batch_files`, with their source file, record index and collection time."""
    return scanned_df.filter(F.col("record_index").isNotNull()).drop("landed_at")


def validate_records(scanned_df: DataFrame, require_time: bool = False) -> DataFrame:
    """Apply `validate_offers` to the output of `scan_batch_files` and also reject unreadable files."""
    reason = F.when(F.col("record_index").isNull(), "unreadable_file").otherwise(
        F.col("reject_reason")
    )
    return validate_offers(scanned_df, require_time).withColumn("reject_reason", reason)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return the `.json` files that are not a single complete JSON object."""
    unreadable = files.filter(_is_batch() & ~is_json_object(F.col("body")))
    return unreadable.select(F.col("file_path").alias("raw_file"), "landed_at")


def _is_batch() -> Column:
    return F.col("file_path").endswith(".json") | is_landed_batch_location(
        F.col("file_path")
    )
