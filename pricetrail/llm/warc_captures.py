"""Write page captures as WARC records, and reassemble records into one nested row per capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.warc_records import (
    format_warc_fields,
    serialize_warc_record,
    write_records,
)
from pricetrail.operators.joins import Lookup
from pricetrail.session import materialize, materialize_with_metric

_PRIMARY_RECORD_TYPES = ["response", "revisit", "resource"]
_AUXILIARY_RECORD_TYPES = ["request", "metadata"]
_PAYLOAD_COLUMNS = ["payload", "payload_bytes", "payload_digest"]
# These fields come first in each record struct so that records sort in file order.
_PROVENANCE_COLUMNS = ["file", "record_no", "record_id", "url", "fetched_at"]
# The profile that the WARC standard defines for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_captures(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 1000
) -> int:
    """Write a request, a response and a metadata record for each row of `pages` (page_id, url, fetched_at, html).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest page_id
    is written as the response and the others as revisits of it. The metadata holds the `page-id` field.

    Null html defaults to empty, a null url to about:blank and a null timestamp to the epoch; null ids
    sort lowest. Duplicate rows become separate captures. Returns the number of records written.
    """
    fetched_at_utc = F.to_utc_timestamp(
        F.coalesce(F.col("fetched_at"), F.timestamp_seconds(F.lit(0))),
        F.current_timezone(),
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.nullif(F.trim("url"), F.lit("")), F.lit("about:blank")).alias(
            "url"
        ),
        F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    captures = captures.withColumn(
        "capture",
        F.md5(F.concat_ws(" ", "digest", "date", "page_id", F.lit("at"), "url")),
    )

    identity = F.struct("page_id", "capture", "url", "date").alias("identity")
    capture_counts = captures.groupBy(
        "digest", F.length("payload").alias("size"), identity
    ).count()
    capture_counts, max_count = materialize_with_metric(
        capture_counts, "page-digests", F.max("count")
    )
    if (max_count or 0) > 1:
        captures = _disambiguate_duplicate_captures(
            captures,
            Lookup.of(
                capture_counts.filter(F.col("count") > 1).select("identity.capture")
            ),
        )

    large_payloads = capture_counts.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = large_payloads.agg(
        F.when(F.sum("count") > 1, F.max("identity")).alias("original")
    ).dropna()
    captures = Lookup.of(originals).join_to(captures, ["digest"], "capture", "left")
    return write_records(
        captures.select(F.explode(F.array(*_build_capture_records())).alias("record")),
        output_dir,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of `read_records` into one row per capture by following WARC-Concurrent-To links.

    A capture consists of a primary record (response, revisit or resource), whose id is the `capture_id`,
    and its linked `requests` and `metadata`. Links are followed in both directions, transitively and
    across files. A record linked to several primary records is assigned to the nearest, with ties broken
    by lowest id. A record linked to none becomes its own capture with a null `response`.

    Records are deduplicated by id, keeping the first in file order. Other record types, records
    without an id and error rows are ignored. Records are never grouped by URL or host, so the size
    of a row depends only on the records of its own fetch.
    """
    capture_records = records.filter(
        F.col("type").isin(*_PRIMARY_RECORD_TYPES, *_AUXILIARY_RECORD_TYPES)
        & F.col("record_id").isNotNull()
    )
    record_struct = F.struct(
        *_PROVENANCE_COLUMNS,
        "type",
        "refers_to",
        "http_line",
        "fields",
        *_PAYLOAD_COLUMNS,
    )
    records = materialize(
        capture_records.select(
            "record_id", "concurrent_to", record_struct.alias("record")
        ),
        "warc-records",
    )
    is_primary = F.col("record.type").isin(_PRIMARY_RECORD_TYPES)
    auxiliary_records = (
        records.filter(~is_primary)
        .groupBy("record_id")
        .agg(F.min("record").alias("record"))
    )
    auxiliary_records = auxiliary_records.join(
        _resolve_capture_ids(records), "record_id", "left"
    ).select("capture_id", "record.*")
    # A primary record's id is already its capture id, so its payload is shuffled only once.
    assigned_records = auxiliary_records.union(
        records.filter(is_primary).select(
            F.col("record_id").alias("capture_id"), "record.*"
        )
    )

    record_type = F.col("type")
    headers = F.col("fields").alias("headers")
    status = (
        F.regexp_extract("http_line", r"\AHTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status")
    )
    response = F.struct(
        *_PROVENANCE_COLUMNS, "type", "refers_to", status, headers, *_PAYLOAD_COLUMNS
    )
    request = F.struct(
        *_PROVENANCE_COLUMNS,
        F.substring_index("http_line", " ", 1).alias("method"),
        headers,
        "payload",
    )
    metadata = F.struct(*_PROVENANCE_COLUMNS, "fields", "payload")
    captures = assigned_records.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        F.min(F.when(record_type.isin(_PRIMARY_RECORD_TYPES), response)).alias(
            "response"
        ),
        F.sort_array(F.collect_list(F.when(record_type == "request", request))).alias(
            "requests"
        ),
        F.sort_array(F.collect_list(F.when(record_type == "metadata", metadata))).alias(
            "metadata"
        ),
    )
    sources = [F.col("response"), F.get("requests", 0), F.get("metadata", 0)]
    url, fetched_at = (
        F.coalesce(*(source[name] for source in sources)).alias(name)
        for name in ("url", "fetched_at")
    )
    return captures.select(
        "capture_id", url, fetched_at, "response", "requests", "metadata"
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the referenced capture, and add that capture's id, url and metadata as `original`.

    If the referenced capture is missing or is itself a revisit, the payload columns and `original` are null.
    """
    captures = materialize(captures.drop("original"), "captures")
    is_revisit = F.col("response.type") == "revisit"
    keyed_captures = captures.select(
        F.struct("*").alias("row"),
        "capture_id",
        F.when(is_revisit, F.col("response.refers_to")).alias("target"),
    )
    originals = captures.filter(~is_revisit).select(
        F.col("capture_id").alias("target"),
        F.struct("capture_id", "url", "fetched_at", "metadata").alias("original"),
        *(f"response.{name}" for name in _PAYLOAD_COLUMNS),
    )
    referenced_originals = originals.join(
        keyed_captures.select("target").distinct(), "target", "left_semi"
    )
    joined = Lookup.of(referenced_originals).join_to(
        keyed_captures, ["target"], "capture_id", "left"
    )
    resolved_row = F.col("row")
    for name in _PAYLOAD_COLUMNS:
        resolved_row = resolved_row.withField(f"response.{name}", F.col(name))
    row = F.when(F.col("row.response.type") == "revisit", resolved_row).otherwise(
        F.col("row")
    )
    return joined.select(row.alias("row"), "original").select("row.*", "original")


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of the field `name` in a capture's metadata records, or null if absent."""
    matching_fields = F.filter(
        F.flatten(metadata["fields"]),
        lambda field: F.lower(field["name"]) == name.lower(),
    )
    return F.get(matching_fields, 0)["value"]


def _disambiguate_duplicate_captures(
    captures: DataFrame, duplicate_keys: Lookup
) -> DataFrame:
    """Make `capture` unique by adding a suffix to all but one row for each of the `duplicate_keys`."""
    duplicates = duplicate_keys.join_to(captures, ["capture"], "capture").withColumn(
        "copy", F.monotonically_increasing_id()
    )
    duplicates = materialize(duplicates, "repeated-pages")
    first_copy_ids = Lookup.of(
        duplicates.groupBy("capture").agg(F.min("copy").alias("first"))
    )
    suffix = F.nullif("copy", "first")
    rekeyed = first_copy_ids.join_to(duplicates, ["capture"], "copy").withColumn(
        "capture", F.concat_ws("-", "capture", suffix)
    )
    return duplicate_keys.join_to(
        captures, ["capture"], "capture", "left_anti"
    ).unionByName(rekeyed.select(captures.columns))


def _record_id(capture_key: Column, record_type: str) -> Column:
    """Return a name-based UUID for one of a capture's records."""
    digest = F.md5(F.concat(capture_key, F.lit(record_type)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_capture_records() -> list[Column]:
    capture_key, url = F.col("capture"), F.col("url")
    original = F.when(F.col("original.capture") != capture_key, F.col("original"))
    response_id = _record_id(capture_key, "response")
    common_headers = {"WARC-Date": F.col("date"), "WARC-Target-URI": url}

    def build_auxiliary_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        headers = {
            "WARC-Type": F.lit(record_type),
            "WARC-Record-ID": _record_id(capture_key, record_type),
            **common_headers,
        }
        return serialize_warc_record(
            headers
            | {"WARC-Concurrent-To": response_id, "Content-Type": F.lit(content_type)},
            block,
        )

    host, target = (
        F.regexp_extract(url, r"\A\w+://(?:[^/?#@\s]*@)?([^/?#\s]*)/?([^#\s]*)", group)
        for group in (1, 2)
    )
    request = F.concat(
        F.lit("GET /"), target, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")
    )
    http_head_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_head = F.concat(
        F.lit(http_head_prefix), F.length("payload").cast("string"), F.lit("\r\n\r\n")
    ).cast("binary")
    response_headers = {
        "WARC-Type": F.when(original.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": response_id,
        **common_headers,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(original.isNotNull(), _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original["capture"], "response"),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    fields = F.create_map(F.lit("page-id"), F.col("page_id").cast("string"))
    return [
        build_auxiliary_record("request", "application/http; msgtype=request", request),
        serialize_warc_record(
            response_headers,
            F.when(original.isNull(), F.concat(http_head, "payload")).otherwise(
                http_head
            ),
        ),
        build_auxiliary_record(
            "metadata", "application/warc-fields", format_warc_fields(fields)
        ),
    ]


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Find the `capture_id` of each request and metadata record by breadth-first search from the primary records.

    Unreachable records are omitted. The search uses only ids, and usually takes one iteration as most links are direct.
    """
    nodes = records.select(
        "record_id", F.col("record.type").isin(_PRIMARY_RECORD_TYPES).alias("is_answer")
    )
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    pending_edges = edges.join(nodes.filter("is_answer"), "record_id", "left_anti")
    frontier = (
        nodes.filter("is_answer")
        .select("record_id", F.col("record_id").alias("capture_id"))
        .distinct()
    )
    resolved = frontier.limit(0)
    while True:
        candidates = pending_edges.join(
            frontier.toDF("other", "capture_id"), "other", "left"
        )
        candidates = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        progress = F.array(F.count("capture_id"), F.count("*"))
        candidates, (n_resolved, n_candidates) = materialize_with_metric(
            candidates, "warc-links", progress
        )
        frontier = candidates.filter(F.col("capture_id").isNotNull())
        resolved = resolved.union(frontier)
        if n_resolved in (0, n_candidates):
            return resolved
        pending_edges = edges.join(
            candidates.filter(F.col("capture_id").isNull()), "record_id", "left_semi"
        )
