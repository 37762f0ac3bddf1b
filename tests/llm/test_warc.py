import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from pricetrail.llm.warc_captures import (
    assemble_captures,
    get_metadata_field,
    resolve_revisits,
    write_captures,
)
from pricetrail.llm.warc_records import read_records
from tests.compare import assert_same_rows
from tests.llm.builders import prose

NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)
PAGE_SCHEMA = "page_id long, url string, fetched_at timestamp, html string"


def record(
    kind: str, name: str, *concurrent_to: str, block: bytes = b"", headers: str = ""
) -> bytes:
    """Build a WARC record as a third-party crawler might write it, with synthetic IDs and URIs."""
    concurrent_headers = "".join(
        f"warc-concurrent-to: <urn:test:{linked_name}>\r\n"
        for linked_name in concurrent_to
    )
    content_type = (
        "application/warc-fields"
        if kind in ("metadata", "warcinfo")
        else "application/http"
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID:\r\n <urn:test:{name}>\r\nWARC-Date: 2024-03-10T12:00:00Z\r\n"
        f"WARC-Target-URI: <http://example.org/{name}>\r\n{concurrent_headers}{headers}"
        f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, tmp_path):
    large_body = "é" * 500
    small_body = "x" * 999
    huge_body = prose(0, 400_000)
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    bodies = [
        large_body,
        large_body,
        large_body,
        small_body,
        small_body,
        None,
        "",
        fake_boundary,
        huge_body,
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}?q=ü#top", NOON, html)
        for page_id, html in enumerate(bodies)
    ]
    edge_case_rows = [
        rows[2],
        (None, None, None, large_body),
        (20, "http://example.org/\r\nWARC-Type: fake", NOON, "a"),
    ]
    output_dir = str(tmp_path / "two words")
    write_captures(
        spark.createDataFrame(rows + edge_case_rows, PAGE_SCHEMA).selectExpr(
            "*", "1 AS digest", "2 AS capture"
        ),
        output_dir,
    )

    result = resolve_revisits(
        assemble_captures(read_records(spark, output_dir))
    ).select(
        get_metadata_field(F.col("metadata"), "page-id").cast("long"),
        "url",
        "fetched_at",
        "response.payload",
        "response.payload_digest",
        "response.type",
        get_metadata_field(F.col("original.metadata"), "page-id").cast("long"),
        F.col("requests.method"),
    )
    written_rows = [
        *rows,
        (None, "about:blank", datetime.fromtimestamp(0, UTC), large_body),
        (20, "http://example.org/%0D%0AWARC-Type: fake", NOON, "a"),
    ]
    expected = []
    for page_id, url, fetched_at, html in written_rows:
        payload = (html or "").encode()
        type_and_original_id = (
            ("revisit", 2)
            if html == large_body and page_id != 2
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                url,
                fetched_at,
                payload,
                hashlib.sha1(payload).hexdigest(),
                *type_and_original_id,
                ["GET"],
            )
        )
    assert_same_rows(result, [*expected, (*expected[2][:5], "revisit", 2, ["GET"])])


def test_writes_one_gzip_member_per_record_and_rejects_non_empty_directory(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(1, "http://user@example.org:80/a?b#c", NOON, "<p>")], PAGE_SCHEMA
    )
    assert write_captures(pages, str(tmp_path)) == 3
    (file,) = tmp_path.iterdir()
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == 3 and all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert b"GET /a?b HTTP/1.1\r\nHost: example.org:80\r\n" in members[0]
    with pytest.raises(FileExistsError):
        write_captures(pages, str(tmp_path))


def test_resolves_links_bidirectionally_transitively_and_across_files(spark, tmp_path):
    response = record(
        "response",
        "a",
        "a-request",
        block=b"HTTP/1.1 404 Gone\r\nVia: x\r\nVia: y\r\n\r\nbody",
    )
    first_file_records = [
        record("warcinfo", "info"),
        response,
        record("metadata", "a-far", "a-note"),
        record("request", "lost", "gone"),
    ]
    second_file_records = [
        record("request", "a-request", block=b"POST / HTTP/1.1\r\n\r\nq=1"),
        record(
            "metadata", "a-note", "a-request", block=b"outlink: one\r\noutlink: two\r\n"
        ),
        record("revisit", "b", headers="WARC-Refers-To: <urn:test:gone>\r\n"),
        record("metadata", "both", "b", "a"),
        response,
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))

    captures = resolve_revisits(assemble_captures(read_records(spark, str(tmp_path))))
    complete, revisit, orphan = captures.orderBy("capture_id").collect()
    assert (complete.url, complete.response.status, complete.response.payload) == (
        "http://example.org/a",
        404,
        b"body",
    )
    assert complete.response.headers == [
        ("Via", "x"),
        ("Via", "y"),
    ] and complete.response.file.endswith("1.warc")
    assert [(request.method, request.payload) for request in complete.requests] == [
        ("POST", b"q=1")
    ]
    assert [entry.record_id for entry in complete.metadata] == [
        "<urn:test:a-far>",
        "<urn:test:a-note>",
        "<urn:test:both>",
    ]
    assert complete.metadata[1].fields == [("outlink", "one"), ("outlink", "two")]
    assert (revisit.response.payload_bytes, revisit.original, revisit.metadata) == (
        None,
        None,
        [],
    )
    assert (orphan.response, orphan.url) == (None, "http://example.org/lost")


def test_corrupt_file_returns_valid_records_and_error_row(spark, tmp_path):
    valid_record = record("response", "a")
    record_to_truncate = record(
        "response", "b", block=b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 50
    )
    # These files are corrupted on purpose.
    (tmp_path / "cut.warc").write_bytes(valid_record + record_to_truncate[:-20])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(record_to_truncate)[:-40]
    )
    (tmp_path / "noise.warc").write_bytes(valid_record + b"\xff\xfe not a record")
    result = read_records(spark, str(tmp_path)).select(
        "record_no", "record_id", F.col("error").isNotNull()
    )
    assert_same_rows(result, [(0, "<urn:test:a>", False), (1, None, True)] * 3)


def test_empty_input_returns_no_rows(spark, tmp_path):
    output_dir = str(tmp_path / "new")
    assert write_captures(spark.createDataFrame([], PAGE_SCHEMA), output_dir) == 0
    assert (
        resolve_revisits(assemble_captures(read_records(spark, output_dir))).collect()
        == []
    )
