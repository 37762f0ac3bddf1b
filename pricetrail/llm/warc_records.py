"""Write and read the records of WARC files (ISO 28500).

Spark has no sink for raw bytes, so tasks open the files through `pyarrow.fs`. Directories can be on any
file system supported by both Spark and PyArrow, such as HDFS, S3, GCS or a shared mount.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetrail.llm.corpus import prepare_for_python_workers
from pricetrail.sources.files import resolve_arrow_path, list_names, qualify_path

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "type": pa.string(),
        "record_id": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.string(),
        "http_line": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*((?:.*\S)?)", re.MULTILINE | re.ASCII)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_BLANK_LINES = (b"\r\n", b"\n")
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def serialize_warc_record(headers: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes. Null headers are omitted, and line breaks in headers are percent-encoded."""
    block = block.cast("binary")
    header_lines = [
        _format_field(F.lit(name), value)
        for name, value in (headers | {"Content-Length": F.length(block)}).items()
    ]
    warc_header = F.concat(
        F.lit("WARC/1.1\r\n"), F.concat_ws("", *header_lines), F.lit("\r\n")
    )
    return F.concat(warc_header.cast("binary"), block, F.lit(b"\r\n\r\n"))


def format_warc_fields(fields: Column) -> Column:
    """A map of names and values in the format application/warc-fields."""
    return F.array_join(
        F.transform(
            F.map_entries(fields),
            lambda entry: _format_field(entry["key"], entry["value"]),
        ),
        "",
    )


def write_records(
    records: DataFrame, output_dir: str, compression_level: int = 3
) -> int:
    """Write the binary column `record` to one .warc.gz file per partition, each record as its own gzip member.

    The directory must be new or empty. Each file is written to a temporary path and renamed when
    complete. A retried task uses the same final name, so a lost executor leaves no partial or
    duplicate part files. Returns the number of records written.
    """
    spark = records.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = qualify_path(spark, output_dir)
    file_system, path = resolve_arrow_path(output_uri)
    file_system.create_dir(path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, n_written = filter(len, batches), 0
        if (first_batch := next(batches, None)) is None:
            return
        file_system, path = resolve_arrow_path(output_uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], batches):
                file.write(
                    b"".join(
                        zlib.compress(record, compression_level, wbits=31)
                        for record in batch["record"].to_pylist()
                    )
                )
                n_written += len(batch)
        file_system.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield pa.record_batch({"records": [n_written]})

    counts = prepare_for_python_workers(records.select("record")).mapInArrow(
        write_partition, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_records(
    spark: SparkSession, input_dir: str, include_payloads: bool = True
) -> DataFrame:
    """Read the .warc and .warc.gz files under `input_dir` into one row per record. Each file is streamed by one task.

    `http_line` is the request or status line, and `fields` are the HTTP headers or the entries of a
    warc-fields block. The payload is the raw HTTP body, or the whole block for non-HTTP records. Its size
    and SHA-1 are computed from the bytes read, and are returned even if `include_payloads` is false.
    A corrupt file yields the records before the corruption, followed by one row with an `error`.
    """
    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        uris = (uri for batch in batches for uri in batch["file"].to_pylist())
        for row in chain.from_iterable(
            _read_file(uri, include_payloads) for uri in uris
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    records = files.select(F.col("_metadata.file_path").alias("file")).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("fetched_at", F.col("fetched_at").try_cast("timestamp"))


def _format_field(name: Column, value: Column) -> Column:
    line = F.concat(name, F.lit(": "), value.cast("string"))
    return F.concat(
        F.replace(
            F.replace(line, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        F.lit("\r\n"),
    )


def _read_file(uri: str, include_payloads: bool) -> Iterator[dict]:
    file_system, path = resolve_arrow_path(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression=None), _CHUNK_BYTES
    ) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2).startswith(_GZIP_MAGIC)
            else file
        )
        record_no = 0
        try:
            while record := _read_record(stream, include_payloads):
                yield record | {"file": uri, "record_no": record_no}
                record_no += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            yield {"file": uri, "record_no": record_no, "error": str(error)}


def _read_record(stream: BinaryIO, include_payloads: bool) -> dict | None:
    while (version := stream.readline(_CHUNK_BYTES)) in _BLANK_LINES:
        pass
    if not version:
        return None
    header_fields = [
        (name.lower(), value)
        for name, value in _parse_fields(_read_headers(stream, _CHUNK_BYTES))
    ]
    headers = dict(reversed(header_fields))
    if not (
        version.startswith(b"WARC/") and headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("Expected a WARC header with a Content-Length")
    content_length = int(headers["content-length"])
    content_type = headers.get("content-type", "").lower()
    is_warc_fields = content_type.startswith("application/warc-fields")
    http_head = (
        _read_headers(stream, min(content_length, _CHUNK_BYTES))
        if content_type.startswith("application/http")
        else b""
    )
    payload, digest = _read_payload(
        stream, content_length - len(http_head), keep=include_payloads or is_warc_fields
    )
    http_line, _, http_headers = http_head.partition(b"\n")
    return {
        "type": headers.get("warc-type", "").lower(),
        "record_id": headers.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in header_fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "url": (
            url[1:-1]
            if (url := headers.get("warc-target-uri")) and url[0] + url[-1] == "<>"
            else url
        ),
        "fetched_at": headers.get("warc-date"),
        "http_line": http_line.strip().decode(errors="replace") or None,
        "fields": _parse_fields(payload if is_warc_fields else http_headers),
        "payload": payload if include_payloads else None,
        "payload_bytes": content_length - len(http_head),
        "payload_digest": digest,
    }


def _parse_fields(block: bytes) -> list[tuple[str, str]]:
    """Parse `name: value` lines into ordered pairs. Names may repeat, and indented continuation lines are unfolded."""
    text = block.decode(errors="replace")
    return _FIELD_PATTERN.findall(
        _LINE_FOLD_PATTERN.sub(" ", text) if "\n " in text or "\n\t" in text else text
    )


def _read_payload(stream: BinaryIO, n_bytes: int, keep: bool) -> tuple[bytes, str]:
    """Read `n_bytes` bytes and return the payload (empty unless `keep` is true) and its SHA-1 digest."""
    digest, chunks = hashlib.sha1(), []
    while n_bytes:
        if not (chunk := stream.read(min(n_bytes, _CHUNK_BYTES))):
            raise EOFError("The file ends within a record")
        digest.update(chunk)
        n_bytes -= len(chunk)
        if keep:
            chunks.append(chunk)
    return b"".join(chunks), digest.hexdigest()


def _read_headers(stream: BinaryIO, limit: int) -> bytes:
    """Read lines up to and including the first blank one, but no more than `limit` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in _BLANK_LINES:
            break
    return b"".join(lines)
