"""Read plain or gzipped web archives (WARC, ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

GZIP_MAGIC = b"\x1f\x8b"
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
LINE_FOLDING_PATTERN = re.compile(r"\r?\n[ \t]+")
BATCH_BYTES = 4 << 20
UNREADABLE = "unreadable"

# Maps output columns to WARC header fields.
WARC_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
}
HEADER_TYPE = pa.struct({"name": pa.string(), "value": pa.string()})
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(WARC_FIELDS, pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(HEADER_TYPE),
        "payload": pa.binary(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records under ``path``. Each task holds one file in memory, still compressed."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(files: DataFrame) -> DataFrame:
    """Parse ``files`` (path, content) into rows matching ``RECORD_SCHEMA``.

    ``offset`` is in uncompressed bytes. For an HTTP response, ``status`` and ``headers`` are set and
    ``payload`` is the raw body; for other records ``payload`` is the entire content block.
    If a file is corrupt or truncated, one "unreadable" record is emitted for the remainder.
    Null or empty files yield no records, and other columns are ignored.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _iter_records(content.as_py() or b""):
                    records.append({"path": path, **record})
                    buffered_bytes += len(record.get("payload", b"")) + 1024
                    if buffered_bytes > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return files.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    offset = 0
    try:
        while line := stream.readline():
            if line.strip():
                yield {"offset": offset, **_parse_record(line, stream)}
            offset = stream.tell()
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {"offset": offset, "record_type": UNREADABLE}


def _parse_record(version_line: bytes, stream: BinaryIO) -> dict:
    warc_header = [version_line]
    while warc_header[-1].strip():
        warc_header.append(stream.readline())
    warc_header = b"".join(warc_header).decode(errors="replace")
    fields = {name.lower(): value for name, value in _parse_headers(warc_header)}
    length = int(fields.get("content-length", ""))
    if (
        not version_line.startswith(b"WARC/")
        or len(block := _read_bytes(stream, length)) != length
    ):
        raise ValueError("not a whole record")
    record = {column: fields.get(name) for column, name in WARC_FIELDS.items()}
    if not (status_match := STATUS_LINE_PATTERN.match(block)):
        return {**record, "payload": block}
    http_header, *body = HEADER_END_PATTERN.split(block, maxsplit=1)
    headers = _parse_headers(http_header.decode("latin-1"))
    return {
        **record,
        "status": int(status_match[1]),
        "headers": headers,
        "payload": b"".join(body),
    }


def _read_bytes(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an invalid length cannot over-allocate memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_headers(header_text: str) -> list[tuple[str, str]]:
    """Parse ordered (name, value) pairs, skipping the start line and unfolding continuation lines."""
    lines = (
        line.partition(":")
        for line in LINE_FOLDING_PATTERN.sub(" ", header_text).split("\n")[1:]
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]
