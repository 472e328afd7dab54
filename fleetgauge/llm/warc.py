"""Read plain or gzipped web archives (WARC, ISO 28500) into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "position": pa.int64(),
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "profile": pa.string(),
        "truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_BLOCK_BYTES = 2**31 - 1
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_RECORD = 1024

_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})[^\r\n]*")


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    """Parse a header section into ordered (name, value) pairs, unfolding continuation lines."""
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", raw_headers.decode(errors="replace")
        ).split("\n")
    )
    return [(name.strip(), value.strip()) for name, colon, value in lines if colon]


def _parse_http_response(block: bytes) -> dict:
    """Split a block into status, headers and payload. A block that is not an HTTP response is returned as payload."""
    status_line = _STATUS_LINE.match(block)
    if not status_line:
        return {"payload": block}
    head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return {
        "status": int(status_line[1]),
        "headers": _parse_headers(head[status_line.end() :]),
        "payload": b"".join(payload),
    }


def _read_record(stream: BinaryIO) -> dict:
    """Read one record from a stream positioned just after its WARC version line."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    fields = {name.lower(): value for name, value in _parse_headers(b"\n".join(lines))}
    record = {
        "warc_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "profile": fields.get("warc-profile"),
        "truncated": "warc-truncated" in fields or "warc-segment-number" in fields,
    }
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length) or int(length) > _MAX_BLOCK_BYTES:
        return record | {"error": "bad length"}
    block = stream.read(int(length))
    if len(block) < int(length):
        return record | {"error": "cut off"}
    try:
        record["captured_at"] = datetime.fromisoformat(fields.get("warc-date", ""))
    except ValueError:
        record["error"] = "bad date"
    return record | _parse_http_response(block)


def _read_records(content: bytes) -> Iterator[dict]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    is_resyncing = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield (record := _read_record(stream))
                is_resyncing = "error" in record
            elif line.strip() and not is_resyncing:
                yield {"error": "not a record"}
                is_resyncing = True
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"error": "bad compression"}


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for position, record in enumerate(_read_records(content.as_py() or b"")):
                records.append(record | {"path": path, "position": position})
                buffered_bytes += len(record.get("payload", b"")) + _BYTES_PER_RECORD
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse the binary `content` of each `path` into `RECORD_SCHEMA` rows, numbered within the file by `position`.

    HTTP responses are split into `status`, `headers` and an undecoded `payload`. Corrupt data produces a row with
    `error` set, and parsing resumes at the next record, if any. Null or empty content produces no rows.
    """
    return archives.select("path", "content").mapInArrow(
        _parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path` with `parse_warc`. A task loads a whole file, so each must be under 2 GB on disk."""
    return parse_warc(
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
