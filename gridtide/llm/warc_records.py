"""Read WARC files (ISO 28500) into one row per record, with the HTTP status, headers and payload parsed out."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridtide.llm.batches import ROW_BYTES, SLICE_BYTES
from gridtide.shipping import ship_library

# Maps each string column to its source WARC header.
WARC_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
MALFORMED = "malformed"

_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(WARC_FIELDS, pa.string()),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
_HTTP_HEAD = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*\n?((?:[^\r\n][^\n]*\n?)*)\r?\n?")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def _parse_headers(data: bytes, encoding: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", data.decode(encoding, "replace")
        ).split("\n")
    )
    return [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in lines if colon
    ]


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length can't allocate more memory than the data needs."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("the record ends early")
    return b"".join(chunks)


def _read_record(stream: BinaryIO) -> dict:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    fields = {
        name.lower(): value
        for name, value in _parse_headers(b"".join(header_lines), "utf-8")
    }
    block = _read_block(stream, int(fields.get("content-length", "")))
    record = {column: fields.get(name) for column, name in WARC_FIELDS.items()}
    if record["warc_type"] in ("response", "revisit") and (
        match := _HTTP_HEAD.match(block)
    ):
        return record | {
            "status": int(match[1]),
            "headers": _parse_headers(match[2], "latin-1"),
            "payload": block[match.end() :],
        }
    return record | {"payload": block}


def _iter_records(content: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise ValueError("no record starts here")
            yield _read_record(stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {"warc_type": MALFORMED}


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for content in batch["content"].drop_null():
            for record in _iter_records(content.as_py()):
                rows.append(record)
                if (
                    buffered_bytes := buffered_bytes
                    + len(record.get("payload", b""))
                    + ROW_BYTES
                ) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse the binary ``content`` column into one row per WARC record.

    Each value is a WARC file or a sequence of complete records, optionally gzipped. The output has the
    ``WARC_FIELDS`` columns, with the date in UTC (null if unparseable), and the HTTP ``status``, ``headers`` and
    ``payload`` as sent. Null or empty content produces no rows. For corrupt or truncated content, the records before
    the error are kept and a single ``malformed`` row replaces the remainder.
    """
    ship_library(archives.sparkSession)
    records = archives.select(F.col("content").cast("binary")).mapInArrow(
        _parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("warc_date", F.col("warc_date").try_cast("timestamp_ntz"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC files at ``path``. Each task holds one file in memory at a time, still compressed."""
    return parse_warc(
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(str(path))
    )
