"""Read and write Web ARChive (WARC) files as rows with ``header`` and ``block`` columns.

The header is stored as raw text up to the blank line, including the version, to preserve all fields and their order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
BATCH_BYTES = 4 * 2**20

Fields = list[tuple[str, str]]

_BLANK_LINE = "\r\n\r\n"
_LINE_FOLDING = re.compile(r"\r?\n[ \t]+")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file``, ``header`` and ``block`` of every record from plain or gzipped archives of up to 2 GB each.

    A corrupt file yields the records parsed so far, followed by a row with the error message in ``problem``.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            pair
            for batch in batches
            for pair in zip(batch["path"].to_pylist(), batch["content"])
        )
        rows = (
            (file, *record)
            for file, content in archives
            for record in _parse_records(content.as_buffer())
        )
        return batch_records(rows, _RECORD_SCHEMA)

    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives_df.mapInArrow(
        parse_archives, "file string, header string, block binary, problem string"
    )


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one archive per partition to a new directory, skipping rows with a null header."""
    record_bytes = F.concat(
        F.encode(F.concat("header", F.lit(_BLANK_LINE)), "UTF-8"),
        F.coalesce("block", F.lit(b"")),
    )
    # Casting to string preserves every byte, and using the text writer lets Spark handle task retries.
    lines_df = records_df.dropna(subset="header").select(record_bytes.cast("string"))
    lines_df.write.text(path, compression=compression, lineSep=_BLANK_LINE)


def header_field(name: str) -> Column:
    """Extract the first value of a field from the ``header`` column, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract("header", rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def parse_header(header: str) -> tuple[str, Fields]:
    """Parse a WARC or HTTP header into its first line and an ordered list of fields."""
    first_line, *lines = _LINE_FOLDING.sub(" ", header).split("\n")
    fields = (line.partition(":") for line in lines)
    return first_line.strip(), [
        (name.strip(), value.strip()) for name, colon, value in fields if colon
    ]


def by_name(fields: Fields) -> dict[str, str]:
    """Map each lowercased field name to its first value."""
    return {name.lower(): value for name, value in reversed(fields)}


def format_header(fields: dict[str, str | None], block: bytes) -> str:
    """Build a WARC header from the non-empty fields, adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    return "\r\n".join(
        [VERSION, *(f"{name}: {value}" for name, value in fields.items() if value)]
    )


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def digest_holds(declared: str | None, content: bytes) -> bool | None:
    """Verify a base32 or hex ``algorithm:value`` digest. Return None if it is missing or the algorithm is unknown."""
    algorithm, _, expected = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == b32encode(
        actual
    ).decode().lower().rstrip("=")


def batch_records(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Buffer records into Arrow batches, flushing when their headers and blocks reach ``BATCH_BYTES``."""
    header_idx = schema.get_field_index("header")
    block_idx = schema.get_field_index("block")
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[header_idx] or "") + len(row[block_idx] or b"")
        if buffer_size >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _parse_records(
    archive: pa.Buffer,
) -> Iterator[tuple[str | None, bytes | None, str | None]]:
    stream = io.BufferedReader(pa.BufferReader(archive))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        while header := _read_next_header(stream):
            length = by_name(parse_header(header)[1]).get("content-length", "")
            if not header.startswith("WARC/") or not re.fullmatch("[0-9]{1,9}", length):
                raise ValueError("expected a record header")
            block = stream.read(int(length))
            if len(block) < int(length):
                raise EOFError("the last record is cut off")
            yield header, block, None
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield None, None, str(error)


def _read_next_header(stream: BinaryIO) -> str:
    lines = []
    for line in stream:
        if line.strip(b"\r\n"):
            lines.append(line)
        elif lines:
            break
    return b"".join(lines).decode(errors="replace").rstrip("\r\n")
