"""Derive a metadata (WAT) record and a plain-text conversion (WET) record from each crawl response.

Both are complete WARC records that reference the source response and copy its target URI, date
and digests. Record IDs depend only on the response, so task retries and reruns produce identical
records. No shuffle is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.llm.markup import Page, parse_html
from smeltery.llm.responses import Response, UnreadablePayloadError
from smeltery.llm.warc import (
    Fields,
    by_name,
    digest,
    digest_holds,
    format_header,
    batch_records,
    parse_header,
)

_DERIVED_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "payload_digest": pa.string(),
        "digests_hold": pa.bool_(),
        "problem": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
    }
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def derive_records(records: DataFrame) -> DataFrame:
    """Return WAT and WET records as ``header`` and ``block``, with their main fields also exposed as columns.

    The metadata record includes all WARC and HTTP headers of the response, plus the page's title,
    meta tags and links. ``payload_digest`` is computed from the response, and ``digests_hold``
    indicates whether its declared digests are valid (null if it has none). A response with no
    extractable text, such as an image, produces only a metadata record, with the reason in ``problem``.

    Non-response records and rows without a header are skipped. A null block is treated as empty.
    ``refers_to`` is null if the response has no ID. Duplicate responses produce duplicate records.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source_records = (
            pair for batch in batches for pair in zip(batch["header"], batch["block"])
        )
        rows = (
            row
            for header, block in source_records
            for row in iter_derived_rows(header.as_py(), block.as_py() or b"")
        )
        return batch_records(rows, _DERIVED_SCHEMA)

    source_df = records.select(
        F.col("header").cast("string"), F.col("block").cast("binary")
    )
    return source_df.mapInArrow(convert_batches, from_arrow_schema(_DERIVED_SCHEMA))


def iter_derived_rows(header: str | None, block: bytes) -> Iterator[tuple]:
    """Yield the ``derive_records`` output rows for a single WARC record."""
    version, fields = parse_header(header or "")
    source_fields = by_name(fields)
    if source_fields.get("warc-type", "").lower() != "response":
        return
    response = Response.parse(block)
    page, error = _extract_page(response)
    payload_digest = digest(response.payload)
    declared_digests = source_fields.get("warc-block-digest"), source_fields.get(
        "warc-payload-digest"
    )
    digest_checks = set(
        map(digest_holds, declared_digests, (block, response.payload))
    ) - {None}
    refers_to = source_fields.get("warc-record-id") or None
    target_uri = source_fields.get("warc-target-uri")
    id_seed = refers_to or header + payload_digest
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{id_seed}#{warc_type}').urn}>"
        for warc_type in _CONTENT_TYPES
    }

    envelope = {
        "Format": version,
        "WARC-Header-Metadata": _fields_to_dict(fields),
        "Payload-Metadata": {
            "HTTP-Response-Metadata": _build_response_metadata(
                response, payload_digest, page
            )
        },
        "Conversion": (
            {"WARC-Record-ID": record_ids["conversion"]} if page else {"Problem": error}
        ),
    }
    blocks = {"metadata": json.dumps({"Envelope": envelope}).encode()}
    if page:
        blocks["conversion"] = page.text.encode()
    for warc_type, content in blocks.items():
        derived_fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": source_fields.get("warc-date"),
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": refers_to,
            "WARC-Source-Block-Digest": declared_digests[0] or digest(block),
            "WARC-Source-Payload-Digest": declared_digests[1] or payload_digest,
            "Content-Type": _CONTENT_TYPES[warc_type],
        }
        summary_values = (
            warc_type,
            record_ids[warc_type],
            refers_to,
            target_uri,
            payload_digest,
            min(digest_checks, default=None),
            error,
        )
        yield *summary_values, format_header(derived_fields, content), content


def _extract_page(response: Response) -> tuple[Page | None, str | None]:
    try:
        content, is_html = response.content()
    except UnreadablePayloadError as error:
        return None, str(error)
    return parse_html(content) if is_html else Page(content, None, [], []), None


def _build_response_metadata(
    response: Response, payload_digest: str, page: Page | None
) -> dict:
    return {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.status_line.split(maxsplit=2))
        ),
        "Headers": _fields_to_dict(response.fields),
        "Entity-Length": len(response.payload),
        "Entity-Digest": payload_digest,
        "HTML-Metadata": page
        and {"Head": {"Title": page.title, "Metas": page.metas}, "Links": page.links},
    }


def _fields_to_dict(fields: Fields) -> dict[str, str | list[str]]:
    """Convert header fields to a dict, collecting the values of repeated fields into lists."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }
