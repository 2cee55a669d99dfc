"""Parse and decode raw crawled HTTP responses, which may be chunked, compressed and in the server's charset."""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

from smeltery.llm.warc import Fields, by_name, parse_header

# A payload that inflates beyond this limit is treated as a decompression bomb.
MAX_INFLATED_BYTES = 256 * 2**20

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})(?:[ ;][^\r\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w:.-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    b"\xef\xbb\xbf": "utf-8-sig",
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
}


class UnreadablePayloadError(ValueError):
    """Raised when a payload cannot be decoded to text."""


class Response(NamedTuple):
    status_line: str
    fields: Fields
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response:
        """Parse a raw response. If it has no HTTP status line, the whole block is treated as the payload."""
        if not block.startswith(b"HTTP/"):
            return cls("", [], block)
        header, *payload = _HEADER_END.split(block, maxsplit=1)
        return cls(*parse_header(header.decode("latin-1")), b"".join(payload))

    def content(self) -> tuple[str, bool]:
        """Return the decoded payload and whether it is HTML. Without a Content-Type, a leading tag implies HTML."""
        headers = by_name(self.fields)
        content_type = headers.get("content-type", "").lower()
        if content_type and not content_type.startswith(
            ("text/html", "application/xhtml", "text/plain")
        ):
            raise UnreadablePayloadError("not text")
        body = (
            _dechunk(self.payload)
            if "chunked" in headers.get("transfer-encoding", "").lower()
            else self.payload
        )
        text = _decode_body(
            _decompress(body, headers.get("content-encoding", "").lower()), content_type
        )
        return text, (
            "html" in content_type if content_type else text.lstrip().startswith("<")
        )


def _dechunk(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a payload without chunks is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : offset])
    return b"".join(chunks) if chunks else payload


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise UnreadablePayloadError("unknown content encoding")
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            inflated = zlib.decompressobj(wbits).decompress(
                body, MAX_INFLATED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(inflated) > MAX_INFLATED_BYTES:
            raise UnreadablePayloadError("decompression bomb")
        return inflated
    raise UnreadablePayloadError("damaged compression")


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode the body. Charset precedence is byte-order mark, Content-Type header, in-page declaration, then UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in bom_charsets + (
        _CHARSET.findall(content_type)
        or _CHARSET.findall(body[:1024].decode("latin-1"))
    ):
        try:
            return body.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")
