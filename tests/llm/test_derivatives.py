"""Test WARC I/O, HTTP response parsing and derived records. All pages, including malformed ones, are synthetic."""

import gzip
import hashlib
import json
import time
import zlib
from base64 import b32encode

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.derivatives import derive_records, iter_derived_rows
from smeltery.llm.markup import parse_html
from smeltery.llm.responses import Response, UnreadablePayloadError
from smeltery.llm.warc import header_field, parse_header, read_warc, write_warc
from tests.support import assert_rows, frame, records, rows

RECORDS_SCHEMA = "header string, block binary, record_id string, problem string"
HTML_PAGE = """<!DOCTYPE html><title>Caf&eacute;  menu</title><meta name=robots content='none'><style>p {}</style>
<script>let a = "</p>";</script><!-- <p>unseen --><h1 title="a>b">Tea &amp; <B>ca</B>ke</h1>1 < 2<br>
<a href="/a?b=1&amp;c">read <i>on</i></a> now<img src=x.png>"""


def http(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def sha1(content):
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def make_record(record_number, block, *extra_headers, kind="response"):
    base_headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{record_number}>",
        f"WARC-Target-URI: http://x.test/{record_number}",
    ]
    lines = [
        "WARC/1.0",
        *base_headers,
        "WARC-Date: 2026-01-01T00:00:00Z",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines), block


def test_parse_html_extracts_text_metadata_and_links():
    assert parse_html(HTML_PAGE) == (
        "Café menu\nTea & cake\n1 < 2\nread on now",
        "Café menu",
        [{"name": "robots", "content": "none"}],
        [
            {"path": "A@/href", "url": "/a?b=1&c", "text": "read on"},
            {"path": "IMG@/src", "url": "x.png"},
        ],
    )


@pytest.mark.parametrize(
    "scrap",
    ["<a href='", "<script>", "<!--", "<p a=", "<title></titl", "&#9", "9", "<"],
)
def test_malformed_html_is_parsed_in_linear_time(scrap):
    start_time = time.process_time()
    parse_html("&#" + scrap * 100_000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "block",
    [
        http("é".encode("latin-1"), "Content-Type: text/html;\r\n charset=ISO-8859-1"),
        http("é".encode("utf-16"), "Content-Type: text/html; charset=latin-1"),
        http("é".encode(), "content-type: TEXT/HTML; charset=hex"),
        http(gzip.compress("é".encode()), "Content-Encoding: gzip"),
        http(zlib.compress("é".encode(), wbits=-15), "Content-Encoding: deflate"),
        http(b"1;x=y\r\n\xc3\r\n1\r\n\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
        http("<meta charset=cp850>é".encode("cp850")),
        "é".encode(),
    ],
)
def test_payloads_are_decoded(block):
    assert (
        Response.parse(block).content()[0].removeprefix("<meta charset=cp850>") == "é"
    )


@pytest.mark.parametrize(
    "field",
    ["Content-Type: image/png", "Content-Encoding: gzip", "Content-Encoding: br"],
)
def test_non_text_or_undecodable_payload_raises(field):
    with pytest.raises(UnreadablePayloadError):
        Response.parse(http(b"\xff\xff", field)).content()


@settings(deadline=None, database=None)
@given(
    st.sampled_from(["utf-7", "utf-16", "idna", "unicode_escape", "x"]),
    st.binary() | st.text("<>/a=&#;'!-").map(str.encode),
)
def test_arbitrary_payloads_yield_derived_rows_without_raising(charset, payload):
    block = http(
        payload,
        f"Content-Type: text/html; charset={charset}",
        "Transfer-Encoding: chunked",
    )
    assert [row[0] for row in iter_derived_rows(*make_record(1, block))] == [
        "metadata",
        "conversion",
    ]


def test_derived_records_reference_source_response_and_preserve_headers(spark):
    block = http(
        HTML_PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    digests = sha1(block), "sha-256:" + hashlib.sha256(HTML_PAGE.encode()).hexdigest()
    source = make_record(
        1,
        block,
        f"WARC-Block-Digest: {digests[0]}",
        f"WARC-Payload-Digest: {digests[1]}",
    )
    conversion, metadata = records(
        derive_records(frame(spark, RECORDS_SCHEMA, [source])).sort("warc_type")
    )
    for row in (conversion, metadata):
        headers = dict(parse_header(row["header"])[1])
        assert (
            headers["WARC-Refers-To"] == row["refers_to"] == "<urn:test:1>"
            and row["digests_hold"]
        )
        assert (
            headers["WARC-Source-Block-Digest"],
            headers["WARC-Source-Payload-Digest"],
        ) == digests
        assert (headers["WARC-Block-Digest"], headers["Content-Length"]) == (
            sha1(row["block"]),
            str(len(row["block"])),
        )
    envelope = json.loads(metadata["block"])["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(parse_header(source[0])[1])
    assert envelope["Payload-Metadata"]["HTTP-Response-Metadata"]["Headers"][
        "Set-Cookie"
    ] == ["a", "b"]
    assert (
        envelope["Conversion"]["WARC-Record-ID"]
        == conversion["record_id"]
        != metadata["record_id"]
    )
    assert conversion["block"].decode() == parse_html(HTML_PAGE).text


def test_derive_records_handles_edge_cases(spark):
    long_page = make_record(5, http(b"<p>word " * 600_000))
    data = [
        make_record(
            1,
            http(b"\x89PNG", "Content-Type: image/png"),
            f"WARC-Payload-Digest: {sha1(b'other')}",
        ),
        make_record(2, b"GET /", kind="request"),
        *[
            (None, b"block"),
            ("WARC/1.1\r\nWARC-Type: response", None),
            long_page,
            long_page,
        ],
    ]
    derived = derive_records(frame(spark, RECORDS_SCHEMA, data))
    text_size_expr = "if(warc_type = 'conversion', length(block), NULL)"
    assert_rows(
        derived.selectExpr("refers_to", "digests_hold", "problem", text_size_expr),
        [
            ("<urn:test:1>", False, "not text", None),
            *[(None, None, None, size) for size in (None, 0)],
            *[("<urn:test:5>", None, None, size) for size in (None, 5 * 600_000 - 1)]
            * 2,
        ],
    )
    assert_rows(derive_records(frame(spark, RECORDS_SCHEMA, [])), [])


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_round_trip_preserves_record_bytes(spark, tmp_path, compression):
    data = [
        make_record(n, block)
        for n, block in enumerate(
            [b"", bytes(range(256)), b"\r\n\r\nWARC/1.0\r\n\r\n", b"\n"]
        )
    ]
    write_warc(
        frame(spark, RECORDS_SCHEMA, [*data, (None, b"x")]),
        f"{tmp_path}/crawl",
        compression,
    )
    assert_rows(
        read_warc(spark, f"{tmp_path}/crawl").drop("file"),
        [(*row, None) for row in data],
    )


def test_corrupt_warc_yields_valid_records_and_reports_errors(spark, tmp_path):
    header, block = make_record(1, b"block")
    valid_record = header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    corrupt_files = {
        "cut": valid_record + valid_record[:-6],
        "junk": valid_record + b"junk",
        "members": (gzip.compress(valid_record) * 2)[:-40],
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    warc_records = read_warc(spark, str(tmp_path))
    actual = warc_records.select(
        header_field("warc-type"), warc_records.problem.isNull()
    )
    assert rows(actual) == {("response", True): 3, (None, False): 3}
