"""Tests for decoding and encoding events. The malformed messages are synthetic."""

import json

from pyspark.sql import functions as F

from smeltery.sources.datasets import SCHEMAS
from smeltery.sources.events import (
    SHOP_EVENT_SCHEMA,
    SHOP_FIELDS,
    decode,
    encode_messages,
    deduplicate_deliveries,
    from_kafka,
)
from tests.support import assert_rows, by_key, frame, records, rows

NOON = "2026-06-01T12:00:00"


def make_message(**fields):
    return json.dumps(
        {**dict.fromkeys(SHOP_FIELDS), "event_id": "e", "event_time": NOON, **fields}
    ).encode()


def decode_payloads(spark, payloads):
    return decode(
        frame(spark, "payload binary", [(payload,) for payload in payloads]),
        "payload",
        SHOP_EVENT_SCHEMA,
    )


def test_decode_assigns_rejection_reasons(spark):
    non_object_payloads = [
        *[
            b" ",
            b"hello",
            b"12",
            b"null",
            b'"text"',
            b"{'event_id': 'e'}",
            make_message()[:-1],
            b"[%s]" % make_message(),
        ],
        *[
            make_message() + suffix
            for suffix in (b"x", b",", b",null", b",null]", b"]", make_message())
        ],
    ]
    expected_reasons = {
        **dict.fromkeys(
            [
                make_message(),
                b" %s\n" % make_message(extra={"a": [1]}),
                make_message(event_id=""),
            ]
        ),
        **dict.fromkeys([make_message(extra=10**1100)]),
        **dict.fromkeys([None, b""], "empty"),
        **dict.fromkeys(
            [b"\xff", make_message(status="x").replace(b'"x"', b'"\xe9"')], "not_utf8"
        ),
        **dict.fromkeys(non_object_payloads, "not_object"),
        **dict.fromkeys(
            [
                b"{}",
                b'{"EVENT_ID": "e"}',
                make_message(event_id=None),
                make_message(event_id=7),
            ],
            "no_event_id",
        ),
        **dict.fromkeys(
            [
                make_message(event_time=time)
                for time in (None, 5, "2026-02-30T12:00:00")
            ],
            "bad_event_time",
        ),
    }
    assert (
        by_key(decode_payloads(spark, expected_reasons), "payload", "reason")
        == expected_reasons
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        (("u", 20, 3), ("u", 20.0, 3)),
        ((12, "20", "3"), (None, None, None)),
        (("7" * 2000, 1e22, 10**1100), ("7" * 2000, 1e22, None)),
        ((True, True, True), (None, None, None)),
        ((["u"], {"a": 1}, 2.0), (None, None, None)),
        ((' "é\n😀', 1e22, 2**31), (' "é\n😀', 1e22, None)),
        (("x" * 100_000, 0.1 + 0.2, -(2**31)), ("x" * 100_000, 0.1 + 0.2, -(2**31))),
    ]
    fields = ("user_id", "price", "quantity")
    for extra in ({}, {"extra": 1}):
        payloads = [
            make_message(**dict(zip(fields, values)), **extra) for values, _ in cases
        ]
        assert_rows(
            decode_payloads(spark, payloads).select("reason", *fields),
            [(None, *expected) for _, expected in cases],
        )


def test_deduplication_keeps_earliest_valid_delivery(spark):
    messages = [
        (0, 0, "2026-06-01 10:00", None, make_message(event_time=None, price=1)),
        (0, 9, "2026-06-01 12:00", None, make_message(price=2)),
        (2, 1, "2026-06-01 11:00", None, make_message(price=3)),
        (1, 7, "2026-06-01 11:00", None, make_message(price=4)),
        (1, 5, "2026-06-01 11:00", None, make_message(price=5)),
    ]
    assert_rows(
        deduplicate_deliveries(
            frame(spark, SCHEMAS["topic_messages"], messages)
        ).select("price"),
        [(5.0,)],
    )


def test_events_round_trip_through_kafka_format(large):
    data = [
        (
            "a",
            "2026-03-08 05:30:00.000001",
            "payment",
            "séance",
            'u"\\\n',
            "",
            0.1 + 0.2,
            3,
            "pix",
            "confirmed",
        ),
        ("b", NOON),
    ]
    events_df = frame(large, SHOP_EVENT_SCHEMA, data)
    encoded_df = encode_messages(events_df, 4)
    assert {record["key"] for record in records(encoded_df)} == {
        "séance".encode(),
        None,
    }
    assert all(
        tuple(json.loads(record["value"])) == SHOP_FIELDS
        for record in records(encoded_df)
    )
    received_df = from_kafka(
        encoded_df.withColumns(
            {"offset": F.lit(0), "timestamp": F.timestamp_seconds(F.lit(0))}
        )
    )
    assert rows(deduplicate_deliveries(received_df), *SHOP_FIELDS) == rows(events_df)
