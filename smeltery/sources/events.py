"""Decode JSON events from untrusted payloads, and convert between shop events and topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.cells import parse_iso_instant
from smeltery.functions.wire import parse_json_object, serialize_json
from smeltery.operators.dedup import least_per_key
from smeltery.sources.datasets import column_names

# The fields of a shop event, in serialization order.
SHOP_EVENT_SCHEMA = (
    "event_id string, event_time timestamp, event_type string, session_id string, user_id string, "
    "product_id string, price double, quantity int, payment_method string, status string"
)
SHOP_FIELDS = column_names(SHOP_EVENT_SCHEMA)
DELIVERY_ORDER = ("enqueued_at", "partition_no", "msg_offset")


def decode(
    df: DataFrame, payload_col: str, schema: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse the string or binary ``payload_col``, adding the event columns and a rejection ``reason``.

    A valid event is a JSON object with a string ``event_id`` and a valid ``event_time``; its ``reason``
    is null. ``fields`` selects which other columns of ``schema`` to decode (all by default). A field
    is null if it is missing or has the wrong JSON type.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    names = [
        name
        for name in types
        if fields is None or name in ("event_id", "event_time", *fields)
    ]
    text = F.col(payload_col).cast("string")
    parsed_df = _with_pushdown_barrier(
        df, "_object", parse_json_object(text, {**types, "event_time": "string"}, names)
    )
    timestamped_df = _with_pushdown_barrier(
        parsed_df, "event_time", parse_iso_instant(F.col("_object.event_time"))
    )
    reason = (
        F.when(text.isNull() | (text == ""), "empty")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(F.col("_object").isNull(), "not_object")
        .when(F.col("_object.event_id").isNull(), "no_event_id")
        .when(F.col("event_time").isNull(), "bad_event_time")
    )
    event_cols = [name if name == "event_time" else f"_object.{name}" for name in names]
    return timestamped_df.select(*df.columns, *event_cols, reason.alias("reason"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that are not valid events, with the first failed check as ``reason``."""
    decoded_df = decode(messages, "msg_value", SHOP_EVENT_SCHEMA, fields=())
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        *messages.columns, "reason"
    )


def shop_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the delivery metadata, ``event_id`` and ``fields`` (all by default) of each valid message."""
    columns = list(
        dict.fromkeys([*DELIVERY_ORDER, "event_id", *(fields or SHOP_FIELDS)])
    )
    return (
        decode(messages, "msg_value", SHOP_EVENT_SCHEMA, columns)
        .filter(F.col("reason").isNull())
        .select(*columns)
    )


def deduplicate_deliveries(messages: DataFrame, *fields: str) -> DataFrame:
    """Return ``shop_events`` deduplicated by ``event_id``, keeping the earliest delivery."""
    return least_per_key(shop_events(messages, *fields), ["event_id"], DELIVERY_ORDER)


def encode_messages(events: DataFrame, num_partitions: int) -> DataFrame:
    """Encode shop events as the ``key``, ``value`` and ``partition`` columns expected by Spark's Kafka sink.

    Messages are keyed by session ID, so a session stays in one partition. Events without a session
    have a null key and are distributed evenly.
    """
    return events.select(
        F.col("session_id").cast("binary").alias("key"),
        serialize_json(SHOP_FIELDS).cast("binary").alias("value"),
        F.pmod(
            F.hash(F.coalesce("session_id", "event_id")), F.lit(num_partitions)
        ).alias("partition"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the message schema used by the topic jobs."""
    return records.select(
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("enqueued_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator, so predicate pushdown cannot copy its expression into filters."""
    return df.withColumn(name, F.explode(F.array(expr)))
