"""Topic health monitoring: dead letters, rule violations, partition skew and late events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import seconds_between, add_duration, utc_date
from smeltery.operators.expectations import Rule, layer_metrics
from smeltery.operators.funnels import ordered_funnel
from smeltery.operators.sizing import materialize_if_needed
from smeltery.operators.windows import SplitWindow, max_before
from smeltery.sources.datasets import load
from smeltery.sources.events import (
    SHOP_FIELDS,
    dead_letters,
    deduplicate_deliveries,
    shop_events,
)

# The topic's event types, in purchase funnel order.
FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "checkout", "payment")

# Data contract for the events the shop produces.
EVENT_RULES = (
    Rule("known_type", f"event_type IN {FUNNEL_STEPS}"),
    Rule(
        "payment_fields",
        """CASE WHEN event_type = 'payment'
                THEN status = 'confirmed' AND payment_method IN ('credit_card', 'paypal', 'pix', 'debit_card')
                ELSE status IS NULL AND payment_method IS NULL END""",
    ),
    Rule("price_range", "price BETWEEN 20 AND 800"),
    Rule("quantity_range", "quantity BETWEEN 1 AND 3"),
    Rule("key_is_session", "msg_key = CAST(session_id AS binary)"),
)

ALLOWED_LATENESS = timedelta(minutes=10)


def summarize_partition_load(messages: DataFrame) -> DataFrame:
    """Return each partition's message count, payload bytes, offset range, key counts and most frequent key."""
    has_key = F.col("msg_key").isNotNull()
    top_key = F.min(
        F.when(
            has_key, F.struct((-F.col("messages")).alias("rank"), "msg_key", "messages")
        )
    )
    per_key = messages.groupBy("partition_no", "msg_key").agg(
        F.count("*").alias("messages"),
        F.sum(_value_bytes()).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    return per_key.groupBy("partition_no").agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.count("msg_key").alias("distinct_keys"),
        F.sum(F.when(has_key, 0).otherwise(F.col("messages"))).alias("unkeyed"),
        F.lower(F.hex(top_key["msg_key"])).alias("top_key_hex"),
        F.coalesce(top_key["messages"], F.lit(0)).alias("top_key_messages"),
    )


def find_late_events(
    messages: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return events more than ``allowed_lateness`` behind the maximum event time seen earlier in their partition."""
    events = materialize_if_needed(shop_events(messages, "event_time"))
    window = SplitWindow.fit(messages, ["partition_no"], ["msg_offset"])
    return (
        window.scan(events, newest_seen=max_before(F.col("event_time")))
        .filter(add_duration("event_time", allowed_lateness) < F.col("newest_seen"))
        .select(
            "partition_no",
            "msg_offset",
            "event_id",
            "event_time",
            "newest_seen",
            seconds_between("event_time", "newest_seen").alias("behind_seconds"),
            seconds_between("event_time", "enqueued_at").alias("delay_seconds"),
        )
    )


def summarize_redeliveries(messages: DataFrame) -> DataFrame:
    """Return each redelivered event's delivery count, time span in seconds, and whether its payloads differ."""
    # xxhash64 skips nulls, so include a null indicator for each field.
    payload_hash = F.xxhash64(*SHOP_FIELDS, *map(F.isnull, SHOP_FIELDS))
    return (
        shop_events(messages)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("enqueued_at").alias("first_enqueued_at"),
            seconds_between(F.min("enqueued_at"), F.max("enqueued_at")).alias(
                "gap_seconds"
            ),
            (F.min(payload_hash) != F.max(payload_hash)).alias("copies_differ"),
        )
        .filter(F.col("deliveries") > 1)
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that cannot be parsed as events, each with its first failure reason."""
    malformed = dead_letters(load(spark, data_dir, "topic_messages"))
    return malformed.select(
        "partition_no",
        "msg_offset",
        "enqueued_at",
        "reason",
        _value_bytes().alias("value_bytes"),
    )


def topic_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed events per UTC day and rule, excluding redeliveries."""
    columns = (
        "msg_key",
        "event_time",
        "event_type",
        "session_id",
        "price",
        "quantity",
        "payment_method",
        "status",
    )
    messages = load(spark, data_dir, "topic_messages")
    events = deduplicate_deliveries(messages, *columns).withColumn(
        "date", utc_date("event_time")
    )
    return layer_metrics(events, {"bronze": EVENT_RULES}, by=["date"]).select(
        "date",
        "rule",
        F.col("checked_rows").alias("checked_events"),
        F.col("failed_rows").alias("failed_events"),
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load and hottest key of each partition in the session-keyed topic."""
    return summarize_partition_load(load(spark, data_dir, "topic_messages"))


def topic_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events more than ten minutes out of order, to help choose a stream's watermark delay."""
    return find_late_events(load(spark, data_dir, "topic_messages"))


def topic_redelivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redelivered events and their time gaps, to help set state retention for streaming deduplication."""
    return summarize_redeliveries(load(spark, data_dir, "topic_messages"))


def topic_funnel_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach each funnel step from page view to payment, skip it, or reach it out of order."""
    events = deduplicate_deliveries(
        load(spark, data_dir, "topic_messages"),
        "event_time",
        "event_type",
        "session_id",
    )
    metric_columns = (
        "sessions",
        "ordered_sessions",
        "missing_sessions",
        "out_of_order_sessions",
        "share_of_previous",
    )
    return ordered_funnel(events.dropna(subset="session_id"), FUNNEL_STEPS).select(
        "step_no", "step", *metric_columns
    )


def _value_bytes() -> Column:
    return F.coalesce(F.octet_length("msg_value"), F.lit(0))
