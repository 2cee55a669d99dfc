"""Publishing shop events as JSON messages keyed by session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder
from smeltery.functions.wire import deserialize_json
from smeltery.sources.datasets import load
from smeltery.sources.events import (
    SHOP_EVENT_SCHEMA,
    encode_messages,
    deduplicate_deliveries,
)
from smeltery.sources.table import Table

PARTITIONS = 16


def topic_table(spark: SparkSession, topic_path: str) -> Table:
    """Return a file-backed table that emulates a topic, with the columns Spark's Kafka sink expects."""
    return Table(
        spark,
        topic_path,
        "key binary, value binary, partition int",
        partition_by="partition",
    )


def publish_events(
    events: DataFrame, topic_path: str, batch: int, num_partitions: int = PARTITIONS
) -> None:
    """Publish a numbered batch atomically. Retries are idempotent, so no events are lost or duplicated."""
    topic_table(events.sparkSession, topic_path).append(
        encode_messages(events, num_partitions), position=batch
    )


def topic_publish_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay parseable, deduplicated events to a new topic and return its messages as text and decoded fields."""
    topic_path = create_temp_folder(spark, "clean-topic")
    publish_events(
        deduplicate_deliveries(load(spark, data_dir, "topic_messages")),
        topic_path,
        batch=0,
    )
    key = F.col("key").cast("string")
    value = F.col("value").cast("string")
    messages = topic_table(spark, topic_path).read()
    decoded = messages.withColumns(
        {
            "key_text": key,
            "value_text": value,
            "event": deserialize_json(value, SHOP_EVENT_SCHEMA),
        }
    )
    return decoded.select("key_text", "value_text", "event.*")
