"""Daily traffic metrics: distinct visitors and funnel step totals across both event sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.sketches import distinct_sketch, shard_id
from smeltery.functions.times import utc_date
from smeltery.plans.clickstream.events import (
    EVENT_TYPES,
    is_event_type,
    get_session_steps,
)
from smeltery.sources.datasets import load
from smeltery.sources.events import deduplicate_deliveries
from smeltery.sources.table import stored

# Maps topic event types to their clickstream equivalents where the names differ.
TOPIC_EVENT_TYPE_MAP = {
    "product_view": "product_click",
    "checkout": "checkout_start",
    "payment": "purchase",
}

SKETCH_ID_COLUMNS = {"users": "user_id", "sessions": "session_id"}


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct users and sessions per UTC day."""
    sketches = [
        distinct_sketch(column).alias(name)
        for name, column in SKETCH_ID_COLUMNS.items()
    ]
    shards = events.groupBy(utc_date("event_time").alias("date"), shard_id()).agg(
        *sketches
    )
    return shards.groupBy("date").agg(
        *[F.hll_union_agg(name).alias(name) for name in SKETCH_ID_COLUMNS]
    )


def estimate_rolling_visitors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct counts per day and over a trailing window of ``days``, using only the daily sketches."""
    is_current_day = F.col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            *[
                estimate_distinct(F.when(is_current_day, F.col(name))).alias(name)
                for name in SKETCH_ID_COLUMNS
            ],
            *[
                estimate_distinct(F.col(name)).alias(f"{name}_{days}d")
                for name in SKETCH_ID_COLUMNS
            ],
            F.bool_or(is_current_day).alias("has_events"),
        )
        .filter("has_events")
        .drop("has_events")
    )


def aggregate_daily_steps(messages: DataFrame, clicks: DataFrame) -> DataFrame:
    """Aggregate events, sessions and amount by source, UTC day and step. Unknown event types map to ``other``."""
    columns = ("event_time", "event_type", "session_id", "price", "quantity")
    topic_events = deduplicate_deliveries(messages, *columns).replace(
        TOPIC_EVENT_TYPE_MAP, subset=["event_type"]
    )
    events = topic_events.select(F.lit("topic").alias("source"), *columns).unionByName(
        get_session_steps(clicks, "price", "quantity").select(
            F.lit("clickstream").alias("source"), *columns
        )
    )
    step = F.when(is_event_type(*EVENT_TYPES), F.col("event_type")).otherwise("other")
    return events.groupBy(
        "source", utc_date("event_time").alias("date"), step.alias("step")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum(F.col("price") * F.col("quantity")).alias("amount"),
    )


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per day and trailing week from a stored table of daily sketches."""
    return estimate_rolling_visitors(
        stored(
            build_daily_sketches(load(spark, data_dir, "clickstream_events")),
            "visitor_sketches",
        )
    )


def unified_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume and value for the topic and the clickstream, using standardized step names."""
    return aggregate_daily_steps(
        load(spark, data_dir, "topic_messages"),
        load(spark, data_dir, "clickstream_events"),
    )
