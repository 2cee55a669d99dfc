"""Session-level metrics: funnel progress, outcomes and traffic sources.

These per-session aggregations use partial aggregation before the shuffle, so no single task
processes all of a long session's events.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.funnels import first_step_times, funnel
from smeltery.operators.joins import as_of_join
from smeltery.plans.clickstream.events import (
    FUNNEL,
    first_event,
    is_event_type,
    get_session_steps,
)
from smeltery.sources.datasets import load
from smeltery.sources.table import stored

PREDECESSORS = {**dict(zip(FUNNEL[1:], FUNNEL)), "cart_abandon": "add_to_cart"}
RECOVERY_PERIOD = timedelta(days=7)


def find_step_violations(
    events: DataFrame, predecessors: Mapping[str, str] = PREDECESSORS
) -> DataFrame:
    """Return session steps whose predecessor is ``missing`` or occurs later (``out_of_order``)."""
    steps = list(dict.fromkeys([*predecessors, *predecessors.values()]))
    step_times = {step: F.col("firsts")[index] for index, step in enumerate(steps)}
    checks = [
        F.struct(*map(F.lit, pair), *map(step_times.get, pair))
        for pair in predecessors.items()
    ]
    check_schema = "struct<step: string, required_step: string, step_at: timestamp, required_at: timestamp>"
    required_at = F.col("required_at")
    violation = F.when(required_at.isNull(), "missing").when(
        required_at > F.col("step_at"), "out_of_order"
    )
    return (
        first_step_times(events, steps)
        .select(
            "session_id",
            F.inline(F.array(*[check.cast(check_schema) for check in checks])),
        )
        .withColumn("problem", violation)
        .dropna(subset=["step_at", "problem"])
    )


def summarize_sessions(events: DataFrame, *entry_columns: str) -> DataFrame:
    """Return one row per session: its first event's ``entry_columns``, time range, event count, outcome and revenue."""
    outcome = (
        F.when(F.bool_or(is_event_type("purchase")), "purchased")
        .when(
            F.bool_or(is_event_type("add_to_cart", "checkout_start", "cart_abandon")),
            "abandoned",
        )
        .otherwise("browsed")
    )
    return (
        get_session_steps(events, "total_value", *entry_columns)
        .groupBy("session_id")
        .agg(
            *[first_event(*entry_columns)[name].alias(name) for name in entry_columns],
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("event_count"),
            outcome.alias("outcome"),
            F.coalesce(
                F.sum(F.when(is_event_type("purchase"), F.col("total_value"))),
                F.lit(0.0),
            ).alias("revenue"),
        )
    )


def build_conversion_cube(events: DataFrame, *entry_columns: str) -> DataFrame:
    """Cube conversion metrics over ``entry_columns``; ``rolled_up`` is the grouping ID bitmask.

    Duplicate deliveries only affect revenue, so only purchases are shuffled by event ID for
    deduplication. All other events are partially aggregated per session before the shuffle.
    """
    is_purchase = is_event_type("purchase")
    partial_aggs = events.groupBy(
        "session_id", F.when(is_purchase, F.col("event_id")).alias("purchase_id")
    ).agg(
        first_event(*entry_columns).alias("entry"),
        F.bool_or(is_event_type("add_to_cart")).alias("has_cart"),
        F.max(F.when(is_purchase, F.col("total_value"))).alias("revenue"),
    )
    sessions = partial_aggs.groupBy("session_id").agg(
        *[F.min("entry")[name].alias(name) for name in entry_columns],
        F.bool_or("has_cart").alias("has_cart"),
        F.count("purchase_id").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    buyers = F.count_if(F.col("purchases") > 0)
    totals = sessions.cube(*entry_columns).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("sessions"),
        F.count_if("has_cart").alias("carts"),
        buyers.alias("buyers"),
        (buyers / F.count("*")).alias("conversion"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.select(
        "rolled_up",
        *entry_columns,
        "sessions",
        "carts",
        "buyers",
        "conversion",
        "revenue",
    )


def find_cart_recoveries(
    events: DataFrame, period: timedelta = RECOVERY_PERIOD
) -> DataFrame:
    """Join each abandoned cart to the user's next purchase of the same product within ``period``."""
    join_keys = ["user_id", "product_id"]
    abandon_events = events.filter(is_event_type("cart_abandon")).withColumnRenamed(
        "event_time", "abandoned_at"
    )
    carts = abandon_events.select(
        "event_id", *join_keys, "total_value", "abandoned_at"
    ).distinct()
    purchases = (
        events.filter(
            is_event_type("purchase")
            & (F.col("user_id") != "")
            & (F.col("product_id") != "")
        )
        .groupBy(*join_keys, F.col("event_time").alias("recovered_at"))
        .agg(F.min("event_id").alias("purchase_event_id"))
    )
    return as_of_join(
        carts,
        purchases,
        join_keys,
        "abandoned_at",
        "recovered_at",
        forward=True,
        strict=True,
        within=period,
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step from page view to purchase."""
    return funnel(load(spark, data_dir, "clickstream_events"), FUNNEL).drop(
        "missing_sessions", "out_of_order_sessions"
    )


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sessions table with user, traffic source, time range and outcome (purchased, abandoned or browsed)."""
    sessions = summarize_sessions(
        load(spark, data_dir, "clickstream_events"), "user_id", "traffic_source"
    )
    return stored(sessions, "sessions")


def session_step_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions with missing or out-of-order steps, which suggest lost events or clock skew."""
    return find_step_violations(load(spark, data_dir, "clickstream_events"))


def conversion_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and revenue for every combination of traffic source, device and country."""
    return build_conversion_cube(
        load(spark, data_dir, "clickstream_events"),
        "traffic_source",
        "device",
        "country",
    )


def abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abandoned cart with the purchase that recovered it within a week, if any."""
    return find_cart_recoveries(load(spark, data_dir, "clickstream_events"))
