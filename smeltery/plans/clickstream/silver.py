"""Validation, cleaning and export of clickstream events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder
from smeltery.functions.wire import deserialize_json, serialize_json
from smeltery.operators.expectations import Rule, passes_all_rules, broken_rules
from smeltery.operators.windows import last_before
from smeltery.plans.clickstream.events import (
    EVENT_TYPES,
    is_event_type,
    get_session_steps,
)
from smeltery.sources.datasets import SCHEMAS, column_names, load
from smeltery.sources.table import Table, stored

CLICK_EVENT_SCHEMA = SCHEMAS["clickstream_events"]

# Data contract for the site's events, with each rule named after the column it validates.
CLICK_RULES = (
    Rule("event_type", f"event_type IN {EVENT_TYPES}"),
    Rule(
        "page", "page IN ('home', 'category_page', 'product_page', 'cart', 'checkout')"
    ),
    Rule(
        "product_category",
        "product_category IN ('electronics', 'books', 'fashion', 'home', 'sports')",
    ),
    Rule("device", "device IN ('mobile', 'desktop', 'tablet')"),
    Rule("browser", "browser IN ('Chrome', 'Safari', 'Edge', 'Firefox')"),
    Rule(
        "traffic_source",
        "traffic_source IN ('organic', 'google_ads', 'email', 'direct')",
    ),
    Rule("product_id", "product_id <> ''"),
    Rule("price", "price BETWEEN 20 AND 800"),
    Rule("quantity", "quantity IN (1, 2)"),
    Rule("total_value", "abs(total_value - price * quantity) <= 0.005"),
)


def find_invalid_events(events: DataFrame) -> DataFrame:
    """Return the distinct events that fail validation, adding the failed rule names as ``broken_rules``."""
    return (
        events.filter(~passes_all_rules(CLICK_RULES))
        .distinct()
        .withColumn("broken_rules", broken_rules(CLICK_RULES))
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, recompute totals and forward-fill missing cart products from the last product click."""
    product_id = F.nullif("product_id", F.lit(""))
    steps = get_session_steps(
        events,
        *events.columns,
        _clicked=last_before(F.when(is_event_type("product_click"), product_id)),
    )
    is_missing_product = product_id.isNull() & is_event_type(
        "add_to_cart", "checkout_start", "purchase", "cart_abandon"
    )
    return steps.withColumns(
        {
            "product_id": F.when(is_missing_product, F.col("_clicked")).otherwise(
                product_id
            ),
            "total_value": F.round(F.col("price") * F.col("quantity"), 2),
            "product_filled": is_missing_product & F.col("_clicked").isNotNull(),
        }
    ).select(*events.columns, "product_filled")


def export_events(events: DataFrame, target: str) -> str:
    """Overwrite the export with ``events`` as JSON Lines, writing all sixteen fields explicitly.

    Returns the folder under ``target`` that contains only the new files.
    """
    export_table = Table(events.sparkSession, target, "line string", file_format="text")
    export_table.replace(
        events.select(serialize_json(column_names(CLICK_EVENT_SCHEMA)).alias("line"))
    )
    return f"{target}/{export_table.head().folders[0]}"


def clickstream_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid events and return one row per event and failed rule."""
    quarantine = stored(
        find_invalid_events(load(spark, data_dir, "clickstream_events")),
        "quarantined_events",
    )
    return quarantine.select(
        "event_id", F.explode("broken_rules").alias("rule"), "session_id"
    )


def clickstream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of cleaned events."""
    return stored(
        clean_events(load(spark, data_dir, "clickstream_events")), "silver_clickstream"
    )


def clickstream_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events as JSON Lines, then read back each line with its deserialized fields."""
    folder = export_events(
        load(spark, data_dir, "clickstream_events"),
        create_temp_folder(spark, "clickstream-export"),
    )
    lines = spark.read.text(folder).toDF("line")
    return lines.withColumn(
        "event", deserialize_json(F.col("line"), CLICK_EVENT_SCHEMA)
    ).select("line", "event.*")
