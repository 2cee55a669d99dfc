"""Streaming aggregations. Rows are counted in their event-time window or day, however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.files import create_temp_folder
from smeltery.functions.times import HOUR, time_bucket_start
from smeltery.operators.changefeed import VERSION, weight
from smeltery.operators.sizing import materialize
from smeltery.plans.admissions.feed import stay_seconds
from smeltery.plans.clickstream.events import is_event_type
from smeltery.sources.datasets import load
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.replay import file_row_index
from smeltery.sources.table import Table, add_to_totals
from smeltery.streaming.dedup import (
    EventDeduplicator,
    for_each_deduplicated_batch,
    replay_topic,
)
from smeltery.streaming.runner import for_each_batch, replay


class PaymentWindows:
    """Aggregate confirmed payment counts and revenue by UTC hour and payment method into the ``hourly`` table."""

    def __init__(self, spark: SparkSession, root: str):
        fields = [
            "event_id",
            "event_time",
            "event_type",
            "price",
            "quantity",
            "payment_method",
            "status",
        ]
        is_confirmed_payment = "event_type = 'payment' AND status = 'confirmed'"
        schema = "window_start timestamp, payment_method string, payments bigint, revenue double"
        self.payments = EventDeduplicator(
            spark, f"{root}/payments", fields, is_confirmed_payment
        )
        self.hourly = Table(spark, f"{root}/hourly", schema)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of topic ``messages``."""
        return self.payments.writer(messages, self._add)

    def _add(self, payments: DataFrame, batch_id: int) -> None:
        increments = payments.select(
            time_bucket_start("event_time", HOUR).alias("window_start"),
            "payment_method",
            F.lit(1).alias("payments"),
            (F.col("price") * F.col("quantity")).alias("revenue"),
        )
        add_to_totals(
            self.hourly, increments, ["window_start", "payment_method"], batch_id
        )


class CategoryTrend:
    """Count clicks, cart adds and purchases per category in one-hour ``windows`` that slide every 15 minutes."""

    COLUMNS = ("event_id", "event_time", "event_type", "product_category")
    COUNTS = {
        "product_clicks": "product_click",
        "carts": "add_to_cart",
        "purchases": "purchase",
    }

    def __init__(self, spark: SparkSession, path: str):
        counts_schema = ", ".join(f"{name} bigint" for name in self.COUNTS)
        self.windows = Table(
            spark,
            path,
            f"window_start timestamp, product_category string, {counts_schema}",
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of typed clickstream ``events``."""
        funnel_events = events.select(*self.COLUMNS).filter(
            is_event_type(*self.COUNTS.values())
        )
        return for_each_deduplicated_batch(
            funnel_events, ["event_time"], self.windows, self._add
        )

    def _add(self, events: DataFrame, batch_id: int) -> None:
        increments = events.select(
            F.window("event_time", "60 minutes", "15 minutes")["start"].alias(
                "window_start"
            ),
            "product_category",
            *[
                is_event_type(event_type).cast("int").alias(name)
                for name, event_type in self.COUNTS.items()
            ],
        )
        add_to_totals(
            self.windows, increments, ["window_start", "product_category"], batch_id
        )


class DepartmentTotals:
    """Aggregate admissions, open stays and length of stay in seconds per department directly from the change feed.

    A removed row retracts its contribution, so change records may arrive in any order.
    """

    KEYS = ("hospital_id", "department")

    def __init__(self, spark: SparkSession, path: str):
        schema = "hospital_id bigint, department string, admissions bigint, open_stays bigint, stay_seconds bigint"
        self.totals = PartitionedTable.by_key(spark, path, schema, *self.KEYS)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Return a writer for the streaming patient change ``feed``."""
        running_totals = feed.groupBy(*self.KEYS).agg(
            F.sum(weight()).alias("admissions"),
            F.sum(weight() * F.col("discharge_time").isNull().cast("int")).alias(
                "open_stays"
            ),
            F.sum(weight() * F.coalesce(stay_seconds(), F.lit(0))).alias(
                "stay_seconds"
            ),
        )
        return for_each_batch(
            running_totals, self.totals, self._store, output_mode="update"
        )

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        self.totals.merge(
            materialize(updates), self.KEYS, batch_id, deleted=F.col("admissions") == 0
        )


def stream_payment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return hourly confirmed revenue per payment method."""
    job = PaymentWindows(spark, create_temp_folder(spark, "payment-windows"))
    replay_topic(spark, data_dir, job.writer)
    return job.hourly.read()


def stream_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the clickstream and return sliding-window counts per product category."""
    job = CategoryTrend(spark, create_temp_folder(spark, "category-trend"))
    replay(
        load(spark, data_dir, "clickstream_events").select(*job.COLUMNS),
        file_row_index(),
        job.writer,
    )
    return job.windows.read()


def stream_department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the patient feed and return the totals for each department that still has admissions."""
    job = DepartmentTotals(spark, create_temp_folder(spark, "department-totals"))
    replay(load(spark, data_dir, "patient_feed"), F.col(VERSION), job.writer)
    return job.totals.read()
