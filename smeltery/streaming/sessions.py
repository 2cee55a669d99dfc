"""Streaming session jobs: cart tracking, checkout-to-payment matching and sessionization.

An event can arrive arbitrarily late and change an earlier result, so these jobs keep their history
in tables rather than in state that a watermark would expire. An event only interacts with others
within ``SESSION_TIMEOUT`` in event time. The tables are therefore partitioned by day, and a batch
reads and rewrites only the partitions that its events can affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.files import create_temp_folder
from smeltery.functions.times import epoch_day, add_duration, time_bucket_index
from smeltery.operators.dedup import least_per_key
from smeltery.operators.joins import as_of_join, skew_join
from smeltery.operators.sizing import materialize_if_needed
from smeltery.plans.clickstream.events import is_event_type
from smeltery.session import run_concurrently
from smeltery.sources.datasets import load
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.replay import file_row_index
from smeltery.sources.table import Table
from smeltery.streaming.dedup import EventDeduplicator, replay_topic
from smeltery.streaming.runner import for_each_batch, replay

SESSION_TIMEOUT = timedelta(minutes=30)
SESSION_FIELDS = ("event_id", "event_time", "event_type", "session_id")

# Offset by 2 ** (_DAY_BITS - 1), the epoch days of all four-digit years are positive and fit in this many bits.
_DAY_BITS = 23


class CartTracker:
    """Track each session's first cart until it is purchased, abandoned or times out after ``SESSION_TIMEOUT``."""

    COLUMNS = ("session_id", "event_time", "event_type")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        event_schema = "session_id string, event_time timestamp, event_type string"
        outcome_schema = "session_id string, opened_at timestamp, closed_at timestamp, abandoned boolean"
        self.cart_events = PartitionedTable.by_time(
            spark, f"{root}/cart_events", event_schema, "event_time"
        )
        self.verdicts = PartitionedTable.by_time(
            spark, f"{root}/cart_verdicts", outcome_schema, "opened_at"
        )
        self.clock = Table(spark, f"{root}/clock", "event_time timestamp")

    def writer(self, events: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of typed clickstream ``events``."""
        return for_each_batch(
            events.select(*self.COLUMNS), self.verdicts, self._take_in
        )

    def read(self) -> DataFrame:
        """Return each cart's ``state``. Timeouts are derived on read from the max event time, so they need no write.

        An outcome is stored for a session's first cart of each day; only the earliest is returned.
        """
        carts = least_per_key(self.verdicts.read(), ["session_id"], ["opened_at"])
        deadline = add_duration("opened_at", SESSION_TIMEOUT)
        is_expired = self.clock.read().agg(F.max("event_time")).scalar() > deadline
        is_abandoned = F.col("abandoned")
        state = (
            F.when(is_abandoned, "abandoned")
            .when(~is_abandoned, "purchased")
            .when(is_expired, "timed_out")
        )
        closed_at = F.coalesce("closed_at", F.when(is_expired, deadline))
        return carts.select(
            "session_id",
            "opened_at",
            state.otherwise("open").alias("state"),
            closed_at.alias("closed_at"),
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        max_time = (
            events.select("event_time")
            .union(self.clock.read())
            .agg(F.max("event_time").alias("event_time"))
        )
        run_concurrently(
            self.spark,
            lambda: self._judge(events, batch_id),
            lambda: self.clock.replace(max_time, position=batch_id),
        )

    def _judge(self, events: DataFrame, batch_id: int) -> None:
        self.cart_events.append(
            events.filter(is_event_type("add_to_cart", "purchase", "cart_abandon")),
            position=batch_id,
        )
        new_events = self.cart_events.added_at(batch_id)
        days = _days(new_events, -SESSION_TIMEOUT)
        session_events = materialize_if_needed(
            _filter_to_sessions(
                self.cart_events.read(_with_next_days(days)), new_events
            )
        )
        day = epoch_day("event_time")
        cart_adds = session_events.filter(is_event_type("add_to_cart") & day.isin(days))
        first_adds = cart_adds.groupBy("session_id", day.alias("day")).agg(
            F.min("event_time").alias("opened_at")
        )
        is_close_event = ~is_event_type("add_to_cart") & F.col("event_time").between(
            F.col("opened_at"), add_duration("opened_at", SESSION_TIMEOUT)
        )
        close_event = F.struct(
            F.col("event_time").alias("closed_at"),
            is_event_type("cart_abandon").alias("abandoned"),
        )
        by_cart = skew_join(session_events, first_adds, ["session_id"]).groupBy(
            "session_id", "opened_at"
        )
        first_close_events = by_cart.agg(
            F.min(F.when(is_close_event, close_event)).alias("closing")
        )
        outcomes = first_close_events.select("session_id", "opened_at", "closing.*")
        self.verdicts.exchange(
            new_events.select("session_id"), outcomes, batch_id, within=days
        )


class CheckoutMatcher:
    """Match each checkout to its session's next payment within ``SESSION_TIMEOUT``, writing to ``matches``.

    A stream-stream join would pair every checkout with every payment in a high-volume session; the
    as-of join used here avoids that row explosion.
    """

    def __init__(self, spark: SparkSession, root: str):
        is_checkout_or_payment = "event_type IN ('checkout', 'payment')"
        self.steps = EventDeduplicator(
            spark, f"{root}/steps", SESSION_FIELDS, is_checkout_or_payment, by_day=True
        )
        schema = "checkout_id string, session_id string, checkout_at timestamp, payment_id string, paid_at timestamp"
        self.matches = PartitionedTable.by_time(
            spark, f"{root}/matches", schema, "checkout_at"
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of topic ``messages``."""
        return self.steps.writer(messages, self._match)

    def _match(self, new_events: DataFrame, batch_id: int) -> None:
        days = _days(new_events, -SESSION_TIMEOUT)
        session_events = _filter_to_sessions(
            self.steps.table.read(_with_next_days(days)), new_events
        )
        events = materialize_if_needed(
            session_events.unionByName(new_events.filter(F.col("session_id").isNull()))
        )
        checkouts = events.filter(
            is_event_type("checkout") & epoch_day("event_time").isin(days)
        ).select(
            F.col("event_id").alias("checkout_id"),
            "session_id",
            F.col("event_time").alias("checkout_at"),
        )
        payments = (
            events.filter(is_event_type("payment"))
            .groupBy("session_id", F.col("event_time").alias("paid_at"))
            .agg(F.min("event_id").alias("payment_id"))
        )
        matches = as_of_join(
            checkouts,
            payments,
            ["session_id"],
            "checkout_at",
            "paid_at",
            forward=True,
            within=SESSION_TIMEOUT,
        )
        self.matches.exchange(
            checkouts.select("checkout_id"), matches, batch_id, within=days
        )


class VisitCutter:
    """Split each session into ``visits`` at inactivity gaps longer than ``SESSION_TIMEOUT``."""

    def __init__(self, spark: SparkSession, root: str):
        self.events = EventDeduplicator(
            spark, f"{root}/events", SESSION_FIELDS, "session_id IS NOT NULL"
        )
        schema = "session_id string, started_at timestamp, ended_at timestamp, event_count bigint, payments bigint"
        self.visits = PartitionedTable(
            spark, f"{root}/visits", schema, "_days", _visit_partition(), ["started_at"]
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of topic ``messages``."""
        return self.events.writer(messages, self._extend)

    def _extend(self, new_events: DataFrame, batch_id: int) -> None:
        partitions = {
            key
            for day in _days(new_events, -SESSION_TIMEOUT, SESSION_TIMEOUT)
            for key in _partitions_containing_day(day)
        }
        existing_visits = _filter_to_sessions(self.visits.read(partitions), new_events)
        # Events in one SESSION_TIMEOUT bucket share a visit, so pre-aggregate to at most 48 rows per session per day.
        new_intervals = new_events.groupBy(
            "session_id", time_bucket_index("event_time", SESSION_TIMEOUT)
        ).agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(is_event_type("payment")).alias("payments"),
        )
        visits = _merge_spans(
            new_intervals.select(*existing_visits.columns).unionByName(existing_visits)
        )
        self.visits.exchange(
            new_events.select("session_id"), visits, batch_id, within=partitions
        )


def stream_cart_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the clickstream and return each cart's state: purchased, abandoned, timed out or open."""
    job = CartTracker(spark, create_temp_folder(spark, "carts"))
    replay(
        load(spark, data_dir, "clickstream_events").select(*job.COLUMNS),
        file_row_index(),
        job.writer,
    )
    return job.read()


def stream_checkout_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each checkout with the payment that followed within 30 minutes, if any."""
    job = CheckoutMatcher(spark, create_temp_folder(spark, "checkouts"))
    replay_topic(spark, data_dir, job.writer)
    return job.matches.read()


def stream_session_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return each session's visits, including those still in progress."""
    job = VisitCutter(spark, create_temp_folder(spark, "visits"))
    replay_topic(spark, data_dir, job.writer)
    return job.visits.read()


def _days(events: DataFrame, *offsets: timedelta) -> list[int]:
    """Collect the distinct UTC epoch days of the event times, both unshifted and shifted by each of ``offsets``."""
    days = F.array(
        *[
            epoch_day(add_duration("event_time", offset))
            for offset in (timedelta(0), *offsets)
        ]
    )
    return [
        row[0] for row in events.select(F.explode(days)).dropna().distinct().collect()
    ]


def _with_next_days(days: list[int]) -> set[int]:
    return {*days, *(day + 1 for day in days)}


def _visit_partition() -> Column:
    """Return a visit's partition key: the smallest aligned power-of-two range of days that contains it.

    A visit of any length is then in one of the few partitions ``_partitions_containing_day`` lists for any of its days.
    """
    start_day, end_day = (
        epoch_day(column) + 2 ** (_DAY_BITS - 1)
        for column in ("started_at", "ended_at")
    )
    shift_bits = F.length(F.ltrim(F.bin(start_day.bitwiseXOR(end_day)), F.lit("0")))
    return F.concat_ws(
        "x", F.call_function("shiftright", start_day, shift_bits), shift_bits
    )


def _partitions_containing_day(day: int) -> list[str]:
    return [
        f"{day + 2 ** (_DAY_BITS - 1) >> shift_bits}x{shift_bits}"
        for shift_bits in range(_DAY_BITS + 1)
    ]


def _filter_to_sessions(df: DataFrame, events: DataFrame) -> DataFrame:
    return skew_join(
        df, events.select("session_id").distinct(), ["session_id"], "left_semi"
    )


def _merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge each session's intervals that overlap or are at most ``SESSION_TIMEOUT`` apart."""
    window = Window.partitionBy("session_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause",
            F.col("started_at") > add_duration(prev_max_end, SESSION_TIMEOUT),
        )
        .withColumn("visit", F.count_if("after_pause").over(window))
        .groupBy("session_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.sum("payments").alias("payments"),
        )
        .drop("visit")
    )
