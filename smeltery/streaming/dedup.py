"""Stream deduplication, the first step of every job that counts events."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smeltery.files import create_temp_folder
from smeltery.operators.dedup import least_per_key
from smeltery.sources.datasets import load
from smeltery.sources.events import (
    DELIVERY_ORDER,
    SHOP_EVENT_SCHEMA,
    SHOP_FIELDS,
    shop_events,
)
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.table import Table
from smeltery.streaming.runner import BatchHandler, for_each_batch, replay


def for_each_deduplicated_batch(
    events: DataFrame, order_by: Sequence[str], table: Table, handler: BatchHandler
) -> DataStreamWriter:
    """Like ``for_each_batch``, but keep only the first row by ``order_by`` for each new ``event_id``.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all rows for an id to
    one task. Here the state store only holds a count per id, which is partially aggregated before the
    shuffle. An id is new if all its occurrences so far are in this batch, in which case the earliest is kept.
    State never expires, so both late duplicates and late first deliveries are handled correctly.
    """
    running_counts = events.groupBy("event_id").agg(
        F.count("*").alias("_copies_so_far")
    )

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        is_new = F.max("_copies_so_far") <= F.count_if(F.col("_copies_so_far").isNull())
        earliest = least_per_key(
            batch, ["event_id"], ["_copies_so_far", *order_by], _is_new=is_new
        )
        handler(earliest.filter("_is_new").select(*events.columns), batch_id)

    return for_each_batch(
        events.unionByName(running_counts, allowMissingColumns=True),
        table,
        deduplicate_batch,
        "update",
    )


class EventDeduplicator:
    """Write the ``fields`` of each event's first delivery to a silver ``table``, if it meets ``condition``.

    Deduplication never scans the table, so the cost of a batch is independent of table size. Jobs
    that do read it can set ``by_day`` to partition it by event date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Sequence[str] = SHOP_FIELDS,
        condition: str = "true",
        by_day: bool = False,
    ):
        event_schema = StructType.fromDDL(SHOP_EVENT_SCHEMA)
        schema = f"{StructType([event_schema[name] for name in fields]).toDDL()}, enqueued_at timestamp"
        self.table = (
            PartitionedTable.by_time(spark, path, schema, "event_time")
            if by_day
            else Table(spark, path, schema)
        )
        self.fields = fields
        self.condition = condition

    def writer(
        self, messages: DataFrame, on_append: BatchHandler | None = None
    ) -> DataStreamWriter:
        """Return a writer that appends each deduplicated batch and passes the committed rows to ``on_append``."""

        def write_batch(deduplicated: DataFrame, batch_id: int) -> None:
            self.table.append(deduplicated.filter(self.condition), position=batch_id)
            if on_append:
                on_append(self.table.added_at(batch_id), batch_id)

        return for_each_deduplicated_batch(
            shop_events(messages, *self.fields), DELIVERY_ORDER, self.table, write_batch
        )


def replay_topic(
    spark: SparkSession,
    data_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay the stored topic through a job in enqueue order, restarting the query after each delivery."""
    replay(
        load(spark, data_dir, "topic_messages"),
        F.unix_seconds("enqueued_at"),
        build_writer,
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the silver table, which holds the first delivery of each event."""
    job = EventDeduplicator(spark, create_temp_folder(spark, "silver-events"))
    replay_topic(spark, data_dir, job.writer)
    return job.table.read()
