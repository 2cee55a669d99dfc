"""Helpers for writing streams to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from smeltery.files import create_temp_folder, temporary_scratch
from smeltery.operators.sizing import input_bytes, estimate_partitions
from smeltery.session import storage_settings
from smeltery.sources.landing import PARQUET_BATCH_BYTES, read_parquet
from smeltery.sources.replay import NUM_DELIVERIES, replay_rows
from smeltery.sources.table import Table

BatchHandler = Callable[[DataFrame, int], None]

# A streaming query copies the session config on startup, so queries must start one at a time.
_start_lock = Lock()


def for_each_batch(
    stream: DataFrame, table: Table, handler: BatchHandler, output_mode: str = "append"
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``handler``, which commits with the batch id as the position.

    After a crash Spark replays the last batch, and tables that already committed it skip the write.
    The checkpoint is stored under ``table``, so that neither can be lost or reset without the other.
    """

    @temporary_scratch()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.reached(batch_id + 1):
            raise ValueError(
                f"{table.path} is ahead of its checkpoint, so new batches would be skipped"
            )
        if table.reached(batch_id):
            # Force evaluation: stateful operators commit their state only if the batch is computed.
            batch.write.format("noop").mode("append").save()
        handler(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.path}/_checkpoint")


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch so that writes to multiple tables compute it only once. Unpersist it on exit."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()


def catch_up(
    spark: SparkSession, writer: DataStreamWriter, num_partitions: int | None = None
) -> None:
    """Start or resume a streaming query, process all available data, and stop.

    The first run permanently sets the number of state partitions to ``num_partitions``, which defaults to the
    session's shuffle partitions. Each partition has its own state store, and Spark never coalesces small ones.
    """
    with _start_lock, storage_settings(spark):
        original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set(
            "spark.sql.shuffle.partitions", num_partitions or original_partitions
        )
        try:
            query = writer.trigger(availableNow=True).start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@temporary_scratch()
def replay(
    archive: DataFrame, arrival: Column, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay stored rows through a job in numeric ``arrival`` order, restarting the query between deliveries.

    Files within a delivery are unordered, so each delivery is sized and processed as a single micro-batch.
    """
    spark = archive.sparkSession
    landing_dir = create_temp_folder(spark, "inbox")
    writer = job(
        read_parquet(spark.readStream, landing_dir, archive.schema, batch_bytes=None)
    )
    for _ in replay_rows(
        archive,
        arrival,
        landing_dir,
        NUM_DELIVERIES + input_bytes(archive) // PARQUET_BATCH_BYTES,
    ):
        catch_up(spark, writer, estimate_partitions(archive))
