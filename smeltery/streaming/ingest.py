"""Exactly-once streaming ingestion of topic messages, JSON Lines captures and CSV files into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from smeltery.files import create_temp_folder
from smeltery.plans.sales.ingest import FOLDER_SCHEMAS, SalesLayers, land_archive
from smeltery.session import run_concurrently
from smeltery.sources.datasets import SCHEMAS, load
from smeltery.sources.events import SHOP_EVENT_SCHEMA, decode
from smeltery.sources.landing import read_csv, read_lines
from smeltery.sources.replay import NUM_DELIVERIES, delivery_number, replay_files
from smeltery.sources.table import Table
from smeltery.streaming.dedup import replay_topic
from smeltery.streaming.runner import cached, catch_up, for_each_batch


class TopicIngest:
    """Write parsed messages to ``bronze``, and malformed ones with their raw bytes to ``dead_letters``."""

    def __init__(self, spark: SparkSession, root: str):
        metadata_schema = "partition_no int, msg_offset bigint, enqueued_at timestamp"
        self.bronze = Table(
            spark, f"{root}/shop_events", f"{metadata_schema}, {SHOP_EVENT_SCHEMA}"
        )
        self.dead_letters = Table(
            spark, f"{root}/dead_letters", f"{SCHEMAS['topic_messages']}, reason string"
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of topic ``messages``."""
        return _decode_and_route(
            messages, "msg_value", SHOP_EVENT_SCHEMA, self.bronze, self.dead_letters
        )


class CaptureIngest:
    """Parse the non-blank lines of a JSON Lines folder into ``bronze``, routing malformed ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bronze = Table(
            spark,
            f"{root}/click_events",
            f"file_name string, {SCHEMAS['clickstream_events']}",
        )
        self.quarantine = Table(
            spark, f"{root}/quarantine", "file_name string, line string, reason string"
        )

    def writer(self, folder: str) -> DataStreamWriter:
        """Return a writer that ingests ``folder``. The checkpoint tracks which files have been loaded."""
        lines = read_lines(self.spark.readStream, folder)
        return _decode_and_route(
            lines, "line", SCHEMAS["clickstream_events"], self.bronze, self.quarantine
        )


def append_csv_files(folder: str, schema: str, bronze: Table) -> DataStreamWriter:
    """Return a writer that appends the rows of each CSV file to ``bronze`` as it lands."""
    stream = read_csv(bronze.spark.readStream, folder, schema)
    return for_each_batch(
        stream, bronze, lambda batch, batch_id: bronze.append(batch, position=batch_id)
    )


def topic_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the bronze table: one typed row per valid message, including redeliveries."""
    job = TopicIngest(spark, create_temp_folder(spark, "topic-ingest"))
    replay_topic(spark, data_dir, job.writer)
    return job.bronze.read()


def clickstream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the capture files and return the bronze table: one typed row per event line, with its file name."""
    root = create_temp_folder(spark, "capture-ingest")
    job = CaptureIngest(spark, root)
    replay_columns = {
        "delivery": F.pmod(F.hash("file_name"), F.lit(NUM_DELIVERIES)),
        "folder": F.lit("captures"),
    }
    for _ in replay_files(
        load(spark, data_dir, "clickstream_log").withColumns(replay_columns),
        f"{root}/landing",
    ):
        catch_up(spark, job.writer(f"{root}/landing/captures"))
    return job.bronze.read()


def bronze_customers_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer CSV files in arrival order and return the bronze table."""
    root = create_temp_folder(spark, "customer-ingest")
    bronze = SalesLayers(spark, root).bronze["customers"]
    lines = load(spark, data_dir, "landing_lines").filter(
        F.col("folder") == "customers"
    )
    for _ in land_archive(
        lines, f"{root}/landing", delivery_number(lines, F.unix_seconds("landed_at"))
    ):
        catch_up(
            spark,
            append_csv_files(
                f"{root}/landing/customers", FOLDER_SCHEMAS["customers"], bronze
            ),
        )
    return bronze.read().drop("malformed")


def _decode_and_route(
    raw: DataFrame, payload_col: str, schema: str, bronze: Table, quarantine: Table
) -> DataStreamWriter:
    """Decode each row once and route it by validity. Only malformed rows keep their payload, halving the cache size."""
    is_valid = F.col("reason").isNull()
    decoded = decode(raw, payload_col, schema).withColumn(
        payload_col, F.when(~is_valid, F.col(payload_col))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as df:
            run_concurrently(
                bronze.spark,
                lambda: bronze.append(df.filter(is_valid), position=batch_id),
                lambda: quarantine.append(df.filter(~is_valid), position=batch_id),
            )

    return for_each_batch(decoded, bronze, write_batch)
