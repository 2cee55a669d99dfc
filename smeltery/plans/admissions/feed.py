"""The patient change feed: schema, derived columns, batching into load runs, and audit queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.hashing import null_marking_hash
from smeltery.functions.times import from_micros, whole_seconds_between
from smeltery.operators import changefeed
from smeltery.operators.changefeed import CHANGE_TYPE, COMMITTED_AT, VERSION
from smeltery.operators.sizing import materialize_if_needed
from smeltery.operators.windows import SplitWindow, sum_before
from smeltery.sources.datasets import load
from smeltery.sources.table import Table, stored

ADMISSION_SCHEMA = (
    "patient_id bigint, gender string, age int, department string, hospital_id bigint, "
    "admission_time timestamp, discharge_time timestamp"
)
ADMISSION_KEY = ("patient_id", "admission_time")
PATIENT_DETAILS = ("gender", "age")

STARTING_VERSION = 10
VERSIONS_PER_RUN = 20
RESTORED_VERSION = 29


@dataclass(frozen=True)
class LoadRun:
    """A range of feed versions loaded as one batch, timestamped with its last commit."""

    start_version: int
    last_version: int
    time: datetime

    def entries(self, feed: DataFrame) -> DataFrame:
        """Return the change records in this run's version range."""
        return feed.filter(
            F.col(VERSION).between(self.start_version, self.last_version)
        )


def get_next_version(table: Table) -> int:
    """Return the first feed version not yet loaded into ``table``."""
    last_loaded_version = table.head().position
    return 0 if last_loaded_version is None else last_loaded_version + 1


def get_pending_runs(
    feed: DataFrame, table: Table, starting_version: int, versions_per_run: int
) -> list[LoadRun]:
    """Return the runs covering the versions not yet loaded into ``table``, oldest first."""
    first_pending = max(starting_version, get_next_version(table))
    run_start = F.col(VERSION) - (F.col(VERSION) - starting_version) % versions_per_run
    runs = (
        changefeed.changes_since(feed, first_pending)
        .groupBy(F.greatest(run_start, F.lit(first_pending)))
        .agg(F.max(VERSION), F.unix_micros(F.max(COMMITTED_AT)))
    )
    return [
        LoadRun(start, last, from_micros(micros))
        for start, last, micros in sorted(runs.collect())
    ]


def patient_hash() -> Column:
    """Hash gender (case-sensitive) and age for change detection in the patient dimension."""
    return null_marking_hash(*PATIENT_DETAILS)


def stay_seconds() -> Column:
    """Return the length of stay in seconds: null for an open stay, negative if discharge precedes admission."""
    return whole_seconds_between("admission_time", "discharge_time")


def stay_hours() -> Column:
    """Return the length of stay in hours, from timestamps truncated to whole seconds."""
    return stay_seconds() / 3600


def get_current_admissions(feed: DataFrame) -> DataFrame:
    """Rebuild the latest snapshot of the source table from the feed, without duplicate rows."""
    return changefeed.restore_snapshot(feed).drop("copies")


def summarize_commits(feed: DataFrame) -> DataFrame:
    """Count each version's records by change type, its distinct patients and the resulting table rows."""
    change_types = {
        "inserts": changefeed.INSERT,
        "preimages": changefeed.PREIMAGE,
        "postimages": changefeed.POSTIMAGE,
        "deletes": changefeed.DELETE,
    }
    commits = materialize_if_needed(
        feed.groupBy(VERSION)
        .agg(
            F.max(COMMITTED_AT).alias("committed_at"),
            *[
                F.count_if(F.col(CHANGE_TYPE) == change_type).alias(name)
                for name, change_type in change_types.items()
            ],
            F.count_distinct("patient_id").alias("patients"),
        )
        .withColumn("balanced", F.col("preimages") == F.col("postimages"))
    )
    row_delta = (
        F.col("inserts") + F.col("postimages") - F.col("preimages") - F.col("deletes")
    )
    running_totals = SplitWindow.fit(commits, [], [VERSION]).scan(
        commits, table_rows=sum_before(row_delta)
    )
    return running_totals.withColumn("table_rows", F.col("table_rows") + row_delta)


def compact_feed(feed: DataFrame) -> DataFrame:
    """Compact each admission's changes into one ``action`` (``upsert`` or ``delete``), counting them in ``entries``."""
    valid_changes = feed.dropna(subset=ADMISSION_KEY).drop(COMMITTED_AT)
    latest_changes = changefeed.last_entries(
        valid_changes, ADMISSION_KEY, entries=F.count("*")
    )
    action = F.when(changefeed.is_addition(), "upsert").otherwise("delete")
    return latest_changes.select(
        *changefeed.data_columns(feed), VERSION, action.alias("action"), "entries"
    )


def patient_feed_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed from version 10 onward. A corrected admission time yields a delete and an upsert."""
    return compact_feed(
        changefeed.changes_since(
            load(spark, data_dir, "patient_feed"), STARTING_VERSION
        )
    )


def patient_table_at_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the source table as of version 29 from its change feed."""
    return stored(
        changefeed.restore_snapshot(
            load(spark, data_dir, "patient_feed"), RESTORED_VERSION
        ),
        "patient",
    )


def patient_feed_commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history of the source table, one row per version."""
    return summarize_commits(load(spark, data_dir, "patient_feed"))


def patient_feed_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the columns that each admission update filled, cleared or replaced."""
    return changefeed.column_changes(
        load(spark, data_dir, "patient_feed"), ADMISSION_KEY
    )
