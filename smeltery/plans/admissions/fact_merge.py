"""A fact table that mirrors the source: one row per admission, with updates and deletes applied."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder, temporary_scratch
from smeltery.operators.changefeed import (
    VERSION,
    is_addition,
    last_entries,
    changes_since,
)
from smeltery.plans.admissions.feed import (
    ADMISSION_SCHEMA,
    ADMISSION_KEY,
    VERSIONS_PER_RUN,
    get_next_version,
    get_pending_runs,
    stay_hours,
)
from smeltery.sources.datasets import SCHEMAS, load
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.table import Table

# Updates mostly affect recent admissions, so partitioning by time avoids rewriting older data.
PERIOD = timedelta(days=28)


class AdmissionFacts:
    """The ``facts`` and ``rejects`` tables under ``root``. Records with a null admission key are rejected."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{ADMISSION_SCHEMA}, {VERSION} bigint, length_of_stay_hours double"
        self.facts = PartitionedTable.by_time(
            spark, f"{root}/fact_admission", schema, "admission_time", PERIOD
        )
        self.rejects = Table(spark, f"{root}/rejects", SCHEMAS["patient_feed"])

    def merge(self, feed: DataFrame, versions_per_run: int = VERSIONS_PER_RUN) -> None:
        """Merge all unprocessed feed versions. The result does not depend on ``versions_per_run``."""
        has_non_null_key = (
            F.col("patient_id").isNotNull() & F.col("admission_time").isNotNull()
        )
        for run in get_pending_runs(feed, self.facts, 0, versions_per_run):
            batch = run.entries(feed)
            latest_changes = last_entries(batch.filter(has_non_null_key), ADMISSION_KEY)
            changes = latest_changes.withColumn("length_of_stay_hours", stay_hours())
            # If the feed grew between a failure and the restart, some of this run's rejects may already be written.
            self.rejects.append(
                changes_since(batch, get_next_version(self.rejects)).filter(
                    ~has_non_null_key
                ),
                position=run.last_version,
            )
            with temporary_scratch():
                self.facts.merge(
                    changes, ADMISSION_KEY, run.last_version, deleted=~is_addition()
                )


def fact_admission_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the entire feed in batches of 20 versions and return the resulting fact table."""
    tables = AdmissionFacts(spark, create_temp_folder(spark, "admission-facts"))
    tables.merge(load(spark, data_dir, "patient_feed"))
    return tables.facts.read()
