"""Admission star schema: an SCD Type 2 patient dimension, a department dimension and an append-only fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder, temporary_scratch
from smeltery.functions.times import at
from smeltery.operators.changefeed import (
    VERSION,
    is_addition,
    last_entries,
    changes_since,
)
from smeltery.operators.joins import skew_join
from smeltery.operators.keys import new_dimension_members
from smeltery.operators.layout import cluster
from smeltery.operators.scd import Scd2Spec
from smeltery.operators.sizing import materialize_if_needed
from smeltery.plans import RUN_TIME
from smeltery.plans.admissions.feed import (
    ADMISSION_SCHEMA,
    PATIENT_DETAILS,
    STARTING_VERSION,
    VERSIONS_PER_RUN,
    LoadRun,
    get_next_version,
    patient_hash,
    get_pending_runs,
    stay_hours,
)
from smeltery.plans.dimension import Dimension
from smeltery.session import run_concurrently
from smeltery.sources.datasets import SCHEMAS, column_names, load
from smeltery.sources.table import Table

PATIENT_SCD2_SPEC = Scd2Spec(
    "patient_id", valid_to="effective_to", surrogate_key="surrogate_key"
)
DEPARTMENT_KEY = ("department", "hospital_id")

DIM_PATIENT_SCHEMA = (
    "surrogate_key bigint, patient_id bigint, gender string, age int, row_hash string, "
    "effective_from timestamp, effective_to timestamp, is_current boolean"
)
DIM_DEPARTMENT_SCHEMA = (
    "department_sk bigint, department string, hospital_id bigint, first_version bigint"
)
FACT_ADMISSION_SCHEMA = (
    f"{SCHEMAS['patient_feed']}, patient_sk bigint, department_sk bigint, length_of_stay_hours double, "
    "event_time timestamp, start_version bigint, patient_from timestamp"
)


class AdmissionStar:
    """The dim_patient, dim_department and fact_admission tables under ``root``.

    Each table records the last feed version it loaded, and the facts are written last. An
    interrupted run is therefore retried on restart and changes only the tables that have not committed it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.patients = Dimension(
            spark, f"{root}/dim_patient", DIM_PATIENT_SCHEMA, PATIENT_SCD2_SPEC
        )
        self.departments = Table(spark, f"{root}/dim_department", DIM_DEPARTMENT_SCHEMA)
        self.facts = Table(spark, f"{root}/fact_admission", FACT_ADMISSION_SCHEMA)

    def load(self, feed: DataFrame, starting_version: int, run_time: datetime) -> None:
        """Load each patient's latest admission since ``starting_version`` in a single run.

        All change types are included, so a patient's latest admission may be a deleted one, as
        indicated by the fact's ``_change_type``. Versions loaded by an earlier run are skipped.
        """
        for feed_view in self._unfinished_first(feed):
            first_version = max(starting_version, get_next_version(self.facts))
            changes = changes_since(feed_view, first_version)
            last_version = changes.agg(F.max(VERSION)).first()[0]
            if last_version is not None:
                self.write(
                    get_latest_admissions(changes),
                    LoadRun(first_version, last_version, run_time),
                )

    def resume(
        self,
        feed: DataFrame,
        starting_version: int = STARTING_VERSION,
        versions_per_run: int = VERSIONS_PER_RUN,
    ) -> None:
        """Incrementally load the versions missing from the fact table, using upserts with a non-null patient ID."""
        for feed_view in self._unfinished_first(feed):
            for run in get_pending_runs(
                feed_view, self.facts, starting_version, versions_per_run
            ):
                self.write(stage_run(feed, run), run)

    @temporary_scratch()
    def write(self, staged: DataFrame, run: LoadRun) -> None:
        """Write one run's staged admissions: dimensions first, so the facts can look up their surrogate keys."""
        staged = materialize_if_needed(staged)
        self.write_dimensions(staged, run)
        self.append_facts(staged, run)

    def write_dimensions(self, staged: DataFrame, run: LoadRun) -> None:
        """Update both dimensions concurrently, since neither depends on the other."""
        run_concurrently(
            self.spark,
            lambda: self.merge_patients(staged, run),
            lambda: self.add_departments(staged, run),
        )

    def merge_patients(self, staged: DataFrame, run: LoadRun) -> None:
        """Insert an SCD2 version with a surrogate key for each patient who is new or whose gender or age changed."""
        attributes = staged.select(
            "patient_id", *PATIENT_DETAILS, patient_hash().alias("row_hash")
        )
        self.patients.merge(attributes, run.time, position=run.last_version)

    @temporary_scratch()
    def add_departments(self, changes: DataFrame, run: LoadRun) -> None:
        """Insert each new (department, hospital) pair with a surrogate key, including pairs with nulls."""
        departments = changes.groupBy(*DEPARTMENT_KEY).agg(
            F.min(VERSION).alias("first_version")
        )
        new_departments = new_dimension_members(
            departments, self.departments.read(), DEPARTMENT_KEY, "department_sk"
        )
        self.departments.append(new_departments, position=run.last_version)

    def append_facts(self, staged: DataFrame, run: LoadRun) -> None:
        """Append the staged admissions with both surrogate keys. A null natural key yields a null surrogate key."""
        patients = self.patients.current(near=staged).select(
            "patient_id",
            F.col("surrogate_key").alias("patient_sk"),
            F.col("effective_from").alias("patient_from"),
        )
        departments = self.departments.read().select(*DEPARTMENT_KEY, "department_sk")
        joined = skew_join(staged, departments, DEPARTMENT_KEY, "left").join(
            patients, "patient_id", "left"
        )
        facts = joined.withColumns(
            {
                "length_of_stay_hours": stay_hours(),
                "event_time": at(run.time),
                "start_version": F.lit(run.start_version),
            }
        )
        self.facts.append(cluster(facts, ["patient_sk"]), position=run.last_version)

    def _unfinished_first(self, feed: DataFrame) -> list[DataFrame]:
        """Return the feed as of any interrupted run, then the full feed, so a retry keeps its version range."""
        next_dim_version = max(
            get_next_version(self.patients.table), get_next_version(self.departments)
        )
        return (
            [feed.filter(F.col(VERSION) < next_dim_version), feed]
            if next_dim_version > get_next_version(self.facts)
            else [feed]
        )


def get_latest_admissions(changes: DataFrame) -> DataFrame:
    """Return the last change record of each patient's latest admission."""
    return last_entries(changes, ["patient_id"], ["admission_time"])


def stage_run(feed: DataFrame, run: LoadRun) -> DataFrame:
    """Return each patient's latest admission among a run's upserts, excluding null patient IDs."""
    return get_latest_admissions(
        run.entries(feed).filter(is_addition() & F.col("patient_id").isNotNull())
    )


def admission_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from feed version 10 and return one fact per patient, with both surrogate keys."""
    star = AdmissionStar(spark, create_temp_folder(spark, "admission-star"))
    star.load(load(spark, data_dir, "patient_feed"), STARTING_VERSION, RUN_TIME)
    return star.facts.read().drop("start_version", "patient_from")


def admission_star_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts of an incremental load that is interrupted before its second fact write, then resumed."""
    root = create_temp_folder(spark, "admission-star")
    feed = load(spark, data_dir, "patient_feed")
    star = AdmissionStar(spark, root)
    runs = get_pending_runs(feed, star.facts, STARTING_VERSION, VERSIONS_PER_RUN)
    for run, write_fn in zip(runs, [star.write, star.write_dimensions]):
        write_fn(stage_run(feed, run), run)

    restarted = AdmissionStar(spark, root)
    restarted.resume(feed)
    return restarted.facts.read().select(
        "start_version",
        *column_names(ADMISSION_SCHEMA),
        "patient_sk",
        "patient_from",
        "length_of_stay_hours",
        "event_time",
    )


def dim_patient_scd2_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient dimension after all runs. Deleting an admission does not expire an SCD2 version."""
    star = AdmissionStar(spark, create_temp_folder(spark, "dim-patient"))
    feed = load(spark, data_dir, "patient_feed")
    for run in get_pending_runs(
        feed, star.patients.table, STARTING_VERSION, VERSIONS_PER_RUN
    ):
        star.merge_patients(stage_run(feed, run), run)
    return star.patients.read()


def dim_department_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department dimension after all runs: one row per (department, hospital) pair seen in an upsert."""
    star = AdmissionStar(spark, create_temp_folder(spark, "dim-department"))
    feed = load(spark, data_dir, "patient_feed")
    for run in get_pending_runs(
        feed, star.departments, STARTING_VERSION, VERSIONS_PER_RUN
    ):
        star.add_departments(run.entries(feed).filter(is_addition()), run)
    return star.departments.read()
