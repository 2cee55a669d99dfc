"""Jobs that maintain an SCD Type 2 customer dimension. Each takes a source, a target and a run time.

Each run is a single commit and is idempotent for its run time, so a failed run can be retried.
A target is owned by the first job that runs on it, because each job depends on state from its earlier runs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import files
from smeltery.files import create_temp_folder, temporary_scratch
from smeltery.functions.times import at, to_micros
from smeltery.operators.scd import Scd2Spec, overwrite_attribute, preview_merge
from smeltery.operators.sizing import materialize, materialize_if_needed
from smeltery.plans import RUN_TIME
from smeltery.plans.customers.staging import (
    list_load_times,
    filter_loaded_by,
    stage_contacts,
    stage_profiles,
)
from smeltery.plans.dimension import Dimension
from smeltery.session import run_concurrently
from smeltery.sources.datasets import SCHEMAS, load
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.table import Table, append_new_rows

PROFILE_SCD2_SPEC = Scd2Spec("customer_id")
CONTACT_SCD2_SPEC = Scd2Spec(
    "customer_id", valid_from="effective_date", surrogate_key="customer_sk"
)
CONTACT_DIMENSION_SCHEMA = (
    "customer_sk bigint, customer_id bigint, customer_name string, customer_email string, customer_phone string, "
    "row_hash string, effective_date timestamp, end_date timestamp, is_current boolean, ingestion_date timestamp"
)


def profile_dimension(spark: SparkSession, target: str) -> Dimension:
    """Return the customer profile dimension at ``target``."""
    return Dimension(spark, target, SCHEMAS["stored_dim_customer"], PROFILE_SCD2_SPEC)


def contact_dimension(spark: SparkSession, target: str) -> Dimension:
    """Return the contact dimension at ``target``, which has a surrogate key per version."""
    return Dimension(spark, target, CONTACT_DIMENSION_SCHEMA, CONTACT_SCD2_SPEC)


def rejected_profiles_table(spark: SparkSession, target: str) -> Table:
    """Return the table of silver records rejected from the dimension at ``target``, with rejection reasons."""
    return Table(
        spark, f"{target}/_rejects", f"{SCHEMAS['customer_profiles']}, reason string"
    )


def single_merge(
    profiles: DataFrame,
    target: str,
    run_time: datetime,
    *,
    create_from_batch: bool = False,
) -> None:
    """Close changed customers' rows and insert customers with no current row, like a single SQL ``MERGE``.

    This leaves a changed customer without a current row until the next run; ``close_and_insert`` avoids
    the gap. A missing dimension is created empty, or from the staged rows if ``create_from_batch`` is set.
    """
    _claim_target(profiles.sparkSession, target, "single merges")
    dimension = profile_dimension(profiles.sparkSession, target)
    dimension.merge(
        stage_profiles(profiles),
        run_time,
        create_from_batch=create_from_batch,
        reopen=False,
    )


def close_and_insert(
    profiles: DataFrame,
    target: str,
    run_time: datetime,
    *,
    close_missing: bool = False,
    allow_empty: bool = False,
) -> None:
    """Close changed rows and insert their new versions at the same timestamp. Null IDs are rejected only once.

    Set ``close_missing`` when ``profiles`` is a full snapshot to also close the current rows of
    customers absent from it. This is the only way deletes propagate to the dimension.
    An empty snapshot usually indicates a failed extract, so it requires ``allow_empty``.
    """
    spark = profiles.sparkSession
    _claim_target(spark, target, "close-and-insert merges")
    dimension = profile_dimension(spark, target)
    valid_profiles = profiles.filter(F.col("customer_id").isNotNull())
    if (
        close_missing
        and not allow_empty
        and valid_profiles.isEmpty()
        and not dimension.current().isEmpty()
    ):
        raise ValueError(f"an empty snapshot would close every customer in {target}")
    run_concurrently(
        spark,
        lambda: dimension.merge(
            stage_profiles(valid_profiles), run_time, close_missing=close_missing
        ),
        lambda: append_new_rows(
            rejected_profiles_table(spark, target),
            _get_null_id_rejects(profiles),
            to_micros(run_time),
        ),
    )


def merge_with_surrogate_keys(
    contacts: DataFrame, target: str, run_time: datetime
) -> None:
    """Close and insert contact versions, assigning each a stable surrogate key that is never reused."""
    _claim_target(contacts.sparkSession, target, "merges with surrogate keys")
    staged = stage_contacts(contacts).withColumn("ingestion_date", at(run_time))
    contact_dimension(contacts.sparkSession, target).merge(
        staged, run_time, create_from_batch=True, whole_source=True
    )


@temporary_scratch()
def merge_new_load(new_profiles: DataFrame, target: str, run_time: datetime) -> None:
    """Merge one incremental load, rejecting records older than the customer's high-water mark.

    The high-water mark is the customer's latest date from earlier loads. It is stored alongside the
    dimension and cannot be derived from it, because a newer record with no changes creates no version.
    """
    spark = new_profiles.sparkSession
    position = to_micros(run_time)
    _claim_target(spark, target, "merges of new loads")
    watermarks = PartitionedTable.by_key(
        spark, f"{target}/_newest", "customer_id string, newest date", "customer_id"
    )
    staged = stage_profiles(new_profiles.filter(F.col("customer_id").isNotNull()))
    joined = materialize_if_needed(
        staged.join(
            watermarks.read(watermarks.partitions_of(staged)), "customer_id", "left"
        )
    )
    is_stale = F.col("newest").isNotNull() & ~(
        F.col("regis_date") >= F.col("newest")
    ).eqNullSafe(True)
    updates = joined.filter(~is_stale)
    stale_rejects = joined.filter(is_stale).select(
        *new_profiles.columns, F.lit("stale").alias("reason")
    )
    rejects = stale_rejects.unionByName(_get_null_id_rejects(new_profiles))
    run_concurrently(
        spark,
        lambda: profile_dimension(spark, target).merge(updates, run_time),
        lambda: rejected_profiles_table(spark, target).append(
            rejects, position=position
        ),
        lambda: watermarks.merge(
            updates.withColumn("newest", F.col("regis_date")), ["customer_id"], position
        ),
    )


def correct_birthdates(profiles: DataFrame, target: str) -> DataFrame:
    """Overwrite the birthdate in all of a customer's versions with the latest known value (SCD Type 1).

    Returns the resulting dimension rows, with a ``corrected`` flag marking those that changed.
    """
    dimension = profile_dimension(profiles.sparkSession, target)
    latest_birthdate = F.max(F.struct("regis_date", "loaded_at", "birthdate"))[
        "birthdate"
    ]
    birthdates = (
        profiles.dropna(subset=["birthdate"])
        .groupBy("customer_id")
        .agg(latest_birthdate.alias("birthdate"))
    )
    updated = materialize(
        overwrite_attribute(dimension.read(), birthdates, "customer_id", "birthdate")
    )
    dimension.replace(updated.drop("corrected"))
    return updated


def dim_customer_single_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge once into a copy of the stored dimension, closing changed rows and inserting unmatched customers."""
    target = _copy_stored_dimension(spark, data_dir)
    single_merge(load(spark, data_dir, "customer_profiles"), target, RUN_TIME)
    return profile_dimension(spark, target).read()


def dim_customer_close_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge once into a copy of the stored dimension, closing and inserting versions at the same timestamp."""
    target = _copy_stored_dimension(spark, data_dir)
    close_and_insert(load(spark, data_dir, "customer_profiles"), target, RUN_TIME)
    return profile_dimension(spark, target).read()


def dim_customer_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a full snapshot into a copy of the stored dimension, also closing customers missing from silver."""
    target = _copy_stored_dimension(spark, data_dir)
    close_and_insert(
        load(spark, data_dir, "customer_profiles"), target, RUN_TIME, close_missing=True
    )
    return profile_dimension(spark, target).read()


def dim_customer_birthdate_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct birthdates, which the row hash does not track, across all versions in a copy of the stored dimension."""
    return correct_birthdates(
        load(spark, data_dir, "customer_profiles"),
        _copy_stored_dimension(spark, data_dir),
    )


def dim_customer_first_write_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dimension from the first load and merge once per load; changed customers reopen one run later."""
    target = create_temp_folder(spark, "dim-customer")
    profiles = load(spark, data_dir, "customer_profiles")
    for run_time in list_load_times(profiles):
        single_merge(
            filter_loaded_by(profiles, run_time),
            target,
            run_time,
            create_from_batch=True,
        )
    return profile_dimension(spark, target).read()


def dim_customer_surrogate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact dimension with one merge per load, assigning a surrogate key to every version."""
    target = create_temp_folder(spark, "dim-customer")
    contacts = load(spark, data_dir, "customer_contacts")
    for run_time in list_load_times(contacts):
        merge_with_surrogate_keys(
            filter_loaded_by(contacts, run_time), target, run_time
        )
    return contact_dimension(spark, target).read()


def dim_customer_late_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension incrementally, preventing late-arriving records from replacing newer ones."""
    target = create_temp_folder(spark, "dim-customer")
    profiles = load(spark, data_dir, "customer_profiles")
    for run_time in list_load_times(profiles):
        merge_new_load(
            profiles.filter(F.col("loaded_at") == at(run_time)), target, run_time
        )
    return profile_dimension(spark, target).read()


def customer_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge, classifying each customer as new, reopened, changed, unchanged or missing."""
    staged = stage_profiles(load(spark, data_dir, "customer_profiles"))
    return preview_merge(
        load(spark, data_dir, "stored_dim_customer"), staged, PROFILE_SCD2_SPEC
    )


def _claim_target(spark: SparkSession, target: str, job: str) -> None:
    marker_path = f"{target}/_kept_by"
    if not files.exists(spark, marker_path):
        files.publish_text(spark, marker_path, job)
    elif (owner := files.read_text(spark, marker_path)) != job:
        raise ValueError(f"{target} is kept by {owner}, not by {job}")


def _get_null_id_rejects(profiles: DataFrame) -> DataFrame:
    return profiles.filter(F.col("customer_id").isNull()).withColumn(
        "reason", F.lit("null_id")
    )


def _copy_stored_dimension(spark: SparkSession, data_dir: str) -> str:
    target = create_temp_folder(spark, "dim-customer")
    profile_dimension(spark, target).replace(
        load(spark, data_dir, "stored_dim_customer")
    )
    return target
