"""Reports on the current admissions snapshot, rebuilt from the change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.times import (
    epoch_day,
    ceil_epoch_day,
    seconds_between,
    add_duration,
    utc_month,
)
from smeltery.operators.changefeed import COMMITTED_AT
from smeltery.operators.joins import as_of_join
from smeltery.operators.medians import exact_median
from smeltery.operators.sizing import materialize_if_needed
from smeltery.operators.windows import SplitWindow, max_before
from smeltery.plans.admissions.feed import (
    ADMISSION_KEY,
    get_current_admissions,
    stay_seconds,
)
from smeltery.sources.datasets import load

WARD_KEY = ("hospital_id", "department")
READMISSION_PERIOD = timedelta(days=30)


def build_stay_report(admissions: DataFrame) -> DataFrame:
    """Aggregate admissions and length of stay per hospital, department and month, treating negative durations as null."""
    stays = materialize_if_needed(
        admissions.select(
            F.struct(*WARD_KEY, utc_month("admission_time").alias("month")).alias(
                "group"
            ),
            "patient_id",
            F.col("discharge_time").isNull().alias("is_open"),
            F.when(stay_seconds() >= 0, stay_seconds()).alias("seconds"),
        )
    )
    totals = stays.groupBy("group").agg(
        F.count("*").alias("admissions"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if("is_open").alias("open_stays"),
        (F.avg("seconds") / 3600).alias("mean_hours"),
    )
    return totals.join(
        exact_median(stays, ["group"], "seconds", "median"), "group", "left"
    ).select(
        "group.*",
        "admissions",
        "patients",
        "open_stays",
        "mean_hours",
        (F.col("median") / 3600).alias("median_hours"),
    )


def compute_midnight_census(
    admissions: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Count active admissions per department at each midnight between two epoch days, inclusive.

    Each stay emits +1 at its first midnight and -1 at the midnight after its last. Only these deltas,
    summed per day, are shuffled, so the cost does not grow with the length of stay.
    """
    start_day = F.greatest(ceil_epoch_day("admission_time"), F.lit(first_day))
    end_day = F.least(ceil_epoch_day("discharge_time"), F.lit(last_day + 1))
    daily_deltas = (
        admissions.filter(F.col("admission_time").isNotNull() & (start_day < end_day))
        .select(
            *WARD_KEY,
            "discharge_time",
            F.stack(F.lit(2), start_day, F.lit(1), end_day, F.lit(-1)).alias(
                "day", "change"
            ),
        )
        .groupBy(*WARD_KEY, "day")
        .agg(
            F.sum("change").alias("present"),
            F.sum(
                F.when(F.col("discharge_time").isNull(), F.col("change")).otherwise(0)
            ).alias("never_discharged"),
        )
    )
    ward_window = Window.partitionBy(*WARD_KEY).orderBy("day")
    occupancy = daily_deltas.withColumns(
        {
            "present": F.sum("present").over(ward_window),
            "never_discharged": F.sum("never_discharged").over(ward_window),
            "until": F.lead("day").over(ward_window),
        }
    )
    return (
        occupancy.filter(F.col("present") > 0)
        .withColumn("day", F.explode(F.sequence("day", F.col("until") - 1)))
        .select(
            *WARD_KEY,
            F.date_from_unix_date("day").alias("date"),
            "present",
            "never_discharged",
        )
    )


def find_readmissions(admissions: DataFrame) -> DataFrame:
    """Join each completed stay to the patient's first admission after discharge and flag 30-day readmissions."""
    stays = materialize_if_needed(
        admissions.select(*ADMISSION_KEY, "discharge_time")
        .dropna(subset=ADMISSION_KEY)
        .distinct()
    )
    completed_stays = stays.filter(F.col("discharge_time") >= F.col("admission_time"))
    admission_times = stays.select(
        "patient_id", F.col("admission_time").alias("next_admission_time")
    )
    with_next_admission = as_of_join(
        completed_stays,
        admission_times,
        ["patient_id"],
        "discharge_time",
        "next_admission_time",
        forward=True,
        strict=True,
    )
    is_readmitted = F.col("next_admission_time") <= add_duration(
        "discharge_time", READMISSION_PERIOD
    )
    return with_next_admission.withColumn("readmitted", is_readmitted.eqNullSafe(True))


def find_overlapping_stays(admissions: DataFrame) -> DataFrame:
    """Return completed stays that overlap an earlier stay of the same patient, with the overlap in hours."""
    order_by = ["admission_time", "discharge_time"]
    completed_stays = admissions.filter(
        F.col("patient_id").isNotNull()
        & (F.col("discharge_time") > F.col("admission_time"))
    )
    stays = materialize_if_needed(
        completed_stays.select("patient_id", *order_by).distinct()
    )
    overlap_end = F.least("occupied_until", "discharge_time")
    return (
        SplitWindow.fit(stays, ["patient_id"], order_by)
        .scan(stays, occupied_until=max_before(F.col("discharge_time")))
        .filter(F.col("occupied_until") > F.col("admission_time"))
        .withColumn(
            "overlap_hours", seconds_between("admission_time", overlap_end) / 3600
        )
    )


def department_stay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report admissions, patients, open stays, and mean and exact median length of stay per department and month."""
    return build_stay_report(
        get_current_admissions(load(spark, data_dir, "patient_feed"))
    )


def department_midnight_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the patients in each department at every UTC midnight between the feed's first and last commit."""
    feed = load(spark, data_dir, "patient_feed")
    first_day = ceil_epoch_day(F.min(COMMITTED_AT))
    last_day = epoch_day(F.max(COMMITTED_AT))
    day_range = feed.agg(first_day.alias("first_day"), last_day.alias("last_day"))
    return compute_midnight_census(
        get_current_admissions(feed), *day_range.fillna(0).first()
    )


def patient_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed stay, flagged if the patient was readmitted within 30 days of discharge."""
    return find_readmissions(
        get_current_admissions(load(spark, data_dir, "patient_feed"))
    )


def patient_overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's overlapping stays, which the census double-counts until they are corrected."""
    return find_overlapping_stays(
        get_current_admissions(load(spark, data_dir, "patient_feed"))
    )
