"""Tests for admission job restarts, report edge cases and the length-of-stay model. Patient data is synthetic."""

from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from smeltery.functions.times import at
from smeltery.operators.changefeed import DELETE, INSERT, POSTIMAGE, PREIMAGE
from smeltery.plans.admissions.fact_merge import AdmissionFacts
from smeltery.plans.admissions.feed import (
    ADMISSION_SCHEMA,
    get_current_admissions,
    stay_hours,
)
from smeltery.plans.admissions.star import AdmissionStar
from smeltery.plans.admissions.stay_model import (
    TRAINING_CUTOFF,
    predict_stays,
    stay_length_model,
    train_stay_model,
)
from smeltery.plans.admissions.stays import (
    compute_midnight_census,
    find_overlapping_stays,
    find_readmissions,
)
from smeltery.sources.datasets import SCHEMAS, load
from tests.support import assert_rows, by_key, crash_before_commit, frame, rows, utc


@pytest.fixture
def feed(spark):
    changes = [
        (0, INSERT, 1, 40, "ICU", 1),
        (0, INSERT, 2, 50, "ICU", 1),
        (0, INSERT, None, 60, "ICU", 1),
        (1, PREIMAGE, 1, 40, "ICU", 1),
        (1, POSTIMAGE, 1, 41, "Surgery", 2),
        (1, DELETE, 2, 50, "ICU", 1),
        (2, INSERT, 1, 41, None, 3),
    ]
    data = [
        (
            patient_id,
            "F",
            age,
            department,
            7,
            f"2026-01-0{day}",
            None,
            change_type,
            version,
            f"2026-02-0{version + 1}",
        )
        for version, change_type, patient_id, age, department, day in changes
    ]
    return frame(spark, SCHEMAS["patient_feed"], data)


@pytest.mark.parametrize("table", ["dim_patient", "dim_department", "fact_admission"])
def test_star_schema_recovers_from_crash_at_any_table(spark, feed, tmp_path, table):
    def resume():
        star = AdmissionStar(spark, str(tmp_path))
        star.resume(feed, starting_version=0, versions_per_run=1)
        return star

    with crash_before_commit(table, after_commits=1):
        resume()
    last_commit = resume().facts.head()
    star = resume()
    assert star.facts.head() == last_commit
    assert_rows(
        star.patients.read().select(
            "surrogate_key", "patient_id", "age", "effective_to"
        ),
        [(1, 1, 40, utc("2026-02-02")), (2, 2, 50, None), (3, 1, 41, None)],
    )
    assert by_key(star.departments.read(), "department_sk", "department") == {
        1: "ICU",
        2: "Surgery",
        3: None,
    }
    facts = star.facts.read().select("start_version", "patient_sk", "department_sk")
    assert_rows(facts, [(0, 1, 1), (0, 2, 1), (1, 3, 2), (2, 3, None)])


def test_interrupted_run_keeps_version_range_when_feed_grows_before_restart(
    spark, feed, tmp_path
):
    star = AdmissionStar(spark, str(tmp_path))
    with crash_before_commit("fact_admission"):
        star.resume(feed.filter("_commit_version = 0"), starting_version=0)
    star.resume(feed, starting_version=0)
    assert_rows(
        star.facts.read().select("start_version", "patient_sk"),
        [(0, 1), (0, 2), (1, 3)],
    )
    assert star.patients.read().count() == 3


def test_reloading_same_feed_appends_no_facts(spark, feed, tmp_path):
    star = AdmissionStar(spark, str(tmp_path))
    for run_time in (utc("2026-03-01"), utc("2026-03-02")):
        star.load(feed, 0, run_time)
    assert by_key(star.facts.read(), "patient_id", "_change_type") == {
        1: INSERT,
        2: DELETE,
        None: INSERT,
    }


def test_incremental_load_appends_only_new_facts(spark, feed, tmp_path):
    star = AdmissionStar(spark, str(tmp_path))
    star.load(feed.filter("_commit_version <= 1"), 0, utc("2026-03-01"))
    star.load(feed, 0, utc("2026-03-02"))
    assert_rows(
        star.facts.read().select("patient_id", "_commit_version"),
        [(None, 0), (1, 1), (2, 1), (1, 2)],
    )


@pytest.mark.parametrize("versions_per_run", [1, 20])
def test_merged_facts_are_independent_of_batch_size_and_reruns(
    spark, feed, tmp_path, versions_per_run
):
    job = AdmissionFacts(spark, str(tmp_path))
    with crash_before_commit("fact_admission"):
        job.merge(feed, versions_per_run)
    for _ in range(2):
        job.merge(feed, versions_per_run)
    assert by_key(job.facts.read(), "admission_time", "patient_id") == {
        utc("2026-01-02"): 1,
        utc("2026-01-03"): 1,
    }
    assert_rows(job.rejects.read().select("age"), [(60,)])


def test_rejects_are_not_duplicated_when_feed_grows_before_restart(
    spark, feed, tmp_path
):
    job = AdmissionFacts(spark, str(tmp_path))
    with crash_before_commit("fact_admission"):
        job.merge(feed.filter("_commit_version = 0"))
    job.merge(feed)
    assert job.rejects.read().count() == 1 and job.facts.read().count() == 2


def stays(spark, *intervals):
    return frame(
        spark,
        ADMISSION_SCHEMA,
        [(1, None, None, None, None, *interval) for interval in intervals],
    )


def test_midnight_census_handles_boundary_and_invalid_stays(spark):
    admissions = stays(
        spark,
        ("1970-01-02", "1970-01-04"),
        ("1970-01-02 00:00:00.000001", None),
        ("1970-01-03", "1970-01-02"),
        (None, None),
    )
    census = compute_midnight_census(admissions, 0, 3).select(
        "date", "present", "never_discharged"
    )
    assert_rows(
        census,
        [(date(1970, 1, 2), 1, 0), (date(1970, 1, 3), 2, 1), (date(1970, 1, 4), 1, 1)],
    )


def test_finds_readmissions_and_overlapping_stays(spark):
    admissions = stays(
        spark,
        ("2026-01-01", "2026-01-05"),
        ("2026-01-02", "2026-01-03"),
        ("2026-01-05", "2026-01-06"),
        ("2026-02-05", None),
    )
    assert_rows(
        find_readmissions(admissions).select(
            F.day("admission_time"), "next_admission_time", "readmitted"
        ),
        [
            (1, utc("2026-02-05"), False),
            (2, utc("2026-01-05"), True),
            (5, utc("2026-02-05"), True),
        ],
    )
    assert by_key(
        find_overlapping_stays(admissions), "admission_time", "overlap_hours"
    ) == {utc("2026-01-02"): 24}


def test_stay_model_beats_median_baseline_on_holdout(spark, sample_dir):
    admissions = get_current_admissions(load(spark, sample_dir, "patient_feed"))
    train_df = admissions.filter(
        (F.col("discharge_time") < at(TRAINING_CUTOFF)) & (stay_hours() > 0)
    )
    median_hours = median(
        hours for (hours,) in rows(train_df.select(stay_hours())).elements()
    )
    scored = rows(stay_length_model(spark, sample_dir))
    labeled = [row[-2:] for row in scored if (row[-2] or 0) > 0]
    assert {row[:-2] for row in scored} == set(
        rows(admissions.filter(F.col("admission_time") >= at(TRAINING_CUTOFF)))
    )
    mae = mean(abs(actual - predicted) for actual, predicted in labeled)
    assert mae <= 0.8 * mean(abs(actual - median_hours) for actual, _ in labeled)
    assert rows(stay_length_model(spark, sample_dir)) == scored


def test_stay_model_handles_unseen_values(spark, tmp_path):
    hours = {"ICU": 200.0, "Emergency": 8.0}
    train_rows = [
        {"department": dept, "age": age, "actual_hours": hours[dept]}
        for dept in hours
        for age in range(100)
    ]
    train_stay_model(
        frame(spark, f"{ADMISSION_SCHEMA}, actual_hours double", train_rows),
        f"{tmp_path}/model",
    )
    admissions = frame(
        spark,
        ADMISSION_SCHEMA,
        [{"department": " icu"}, {"department": "New", "age": 999}, {}],
    )
    predicted = by_key(
        predict_stays(admissions, f"{tmp_path}/model"), "department", "predicted_hours"
    )
    assert predicted == pytest.approx({" icu": 200, "New": 40, None: 40}, rel=0.1)
