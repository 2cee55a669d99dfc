"""Tests for customer jobs across multiple runs, including reruns and restarts. Customer data is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from smeltery.operators.sizing import materialize
from smeltery.plans.customers import dimension_runs as runs
from smeltery.plans.customers.identity import build_identity_clusters
from smeltery.plans.customers.key_map import extend_key_map, key_map_table
from smeltery.plans.customers.order_facts import with_version_key
from smeltery.plans.customers.snapshots import (
    change_feed_table,
    record_changes,
    type1_table,
    upsert_snapshot,
)
from smeltery.sources.datasets import SCHEMAS
from tests.support import (
    assert_rows,
    by_key,
    crash_before_commit,
    frame,
    rows,
    count_rows_read,
    utc,
)

JAN, FEB, MAR, APR = (utc(f"2026-0{month}-01") for month in range(1, 5))


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/target"


def make_profiles(spark, *profiles):
    """Build a customer profiles DataFrame from (id, name, day of January, optional birthdate) tuples."""
    data = [
        (
            key,
            name,
            None,
            None,
            birthdate[0] if birthdate else None,
            day and date(2026, 1, day),
            JAN,
        )
        for key, name, day, *birthdate in profiles
    ]
    return frame(spark, SCHEMAS["customer_profiles"], data)


def versions(spark, target):
    return (
        runs.profile_dimension(spark, target)
        .read()
        .select("customer_name", "effective_from", "end_date")
    )


def test_single_merge_creates_dimension_and_ignores_case(spark, target):
    runs.single_merge(
        make_profiles(spark, ("a", "Ana", 1), ("b", "Bo", 1)), target, JAN
    )
    updates = make_profiles(spark, ("a", "ANA", 2, "1990-01-01"), ("b", "Bob", 2))
    for run_time in (FEB, FEB, MAR):
        runs.single_merge(updates, target, run_time)
    assert_rows(
        versions(spark, target),
        [("Ana", JAN, None), ("Bo", JAN, FEB), ("Bob", MAR, None)],
    )


def test_restart_after_first_commit_completes_interrupted_run(spark, target):
    batch = make_profiles(spark, ("a", "Ana", 1), (None, "Nobody", 1))
    with crash_before_commit("target", after_commits=1):
        runs.single_merge(batch, target, JAN, create_from_batch=True)
    for _ in range(2):
        runs.single_merge(batch, target, JAN, create_from_batch=True)
    assert rows(versions(spark, target), "customer_name") == {
        ("Ana",): 1,
        ("Nobody",): 2,
    }


def test_close_and_insert_commits_atomically(spark, target):
    runs.close_and_insert(
        make_profiles(spark, ("a", "Ana", 1), (None, "Nobody", 1)), target, JAN
    )
    updates = make_profiles(spark, ("a", "Anna", 2), (None, "Nobody", 1))
    with crash_before_commit("target"):
        runs.close_and_insert(updates, target, FEB)
    assert_rows(versions(spark, target), [("Ana", JAN, None)])
    for run_time in (FEB, MAR):
        runs.close_and_insert(updates, target, run_time)
    assert_rows(versions(spark, target), [("Ana", JAN, FEB), ("Anna", FEB, None)])
    assert_rows(
        runs.rejected_profiles_table(spark, target)
        .read()
        .select("customer_name", "reason"),
        [("Nobody", "null_id")],
    )
    current_files = runs.profile_dimension(spark, target).current().inputFiles()
    assert_rows(spark.read.parquet(*current_files).select("customer_name"), [("Anna",)])


def test_merge_rewrites_only_changed_buckets(spark, target):
    customers = [(str(key), "Name", 1) for key in range(100)]
    dimension = runs.profile_dimension(spark, target)
    runs.single_merge(make_profiles(spark, *customers), target, JAN)
    files_before = set(dimension.read().inputFiles())
    runs.single_merge(make_profiles(spark, *customers), target, FEB)
    assert len(list(Path(target).rglob("*.parquet"))) == len(files_before) > 1
    runs.single_merge(make_profiles(spark, *customers, ("7", "Other", 2)), target, MAR)
    assert len(files_before - set(dimension.read().inputFiles())) == 1


def test_rejects_are_retained_across_runs(spark, target):
    runs.close_and_insert(
        make_profiles(spark, (None, "First", 1), (None, "First", 1)), target, JAN
    )
    runs.close_and_insert(
        make_profiles(spark, ("a", "Ana", 1), (None, "Second", 1)), target, FEB
    )
    runs.close_and_insert(
        make_profiles(spark, ("a", "Ana", 1)), target, MAR, close_missing=True
    )
    assert rows(
        runs.rejected_profiles_table(spark, target).read(), "customer_name"
    ) == {("First",): 2, ("Second",): 1}


def test_raises_on_different_merge_strategy_or_empty_snapshot(spark, target):
    runs.close_and_insert(make_profiles(spark, ("a", "Ana", 9)), target, JAN)
    with pytest.raises(ValueError, match="is kept by"):
        runs.merge_new_load(make_profiles(spark, ("a", "Older", 1)), target, FEB)
    with pytest.raises(ValueError, match="empty snapshot"):
        runs.close_and_insert(
            make_profiles(spark, (None, "Nobody", 1)), target, FEB, close_missing=True
        )
    runs.close_and_insert(
        make_profiles(spark), target, MAR, close_missing=True, allow_empty=True
    )
    assert_rows(versions(spark, target), [("Ana", JAN, MAR)])


def test_surrogate_keys_are_stable_after_crash_and_never_reused(spark, target):
    def merge(run_time, *contacts):
        runs.merge_with_surrogate_keys(
            frame(spark, SCHEMAS["customer_contacts"], contacts), target, run_time
        )

    merge(JAN, (5, "Ana"), (9, "Bo"))
    with crash_before_commit("target"):
        merge(FEB, (1, "Cy"), (5, " ana "), (9, "Bob"))
    merge(FEB, (1, "Cy"), (5, " ana "), (9, "Bob"))
    merge(MAR, (9, "Bo"))
    dimension = runs.contact_dimension(spark, target).read()
    assert by_key(dimension, "customer_sk", "customer_name") == {
        1: "Ana",
        2: "Bo",
        3: "Cy",
        4: "Bob",
        5: "Bo",
    }


def test_surrogate_key_merge_compares_source_and_dimension_once(large, target):
    customers = [*((key, "Name") for key in range(2000)), (None, "Nobody")]
    changes = [*[(7, "Other", None, None, FEB)] * 2, (2000, None)]
    first_df, second_df, empty_df = (
        materialize(frame(large, SCHEMAS["customer_contacts"], data))
        for data in (customers, customers + changes, [])
    )
    runs.merge_with_surrogate_keys(first_df, target, JAN)
    # The source is scanned once. The dimension is scanned for its hashes, its max surrogate key and the rewrite.
    assert count_rows_read(
        large, lambda: runs.merge_with_surrogate_keys(second_df, target, FEB)
    ) < 4.5 * len(customers)
    runs.merge_with_surrogate_keys(empty_df, target, MAR)
    changed = (
        runs.contact_dimension(large, target)
        .read()
        .filter("customer_sk > 2001 OR NOT is_current")
    )
    assert_rows(
        changed.select(
            "customer_sk", "customer_id", "customer_name", "effective_date", "end_date"
        ),
        [
            (9, 7, "Name", JAN, FEB),
            (2002, None, "Nobody", JAN, None),
            (2003, None, "Nobody", FEB, None),
            (2004, 7, "Other", FEB, None),
            (2005, 2000, None, FEB, None),
        ],
    )


def test_stale_records_are_rejected_after_newer_noop_update(spark, target):
    runs.merge_new_load(
        make_profiles(spark, ("a", "Ana", 1), ("b", "Bo", 5)), target, JAN
    )
    runs.merge_new_load(
        make_profiles(spark, ("a", "Ana", 20), ("b", "Undated", None)), target, FEB
    )
    late_batch = make_profiles(
        spark, ("a", "Older", 10), ("b", "Bob", 6), (None, "Nobody", 1)
    )
    with crash_before_commit("target"):
        runs.merge_new_load(late_batch, target, MAR)
    for _ in range(2):
        runs.merge_new_load(late_batch, target, MAR)
    assert_rows(
        versions(spark, target),
        [("Ana", JAN, None), ("Bo", JAN, MAR), ("Bob", MAR, None)],
    )
    rejects = runs.rejected_profiles_table(spark, target).read()
    assert by_key(rejects, "customer_name", "reason") == {
        "Undated": "stale",
        "Older": "stale",
        "Nobody": "null_id",
    }


def test_birthdate_correction_updates_all_versions_and_is_idempotent(spark, target):
    stored = [
        ("a", "Ana", None, None, "1980-01-01", "h", is_current, JAN)
        for is_current in (True, False)
    ]
    runs.profile_dimension(spark, target).replace(
        frame(spark, SCHEMAS["stored_dim_customer"], stored)
    )
    silver = make_profiles(
        spark,
        ("a", "Ana", 1, "1970-01-01"),
        ("a", "Ana", 2, "1981-01-01"),
        ("a", "Ana", 3),
    )
    for corrected in (True, False):
        result = runs.correct_birthdates(silver, target)
        assert rows(result, "birthdate", "corrected") == {
            (date(1981, 1, 1), corrected): 2
        }


def test_extend_key_map_skips_existing_ids(spark, target):
    for load_number, ids in enumerate([["b", "b", None], ["b", "a", "B"], ["a"]]):
        extend_key_map(
            frame(spark, "customer_id string", [(key,) for key in ids]),
            target,
            load_number,
        )
    assert_rows(
        key_map_table(spark, target).read(), [("b", 1, 0), ("B", 2, 1), ("a", 3, 1)]
    )


@pytest.fixture
def snapshots(spark):
    data = [
        (1, "Ana", "Faro", 0),
        (2, "Bo", None, 0),
        (1, "Ana", None, 3),
        (1, "Ana", None, 7),
        (2, "Bo", None, 7),
    ]
    return frame(spark, SCHEMAS["customer_snapshots"], data)


def test_change_feed_appends_only_new_versions(spark, snapshots, target):
    record_changes(snapshots.filter("table_version <= 3"), target)
    with pytest.raises(ValueError, match="snapshot of version 3"):
        record_changes(snapshots.filter("table_version = 7"), target)
    for _ in range(2):
        record_changes(snapshots, target)
    assert_rows(
        change_feed_table(spark, target)
        .read()
        .select("_commit_version", "id", "_change_type"),
        [
            *[(0, 1, "insert"), (0, 2, "insert")],
            *[(3, 1, "update_preimage"), (3, 1, "update_postimage"), (3, 2, "delete")],
            (7, 2, "insert"),
        ],
    )


def test_upsert_is_idempotent_and_does_not_delete_rows(spark, snapshots, target):
    for version in (0, 3, 3):
        upsert_snapshot(snapshots, target, version)
    assert_rows(
        type1_table(spark, target).read(),
        [(1, "Ana", None, 0, 3), (2, "Bo", None, 0, 0)],
    )


def test_identity_clusters_link_customers_by_email_or_phone(spark):
    contacts = [
        *[
            (4, None, " A@example.test", "1"),
            (3, None, "a@example.test", "2"),
            (9, None, None, "2"),
        ],
        *[
            (5, None, "1", ""),
            (6, None, " ", ""),
            (7, None, " ", "3"),
            (None, None, "a@example.test", "3"),
        ],
    ]
    clusters = build_identity_clusters(
        frame(spark, SCHEMAS["customer_contacts"], contacts)
    )
    assert_rows(
        clusters, [(3, 3, 3), (4, 3, 3), (9, 3, 3), (5, 5, 1), (6, 6, 1), (7, 7, 1)]
    )


def test_fact_outside_all_validity_ranges_gets_unknown_member(spark):
    schema = "customer_id int, effective_date timestamp, end_date timestamp, customer_sk bigint"
    dimension = frame(spark, schema, [(1, FEB, MAR, 7), (1, APR, None, 8)])
    facts = frame(
        spark,
        "customer_id int, time timestamp",
        [(1, time) for time in (JAN, FEB, MAR, APR, None)],
    )
    keyed_facts = with_version_key(facts, "time", dimension, runs.CONTACT_SCD2_SPEC)
    assert by_key(keyed_facts, "time", "customer_sk") == {
        JAN: 0,
        FEB: 7,
        MAR: 0,
        APR: 8,
        None: 0,
    }
