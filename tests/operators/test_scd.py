"""Test merging, building, auditing and repairing SCD Type 2 dimensions."""

import pytest

from smeltery.operators.history import audit_history, build_history, repair_history
from smeltery.operators.scd import (
    Scd2Spec,
    merge_type2,
    get_new_or_changed_rows,
    overwrite_attribute,
    preview_merge,
    materialize_changes,
)
from tests.support import assert_rows, by_key, frame, get_physical_plan, rows, utc

SPEC = Scd2Spec("id")
DIMENSION_SCHEMA = "id string, row_hash string, is_current boolean, effective_from timestamp, end_date timestamp"
JAN, FEB, MAR, APR = (utc(f"2026-0{month}-01") for month in range(1, 5))


def is_open(key, row_hash, start):
    return key, row_hash, True, start, None


def closed_version(key, row_hash, start, end):
    return key, row_hash, False, start, end


@pytest.fixture
def dimension(spark):
    current_rows = [is_open(key, "a", JAN) for key in ("same", "edited", "gone", None)]
    return frame(
        spark, DIMENSION_SCHEMA, [*current_rows, closed_version("back", "a", JAN, FEB)]
    )


@pytest.fixture
def staged(spark):
    data = [("same", "a"), ("edited", "b"), ("back", "a"), ("new", "a"), (None, "a")]
    return frame(spark, "id string, row_hash string", data)


COMMON_ROWS = [
    is_open("same", "a", JAN),
    closed_version("edited", "a", JAN, MAR),
    *[is_open(key, "a", MAR) for key in ("back", "new", None)],
]
UNMATCHED_ROWS = [is_open("gone", "a", JAN), is_open(None, "a", JAN)]


def test_new_version_starts_when_previous_version_ends(dimension, staged):
    assert_rows(
        merge_type2(dimension, staged, SPEC, MAR),
        [*COMMON_ROWS, *UNMATCHED_ROWS, is_open("edited", "b", MAR)],
    )


def test_merge_without_reopen_inserts_new_version_on_next_run(dimension, staged):
    first_run_df = merge_type2(dimension, staged, SPEC, MAR, reopen=False)
    assert_rows(first_run_df, [*COMMON_ROWS, *UNMATCHED_ROWS])
    second_run_df = merge_type2(first_run_df, staged, SPEC, APR, reopen=False)
    assert_rows(second_run_df.filter("id = 'edited'"), [is_open("edited", "b", APR)])


def test_full_snapshot_closes_missing_keys(dimension, staged):
    closed_rows = [
        closed_version("gone", "a", JAN, MAR),
        closed_version(None, "a", JAN, MAR),
    ]
    merged_df = merge_type2(dimension, staged, SPEC, MAR, close_missing=True)
    assert_rows(merged_df, [*COMMON_ROWS, *closed_rows, is_open("edited", "b", MAR)])


def test_merge_is_idempotent(dimension, staged):
    first_run_df = merge_type2(dimension, staged.dropna(), SPEC, MAR).filter(
        "is_current"
    )
    assert rows(merge_type2(first_run_df, staged.dropna(), SPEC, APR)) == rows(
        first_run_df
    )


def test_merge_with_multiple_current_rows_closes_only_changed_rows(spark, staged):
    duplicate_keys_df = frame(
        spark,
        DIMENSION_SCHEMA,
        [is_open("same", "a", JAN), *[is_open("same", "x", FEB)] * 2],
    )
    merged_df = merge_type2(duplicate_keys_df, staged.filter("id = 'same'"), SPEC, MAR)
    assert_rows(
        merged_df,
        [is_open("same", "a", JAN), *[closed_version("same", "x", FEB, MAR)] * 2],
    )


@pytest.mark.parametrize("reopen", [True, False])
@pytest.mark.parametrize("state", ["sound", "doubled", "empty"])
def test_merging_materialized_changes_matches_merging_full_batch(
    spark, dimension, staged, state, reopen
):
    extra_rows = [
        is_open("same", "0", FEB),
        is_open("same", "x", FEB),
        is_open("edited", "a", FEB),
        is_open(None, "a", FEB),
    ]
    valid_df = dimension.filter("is_current")
    current_df = {
        "sound": valid_df,
        "doubled": valid_df.union(frame(spark, DIMENSION_SCHEMA, extra_rows)),
        "empty": valid_df.limit(0),
    }[state]
    changes = materialize_changes(current_df, staged, SPEC, reopen)
    merged_df = merge_type2(
        current_df,
        changes.rows,
        SPEC,
        MAR,
        reopen=reopen,
        opens=changes.opens,
        like=changes.like,
    )
    assert rows(merged_df) == rows(
        merge_type2(current_df, staged, SPEC, MAR, reopen=reopen)
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_hot_dimension_key_is_salted_even_if_absent_from_batch(large, hot_key):
    current_df = frame(
        large,
        DIMENSION_SCHEMA,
        [*[is_open(hot_key, "a", JAN)] * 500, is_open("edited", "a", JAN)],
    )
    changes = materialize_changes(
        current_df, frame(large, "id string, row_hash string", [("edited", "b")]), SPEC
    )
    assert "_salt" in get_physical_plan(
        merge_type2(
            current_df, changes.rows, SPEC, MAR, opens=changes.opens, like=changes.like
        )
    )


def test_preview_merge_reports_status_per_key(dimension, staged):
    expected = {
        "same": "unchanged",
        "edited": "changed",
        "gone": "missing",
        "back": "reopened",
        "new": "new",
    }
    assert by_key(preview_merge(dimension, staged, SPEC), "id", "status") == expected


def test_upsert_detects_changes_to_and_from_null(spark):
    existing_df = frame(
        spark,
        "id int, city string, since int",
        [(1, "Faro", 7), (2, None, 7), (3, None, 7), (4, "x", 7)],
    )
    batch_df = frame(
        spark, "id int, city string", [(1, None), (2, "Faro"), (3, None), (5, None)]
    )
    assert_rows(
        get_new_or_changed_rows(batch_df, existing_df, ["id"]),
        [(1, None, 7), (2, "Faro", 7), (5, None, None)],
    )


def test_overwrite_attribute_ignores_null_corrections(spark):
    versions_df = frame(
        spark,
        "id int, born int",
        [(1, 1980), (1, None), (1, 1981), (2, 1990), (None, 2000)],
    )
    corrections_df = frame(spark, "id int, born int", [(1, 1981), (2, None), (None, 1)])
    assert_rows(
        overwrite_attribute(versions_df, corrections_df, "id", "born"),
        [
            (1, 1981, True),
            (1, 1981, True),
            (1, 1981, False),
            (2, 1990, False),
            (None, 2000, False),
        ],
    )


def test_reverting_to_earlier_values_creates_new_version(spark):
    data = [("k", "a", JAN), ("k", "a", FEB), ("k", "b", MAR), ("k", "a", APR)]
    history_df = build_history(
        frame(spark, "id string, row_hash string, effective_from timestamp", data),
        SPEC,
        "n",
    )
    assert_rows(
        history_df.drop("id"),
        [
            ("a", JAN, MAR, False, 1),
            ("b", MAR, APR, False, 2),
            ("a", APR, None, True, 3),
        ],
    )


@pytest.fixture
def damaged(spark):
    data = [
        *[closed_version("sound", "a", JAN, FEB), is_open("sound", "b", FEB)],
        *[closed_version("gap", "a", JAN, FEB), is_open("gap", "b", MAR)],
        *[is_open("copied", "a", JAN)] * 3,
        closed_version("reversed", "a", FEB, JAN),
        closed_version("endless", "a", JAN, None),
        *[is_open(None, "a", JAN)] * 2,
    ]
    return frame(spark, DIMENSION_SCHEMA, data)


def test_audit_history_reports_each_violation(damaged):
    expected = [
        ("gap", "gap", 1),
        *[
            ("copied", "many_current", 3),
            ("copied", "overlap", 2),
            ("copied", "same_hash", 2),
        ],
        *[("reversed", "no_current", 1), ("reversed", "empty_interval", 1)],
        *[("endless", "no_current", 1), ("endless", "flag_mismatch", 1)],
        (None, "null_key", 2),
    ]
    assert_rows(audit_history(damaged, SPEC), expected)


def test_repair_history_passes_audit_and_is_idempotent(damaged):
    repaired_df = repair_history(damaged, SPEC)
    assert_rows(audit_history(repaired_df, SPEC), [])
    assert rows(repair_history(repaired_df, SPEC)) == rows(repaired_df)
    assert repaired_df.count() == 7
