"""Test deduplication to one complete row per key."""

from pyspark.sql import functions as F

from smeltery.operators.dedup import greatest_per_key, find_key_conflicts, least_per_key
from tests.support import assert_rows, frame, get_physical_plan

SCHEMA = "key int, note string, rank int"
ROWS = [
    (1, "z", 1),
    (1, "a", 2),
    (1, "b", 2),
    (1, "zz", None),
    (None, None, 0),
    (None, None, 0),
    (2, None, None),
]


def test_greatest_per_key_returns_full_row_and_breaks_ties(spark):
    deduped_df = greatest_per_key(
        frame(spark, SCHEMA, ROWS), ["key"], ["rank"], copies=F.count("*")
    )
    assert_rows(deduped_df, [(1, "b", 2, 4), (None, None, 0, 2), (2, None, None, 1)])


def test_least_per_key_sorts_nulls_first(spark):
    deduped_df = least_per_key(frame(spark, SCHEMA, ROWS), ["key"], ["rank"])
    assert_rows(deduped_df, [(1, "zz", None), (None, None, 0), (2, None, None)])


def test_partial_aggregation_precedes_single_shuffle(spark):
    _, before_shuffle = get_physical_plan(
        greatest_per_key(frame(spark, SCHEMA, ROWS), ["key"])
    ).split("Exchange")
    assert "partial_max" in before_shuffle


def test_key_conflicts_distinguish_exact_duplicates_from_differing_rows(spark):
    data = [
        (1, "a", 1),
        (1, "a", 1),
        (2, "a", 1),
        (2, None, 1),
        (3, "a", 1),
        (3, "b", 2),
        (3, "b", 2),
        (4, "a", 1),
    ]
    conflicts_df = find_key_conflicts(frame(spark, SCHEMA, data), ["key"])
    assert_rows(
        conflicts_df, [(1, 2, 1, ""), (2, 2, 2, "note"), (3, 3, 2, "note,rank")]
    )
