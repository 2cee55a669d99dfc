"""Test that surrogate keys are dense, ordered, and assigned in parallel."""

from pyspark.sql import functions as F

from smeltery.operators.keys import new_dimension_members, assign_surrogate_keys
from tests.support import assert_rows, frame, get_physical_plan


def test_key_assignment_avoids_single_partition_on_large_input(large):
    ids_df = large.range(5000).select(F.col("id").cast("string"))
    keyed_df = assign_surrogate_keys(ids_df, ["id"], "key")
    assert "SinglePartition" not in get_physical_plan(keyed_df)
    assert_rows(
        keyed_df,
        [
            (natural_key, key)
            for key, natural_key in enumerate(sorted(map(str, range(5000))), 1)
        ],
    )


def test_new_member_keys_start_after_max_existing_key(spark):
    existing_df = frame(
        spark, "ward string, site int, key bigint", [("a", 1, 3), (None, 1, 41)]
    )
    candidates_df = frame(
        spark,
        "ward string, site int",
        [("a", 1), (None, 1), ("a", None), ("A", 1), (None, None)],
    )
    new_members_df = new_dimension_members(
        candidates_df, existing_df, ["ward", "site"], "key"
    )
    assert_rows(new_members_df, [(None, None, 42), ("A", 1, 43), ("a", None, 44)])
