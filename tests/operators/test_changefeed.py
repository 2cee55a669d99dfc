"""Test that change feeds capture the exact changes between table versions."""

import random
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.changefeed import (
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    VERSION,
    apply_feed,
    column_changes,
    diff,
    restore_snapshot,
    changes_since,
)
from tests.support import assert_rows, frame

TABLE = "id int, name string, city string"
FEED_SCHEMA = f"{TABLE}, _change_type string, _commit_version bigint"


def test_diff_emits_each_change_type(spark):
    old_df = frame(spark, TABLE, [(1, "a", None), (2, "b", None), (3, None, None)])
    new_df = frame(
        spark, TABLE, [(1, "a", None), (1, None, "x"), (2, "b", ""), (4, None, None)]
    )
    expected = [
        (2, "b", None, PREIMAGE),
        (2, "b", "", POSTIMAGE),
        (3, None, None, DELETE),
        (4, None, None, INSERT),
    ]
    assert_rows(diff(old_df, new_df, ["id"]), expected)


def test_feed_replay_restores_every_version(spark):
    rng = random.Random(4)
    snapshots = [[]] + [
        [
            (key, *rng.choices([None, "a", "A"], k=2))
            for key in [None, *range(60)]
            if rng.random() < 0.8
        ]
        for _ in range(3)
    ]
    snapshot_dfs = [frame(spark, TABLE, snapshot) for snapshot in snapshots]
    diff_dfs = [
        diff(snapshot_dfs[n - 1], snapshot_dfs[n], ["id"]).withColumn(VERSION, F.lit(n))
        for n in (1, 2, 3)
    ]
    feed_df = reduce(DataFrame.unionByName, diff_dfs)
    for version in (1, 2, 3):
        assert_rows(
            restore_snapshot(feed_df, version),
            [(*row, 1) for row in snapshots[version]],
        )
        assert_rows(
            apply_feed(
                snapshot_dfs[version], changes_since(feed_df, version + 1), ["id"]
            ),
            snapshots[3],
        )


def test_restore_snapshot_counts_duplicates(spark):
    feed_df = frame(
        spark,
        FEED_SCHEMA,
        [
            *[(1, "a", None, INSERT, 0)] * 3,
            (1, "a", None, DELETE, 1),
            (2, "b", None, DELETE, 1),
        ],
    )
    assert_rows(restore_snapshot(feed_df), [(1, "a", None, 2)])


def test_column_changes_skips_ambiguous_updates(spark):
    data = [
        *[(1, None, "x", PREIMAGE, 5), (1, "a", None, POSTIMAGE, 5)] * 2,
        *[(2, "a", "x", PREIMAGE, 5), (2, "A", "x", POSTIMAGE, 5)],
        *[
            (3, "a", "x", PREIMAGE, 5),
            (3, "b", "x", PREIMAGE, 5),
            (3, "c", "x", POSTIMAGE, 5),
        ],
        *[(None, "a", "x", PREIMAGE, 5), (None, "b", "x", POSTIMAGE, 5)],
    ]
    expected = [
        (5, 1, "name", "filled"),
        (5, 1, "city", "cleared"),
        (5, 2, "name", "replaced"),
    ]
    assert_rows(column_changes(frame(spark, FEED_SCHEMA, data), ["id"]), expected)
