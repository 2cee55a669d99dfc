"""Test salted joins against standard joins, and as-of joins against a nested-loop reference."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from smeltery.operators.joins import as_of_join, skew_join
from smeltery.operators.sizing import input_bytes
from smeltery.operators.windows import SplitWindow
from smeltery.plans.sales.model import denormalize_sales, read_shop_tables
from tests.support import assert_rows, frame, get_physical_plan, rows, utc


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(large, how):
    left_df = frame(
        large,
        "key bigint, a int",
        [([1, 99, None, n % 50][n % 4], n) for n in range(1200)],
    )
    right_df = frame(
        large,
        "key int, b int",
        [(1, 1), (1, 2), (None, 3), *[(key, 4) for key in range(30)]],
    )
    salted_df = skew_join(left_df, right_df, ["key"], how)
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert rows(salted_df) == rows(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("input_partitions", [1, 16])
def test_hot_key_is_distributed_across_partitions(large, input_partitions):
    session = large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(90_000, numPartitions=input_partitions).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = skew_join(left_df, session.range(90_000).toDF("key"), ["key"])
    assert (
        max(
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 90_000 / 4
    )


def test_exact_duplicates_in_single_file_are_distributed_across_partitions(
    large, tmp_path
):
    session = large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.range(90_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    ).write.save(f"{tmp_path}/left")
    joined_df = skew_join(
        session.read.load(f"{tmp_path}/left"),
        session.range(90_000).toDF("key"),
        ["key"],
    )
    assert (
        max(
            count
            for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 90_000 / 4
    )


def test_salted_joins_preserve_predicate_pushdown(large, odd_dir):
    session = large.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        denormalize_sales(read_shop_tables(session, odd_dir)).filter(
            "quantity > 0 AND order_date >= '2026-01-01'"
        )
    )
    assert (
        "_salt" in plan
        and "GreaterThan(quantity,0)" in plan
        and "GreaterThanOrEqual(order_date," in plan
    )


def test_window_is_split_for_small_highly_compressed_input(spark, tmp_path):
    spark.range(300_000).selectExpr(
        "0 AS key", "id % 500 AS n", "repeat('x', 400) AS text"
    ).write.save(f"{tmp_path}/t")
    stored_df = spark.read.load(f"{tmp_path}/t")
    assert (
        input_bytes(stored_df) < 2**20
        and SplitWindow.fit(stored_df, ["key"], ["n"]).cuts
    )


def test_small_side_is_broadcast(spark):
    joined_df = skew_join(spark.range(10**9), spark.range(10), ["id"])
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "_salt" not in get_physical_plan(joined_df)


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    ("session", "forward", "strict", "within"),
    [
        ("spark", False, False, None),
        ("large", False, False, None),
        ("large", False, True, timedelta(minutes=3)),
        ("large", True, False, timedelta(minutes=3)),
        ("large", True, True, None),
    ],
)
def test_as_of_join_matches_nested_loop(request, session, forward, strict, within):
    rng = random.Random(3)
    times = [
        None,
        *[utc("2026-01-01") + timedelta(minutes=minute) for minute in range(120)],
    ]

    def sample_key_and_time():
        return rng.choice([0, 0, None, rng.randrange(9)]), rng.choice(times)

    def find_nearest_match(key, time):
        if key is None or time is None:
            return None, None
        gaps = [
            ((right_time - time) * (1 if forward else -1), right_time, n)
            for right_key, right_time, n in right_rows
            if right_key == key and right_time
        ]
        min_gap = timedelta(microseconds=strict)
        return min(
            [gap for gap in gaps if min_gap <= gap[0] <= (within or timedelta.max)],
            default=(None,) * 3,
        )[1:]

    left_rows = [sample_key_and_time() for _ in range(500)] + [(0, times[60])] * 250
    right_rows = [
        (*pair, n)
        for n, pair in enumerate(
            dict.fromkeys(sample_key_and_time() for _ in range(80))
        )
    ]
    spark = request.getfixturevalue(session)
    left_df = frame(spark, "key int, time timestamp", left_rows)
    right_df = frame(spark, "key int, at timestamp, n int", right_rows)
    joined_df = as_of_join(
        left_df,
        right_df,
        ["key"],
        "time",
        "at",
        forward=forward,
        strict=strict,
        within=within,
    )
    assert_rows(joined_df, [(*row, *find_nearest_match(*row)) for row in left_rows])
