"""Tests for SplitWindow against a reference implementation that loops over each key's sorted rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from smeltery.operators import windows
from smeltery.operators.cuts import Cuts
from smeltery.operators.windows import SplitWindow
from tests.support import assert_rows, by_key, frame, get_physical_plan, rows

SCHEMA = "key string, place int, value int"
REFERENCE_SCANS = {
    windows.last_before: lambda before, after: before[-1] if before else None,
    windows.first_before: lambda before, after: before[0] if before else None,
    windows.first_after: lambda before, after: after[0] if after else None,
    windows.max_before: lambda before, after: max(before, default=None),
    windows.sum_before: lambda before, after: sum(before),
    windows.sum_after: lambda before, after: sum(after),
}


def generate_skewed_rows(share_with_value):
    """Generate rows in window order, with about a third under one hot key and a third under the null key."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", None, f"key {rng.randrange(40)}"]),
            position,
            rng.randrange(-50, 50) if rng.random() < share_with_value else None,
        )
        for position in [None, *range(900)]
    ]


def reference_scan(data, key_func):
    for _, group_rows in groupby(sorted(data, key=key_func), key_func):
        group_rows = list(group_rows)
        for index, row in enumerate(group_rows):
            sides = [
                [v for _, _, v in side if v is not None]
                for side in (group_rows[:index], group_rows[index + 1 :])
            ]
            yield (*row, *[scan(*sides) for scan in REFERENCE_SCANS.values()])


@pytest.mark.parametrize("session", ["spark", "large"])
@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("share_with_value", [0.9, 0.01])
def test_scans_match_reference(request, session, keys, share_with_value):
    data = generate_skewed_rows(share_with_value)
    df = frame(
        request.getfixturevalue(session),
        SCHEMA,
        random.Random(2).sample(data, len(data)),
    )
    window = SplitWindow.fit(df, keys, ["place"])
    scanned = window.scan(
        df, **{scan.__name__: scan(F.col("value")) for scan in REFERENCE_SCANS}
    )
    assert bool(window.cuts) == (session == "large")
    assert_rows(scanned, reference_scan(data, lambda row: str(row[0]) if keys else ""))


def test_hot_key_is_split_into_small_slices(large):
    df = large.range(60_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), "id"
    )
    slice_counts = (
        SplitWindow.fit(df, ["key"], ["id"]).sliced(df).groupBy("key", "_slice").count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 60_000 / 16


def test_uses_plain_window_plan_without_hot_keys(large):
    df = large.range(60_000).select((F.col("id") % 5000).alias("key"), "id")
    plan = get_physical_plan(
        SplitWindow.fit(df, ["key"], ["id"]).scan(
            df, earlier=windows.last_before(F.col("id"))
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_distinct_removes_duplicates_that_fill_a_slice(large):
    data = generate_skewed_rows(0.9)
    df = frame(large, SCHEMA, data + [data[5]] * 500)
    window = SplitWindow.fit(df, ["key"], ["place"])
    assert window.cuts.has_repeats()
    assert_rows(window.distinct(df).drop("_slice"), data)


def test_range_boundaries_preserve_edge_case_values(large):
    data = [
        (None, None),
        ("", None),
        ("", "1500-01-01 00:00:00.000001"),
        ('"\\\n', "2026-11-01 03:30"),
        ('"\\\n', "2026-11-01 04:30"),
        ("￮", None),
        ("\U0001f600", None),
    ]
    df = frame(
        large,
        "text string, time timestamp, place int",
        [(*row, n) for n, row in enumerate(data, 1)],
    )
    ranked = Cuts.at(df.drop("place")).with_rank(df, "rank", F.struct("text", "time"))
    assert by_key(ranked, "place", "rank") == {
        position: position for (position,) in rows(df, "place")
    }
