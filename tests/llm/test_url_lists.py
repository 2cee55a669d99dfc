"""Test the temporal URL list join against a per-capture replay of the lists. All sites and lists are synthetic."""

import random
import re
from datetime import timedelta

from pyspark.sql import functions as F

from smeltery.llm.url_lists import ACTIONS, classify_captures, validity_intervals
from tests.llm.made_up import CLASHING_COLUMNS
from tests.support import assert_rows, by_key, frame, get_physical_plan, utc

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def day(offset):
    return utc("2026-01-01") + timedelta(days=offset)


def test_entry_is_valid_until_expired_or_superseded(spark):
    entries = [
        *[("a", "x.test", "block", day(0), None)] * 2,
        ("a", "HTTP://X.test/", "remove", day(2), None),
        ("a", "x.test", "allow", day(4), day(9)),
        ("a", "x.test", " Block", day(4), day(5)),
        ("a", "x.test", "block", day(7), day(7)),
        (None, "*.x.test/a//b/", "allow", day(1), None),
        *[
            ("a", "x.test", "ponder", day(1), None),
            ("a", None, "block", day(1), None),
            ("a", "x.test", "block"),
        ],
    ]
    assert_rows(
        validity_intervals(frame(spark, ENTRIES_SCHEMA, entries)).drop(
            "labels", "segments"
        ),
        [
            ("a", "x.test", "block", day(0), day(2)),
            ("a", "x.test", "block", day(4), day(5)),
            ("", "x.test/a/b", "allow", day(1), None),
        ],
    )


def test_patterns_match_normalized_urls(spark):
    expected = {
        "https://ana:x@WWW.Shop.test.:8080/a/b?c#d": "shop.test/a",
        "shop.test//%61": "shop.test/a",
        "http://shop.test/ab": None,
        "http://shop.test/A": None,
        "http://shop.test?/a": None,
        "http://myshop.test/a": None,
        "http://" + "x." * 20_000 + "shop.test/a" + "/%" * 20_000: "shop.test/a",
        "http://[::1]:80/": "[::1]",
        **dict.fromkeys(["", "///", None]),
    }
    entries_df = frame(
        spark,
        ENTRIES_SCHEMA,
        [("a", pattern, "block", day(0)) for pattern in ("shop.test/a", "[::1]")],
    )
    classified_df = classify_captures(
        frame(spark, CAPTURES_SCHEMA, [(url, day(0)) for url in expected]), entries_df
    )
    assert by_key(classified_df, "url", "pattern") == expected


def test_classification_matches_point_in_time_replay(large):
    rng = random.Random(0)
    patterns = [
        host + path
        for host in ("x.test", "w.x.test", "y.test")
        for path in ("", "/a", "/a/b")
    ]
    days = [day(offset) for offset in range(25)]
    entries = [
        tuple(map(rng.choice, ("pq", patterns, ACTIONS, days, days + [None] * 25)))
        for _ in range(120)
    ]
    captures = [
        (f"http://{rng.choice(patterns)}/{n % 9}", rng.choice([*days, None]))
        for n in range(900)
    ]
    captures += [("http://w.x.test/a/1", day(12))] * 400

    def reference_classify(url, fetched_at):
        history = [entry for entry in entries if fetched_at and entry[3] <= fetched_at]
        history.sort(
            key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or day(99))
        )
        active = [
            (
                pattern.count("."),
                pattern.count("/"),
                action == "block",
                name,
                pattern,
                dated_at,
            )
            for name, pattern, action, dated_at, expires_at in {
                entry[:2]: entry for entry in history
            }.values()
            if action != "remove"
            and fetched_at < (expires_at or day(99))
            and f"{pattern}/" in url
        ]
        return len(active), *max(active, default=(0, 0, False, None, None, None))[2:]

    captures_df = frame(large, CAPTURES_SCHEMA, captures).withColumns(
        dict.fromkeys([*CLASHING_COLUMNS, "blocked"], F.lit("extra"))
    )
    classified_df = classify_captures(
        captures_df, frame(large, ENTRIES_SCHEMA, entries)
    )
    columns = (
        "url",
        "fetched_at",
        "active_entries",
        "blocked",
        "list_name",
        "pattern",
        "valid_from",
        "row",
    )
    assert_rows(
        classified_df.select(*columns),
        [(*capture, *reference_classify(*capture), "extra") for capture in captures],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(classified_df)
    )


def test_handles_empty_captures_or_entries(spark):
    capture = ("http://x.test", day(0))
    entry = ("a", "x.test", "block", day(0))
    unmatched_df = classify_captures(
        frame(spark, CAPTURES_SCHEMA, [capture]), frame(spark, ENTRIES_SCHEMA, [])
    )
    assert_rows(unmatched_df, [(*capture, False, 0, None, None, None, None)])
    assert_rows(
        classify_captures(
            frame(spark, CAPTURES_SCHEMA, []), frame(spark, ENTRIES_SCHEMA, [entry])
        ),
        [],
    )
