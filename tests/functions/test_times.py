"""Tests that date and duration helpers use UTC regardless of the session time zone."""

from datetime import date, datetime, timedelta

from smeltery.functions import times
from tests.support import assert_rows, frame, utc


def test_date_functions_ignore_session_time_zone(large):
    df = frame(
        large, "time timestamp", [("2026-03-01",), ("1969-12-31 23:59:59.5",), (None,)]
    )
    result = df.select(
        times.utc_date("time"),
        times.utc_month("time"),
        times.ceil_epoch_day("time") - times.epoch_day("time"),
    )
    assert_rows(
        result,
        [
            (date(2026, 3, 1), date(2026, 3, 1), 0),
            (date(1969, 12, 31), date(1969, 12, 1), 1),
            (None,) * 3,
        ],
    )


def test_add_duration_ignores_dst_transition(large):
    before_dst = frame(large, "time timestamp", [("2026-03-07 12:00",)])
    assert_rows(
        before_dst.select(times.add_duration("time", timedelta(days=2))),
        [(utc("2026-03-09 12:00"),)],
    )


def test_whole_seconds_between_truncates_before_subtracting(spark):
    df = frame(
        spark,
        "start timestamp, end timestamp",
        [("2026-01-01 00:00:00.9", "2026-01-01 00:00:01.1")],
    )
    durations = df.select(
        times.whole_seconds_between("start", "end"),
        times.seconds_between("start", "end"),
    )
    assert_rows(durations, [(1, 0.2)])


def test_naive_datetime_is_treated_as_utc():
    aware_datetime = datetime.fromisoformat("2026-07-02T02:00+02:00")
    assert times.to_micros(datetime(2026, 7, 2)) == times.to_micros(aware_datetime)
    assert times.from_micros(times.to_micros(aware_datetime)) == utc("2026-07-02")
