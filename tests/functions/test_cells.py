"""Tests for strict string parsing and type inference. The invalid values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from smeltery.functions.cells import (
    compatible_types,
    narrowest_type,
    parse_cell,
    parse_iso_instant,
)
from tests.support import by_key, frame, utc


def parse_cells(spark, cells, parser):
    df = frame(spark, "cell string", [(cell,) for cell in cells])
    return by_key(df.withColumn("value", parser(F.col("cell"))), "cell", "value")


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "int",
            {" 7 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "two", "1 2", "", "\t7"],
        ),
        ("bigint", {"9007199254740993": 2**53 + 1}, ["9223372036854775808", "1e3"]),
        (
            "double",
            {"12.50": 12.5, " -3": -3.0, ".5": 0.5},
            ["12,50", "NaN", "Infinity", "1d"],
        ),
        ("date", {"2024-02-29": date(2024, 2, 29)}, ["2026-02-29", "2026", "2026-1-1"]),
        (
            "timestamp",
            {
                "2026-03-08": utc("2026-03-08"),
                " 2026-03-08 02:30:00 ": utc("2026-03-08 02:30"),
            },
            [
                "2026-02-30",
                "2026-03-08 24:00:00",
                "2026-03-08T02:30:00",
                "2026",
                "today",
            ],
        ),
        ("string", {" as is ": " as is "}, []),
    ],
)
def test_parse_cell_casts_valid_values_and_nulls_invalid_ones(
    large, data_type, good, bad
):
    expected = {**good, **dict.fromkeys([*bad, None])}
    assert (
        parse_cells(large, expected, lambda cell: parse_cell(cell, data_type))
        == expected
    )


def test_parse_iso_instant_parses_only_naive_iso_timestamps_as_utc(large):
    expected = {
        "2026-06-01T10:00:00": utc("2026-06-01 10:00"),
        "2026-06-01T10:00:00.5": utc("2026-06-01 10:00:00.5"),
        "2026-06-01T10:00:00.123456789": utc("2026-06-01 10:00:00.123456"),
        **dict.fromkeys(
            [
                "2026-06-01T10:00:00Z",
                "2026-06-01 10:00:00",
                "2026-06-31T10:00:00",
                "2026-06-01",
            ]
        ),
    }
    assert parse_cells(large, expected, parse_iso_instant) == expected


def test_infers_narrowest_type(spark):
    expected = {
        "-5": "int",
        "2147483648": "bigint",
        "99999999999999999999": "double",
        "1.5": "double",
        "2026-01-31": "date",
        "2026-01-31 10:00:00": "timestamp",
        "2026-02-31": "string",
        " 5": "string",
    }
    assert (
        parse_cells(
            spark, expected, lambda cell: narrowest_type(compatible_types(cell))
        )
        == expected
    )
