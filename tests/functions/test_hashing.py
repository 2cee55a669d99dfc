"""Tests for the stability and collision behavior of each hash function. The names and numbers are synthetic."""

from hashlib import sha256

import pytest

from smeltery.functions.hashing import (
    caseless_hash,
    normalize_text,
    null_marking_hash,
    null_skipping_hash,
    unambiguous_hash,
)
from tests.support import assert_rows, frame, rows

COLUMNS = "a string, b string, c string"
HASH_FUNCTIONS = (
    null_skipping_hash,
    null_marking_hash,
    caseless_hash,
    unambiguous_hash,
)


@pytest.mark.parametrize(
    ("recipe", "hashed_text"),
    [
        (null_skipping_hash, "Ünal ||555"),
        (null_marking_hash, "Ünal ||NA||555"),
        (caseless_hash, "ünal ||NA||555"),
        (unambiguous_hash, "6:Ünal -3:555"),
    ],
)
def test_hashes_are_backward_compatible(spark, recipe, hashed_text):
    hashed = frame(spark, COLUMNS, [("Ünal ", None, "555")]).select(
        recipe("a", "b", "c")
    )
    assert_rows(hashed, [(sha256(hashed_text.encode()).hexdigest(),)])


@pytest.mark.parametrize(
    ("first", "second", "fooled"),
    [
        (("x", None, "y"), ("x", "y", None), {null_skipping_hash}),
        (("x", None, "y"), ("x", "NA", "y"), {null_marking_hash}),
        (("x", None, "y"), ("x", "", "y"), set()),
        (("x", None, "y"), ("x", "-", "y"), set()),
        (("Ж", "y", "z"), ("ж", "y", "z"), {caseless_hash}),
        (
            ("x||y", "z", ""),
            ("x", "y||z", ""),
            {null_skipping_hash, null_marking_hash, caseless_hash},
        ),
        (("1:x", "", ""), ("", "1:x", ""), set()),
    ],
)
def test_only_expected_hash_functions_collide(spark, first, second, fooled):
    df = frame(spark, COLUMNS, [first, second])
    assert {
        hash_fn
        for hash_fn in HASH_FUNCTIONS
        if len(rows(df.select(hash_fn("a", "b", "c")))) == 1
    } == fooled


def test_normalize_text_lowercases_and_trims_spaces_but_not_tabs(spark):
    assert_rows(
        frame(spark, COLUMNS, [("  A b\t ",)]).select(normalize_text("a")), [("a b\t",)]
    )
