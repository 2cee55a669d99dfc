"""Test monitor, drop and fail rules, and the column profiling used to define them."""

import pytest

from smeltery.operators import dedup
from smeltery.operators.declared import expect_unique
from smeltery.operators.expectations import (
    ExpectationFailed,
    RuleValidator,
    Rule,
    Unique,
    layer_metrics,
    get_rejected_rows,
)
from smeltery.operators.profile import profile_columns
from smeltery.operators.sizing import materialize
from smeltery.sources.table import Table
from tests.support import assert_rows, frame, get_physical_plan, count_rows_read

POSITIVE_AMOUNT_RULE = Rule("positive", "amount > 0", "drop")
NAME_NOT_NULL_RULE = Rule("named", "name IS NOT NULL", "drop")
MAX_AMOUNT_RULE = Rule("modest", "amount < 100")


@pytest.fixture
def payments(spark):
    return frame(
        spark, "name string, amount int", [("a", 1), ("b", 100), ("c", 0), (None, None)]
    )


def test_violations_are_counted_before_rows_are_dropped(spark, payments, tmp_path):
    validator = RuleValidator(
        payments, [POSITIVE_AMOUNT_RULE, NAME_NOT_NULL_RULE, MAX_AMOUNT_RULE]
    )
    table = Table(spark, str(tmp_path))
    table.replace(validator.rows, gate=validator.enforce)
    assert_rows(table.read(), [("a", 1), ("b", 100)])
    assert_rows(
        validator.metrics("silver").drop("layer"),
        [
            ("positive", "drop", 4, 2),
            ("named", "drop", 4, 1),
            ("modest", "monitor", 4, 2),
        ],
    )


def test_fail_rule_violation_leaves_table_unchanged(spark, payments, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(payments.filter("amount = 1"))
    validator = RuleValidator(payments, [Rule("known", "amount >= 0", "fail")])
    with pytest.raises(ExpectationFailed) as exc_info:
        table.replace(validator.rows, gate=validator.enforce)
    assert exc_info.value.failed_rows == {"known": 1}
    assert_rows(table.read(), [("a", 1)])


def test_rejected_rows_list_all_rejection_reasons(payments):
    assert_rows(
        get_rejected_rows(
            payments, [POSITIVE_AMOUNT_RULE, MAX_AMOUNT_RULE, NAME_NOT_NULL_RULE]
        ),
        [("c", 0, "positive"), (None, None, "positive,named")],
    )


def test_each_layer_validates_previous_layer_output(payments):
    metrics_df = layer_metrics(
        payments, {"silver": [POSITIVE_AMOUNT_RULE], "gold": [MAX_AMOUNT_RULE]}
    )
    assert_rows(
        metrics_df,
        [("silver", "positive", "drop", 4, 2), ("gold", "modest", "monitor", 2, 1)],
    )


def test_unknown_action_raises():
    with pytest.raises(ValueError, match="warn"):
        Rule("positive", "amount > 0", "warn")


def test_profile_columns(spark):
    data = [("a", "2026-01-01", -1), ("a", "2026-01-02", 7), (" a", None, 7), ("",), ()]
    assert_rows(
        profile_columns(
            frame(spark, "text string, time timestamp, number int, unused int", data)
        ),
        [
            ("text", 5, 1, 1, 1, None, None, 3),
            ("time", 5, 3, 0, 0, None, None, 2),
            ("number", 5, 2, 0, 0, -1, 7, 2),
            ("unused", 5, 5, 0, 0, None, None, 0),
        ],
    )


def test_unique_rule_rejects_all_but_greatest_row_per_key(large):
    data = [*[("hot", 1)] * 900, ("a", 1), ("a", 2), ("a", None), ("b", 0), (None, 1)]
    payments_df = frame(large, "name string, amount int", data)
    unique_rule = Unique("once", ["name"], "drop", prefer=["amount"])
    assert_rows(
        RuleValidator(payments_df, [unique_rule, POSITIVE_AMOUNT_RULE]).rows,
        [("hot", 1), ("a", 2)],
    )
    rejected_df = get_rejected_rows(
        payments_df, [unique_rule, POSITIVE_AMOUNT_RULE]
    ).filter("name = 'a'")
    assert_rows(rejected_df, [("a", 1, "once"), ("a", None, "once,positive")])
    metrics_df = layer_metrics(
        payments_df, {"silver": [POSITIVE_AMOUNT_RULE], "gold": [unique_rule]}
    )
    assert_rows(
        metrics_df.select("rule", "checked_rows", "failed_rows"),
        [("positive", 905, 2), ("once", 903, 901)],
    )
    get_unique_payments = expect_unique("once", ["name"], "drop", ["amount"])(
        lambda: payments_df
    )
    assert_rows(get_unique_payments(), [("hot", 1), ("a", 2), ("b", 0)])


@pytest.mark.parametrize("action", ["monitor", "fail"])
def test_non_dropping_unique_rule_does_not_shuffle_full_rows(large, action):
    data = [("a", 1), ("a", 1), ("a", 0), ("b", 2), (None, 3)]
    unique_rule = Unique("once", ["name"], action, prefer=["amount"])
    validator = RuleValidator(
        materialize(frame(large, "name string, amount int", data)),
        [unique_rule, POSITIVE_AMOUNT_RULE],
    )
    assert "Exchange" not in get_physical_plan(validator.rows)
    if action == "fail":
        with pytest.raises(ExpectationFailed, match="3 rows break once"):
            validator.enforce_keys()
    else:
        validator.enforce_keys()
        assert_rows(
            materialize(validator.rows), [("a", 1), ("a", 1), ("b", 2), (None, 3)]
        )
    assert (validator.checked_rows, validator.failed_rows) == (
        5,
        {unique_rule: 3, POSITIVE_AMOUNT_RULE: 1},
    )


@pytest.mark.parametrize(("words", "ranked"), [(2**20, 2000), (1, 3000)])
def test_only_duplicate_keys_are_ranked_and_saturated_bitmap_preserves_results(
    large, monkeypatch, words, ranked
):
    monkeypatch.setattr(dedup, "REPEAT_BITMAP_WORDS", words)
    expected = [(key, 2) for key in range(2000)]
    payments_df = frame(
        large,
        "key int, amount int",
        [*expected, *((key, 1) for key in range(1000)), (None, 1), (None, 2)],
    )
    flagged_df = dedup.flag_possible_duplicates(
        payments_df, ["key"], "flag", among=payments_df["key"].isNotNull()
    )
    assert flagged_df.filter("flag").count() == ranked
    assert_rows(
        RuleValidator(
            payments_df, [Unique("once", ["key"], "drop", prefer=["amount"])]
        ).rows,
        expected,
    )


@pytest.mark.parametrize(
    ("content", "totals", "repeated"),
    [
        (
            [
                ("a", 1),
                ("a", 1),
                ("a", 1),
                ("a", 2),
                ("a", None),
                ("a", None),
                (None, 1),
            ],
            (7, 2, 0.75),
            [("a", 1)],
        ),
        ([(None, 1), (None, 1)], (2, 0, 0.0), []),
        ([], (0, 0, 0.0), []),
    ],
)
def test_keys_with_nulls_count_as_rows_but_not_duplicates(
    large, content, totals, repeated
):
    key_counts = dedup.count_keys(
        materialize(frame(large, "name string, amount int", content)),
        ["name", "amount"],
    )
    assert (key_counts.rows, key_counts.distinct, key_counts.largest_share) == totals
    assert_rows(key_counts.repeated.select("name", "amount"), repeated)


def test_precomputed_key_counts_avoid_rescan_and_apply_only_to_same_key(large):
    payments_df = materialize(
        frame(
            large, "name string, amount int", [("a", 1), ("a", 2), ("b", 2), (None, 3)]
        )
    )
    key_counts = dedup.count_keys(payments_df, ["name"])

    def assert_validation_fails():
        with pytest.raises(ExpectationFailed, match="2 rows break once"):
            RuleValidator(
                payments_df, [Unique("once", ["name"], "fail")], key_counts
            ).enforce_keys()

    assert count_rows_read(large, assert_validation_fails) == 0
    with pytest.raises(ExpectationFailed, match="1 rows break once"):
        RuleValidator(
            payments_df, [Unique("once", ["amount"], "fail")], key_counts
        ).enforce_keys()
    amount_validator = RuleValidator(
        payments_df, [Unique("once", ["amount"], "drop", prefer=["name"])], key_counts
    )
    assert_rows(amount_validator.rows, [("a", 1), ("b", 2), (None, 3)])


@pytest.mark.parametrize(("copies", "sliced"), [(2, False), (500, True)])
def test_only_hot_keys_are_sampled_and_ranked_in_slices(large, copies, sliced):
    unique_rows = [(key, 0) for key in range(1, 2000)]
    payments_df = materialize(
        frame(
            large,
            "key int, amount int",
            [*unique_rows, *((0, amount) for amount in range(copies))],
        )
    )
    unique_rule = Unique("once", ["key"], "drop", prefer=["amount"])
    assert (
        count_rows_read(large, lambda: unique_rule.prepare(payments_df))
        > len(unique_rows) + copies
    ) == sliced
    valid_df = RuleValidator(payments_df, [unique_rule]).rows
    assert ("_slice" in get_physical_plan(valid_df)) == sliced
    assert_rows(valid_df, [*unique_rows, (0, copies - 1)])
