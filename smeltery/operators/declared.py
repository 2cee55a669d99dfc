"""Rules declared on the function that defines a dataset, for streams and for sinks other than ``Table``::

    @expect_or_drop("valid_price", "price > 0")
    @expect("usual_quantity", "quantity < 100")
    def silver_sales():
        return spark.readStream.table("bronze.sales")

The rules become part of the returned plan. Their counts reach Spark's query
listeners as observed metrics, under the function's name. A ``fail`` rule stops the query at the
first row that breaks it, so whether earlier rows become visible is up to the sink.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.names import quoted
from smeltery.operators.expectations import (
    Action,
    Rule,
    Unique,
    prepare_for_validation,
    passes_drop_rules,
)

DatasetDefinition = Callable[..., DataFrame]


def expect(
    name: str, condition: str
) -> Callable[[DatasetDefinition], DatasetDefinition]:
    """Count the rows that break the condition, and keep them."""
    return _rule_decorator(Rule(name, condition, Action.MONITOR))


def expect_or_drop(
    name: str, condition: str
) -> Callable[[DatasetDefinition], DatasetDefinition]:
    """Count the rows that break the condition, and leave them out."""
    return _rule_decorator(Rule(name, condition, Action.DROP))


def expect_or_fail(
    name: str, condition: str
) -> Callable[[DatasetDefinition], DatasetDefinition]:
    """Fail the query if any row breaks the condition, even one that another rule drops."""
    return _rule_decorator(Rule(name, condition, Action.FAIL))


def expect_unique(
    name: str,
    keys: Sequence[str],
    action: Action = Action.MONITOR,
    prefer: Sequence[str] = (),
) -> Callable[[DatasetDefinition], DatasetDefinition]:
    """Declare a ``Unique`` rule. It compares rows with each other, so it takes a shuffle and cannot judge a stream."""
    return _rule_decorator(Unique(name, keys, action, prefer))


def with_rules(rows: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """The rows under ``rules``, observed as ``dataset``: ``checked_rows``, and the failed rows by rule name."""
    failures = [
        F.when(~rule.holds(), F.raise_error(f"a row of {dataset} breaks {rule.name}"))
        for rule in rules
        if rule.action is Action.FAIL
    ]
    counts = [F.count_if(~rule.holds()).alias(rule.name) for rule in rules]
    observed = prepare_for_validation(rows, rules).observe(
        dataset, F.count("*").alias("checked_rows"), *counts
    )
    return observed.filter(F.coalesce(*failures, passes_drop_rules(rules))).select(
        *map(quoted, rows.columns)
    )


def _rule_decorator(rule: Rule) -> Callable[[DatasetDefinition], DatasetDefinition]:
    """Stacked declarations are gathered on one wrapper, so that all of them judge the same rows."""

    def decorate(definition: DatasetDefinition) -> DatasetDefinition:
        unchecked, earlier_rules = getattr(definition, "_declared", (definition, ()))
        rules = (rule, *earlier_rules)

        @wraps(unchecked)
        def checked(*args, **kwargs) -> DataFrame:
            return with_rules(unchecked(*args, **kwargs), rules, unchecked.__name__)

        checked._declared = (unchecked, rules)
        return checked

    return decorate
