"""Data quality rules: named SQL conditions and uniqueness constraints.

A row violates a rule when the condition is false or null. All of a table's rules are evaluated before
any row is dropped, so one row can count as a failure for several rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.functions.names import quoted
from smeltery.operators.dedup import (
    KeyCounts,
    count_keys,
    flag_possible_duplicates,
    has_non_null_key,
)
from smeltery.operators.sizing import materialize_if_needed
from smeltery.operators.windows import SplitWindow, first_after


class Action(str, Enum):
    """How to handle a rule violation: only count it, drop the row, or fail the run."""

    MONITOR = "monitor"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` that every row should satisfy, and the ``action`` to take on a violation."""

    name: str
    condition: str
    action: Action = Action.MONITOR

    def __post_init__(self) -> None:
        object.__setattr__(self, "action", Action(self.action))

    def holds(self) -> Column:
        """Return the condition as a boolean column, treating null as false."""
        return F.expr(self.condition).eqNullSafe(True)

    def prepare(
        self,
        rows: DataFrame,
        among: Column | None = None,
        counts: KeyCounts | None = None,
    ) -> DataFrame:
        """Add helper columns for ``holds``, comparing only rows matching ``among`` if given. No-op for row-level rules."""
        return rows


class Unique(Rule):
    """A uniqueness constraint on ``keys``. Only the greatest row per key by ``prefer`` passes, and null keys fail."""

    def __init__(
        self,
        name: str,
        keys: Sequence[str],
        action: Action = Action.MONITOR,
        prefer: Sequence[str] = (),
    ):
        super().__init__(name, quoted(f"_meets_{name}"), action)
        self.keys, self.prefer = keys, prefer

    def prepare(
        self,
        rows: DataFrame,
        among: Column | None = None,
        counts: KeyCounts | None = None,
    ) -> DataFrame:
        """Add the rule's pass/fail column, shuffling and ranking only the possible duplicates."""
        is_eligible = self._has_key() if among is None else self._has_key() & among
        rows = materialize_if_needed(rows)
        if not self._is_counted_in(counts) or counts.repeated is None:
            counts = count_keys(rows.filter(is_eligible), self.keys)
        # Use the partition ID as a tiebreaker so that even exact duplicates can be split across window slices.
        tagged_df = rows.withColumn("_copy", F.spark_partition_id())
        window = SplitWindow.fit(
            tagged_df.filter(is_eligible),
            self.keys,
            [*self.prefer, "_copy"],
            counts.largest_share,
        )
        flagged_df = flag_possible_duplicates(
            tagged_df,
            self.keys,
            "_contested",
            among=is_eligible,
            repeated=counts.repeated,
        )
        ranked_df = window.scan(
            flagged_df.filter("_contested"),
            _beaten=first_after(F.when(is_eligible, True)),
        )
        combined_df = flagged_df.filter("NOT _contested").unionByName(
            ranked_df, allowMissingColumns=True
        )
        is_valid = is_eligible & F.isnull("_beaten")
        return combined_df.withColumn(f"_meets_{self.name}", is_valid).drop(
            "_copy", "_contested", "_beaten"
        )

    def passing_rows(self, rows: DataFrame, counts: KeyCounts | None = None) -> int:
        """Count the passing rows. Exactly one passes per non-null key, so only the key columns are read."""
        if self._is_counted_in(counts):
            return counts.distinct
        return rows.filter(self._has_key()).select(*self.keys).distinct().count()

    def _has_key(self) -> Column:
        return has_non_null_key(self.keys)

    def _is_counted_in(self, counts: KeyCounts | None) -> bool:
        return counts is not None and set(counts.keys) == set(self.keys)


class ExpectationFailed(Exception):
    """Raised when rows violate a ``fail`` rule."""

    def __init__(self, failed_rows: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{count} rows break {name}" for name, count in failed_rows.items()
            )
        )
        self.failed_rows = dict(failed_rows)


class RuleValidator:
    """Validates rows and collects rule metrics in the same pass that writes them to a table.

    Write ``rows``, then call ``enforce`` before committing::

        validator = RuleValidator(sales, rules)
        table.replace(validator.rows, gate=validator.enforce)

    A ``Unique`` rule that does not drop rows needs only a failure count, which is computed up front from its keys.
    If key statistics already exist for exactly these rows, pass them as ``counts`` to avoid recomputing them.
    """

    def __init__(
        self, rows: DataFrame, rules: Sequence[Rule], counts: KeyCounts | None = None
    ):
        self.rules = rules
        self._key_counts = counts
        self._observation = Observation()
        self._unwritten_counts: dict[str, int] = {}
        key_rules = [
            rule
            for rule in rules
            if isinstance(rule, Unique) and rule.action is not Action.DROP
        ]
        self._offer = materialize_if_needed(rows) if key_rules else rows
        self._passing = {
            rule: rule.passing_rows(self._offer, counts) for rule in key_rules
        }
        failure_counts = [
            self._failures(rule).alias(f"failed_{i}") for i, rule in enumerate(rules)
        ]
        prepared_df = prepare_for_validation(
            self._offer,
            [rule for rule in rules if rule not in key_rules],
            counts=counts,
        )
        observed_df = prepared_df.observe(
            self._observation, F.count("*").alias("checked"), *failure_counts
        )
        self.rows = observed_df.filter(passes_drop_rules(rules)).select(
            *map(quoted, rows.columns)
        )

    @property
    def checked_rows(self) -> int:
        """The number of rows validated. Like the other counts, this blocks until ``rows`` has been written."""
        return self._counts()["checked"]

    @property
    def failed_rows(self) -> dict[Rule, int]:
        counts = self._counts()
        return {rule: counts[f"failed_{i}"] for i, rule in enumerate(self.rules)}

    def enforce(self) -> None:
        """Raise ``ExpectationFailed`` if any row violated a ``fail`` rule."""
        failures = {
            rule.name: count
            for rule, count in self.failed_rows.items()
            if count and rule.action is Action.FAIL
        }
        if failures:
            raise ExpectationFailed(failures)

    def enforce_keys(self) -> None:
        """Fail fast: if the key counts show that ``enforce`` will raise, collect all metrics and raise before writing."""
        passing_counts = [
            count for rule, count in self._passing.items() if rule.action is Action.FAIL
        ]
        if not passing_counts:
            return
        input_count = self._key_counts.rows if self._key_counts else self._offer.count()
        if min(passing_counts) < input_count:
            self._count_unwritten(input_count)
            self.enforce()

    def metrics(self, layer: str) -> DataFrame:
        """Return the validation counts with the same schema as ``layer_metrics``."""
        checked_count = F.lit(self.checked_rows)
        structs = [
            _metric_struct(layer, rule, checked_count, F.lit(count))
            for rule, count in self.failed_rows.items()
        ]
        return self.rows.sparkSession.range(1, numPartitions=1).select(
            F.inline(_metrics_array(structs))
        )

    def _counts(self) -> dict[str, int]:
        return self._unwritten_counts or self._observation.get

    def _count_unwritten(self, input_count: int) -> None:
        """Collect metrics without writing output. Scan the rows only if a rule cannot be counted from its keys."""
        if all(rule in self._passing for rule in self.rules):
            failure_counts = {
                f"failed_{i}": input_count - self._passing[rule]
                for i, rule in enumerate(self.rules)
            }
            self._unwritten_counts = {"checked": input_count, **failure_counts}
        else:
            self.rows.write.save(format="noop", mode="overwrite")

    def _failures(self, rule: Rule) -> Column:
        return (
            F.count("*") - self._passing[rule]
            if rule in self._passing
            else F.count_if(~rule.holds())
        )


def prepare_for_validation(
    rows: DataFrame,
    rules: Sequence[Rule],
    among: Column | None = None,
    counts: KeyCounts | None = None,
) -> DataFrame:
    """Add the helper columns that the column functions below need to evaluate ``rules``."""
    return reduce(lambda df, rule: rule.prepare(df, among, counts), rules, rows)


def passes_all_rules(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes all rules, regardless of their actions."""
    return reduce(and_, [rule.holds() for rule in rules], F.lit(True))


def passes_drop_rules(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every ``drop`` rule."""
    return passes_all_rules([rule for rule in rules if rule.action is Action.DROP])


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that a row violates, in the order given."""
    return F.array_compact(
        F.array(*[F.when(~rule.holds(), rule.name) for rule in rules])
    )


def get_rejected_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows rejected by ``drop`` rules, with all rejection reasons in ``failed_rules``."""
    reasons = broken_rules([rule for rule in rules if rule.action is Action.DROP])
    rejected_df = prepare_for_validation(rows, rules).filter(~passes_drop_rules(rules))
    return rejected_df.select(
        *map(quoted, rows.columns), F.array_join(reasons, ",").alias("failed_rules")
    )


def layer_metrics(
    rows: DataFrame, layers: Mapping[str, Sequence[Rule]], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``layer``, ``rule``, ``action``, ``checked_rows`` and ``failed_rows`` for each ``by`` group and rule.

    Each layer validates only the rows not dropped by earlier layers. All layers are computed in a single pass.
    """
    structs = []
    is_retained = F.lit(True)
    for layer, rules in layers.items():
        rows = prepare_for_validation(rows, rules, is_retained)
        structs += [
            _metric_struct(
                layer,
                rule,
                F.count_if(is_retained),
                F.count_if(is_retained & ~rule.holds()),
            )
            for rule in rules
        ]
        is_retained &= passes_drop_rules(rules)
    return (
        rows.groupBy(*by)
        .agg(_metrics_array(structs).alias("_lines"))
        .select(*by, F.inline("_lines"))
    )


def _metric_struct(
    layer: str, rule: Rule, checked_count: Column, failed_count: Column
) -> Column:
    return F.struct(
        F.lit(layer),
        F.lit(rule.name),
        F.lit(rule.action.value),
        checked_count,
        failed_count,
    )


def _metrics_array(structs: Sequence[Column]) -> Column:
    schema = "layer: string, rule: string, action: string, checked_rows: bigint, failed_rows: bigint"
    return F.array(*structs).cast(f"array<struct<{schema}>>")
