"""Window functions that stay parallel when partition keys are skewed.

``Window.partitionBy(key)`` sorts all of a key's rows in one task. A ``SplitWindow`` range-partitions each
hot key into slices by the window's sort order and evaluates the window within each slice. Each slice needs
only a single value from the other slices, which is aggregated separately and broadcast. Other keys are
not split, and without hot keys the plan is a regular window::

    window = SplitWindow.fit(events, ["session_id"], ["event_time", "event_id"])
    window.scan(events, next_type=first_after(F.col("event_type")), depth=sum_before(F.lit(1)))
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.operators.cuts import Cuts
from smeltery.operators.sizing import (
    SAMPLES_PER_SLICE,
    is_small,
    may_be_hot_key,
    sample_for_slicing,
)


class WindowScan(NamedTuple):
    """A window aggregate of ``value`` over the rows strictly before or after the current row.

    ``over`` evaluates it over a window of either the rows in a slice or the slices of a key.
    ``per_slice`` reduces a slice's values, given their sort keys, to one partial aggregate.
    ``combine`` merges the result from the row's own slice with the result from the other slices.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    per_slice: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_before(value: Column) -> WindowScan:
    """Build a scan for the last non-null value before the current row."""
    return WindowScan(
        value,
        lambda name, window: F.last(name, True).over(_preceding_frame(window)),
        F.max_by,
        F.coalesce,
    )


def first_before(value: Column) -> WindowScan:
    """Build a scan for the earliest non-null value before the current row."""
    return WindowScan(
        value,
        lambda name, window: F.first(name, True).over(_preceding_frame(window)),
        F.min_by,
        lambda own, others: F.coalesce(others, own),
    )


def first_after(value: Column) -> WindowScan:
    """Build a scan for the first non-null value after the current row."""
    return WindowScan(
        value,
        lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        F.min_by,
        F.coalesce,
    )


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum value before the current row."""
    return WindowScan(
        value,
        lambda name, window: F.max(name).over(_preceding_frame(window)),
        lambda name, _: F.max(name),
        F.greatest,
    )


def sum_before(value: Column) -> WindowScan:
    """Build a scan for the sum of the values before the current row, or 0 if there are none."""
    return WindowScan(
        value,
        lambda name, window: F.sum(name).over(_preceding_frame(window)),
        lambda name, _: F.sum(name),
        _null_safe_add,
    )


def sum_after(value: Column) -> WindowScan:
    """Build a scan for the sum of the values after the current row, or 0 if there are none."""

    def sum_following(name: str, window: WindowSpec) -> Column:
        # Subtract the running sum from the total, as Spark would recompute a following frame for every row.
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(full_frame) - F.coalesce(
            F.sum(name).over(_preceding_frame(window, 0)), F.lit(0)
        )

    return sum_before(value)._replace(over=sum_following)


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by ``keys`` (global if empty) and sorted by ``order``, nulls first.

    The order of rows that tie on ``order`` within a key is nondeterministic.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Cuts | None = None
    hot_hashes: Sequence[int] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_key_fraction: float = 1.0,
    ) -> SplitWindow:
        """Create a window with slice boundaries chosen from a sample of ``rows``.

        Boundaries do not affect results, so ``rows`` may be a cheaper DataFrame with a similar
        distribution, such as the table before cleaning. Sampling is skipped if ``max_key_fraction``,
        the largest fraction of rows held by one key, amounts to less than a slice.
        """
        unsplit_window = cls(keys, order)
        if not may_be_hot_key(rows.sparkSession, max_key_fraction) or is_small(rows):
            return unsplit_window
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        sample_df = sample_for_slicing(rows.select(*keys, *order)).withColumn(
            "_place", row_number
        )
        boundaries = Cuts.at(
            sample_df.filter(F.col("_place") % SAMPLES_PER_SLICE == 0).drop("_place")
        )
        if not boundaries:
            return unsplit_window
        hash_rows = (
            _build_boundaries_df(rows, boundaries)
            .select(F.xxhash64(unsplit_window._group()))
            .collect()
        )
        return cls(keys, order, boundaries, sorted({row[0] for row in hash_rows}))

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the ``_slice`` helper column, so that scans of the resulting DataFrame share one shuffle."""
        if "_slice" in rows.columns:
            return rows
        if not self.cuts:
            return rows.withColumn("_slice", F.lit(0))
        return self.cuts.with_rank(
            rows, "_slice", F.when(self._is_hot(), F.struct(*self.keys, *self.order))
        )

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Apply ``sliced`` and drop exact duplicates, reusing the shuffle that the scans require.

        If the duplicates of a single row fill a slice, deduplication uses a separate shuffle
        so that they are combined map-side first.
        """
        if self.cuts and self.cuts.has_repeats():
            return self.sliced(rows.distinct())
        return self.sliced(rows).repartition(*self._partitioning()).distinct()

    def scan(self, rows: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add a column for each named scan. All scans share one sort."""
        with_values_df = self.sliced(rows).withColumns(
            {_value_column_name(name): scan.value for name, scan in scans.items()}
        )
        window = Window.partitionBy(*self._partitioning()).orderBy(*self.order)
        scanned_df = with_values_df.withColumns(
            {
                name: scan.over(_value_column_name(name), window)
                for name, scan in scans.items()
            }
        )
        if self.cuts:
            # Safe to broadcast: at most two rows per boundary, and the boundary count is capped regardless of data size.
            other_slices_df = F.broadcast(
                self._from_other_slices(with_values_df, scans)
            )
            scanned_df = scanned_df.withColumn("_group", self._group()).join(
                other_slices_df, ["_group", "_slice"], "left"
            )
        result_cols = [
            scan.combine(
                F.col(name), F.col("_others")[name] if self.cuts else F.lit(None)
            ).alias(name)
            for name, scan in scans.items()
        ]
        return scanned_df.select(*rows.columns, *result_cols)

    def _from_other_slices(
        self, with_values_df: DataFrame, scans: Mapping[str, WindowScan]
    ) -> DataFrame:
        """For each slice adjacent to a boundary, evaluate the scans over the other slices of the same key."""
        has_value = {
            name: F.col(_value_column_name(name)).isNotNull() for name in scans
        }
        slice_aggs = [
            scan.per_slice(
                _value_column_name(name), F.when(has_value[name], F.struct(*self.order))
            ).alias(name)
            for name, scan in scans.items()
        ]
        cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
        cross_slice_results = F.struct(
            *[
                scan.over(name, cross_slice_window).alias(name)
                for name, scan in scans.items()
            ]
        )
        all_slices_df = _build_boundaries_df(with_values_df, self.cuts).select(
            self._group().alias("_group"),
            F.explode(F.array("_cut", F.col("_cut") + 1)).alias("_slice"),
        )
        return (
            with_values_df.filter(self._is_hot() & reduce(or_, has_value.values()))
            .select(
                self._group().alias("_group"),
                "_slice",
                *self.order,
                *map(_value_column_name, scans),
            )
            .unionByName(all_slices_df, allowMissingColumns=True)
            .groupBy("_group", "_slice")
            .agg(*slice_aggs)
            .select("_group", "_slice", cross_slice_results.alias("_others"))
        )

    def _partitioning(self) -> list[str]:
        return [*self.keys, "_slice"] if self.cuts or not self.keys else [*self.keys]

    def _group(self) -> Column:
        return F.struct(*self.keys) if self.keys else F.struct(F.lit(0).alias("all"))

    def _is_hot(self) -> Column:
        return F.xxhash64(self._group()).isin(*self.hot_hashes)


def _build_boundaries_df(df: DataFrame, boundaries: Cuts) -> DataFrame:
    """Return the boundaries as a DataFrame in the same session as ``df``, indexed from 0 in ``_cut``."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        F.posexplode(boundaries.as_array()).alias("_cut", "_point")
    ).select("_cut", "_point.*")


def _value_column_name(scan_name: str) -> str:
    return f"_value_of_{scan_name}"


def _preceding_frame(window: WindowSpec, end_offset: int = -1) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def _null_safe_add(own: Column, others: Column) -> Column:
    return F.coalesce(own, F.lit(0)) + F.coalesce(others, F.lit(0))
