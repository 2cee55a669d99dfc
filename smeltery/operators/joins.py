"""Joins that handle heavily skewed join keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.names import quoted
from smeltery.functions.times import MICROSECOND
from smeltery.operators.sizing import (
    SAMPLES_PER_SLICE,
    is_small,
    materialize_if_needed,
    sample_for_slicing,
    parquet_row_index,
    will_broadcast,
)
from smeltery.operators.windows import SplitWindow, first_after, last_before

_LEFT_PRESERVING = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join on ``join_keys``, salting the hot keys of ``left_df`` unless Spark will broadcast ``right_df``.

    A hot key's left rows are distributed over a number of tasks proportional to its size, and only
    that key's right rows are replicated to each task. A null key can also be hot. ``like`` is a cheaper
    DataFrame with the same key distribution, to sample instead of ``left_df``.

    The salt is a hash of the ``spread_by`` columns, defaulting to the Parquet row index if available,
    or else all non-map columns. This keeps task retries deterministic and preserves predicate pushdown.
    Rows with identical hash inputs get the same salt and rely on Spark's own skew join handling.
    """
    if how not in _LEFT_PRESERVING:
        raise ValueError(
            f"salting would repeat the unmatched right rows of a {how} join"
        )
    sample_source_df = left_df if like is None else like
    hot_hashes = (
        {}
        if will_broadcast(right_df) or is_small(sample_source_df)
        else _hot_hashes_by_salt_count(sample_source_df, join_keys)
    )
    if not hot_hashes:
        return left_df.join(right_df, list(join_keys), how)

    key_hash = F.xxhash64(
        *[F.col(key).try_cast(left_df.schema[key].dataType) for key in join_keys]
    )
    row_hash = F.xxhash64(*(spread_by or _default_salt_columns(left_df)))

    def when_hot_key(value_fn: Callable[[int], Column | int]) -> Column:
        return F.coalesce(
            *[
                F.when(key_hash.isin(hashes), value_fn(salt_count))
                for salt_count, hashes in hot_hashes.items()
            ],
            F.lit(0),
        )

    salted_df = left_df.withColumn(
        "_salt",
        when_hot_key(
            lambda salt_count: F.pmod(row_hash, F.lit(salt_count)).cast("int")
        ),
    )
    replicated_df = right_df.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), when_hot_key(lambda salt_count: salt_count - 1))
        ),
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def null_safe_anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the left rows with no match in ``right_df``, using null-safe equality on all its columns."""
    join_key = F.struct(*right_df.columns)
    right_keys_df = right_df.select(join_key.alias("_compared")).distinct()
    return skew_join(
        left_df.withColumn("_compared", join_key),
        right_keys_df,
        ["_compared"],
        "left_anti",
    ).drop("_compared")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    forward: bool = False,
    strict: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Join each left row to the nearest right row in time with the same key, or to nulls if there is none.

    The match is the latest right row at or before the left row, or with ``forward`` the earliest at or
    after it. ``strict`` excludes equal timestamps, and ``within`` sets the maximum time difference. Null
    keys and timestamps never match. Right rows with the same key and timestamp must be exact duplicates.

    Both sides are unioned and sorted by time, which avoids a many-to-many join on hot keys.
    """
    left_df, right_df = materialize_if_needed(left_df), materialize_if_needed(right_df)
    value_cols = [name for name in right_df.columns if name not in join_keys]
    right_sorts_first = forward == strict
    timeline_df = left_df.withColumns(
        # The partition ID allows even exact duplicates to be split across slices.
        {
            "_time": F.col(left_time_col),
            "_turn": (F.spark_partition_id() + 1) * (1 if right_sorts_first else -1),
        }
    ).unionByName(
        right_df.dropna(subset=[*join_keys, right_time_col]).select(
            *join_keys,
            F.col(right_time_col).alias("_time"),
            F.lit(0).alias("_turn"),
            F.struct(*value_cols).alias("_record"),
        ),
        allowMissingColumns=True,
    )
    window = SplitWindow.fit(timeline_df, join_keys, ["_time", "_turn"])
    find_nearest = first_after if forward else last_before
    matched_df = window.scan(timeline_df, _match=find_nearest(F.col("_record"))).filter(
        F.col("_record").isNull()
    )
    in_tolerance = _within_tolerance(
        F.col(left_time_col), F.col("_match")[right_time_col], within
    )
    return matched_df.select(
        *left_df.columns,
        *[
            F.when(in_tolerance, F.col("_match")[name]).alias(name)
            for name in value_cols
        ],
    )


def _within_tolerance(
    left_time: Column, right_time: Column, within: timedelta | None
) -> Column:
    if within is None:
        return left_time.isNotNull()
    return (
        F.abs(F.unix_micros(right_time) - F.unix_micros(left_time))
        <= within // MICROSECOND
    )


def _default_salt_columns(df: DataFrame) -> list[Column | str]:
    row_index = parquet_row_index(df)
    return (
        [quoted(name) for name, data_type in df.dtypes if "map<" not in data_type]
        if row_index is None
        else [row_index]
    )


def _hot_hashes_by_salt_count(
    df: DataFrame, join_keys: Sequence[str]
) -> dict[int, list[int]]:
    """Group hot key hashes (at most one per slice) by salt count: the next power of two above the key's slice count."""
    key_counts_df = (
        sample_for_slicing(df.select(*join_keys))
        .groupBy(F.xxhash64(*join_keys))
        .count()
    )
    hot_hashes = defaultdict(list)
    for key_hash, count in key_counts_df.filter(
        F.col("count") >= SAMPLES_PER_SLICE
    ).collect():
        hot_hashes[1 << (count // SAMPLES_PER_SLICE).bit_length()].append(key_hash)
    return hot_hashes
