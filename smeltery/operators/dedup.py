"""Deduplication by key and duplicate key reporting.

Rows are selected with an aggregate rather than a window rank. Partial aggregation shuffles at most
one row per key from each input partition, so skewed keys cost no more than any others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize, materialize_if_needed

REPEAT_BITMAP_WORDS = 2**20


class KeyCounts(NamedTuple):
    """Key statistics for a DataFrame: total ``rows`` and the number of ``distinct`` non-null values of ``keys``.

    ``count_keys`` also sets ``repeated`` (the duplicate keys) and ``largest_share`` (the most frequent
    key's fraction of the rows with a non-null key).
    """

    keys: Sequence[str]
    rows: int
    distinct: int
    repeated: DataFrame | None = None
    largest_share: float = 1.0


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Keep the greatest row per key by ``order``. Null is a valid key, and null values sort lowest.

    The remaining columns break ties, so the result is deterministic. ``aggs`` are additional
    aggregates computed over all rows for each key.
    """
    return _deduplicate_by_key(F.max, rows, keys, order, aggs)


def least_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Like ``greatest_per_key``, but keep the smallest row per key."""
    return _deduplicate_by_key(F.min, rows, keys, order, aggs)


def find_key_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report each duplicate non-null key with its ``copies``, distinct ``variants`` and ``differing_columns``.

    Keys are counted first, so full rows are shuffled only for the duplicates.
    """
    duplicate_keys_df = materialize_if_needed(
        rows.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    value_cols = [name for name in rows.columns if name not in keys]
    variant_count = F.count("*")

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(
            1, variant_count - 1
        )

    return (
        skew_join(rows, duplicate_keys_df, keys, "left_semi")
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("copies"),
            variant_count.alias("variants"),
            F.concat_ws(
                ",", *[F.when(has_conflict(name), name) for name in value_cols]
            ).alias("differing_columns"),
        )
    )


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return reduce(and_, map(F.isnotnull, keys), F.lit(True))


def count_keys(rows: DataFrame, keys: Sequence[str]) -> KeyCounts:
    """Compute key statistics in one pass, reading only the key columns and materializing only duplicate keys."""
    non_null_key_count = F.when(has_non_null_key(keys), F.col("_copies"))
    observation = Observation()
    # Observe after the shuffle, in the write stage, where Spark counts a retried task only once.
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_copies"))
    observed_df = counts_df.observe(
        observation,
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
        F.count(non_null_key_count).alias("distinct"),
        F.coalesce(
            F.try_divide(F.max(non_null_key_count), F.sum(non_null_key_count)),
            F.lit(0.0),
        ).alias("largest_share"),
    )
    duplicate_keys_df = materialize(observed_df.filter(non_null_key_count > 1))
    return KeyCounts(keys, repeated=duplicate_keys_df, **observation.get)


def flag_possible_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    among: Column,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Flag duplicate keys in the rows matching ``among``, with possible false positives but no false negatives.

    Finding duplicate keys shuffles only the key columns, and is skipped if ``repeated`` is provided. The duplicates
    are hashed into a size-bounded broadcast bitmap. Each million of them adds about 1.5% to the false positive rate.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(F.shiftright(key_hash, 6), F.lit(REPEAT_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    if repeated is None:
        repeated = count_keys(rows.filter(among), keys).repeated
    bitmap_df = repeated.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.withColumn("_word", word_idx).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_candidate = among & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return joined_df.withColumn(name, is_candidate.eqNullSafe(True)).drop(
        "_word", "_bits"
    )


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    sort_cols = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*sort_cols)).alias("_row"), *agg_exprs
    )
    columns = [
        name if name in keys else F.col("_row")[name].alias(name)
        for name in rows.columns
    ]
    return deduplicated_df.select(*columns, *aggs)
