"""Merge batches into slowly changing dimensions by overwriting (Type 1) or versioning (Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.functions.times import at
from smeltery.operators.joins import skew_join
from smeltery.operators.keys import assign_surrogate_keys
from smeltery.operators.sizing import materialize, may_be_hot_key


@dataclass(frozen=True)
class Scd2Spec:
    """Column names of an SCD Type 2 dimension, which also has ``row_hash`` and ``is_current``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null while
    the version is open.
    """

    key: str
    valid_from: str = "effective_from"
    valid_to: str = "end_date"
    surrogate_key: str | None = None

    def valid_at(self, timestamp: Column) -> Column:
        """Return whether a version was valid at ``timestamp``."""
        return (F.col(self.valid_from) <= timestamp) & (
            F.col(self.valid_to).isNull() | (F.col(self.valid_to) > timestamp)
        )


class StagedChanges(NamedTuple):
    """The staged ``rows`` to merge, with the ``opens`` and ``like`` arguments for ``merge_type2`` if known."""

    rows: DataFrame
    opens: Column | None = None
    like: DataFrame | None = None


def merge_type2(
    dimension_df: DataFrame,
    staged_df: DataFrame,
    spec: Scd2Spec,
    run_time: datetime,
    *,
    reopen: bool = True,
    close_missing: bool = False,
    numbered: DataFrame | None = None,
    opens: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch and return the rows that replace the dimension's current rows. Closed history is unaffected.

    ``staged_df`` must have one row per key, with a ``row_hash``. A current row with a different hash is
    closed at ``run_time``, and a staged row whose key has no current row is inserted as of that time.
    Null keys never match, so they are inserted on every run.

    With ``reopen``, a changed key gets its new version in the same run. Otherwise the merge behaves like
    a single SQL ``MERGE``: the old version is closed and the new one is inserted in the next run.
    ``close_missing`` also closes keys absent from ``staged_df``, for full snapshots. New surrogate keys
    start after the maximum in ``numbered``, which is required if ``dimension_df`` is only a subset.

    Callers that have already compared both sides can avoid extra scans of the dimension: ``opens`` is
    a predicate selecting the staged rows to insert, and ``like`` is sampled for hot keys instead.
    """
    current_df = dimension_df.filter("is_current")
    staged_hashes_df = staged_df.select(
        spec.key, F.col("row_hash").alias("_staged_hash")
    )
    should_close = F.coalesce(
        F.col("_staged_hash") != F.col("row_hash"), F.lit(close_missing)
    )
    updated_df = skew_join(
        current_df, staged_hashes_df, [spec.key], "left", like=like
    ).withColumns(
        {
            "is_current": ~should_close,
            spec.valid_to: F.when(should_close, at(run_time)).otherwise(
                F.col(spec.valid_to)
            ),
        }
    )

    if opens is None:
        join_keys = [spec.key, "row_hash"] if reopen else [spec.key]
        unmatched_df = staged_df.join(
            current_df.select(*join_keys).distinct(), join_keys, "left_anti"
        )
    else:
        unmatched_df = staged_df.filter(opens)
    inserts_df = unmatched_df.withColumns(
        {
            "is_current": F.lit(True),
            spec.valid_from: at(run_time),
            spec.valid_to: F.lit(None).cast("timestamp"),
        }
    )
    if spec.surrogate_key:
        numbered = dimension_df if numbered is None else numbered
        inserts_df = assign_surrogate_keys(
            inserts_df, [spec.key], spec.surrogate_key, numbered, among=staged_df
        )
    return updated_df.select(*dimension_df.columns).unionByName(
        inserts_df.select(*dimension_df.columns)
    )


def find_changed_keys(
    current_df: DataFrame,
    staged_df: DataFrame,
    spec: Scd2Spec,
    close_missing: bool = False,
    found: Observation | None = None,
) -> DataFrame:
    """Return the keys for which ``merge_type2`` may close or insert a row, with their staged values and ``_current_rows``.

    Only keys and hashes are read from ``current_df``. A staged key with multiple current rows, as in a
    corrupt dimension, is always returned for the merge to resolve. ``found`` records whether such a key
    exists (``doubled``) and the largest fraction of current rows held by one key (``largest_share``).
    """
    current_count = F.col("_current_rows")
    existing_df = current_df.groupBy(spec.key).agg(
        F.count("*").alias("_current_rows"), F.min("row_hash").alias("_stored_hash")
    )
    # Both sides have one row per key, so there is no skew. A batch just grouped by its key is not shuffled again.
    joined_df = staged_df.withColumn("_staged", F.lit(True)).join(
        existing_df, spec.key, "full"
    )
    if found is not None:
        joined_df = joined_df.observe(
            found,
            (F.count_if(F.col("_staged") & (current_count > 1)) > 0).alias("doubled"),
            F.coalesce(
                F.try_divide(F.max(current_count), F.sum(current_count)), F.lit(0.0)
            ).alias("largest_share"),
        )
    needs_merge = ~current_count.eqNullSafe(1) | (
        F.col("row_hash") != F.col("_stored_hash")
    )
    return joined_df.filter(
        F.when(F.col("_staged"), needs_merge).otherwise(close_missing)
    ).drop("_staged", "_stored_hash")


def materialize_changes(
    current_df: DataFrame, staged_df: DataFrame, spec: Scd2Spec, reopen: bool = True
) -> StagedChanges:
    """Materialize the staged rows returned by ``find_changed_keys``, reading each input once."""
    observation = Observation()
    changes_df = materialize(
        find_changed_keys(current_df, staged_df, spec, found=observation)
    )
    if reopen:
        insert_condition = None if observation.get["doubled"] else F.lit(True)
    else:
        insert_condition = F.col("_current_rows").isNull()
    # Use an empty DataFrame to skip sampling when no key can be hot.
    sample_source_df = (
        None
        if may_be_hot_key(changes_df.sparkSession, observation.get["largest_share"])
        else changes_df.limit(0)
    )
    return StagedChanges(changes_df, insert_condition, sample_source_df)


def preview_merge(
    dimension_df: DataFrame, staged_df: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Return the staged ``row_hash``, ``stored_hash`` and expected merge ``status`` for each non-null key."""
    latest_current = F.max(
        F.when(F.col("is_current"), F.struct(spec.valid_from, "row_hash"))
    )
    existing_df = dimension_df.groupBy(spec.key).agg(
        latest_current["row_hash"].alias("stored_hash"), F.lit(True).alias("_known")
    )
    status = (
        F.when(F.col("row_hash").isNull(), "missing")
        .when(F.col("_known").isNull(), "new")
        .when(F.col("stored_hash").isNull(), "reopened")
        .when(F.col("stored_hash") == F.col("row_hash"), "unchanged")
        .otherwise("changed")
    )
    return (
        staged_df.select(spec.key, "row_hash")
        .join(existing_df, spec.key, "full")
        .filter(
            F.col(spec.key).isNotNull()
            & F.coalesce("row_hash", "stored_hash").isNotNull()
        )
        .select(spec.key, "row_hash", "stored_hash", status.alias("status"))
    )


def get_new_or_changed_rows(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows that a Type 1 upsert must write, adding the columns found only in ``existing_df``.

    Both inputs must have one row per key. Values are compared with null-safe equality.
    """
    values = F.struct(*[name for name in batch_df.columns if name not in keys])
    metadata_cols = [
        name for name in existing_df.columns if name not in batch_df.columns
    ]
    lookup_df = existing_df.select(*keys, values.alias("_stored"), *metadata_cols)
    return (
        batch_df.join(lookup_df, list(keys), "left")
        .filter(~values.eqNullSafe(F.col("_stored")))
        .drop("_stored")
    )


def overwrite_attribute(
    dimension_df: DataFrame, corrections_df: DataFrame, key: str, attribute: str
) -> DataFrame:
    """Overwrite an untracked attribute in every version of a key, and flag changed rows as ``corrected``.

    ``corrections_df`` must have one row per key. Null corrections are ignored.
    """
    joined_df = skew_join(
        dimension_df,
        corrections_df.select(key, F.col(attribute).alias("_right")),
        [key],
        "left",
    )
    new_value = F.coalesce("_right", attribute)
    updated_df = joined_df.withColumns(
        {attribute: new_value, "corrected": ~new_value.eqNullSafe(F.col(attribute))}
    )
    return updated_df.select(*dimension_df.columns, "corrected")
