"""Change data feeds: a table's history as inserts, deletes, and update preimages and postimages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.dedup import greatest_per_key

# Change feed metadata columns and change types.
CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
COMMITTED_AT = "_commit_timestamp"
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"


def is_addition() -> Column:
    """Return whether a change adds a row (insert or postimage). The other change types remove one."""
    return F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)


def weight() -> Column:
    """Return a change's row count delta: 1 for an addition, -1 for a removal, otherwise 0."""
    return (
        F.when(is_addition(), 1)
        .when(F.col(CHANGE_TYPE).isin(DELETE, PREIMAGE), -1)
        .otherwise(0)
    )


def data_columns(feed_df: DataFrame) -> list[str]:
    """Return the column names, excluding change feed metadata."""
    return [
        name
        for name in feed_df.columns
        if name not in (CHANGE_TYPE, VERSION, COMMITTED_AT)
    ]


def changes_since(feed_df: DataFrame, starting_version: int) -> DataFrame:
    """Return the changes at or after ``starting_version``."""
    return feed_df.filter(F.col(VERSION) >= starting_version)


def diff(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the change feed that turns ``old_df`` into ``new_df``.

    Comparisons are null-safe, and duplicate keys resolve to their greatest row. The two sides are
    unioned and aggregated rather than joined, so duplicates are combined before the shuffle.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    before, after = F.col("_before"), F.col("_after")

    def to_row_images(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*value_cols).alias(name))

    def build_change(image: Column, change_type: Column) -> Column:
        return F.struct(image.alias("_image"), change_type.alias(CHANGE_TYPE))

    changes = F.array(
        build_change(before, F.when(after.isNull(), DELETE).otherwise(PREIMAGE)),
        build_change(after, F.when(before.isNull(), INSERT).otherwise(POSTIMAGE)),
    )
    return (
        to_row_images(old_df, "_before")
        .unionByName(to_row_images(new_df, "_after"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max(before).alias("_before"), F.max(after).alias("_after"))
        .filter(~before.eqNullSafe(after))
        .select(*keys, F.inline(changes))
        .filter(F.col("_image").isNotNull())
        .select(*keys, "_image.*", CHANGE_TYPE)
        .select(*new_df.columns, CHANGE_TYPE)
    )


def restore_snapshot(feed_df: DataFrame, version: int | None = None) -> DataFrame:
    """Rebuild the table as of ``version`` (default: latest) as distinct rows with a ``copies`` count.

    Row count deltas are summed rather than replayed, so no key or ordering is required.
    """
    changes_df = (
        feed_df if version is None else feed_df.filter(F.col(VERSION) <= version)
    )
    return (
        changes_df.groupBy(*data_columns(feed_df))
        .agg(F.sum(weight()).alias("copies"))
        .filter(F.col("copies") > 0)
    )


def last_entries(
    feed_df: DataFrame, keys: Sequence[str], order: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Return the latest change per key, by ``order`` and then version. On ties, additions outrank removals."""
    flagged_df = feed_df.withColumn("_adds", is_addition())
    return greatest_per_key(flagged_df, keys, [*order, VERSION, "_adds"], **aggs).drop(
        "_adds"
    )


def apply_feed(df: DataFrame, feed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes from any number of versions in one shuffle, returning one row per key."""
    changes_df = feed_df.unionByName(
        df.withColumn(CHANGE_TYPE, F.lit(INSERT)), allowMissingColumns=True
    )
    return last_entries(changes_df, keys).filter(is_addition()).select(*df.columns)


def column_changes(feed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per update and changed ``column_name``, classified as ``filled``, ``cleared`` or ``replaced``.

    An update is a version and non-null key with exactly one distinct preimage and one distinct postimage.
    """
    value_cols = [name for name in data_columns(feed_df) if name not in keys]
    row_image = F.struct(
        *[name for name in feed_df.columns if name not in (*keys, VERSION, CHANGE_TYPE)]
    )

    def get_unique_image(change_type: str) -> Column:
        images = F.when(F.col(CHANGE_TYPE) == change_type, row_image)
        return F.when(F.min(images) == F.max(images), F.min(images))

    def classify_change(name: str) -> Column:
        old = F.col("_before")[name]
        new = F.col("_after")[name]
        category = (
            F.when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("replaced")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.when(~old.eqNullSafe(new), category).alias("change"),
        )

    return (
        feed_df.dropna(subset=list(keys))
        .filter(F.col(CHANGE_TYPE).isin(PREIMAGE, POSTIMAGE))
        .groupBy(VERSION, *keys)
        .agg(
            get_unique_image(PREIMAGE).alias("_before"),
            get_unique_image(POSTIMAGE).alias("_after"),
        )
        .dropna(subset=["_before", "_after"])
        .select(VERSION, *keys, F.inline(F.array(*map(classify_change, value_cols))))
        .dropna(subset=["change"])
    )
