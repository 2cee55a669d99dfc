"""A persistent SCD Type 2 dimension table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import temporary_scratch
from smeltery.functions.times import to_micros
from smeltery.operators.scd import (
    StagedChanges,
    Scd2Spec,
    find_changed_keys,
    merge_type2,
    materialize_changes,
)
from smeltery.operators.sizing import materialize_if_needed, will_broadcast
from smeltery.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

_CLOSED_PARTITION = -1


class Dimension:
    """An SCD Type 2 table clustered by the current flag and the key. Every write is a single commit.

    Current rows are bucketed by key, and closed rows are stored in a separate partition. A merge
    rewrites only the buckets that contain changes and appends the rows it closes. The closed
    partition is append-only and is never rewritten by a merge.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, spec: Scd2Spec):
        self.table = PartitionedTable.by_key(spark, path, schema, spec.key)
        self.spec = spec
        self._bucket = self.table.partition
        self.table.partition = F.when(F.col("is_current"), self._bucket).otherwise(
            _CLOSED_PARTITION
        )

    def read(self) -> DataFrame:
        """Return all versions, or an empty DataFrame if the dimension does not exist yet."""
        return self.table.read()

    def current(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current versions, pruning the closed partition and buckets that no key in ``near`` maps to.

        Bucket pruning requires a Spark job, so it is skipped when the dimension is small enough to broadcast.
        """
        current_df = self.table.read(self.table.partitions() - {str(_CLOSED_PARTITION)})
        return (
            current_df
            if near is None or will_broadcast(current_df)
            else self.table.read(self._buckets_of(near))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite all versions, including closed ones."""
        self.table.replace(df)

    @temporary_scratch()
    def merge(
        self,
        staged_df: DataFrame,
        run_time: datetime,
        *,
        position: int | None = None,
        create_from_batch: bool = False,
        reopen: bool = True,
        close_missing: bool = False,
        whole_source: bool = False,
    ) -> None:
        """Apply ``merge_type2`` once per ``position``, which defaults to the run time.

        If the dimension does not exist, it is created empty, or from the staged rows if ``create_from_batch`` is set.

        Set ``whole_source`` if the batch is staged from all source records to date. Its keys then span every
        bucket but few of them change, so it is compared on the fly and only the changes are materialized.
        """
        position = to_micros(run_time) if position is None else position
        if self.table.reached(position):
            log.info(
                "%s already has the run at %s or a later one; nothing is merged",
                self.table.path,
                run_time,
            )
            return
        if close_missing or not whole_source or not self.table.partitions():
            staged_df = materialize_if_needed(staged_df)

        def apply_changes(current_df: DataFrame, changes: StagedChanges) -> DataFrame:
            return merge_type2(
                current_df,
                changes.rows,
                self.spec,
                run_time,
                reopen=reopen,
                close_missing=close_missing,
                numbered=self.read() if self.spec.surrogate_key else None,
                opens=changes.opens,
                like=changes.like,
            )

        initial_inserts = StagedChanges(staged_df, opens=F.lit(True))
        if not self.table.exists():
            self.table.create(
                apply_changes(self.read(), initial_inserts)
                if create_from_batch
                else None
            )
        if not self.table.partitions():
            self.table.append(
                apply_changes(self.read(), initial_inserts), position=position
            )
            return
        is_large = not will_broadcast(staged_df)
        current_df = self.current(
            None if close_missing or (whole_source and is_large) else staged_df
        )
        if not close_missing and (whole_source or is_large):
            # Usually few rows change. Isolating them may allow a broadcast join, avoiding a shuffle of the stored rows.
            changes = materialize_changes(current_df, staged_df, self.spec, reopen)
            changed_df = changes.rows
        else:
            changes = StagedChanges(staged_df)
            changed_df = find_changed_keys(
                current_df, staged_df, self.spec, close_missing
            )
        if buckets := self._buckets_of(changed_df):
            bucket_changes_df = changes.rows.filter(self._bucket.isin(sorted(buckets)))
            merged_df = apply_changes(
                self.table.read(buckets), changes._replace(rows=bucket_changes_df)
            )
            self.table.replace_partitions(buckets, merged_df, position=position)
        else:
            self.table.advance(position)

    def _buckets_of(self, keys_df: DataFrame) -> list[int]:
        return self.table.partitions_of(keys_df.withColumn("is_current", F.lit(True)))
