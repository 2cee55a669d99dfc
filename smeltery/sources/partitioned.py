"""Tables with partition-level copy-on-write merges.

A merge reads the affected partitions, computes their new contents with a join, and rewrites
them. Files in other partitions are neither read nor replaced, and the active files always
contain exactly the table's current rows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import DAY, time_bucket_index
from smeltery.operators.joins import null_safe_anti_join
from smeltery.operators.sizing import materialize_if_needed, shuffle_partitions
from smeltery.session import storage_settings
from smeltery.sources.table import Table

_BUCKET_PREFIX = "_bucket_of_"
# Each partition gets its own file anyway, so limit coalescing to write even small ones in parallel on all cores.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


class PartitionedTable(Table):
    """A table partitioned by the ``partition`` expression, with rows sorted by ``order``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        name: str,
        partition: Column,
        order: Sequence[str],
    ):
        super().__init__(spark, path, schema, partition_by=name)
        self.partition = partition
        self.order = order

    @classmethod
    def by_key(
        cls, spark: SparkSession, path: str, schema: str, *keys: str
    ) -> PartitionedTable:
        """Return a table hash-partitioned by ``keys``. The first write fixes the bucket count at one per core."""
        num_buckets = min(
            spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
        )
        table = Table(spark, path, schema)
        name = table.head().partition_by or f"{_BUCKET_PREFIX}{num_buckets}"
        if not name.startswith(_BUCKET_PREFIX):
            raise ValueError(
                f"the table at {path} is partitioned by {name}; copy its rows to a new path first"
            )
        key_hash = F.xxhash64(
            *[F.col(key).cast(table.schema[key].dataType) for key in keys]
        )
        return cls(
            spark,
            path,
            schema,
            name,
            F.pmod(key_hash, F.lit(int(name.removeprefix(_BUCKET_PREFIX)))),
            keys,
        )

    @classmethod
    def by_time(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        time_col: str,
        interval: timedelta = DAY,
    ) -> PartitionedTable:
        """Return a table partitioned by ``time_bucket_index`` (UTC day by default). ``time_col`` must not be null."""
        return cls(
            spark,
            path,
            schema,
            "_slot",
            time_bucket_index(time_col, interval),
            [time_col],
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values for the rows in ``df``."""
        return df.agg(F.collect_set(self.partition)).collect()[0][0]

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        position: int,
        deleted: Column | None = None,
    ) -> None:
        """Upsert ``changes`` by ``keys``, or delete where ``deleted`` is true. Keys must determine the partition."""
        if not self.reached(position):
            changes = materialize_if_needed(changes)
            upserts = (
                changes
                if deleted is None
                else changes.filter(~deleted.eqNullSafe(True))
            )
            self.exchange(changes.select(*keys), upserts, position)

    def exchange(
        self,
        deletes: DataFrame,
        inserts: DataFrame,
        position: int,
        within: Collection | None = None,
    ) -> None:
        """Delete rows matching ``deletes`` on its columns and add ``inserts`` in a single commit.

        Only the partitions of ``deletes``, or ``within`` if given, are scanned. ``inserts`` must also belong to them.
        """
        if self.reached(position):
            return
        partitions = self.partitions_of(deletes) if within is None else within
        if not partitions:
            self.advance(position)
            return
        retained_df = null_safe_anti_join(self.read(partitions), deletes)
        self.replace_partitions(
            partitions,
            retained_df.union(inserts.select(*retained_df.columns)),
            position=position,
        )

    def _write(
        self, df: DataFrame, version: int, partition_by: str | None
    ) -> list[str]:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = df.withColumn(partition_by, self.partition).hint(
            "rebalance", partition_by
        )
        with storage_settings(df.sparkSession, _PARALLEL_WRITE_CONF):
            return super()._write(
                rebalanced_df.sortWithinPartitions(partition_by, *self.order),
                version,
                partition_by,
            )
