"""Change feeds and SCD tables derived from versioned full snapshots of a customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.files import create_temp_folder, temporary_scratch
from smeltery.operators.changefeed import (
    CHANGE_TYPE,
    DELETE,
    POSTIMAGE,
    PREIMAGE,
    VERSION,
    is_addition,
    apply_feed,
    diff,
    changes_since,
)
from smeltery.operators.dedup import greatest_per_key
from smeltery.operators.scd import get_new_or_changed_rows
from smeltery.operators.sizing import materialize
from smeltery.sources.datasets import load
from smeltery.sources.partitioned import PartitionedTable
from smeltery.sources.table import Table

CUSTOMER_SCHEMA = "id bigint, name string, city string"


def list_table_versions(snapshots: DataFrame) -> list[int]:
    """Return the distinct snapshot versions, oldest first."""
    return sorted(
        row[0] for row in snapshots.select("table_version").distinct().collect()
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep one row per version and non-null id, choosing the greatest by name and city."""
    return greatest_per_key(
        snapshots.dropna(subset=["id"]), ["table_version", "id"], ["name", "city"]
    )


def diff_snapshots(snapshots: DataFrame, versions: list[int]) -> DataFrame:
    """Compute the change feed across ``versions`` in a single shuffle, starting from an empty table."""
    new_df = snapshots.dropna(subset=["id"]).withColumnRenamed("table_version", VERSION)
    version_array = F.lit(versions).cast("array<bigint>")
    next_version = F.get(
        version_array, F.array_position(version_array, F.col(VERSION)).cast("int")
    )
    old_df = new_df.withColumn(VERSION, next_version).dropna(subset=[VERSION])
    return diff(old_df, new_df, ["id", VERSION])


def change_feed_table(spark: SparkSession, target: str) -> Table:
    """Return the change feed table, partitioned by version so incremental reads can prune older files."""
    return Table(
        spark,
        target,
        f"{CUSTOMER_SCHEMA}, {CHANGE_TYPE} string, {VERSION} bigint",
        partition_by=VERSION,
    )


def record_changes(snapshots: DataFrame, target: str) -> None:
    """Append the changes for every version not yet recorded in the change feed table."""
    feed_table = change_feed_table(snapshots.sparkSession, target)
    last_version = feed_table.head().position
    if last_version is not None:
        snapshots = snapshots.filter(F.col("table_version") >= last_version)
    versions = list_table_versions(snapshots)
    new_versions = [version for version in versions if version != last_version]
    if not new_versions:
        return
    if last_version is not None and last_version not in versions:
        raise ValueError(
            f"the snapshot of version {last_version} is needed to compare version {new_versions[0]} with"
        )
    feed_table.append(
        changes_since(diff_snapshots(snapshots, versions), new_versions[0]),
        position=new_versions[-1],
    )


def build_history_from_feed(feed_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history by table version. Each added row is valid until the next change to its id.

    An id has at most one change per version, so window partitions stay small regardless of table size.
    """
    next_change = F.lead(F.struct(VERSION, CHANGE_TYPE)).over(
        Window.partitionBy("id").orderBy(VERSION)
    )
    next_change_type = F.col("closer")[CHANGE_TYPE]
    return (
        feed_df.filter(F.col(CHANGE_TYPE) != PREIMAGE)
        .withColumn("closer", next_change)
        .filter(is_addition())
        .select(
            "id",
            "name",
            "city",
            F.col(VERSION).alias("from_version"),
            F.col("closer")[VERSION].alias("to_version"),
            next_change_type.isNull().alias("is_current"),
            F.when(next_change_type == POSTIMAGE, "update")
            .when(next_change_type == DELETE, "delete")
            .alias("closed_by"),
        )
    )


def type1_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the SCD Type 1 table, which holds each customer's latest values without history."""
    return PartitionedTable.by_key(
        spark,
        target,
        f"{CUSTOMER_SCHEMA}, first_version bigint, changed_version bigint",
        "id",
    )


@temporary_scratch()
def upsert_snapshot(snapshots: DataFrame, target: str, version: int) -> None:
    """Upsert the new and changed customers from one snapshot version. Rows are never deleted."""
    table = type1_table(snapshots.sparkSession, target)
    batch_df = deduplicate_snapshots(
        snapshots.filter(F.col("table_version") == version)
    ).drop("table_version")
    version_cols = {
        "first_version": F.coalesce("first_version", F.lit(version)),
        "changed_version": F.lit(version),
    }
    changes_df = get_new_or_changed_rows(
        batch_df, table.read(table.partitions_of(batch_df)), ["id"]
    )
    table.merge(materialize(changes_df.withColumns(version_cols)), ["id"], version)


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inserts, updates and deletes between snapshots to a change feed and read it from version 0."""
    target = create_temp_folder(spark, "customer-feed")
    record_changes(load(spark, data_dir, "customer_snapshots"), target)
    return changes_since(change_feed_table(spark, target).read(), 0)


def customer_feed_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replica by applying the stored change feed, including deletes, to the oldest snapshot."""
    target = create_temp_folder(spark, "customer-feed")
    snapshots = load(spark, data_dir, "customer_snapshots")
    record_changes(snapshots, target)
    base_version = min(list_table_versions(snapshots), default=0)
    replica_df = deduplicate_snapshots(
        snapshots.filter(F.col("table_version") == base_version)
    ).drop("table_version")
    return apply_feed(
        replica_df,
        changes_since(change_feed_table(spark, target).read(), base_version + 1),
        ["id"],
    )


def customer_history_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history, closing customers missing from a snapshot and reopening those that reappear."""
    snapshots = load(spark, data_dir, "customer_snapshots")
    return build_history_from_feed(
        diff_snapshots(snapshots, list_table_versions(snapshots))
    )


def customer_type1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each snapshot in order and return the SCD Type 1 table with each row's first and last-changed version."""
    target = create_temp_folder(spark, "customer-type1")
    snapshots = load(spark, data_dir, "customer_snapshots")
    for version in list_table_versions(snapshots):
        upsert_snapshot(snapshots, target, version)
    return type1_table(spark, target).read()
