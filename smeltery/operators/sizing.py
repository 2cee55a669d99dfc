"""Estimate DataFrame sizes for query planning, and materialize DataFrames that are read more than once.

Work is measured in slices, each a quarter of a shuffle partition's target size. A key with more
rows than a slice is hot. Hot keys are detected from a sample whose size is bounded by the session's
shuffle partition count. Sampling only affects partitioning, never results.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession

from smeltery.files import create_temp_folder
from smeltery.functions.names import quoted
from smeltery.session import STORAGE_SETTINGS, storage_settings

SLICES_PER_PARTITION = 4
SMALL_SLICE_COUNT = 1000
MAX_SLICES = 50_000
MIN_ROWS_PER_SLICE = 50_000
SAMPLES_PER_SLICE = 25
BYTES_PER_PARTITION = 32 * 2**20
DECODED_BYTES_PER_TASK = 64 * 2**20

# Clean up shuffle files to free disk space, as they are not needed after materialization.
_MATERIALIZE_SETTINGS = {
    **STORAGE_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def input_bytes(df: DataFrame) -> int:
    """Return the size of a DataFrame's input files without triggering a Spark job."""
    return sum(map(_estimated_bytes, _get_leaf_nodes(df)))


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame's entire input fits in one task, so that key skew can be ignored.

    The files must be within ``spark.sql.autoBroadcastJoinThreshold``. Since a few megabytes can
    decompress to gigabytes, they are then scanned once to check that the decoded rows also fit a partition.
    """
    if input_bytes(df) > _broadcast_threshold(df):
        return False
    return (
        sum(_decoded_bytes(df.sparkSession, leaf) for leaf in _get_leaf_nodes(df))
        <= DECODED_BYTES_PER_TASK
    )


def will_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for a DataFrame is within the broadcast join threshold."""
    return _estimated_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _broadcast_threshold(df)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before adaptive query execution coalesces small partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the input size: at least one per core, capped at the shuffle partition count."""
    spark = df.sparkSession
    target_partitions = max(
        input_bytes(df) // BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, shuffle_partitions(spark))


def may_be_hot_key(spark: SparkSession, row_fraction: float) -> bool:
    """Return whether a key with this fraction of the rows could fill a slice."""
    return row_fraction * shuffle_partitions(spark) * SLICES_PER_PARTITION >= 1


def sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample approximately ``sample_size`` rows, or all rows if there are fewer."""
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)


def sample_for_slicing(df: DataFrame) -> DataFrame:
    """Return a sample in which every ``SAMPLES_PER_SLICE`` rows represent one slice of ``df``."""
    row_count = max(df.count(), 1)
    slice_limit = min(
        max(row_count // MIN_ROWS_PER_SLICE, SMALL_SLICE_COUNT), MAX_SLICES
    )
    slice_count = min(
        shuffle_partitions(df.sparkSession) * SLICES_PER_PARTITION, slice_limit
    )
    return df.sample(min(1.0, slice_count * SAMPLES_PER_SLICE / row_count), seed=0)


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared storage, where it survives executor loss."""
    path = f"{create_temp_folder(df.sparkSession, 'frame')}/rows"
    with storage_settings(df.sparkSession, _MATERIALIZE_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame for repeated reads, unless it is small or already read directly from storage."""
    is_materialized = _strip_projections(df).nodeName() == "LogicalRelation"
    return df if is_materialized or is_small(df) else materialize(df)


def parquet_row_index(df: DataFrame) -> Column | None:
    """Return each row's index in its file for a direct Parquet read, or ``None``. The index adds no read cost."""
    scan = _strip_projections(df)
    if scan.nodeName() != "LogicalRelation" or scan.relation().toString() != "parquet":
        return None
    metadata_cols = df._jdf.queryExecution().analyzed().metadataOutput()
    return (
        None if metadata_cols.isEmpty() else df.metadataColumn("_metadata")["row_index"]
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_leaf_nodes(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


@dataclass(frozen=True)
class _Scan:
    """Cache key for one plan input. Scans of the same files compare equal, so they are measured only once."""

    identity: tuple
    rows: DataFrame = field(compare=False)


def _decoded_bytes(spark: SparkSession, leaf: JavaObject) -> int:
    if leaf.nodeName() in ("LocalRelation", "Range", "OneRowRelation"):
        return _estimated_bytes(leaf)
    dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset").ofRows(
        spark._jsparkSession, leaf
    )
    df = DataFrame(dataset, spark)
    return _measure_scan_bytes(
        _Scan(
            (frozenset(df.inputFiles()) or df.semanticHash(), _estimated_bytes(leaf)),
            df,
        )
    )


@lru_cache(maxsize=256)
def _measure_scan_bytes(scan: _Scan) -> int:
    size_exprs = [str(8 * len(scan.rows.columns))]
    for name, data_type in scan.rows.dtypes:
        if data_type in ("string", "binary") or "<" in data_type:
            size_exprs.append(f"nvl(octet_length(string({quoted(name)})), 0)")
    return (
        scan.rows.coalesce(1)
        .selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)")
        .collect()[0][0]
    )


def _estimated_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _strip_projections(df: DataFrame) -> JavaObject:
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan
