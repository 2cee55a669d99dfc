"""Fixed-size data sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG2_BUCKETS = 14
TASKS_PER_SHARD = 1024


def shard_id() -> Column:
    """Return an extra grouping key for the first of two merge stages, so no single task merges a scan's sketches."""
    return F.floor(F.spark_partition_id() / TASKS_PER_SHARD).alias("_shard")


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch (up to 16 KB, 0.8% standard error)."""
    # Hash the values first, because the sketch supports few input types and ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), LOG2_BUCKETS
    )
