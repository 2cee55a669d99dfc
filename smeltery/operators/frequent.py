"""Find frequent values (heavy hitters) with mergeable sketches, without shuffling the raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.sketches import shard_id


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the non-null values that occur in at least a ``min_support`` fraction of rows, in one pass.

    All ``columns`` must have the same type. Returns ``column_name``, ``key_value``, ``estimated_rows``
    and the exact ``total_rows``. A sketch with k counters has an error of at most 4/k of the row count,
    here a quarter of ``min_support``. Every value that meets the threshold is therefore returned, and
    none below half of it.
    """
    num_counters = math.ceil(16 / min_support)
    max_values = math.ceil(2 / min_support) + 1
    sketch = F.expr(f"approx_top_k_accumulate(value, {num_counters})")
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", shard_id())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .select(
            "column_name",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_values})")),
            "total_rows",
        )
        .toDF("column_name", "key_value", "estimated_rows", "total_rows")
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows"))
        )
    )
