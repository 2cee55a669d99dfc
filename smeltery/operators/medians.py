"""Exact medians that, unlike Spark's ``median``, avoid buffering all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.sizing import materialize_if_needed
from smeltery.operators.windows import SplitWindow, sum_after, sum_before


def exact_median(
    df: DataFrame, group_keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each group with a non-null ``value_col``, averaging the middle two for an even count.

    A middle value has at most half of its group's rows on either side of it.
    """
    counts_df = materialize_if_needed(
        df.dropna(subset=[value_col])
        .groupBy(*group_keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    window = SplitWindow.fit(counts_df, group_keys, [value_col])
    cumulative_df = window.scan(
        counts_df, _below=sum_before(F.col("_rows")), _above=sum_after(F.col("_rows"))
    )
    middle_df = cumulative_df.filter(
        F.abs(F.col("_below") - F.col("_above")) <= F.col("_rows")
    )
    return middle_df.groupBy(*group_keys).agg(F.avg(value_col).alias(output_col))
