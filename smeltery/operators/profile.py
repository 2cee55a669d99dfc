"""Column profiling to help define a table's data quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from smeltery.functions.sketches import distinct_sketch, shard_id


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null, empty, space-padded and distinct counts per ``column_name``, plus min and max if numeric.

    All columns are profiled in one scan, and only partial aggregates are shuffled. Every metric except
    ``approx_distinct`` is exact. An empty table produces an empty result.
    """

    def build_column_stats(field: StructField) -> Column:
        string_value = (
            F.col(field.name)
            if isinstance(field.dataType, StringType)
            else F.lit(None).cast("string")
        )
        numeric_value = (
            F.col(field.name)
            if isinstance(field.dataType, NumericType)
            else F.lit(None).cast("double")
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(field.name)).alias("null_rows"),
            F.count_if(string_value == "").alias("empty_rows"),
            F.count_if(string_value != F.trim(string_value)).alias("padded_rows"),
            F.min(numeric_value).cast("double").alias("lowest"),
            F.max(numeric_value).cast("double").alias("highest"),
            distinct_sketch(field.name).alias("sketch"),
        )

    shard_stats_df = (
        df.groupBy(shard_id())
        .agg(F.array(*map(build_column_stats, df.schema)).alias("columns"))
        .select(F.inline("columns"))
    )
    return shard_stats_df.groupBy("column_name").agg(
        *[
            F.sum(name).alias(name)
            for name in shard_stats_df.columns
            if name.endswith("_rows")
        ],
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    )
