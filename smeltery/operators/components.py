"""Distributed connected components.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014). The edge count never grows, and each iteration halves a chain's length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize


def shared_value_edges(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Link each node to the minimum node with the same ``value_cols``, avoiding all-pairs edges."""
    node_bounds_df = df.groupBy(*value_cols).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_highest")
    )
    shared_values_df = node_bounds_df.filter(F.col("low") < F.col("_highest"))
    return skew_join(df, shared_values_df, value_cols).select(
        F.col(node_col).alias("high"), "low"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by its minimum node.

    The minimum node itself is omitted from the output.
    """
    endpoints = [
        F.greatest(*edges_df.columns).alias("high"),
        F.least(*edges_df.columns).alias("low"),
    ]
    edges_df = _stored(edges_df.dropna().select(*endpoints))
    while not _has_converged(edges_df):
        edges_df = _stored(_small_star(_large_star(edges_df), like=edges_df))
    return edges_df.toDF("node", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "_lowest")
    return skew_join(edges_df, min_node_df, ["low"], "left").select(
        "high", F.coalesce("_lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_node_df = edges_df.groupBy("high").agg(F.min("low").alias("_lowest"))
    new_high = F.when(F.col("low") == F.col("_lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_join(edges_df, min_node_df, ["high"], like=like)
        .select(new_high, "_lowest")
        .toDF("high", "low")
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("neighbours")
    )
    return degrees_df.filter("has_lower = 1 AND neighbours > 1").isEmpty()


def _stored(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.filter(F.col("high") != F.col("low")).distinct())
