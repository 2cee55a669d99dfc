"""Connected components of an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import label_components
from smeltery.operators.components import connected_components
from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize

EDGES_PER_TASK = 500_000


def find_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on an edge list with two id columns.

    Each task first reduces a bounded partition of the edges to star graphs, which avoids most iterations.
    """
    edges = materialize(
        edges.toDF("left", "right").filter(F.col("left") != F.col("right"))
    )
    num_partitions = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(
            _reduce_to_stars, "left bigint, right bigint"
        )
    )


def min_id_per_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return each node with its component's ``lowest_id``, given (node, id) rows and ``find_components`` output."""
    node_col, id_col = nodes.columns
    grouped = nodes.join(components.toDF(node_col, "group"), node_col, "left")
    grouped = materialize(grouped.withColumn("group", F.coalesce("group", node_col)))
    min_ids = grouped.groupBy("group").agg(F.min(id_col).alias("lowest_id"))
    return skew_join(grouped, min_ids, ["group"]).select(node_col, "lowest_id")


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["left"], batch["right"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
        yield pa.record_batch(
            {
                "left": nodes,
                "right": nodes[label_components(len(nodes), *endpoints.reshape(2, -1))],
            }
        )
