"""Exact near-duplicate search over embeddings using dual cover tree traversal.

Exact duplicates collapse into one weighted point. Each label's points are sorted by their position
in the cover tree of a bounded sample, then split into blocks of bounded size however large the
label is. A block pair is resolved from its roots alone if the covering radii show that all or none
of its point pairs meet the threshold. Each remaining block pair is traversed in a single task.

Pruning depends on the data: vectors spread uniformly over many dimensions leave most block
pairs unresolved, as they would for any exact method.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    list_sizes,
    label_components,
    parent_indices,
    concat_ranges,
)
from smeltery.llm.cover_tree import (
    MARGIN,
    CoverTree,
    distance,
    find_similar_node_pairs,
    normalize_vectors,
)
from smeltery.llm.groups import find_components, min_id_per_component
from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize
from smeltery.operators.windows import SplitWindow, sum_before

BLOCK_POINTS = 2048
LANDMARKS = 512

_SPACE_KEYS = ["label", "dimensions"]
_BLOCK_KEYS = [*_SPACE_KEYS, "block"]


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's lowest id) and ``kept`` per row.

    Rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at least
    ``threshold``, in double precision. A row has no links if its label is null, or if its vector is
    null, empty, all zeros, or has a null or non-finite element. Vectors of different lengths are
    never linked. Duplicate rows are linked to each other. A row with a null id is never kept.
    """
    vectors = _with_point_ids(embeddings)
    blocks = _assign_blocks(vectors, block_points)
    pairs = _candidate_block_pairs(blocks, threshold)
    traversal_counts = _group_points_by_pair(
        blocks, pairs.filter("NOT all_linked")
    ).applyInArrow(
        lambda points: _count_links(points, threshold),
        "point bigint, reached bigint, neighbour bigint",
    )
    link_counts = materialize(
        traversal_counts.union(_count_fully_linked(blocks, pairs.filter("all_linked")))
    )
    component_ids = min_id_per_component(
        blocks.select("point", "first_id"),
        find_components(link_counts.select("point", "neighbour")),
    )
    results = (
        link_counts.groupBy("point")
        .agg((F.sum("reached") - 1).alias("n_links"))
        .join(component_ids, "point")
    )
    component_id = F.coalesce("lowest_id", "vec_id")
    return skew_join(
        vectors.select("vec_id", "point"), results, ["point"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def find_similar_vector_pairs(
    embeddings: DataFrame, threshold: float = 0.93, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Return linked pairs as ``left_id`` < ``right_id`` and their ``cosine``. The lowest id represents exact duplicates.

    Dense clusters produce very many pairs; ``find_near_duplicate_vectors`` counts and groups them without listing them.
    """
    blocks = _assign_blocks(_with_point_ids(embeddings), block_points)
    return _group_points_by_pair(
        blocks, _candidate_block_pairs(blocks, threshold)
    ).applyInArrow(
        lambda points: _list_links(points, threshold),
        "left_id bigint, right_id bigint, cosine double",
    )


def _with_point_ids(embeddings: DataFrame) -> DataFrame:
    """Add a ``point`` id shared by exact duplicates, or null if the row has a null label or an invalid vector."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    point_id = F.when(is_valid, F.xxhash64("label", vector))
    return embeddings.select(
        F.col("vec_id").cast("bigint"), "label", "embedding", point_id.alias("point")
    )


def _assign_blocks(vectors: DataFrame, block_points: int) -> DataFrame:
    points = materialize(
        vectors.dropna(subset="point")
        .groupBy("point", "label", "embedding")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"))
        .withColumn("dimensions", F.size("embedding"))
    )
    with_landmarks = materialize(points.withColumn("place", _nearest_landmark(points)))
    ranked = SplitWindow.fit(with_landmarks, _SPACE_KEYS, ["place", "point"]).scan(
        with_landmarks, rank=sum_before(F.lit(1))
    )
    return materialize(
        ranked.withColumn("block", F.floor(F.col("rank") / block_points)).drop(
            "place", "rank"
        )
    )


def _nearest_landmark(points: DataFrame) -> Column:
    """Return the index of the nearest sampled point in cover tree order, which keeps nearby points together."""
    sample = points.orderBy("point").limit(LANDMARKS).toArrow()["embedding"]
    trees = {
        dim: CoverTree(_to_unit_matrix(sample.filter(list_sizes(sample) == dim)))
        for dim in set(list_sizes(sample))
    }
    landmarks_by_dim = {
        dim: tree.points[tree.order].astype(np.float32) for dim, tree in trees.items()
    }

    @F.arrow_udf("bigint")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        indices = np.zeros(len(vectors), np.int64)
        for dim, landmarks in landmarks_by_dim.items():
            if (same_dim := list_sizes(vectors) == dim).any():
                indices[same_dim] = (
                    _to_unit_matrix(vectors.filter(same_dim)).astype(np.float32)
                    @ landmarks.T
                ).argmax(axis=1)
        return pa.array(indices)

    return find_nearest("embedding")


def _candidate_block_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the (``block``, ``other``) pairs that may have links, including self-pairs.

    ``all_linked`` is true if the radii guarantee that every pair of points is linked.
    """
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in blocks.select(*_BLOCK_KEYS).dtypes
    )
    ball_schema = "centre bigint, direction array<double>, radius double, weight bigint"
    roots = materialize(
        blocks.groupBy(*_BLOCK_KEYS).applyInArrow(
            _bounding_ball, f"{key_schema}, {ball_schema}"
        )
    )
    other_roots = roots.select(
        *_SPACE_KEYS,
        F.struct("block", "centre", "direction", "radius", "weight").alias("other"),
    )
    squared_diffs = F.zip_with(
        "direction", "other.direction", lambda x, y: (x - y) ** 2
    )
    centre_distance = F.col("apart")
    radius_sum = F.col("radius") + F.col("other.radius")
    max_distance = float(distance(threshold))
    return materialize(
        skew_join(roots, other_roots, _SPACE_KEYS, spread_by=["block"])
        .filter(F.col("block") <= F.col("other.block"))
        .withColumn(
            "apart",
            F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)),
        )
        .filter(centre_distance - radius_sum <= max_distance + MARGIN)
        .withColumns(
            {
                "all_linked": centre_distance + radius_sum <= max_distance - MARGIN,
                "other": F.col("other").dropFields("direction"),
            }
        )
        .drop("direction")
    )


def _group_points_by_pair(blocks: DataFrame, pairs: DataFrame) -> GroupedData:
    """Group points by block pair, so that each group holds the points of both blocks."""
    block_ids = F.array_distinct(F.array("block", "other.block"))
    pair_blocks = pairs.select(
        *_SPACE_KEYS, block_ids.alias("pair"), F.explode(block_ids).alias("block")
    )
    return blocks.join(pair_blocks, _BLOCK_KEYS).groupBy(*_SPACE_KEYS, "pair")


def _count_fully_linked(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the equivalent of ``_count_links`` for fully linked block pairs, without a traversal."""
    both_directions = F.expr(
        "array((block, other.weight AS weight), (other.block AS block, weight))"
    )
    link_counts = (
        pairs.select(*_SPACE_KEYS, F.inline(F.array_distinct(both_directions)))
        .groupBy(*_BLOCK_KEYS)
        .agg(F.sum("weight").alias("gain"))
    )
    centres = blocks.groupBy(*_BLOCK_KEYS).agg(F.min("point").alias("centre"))
    edges_to_centres = blocks.join(
        link_counts.join(centres, _BLOCK_KEYS), _BLOCK_KEYS
    ).select("point", "gain", "centre")
    return edges_to_centres.union(pairs.select("centre", F.lit(0), "other.centre"))


class _Block(NamedTuple):
    rows: pa.Table
    tree: CoverTree

    def node_weights(self) -> np.ndarray:
        prefix_sums = sizes_to_offsets(self.rows["weight"].to_numpy()[self.tree.order])
        return (
            prefix_sums[self.tree.starts + self.tree.sizes]
            - prefix_sums[self.tree.starts]
        )


def _to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_vectors(
        flatten_lists(vectors).astype(float).reshape(len(vectors), -1)
    )


def _bounding_ball(block: pa.Table) -> pa.Table:
    block = block.sort_by("point")
    points = _to_unit_matrix(block["embedding"])
    ball = {
        "centre": block["point"][:1],
        "direction": [points[0]],
        "radius": [distance((points @ points[0]).min())],
    }
    return pa.table(
        {
            **{name: block[name][:1] for name in _BLOCK_KEYS},
            **ball,
            "weight": [pc.sum(block["weight"])],
        }
    )


def _build_trees(pair_rows: pa.Table) -> Iterator[_Block]:
    for block_id in pc.unique(pair_rows["block"]):
        rows = pair_rows.filter(pc.field("block") == block_id).sort_by("point")
        yield _Block(rows, CoverTree(_to_unit_matrix(rows["embedding"])))


def _count_links(pair_rows: pa.Table, threshold: float) -> pa.Table:
    """Return each linked point in a block pair, its matching row count (``reached``) and a ``neighbour`` in its component."""
    blocks = list(_build_trees(pair_rows))
    left, right = blocks[0], blocks[-1]
    point_ids = np.concatenate([block.rows["point"] for block in blocks])
    right_offset = len(point_ids) - len(right.rows)
    left_nodes, right_nodes = map(
        np.concatenate, zip(*find_similar_node_pairs(left.tree, right.tree, threshold))
    )
    link_counts = np.zeros(len(point_ids), np.int64)
    edges = [
        (left.tree.centres[left_nodes], right.tree.centres[right_nodes] + right_offset)
    ]
    # A block paired with itself yields every node pair in both orders, so only one side is counted.
    sides = [
        (left.tree, 0, left_nodes, right.node_weights()[right_nodes]),
        (right.tree, right_offset, right_nodes, left.node_weights()[left_nodes]),
    ]
    for tree, offset, nodes, weights in sides[: len(blocks)]:
        node_link_counts = np.bincount(nodes, weights).astype(np.int64)
        nodes = np.flatnonzero(node_link_counts)
        members = tree.members(nodes) + offset
        member_nodes = np.repeat(nodes, tree.sizes[nodes])
        np.add.at(link_counts, members, node_link_counts[member_nodes])
        edges.append((members, tree.centres[member_nodes] + offset))
    neighbours = point_ids[
        label_components(len(point_ids), *map(np.concatenate, zip(*edges)))
    ]
    return pa.table(
        {"point": point_ids, "reached": link_counts, "neighbour": neighbours}
    ).filter(link_counts > 0)


def _list_links(pair_rows: pa.Table, threshold: float) -> pa.Table:
    blocks = list(_build_trees(pair_rows))
    left, right = blocks[0], blocks[-1]
    matches = []
    for left_idx, right_idx in find_similar_node_pairs(
        left.tree, right.tree, threshold
    ):
        pair_counts = left.tree.sizes[left_idx] * right.tree.sizes[right_idx]
        left_idx = left_idx[parent_indices(pair_counts)]
        right_idx = right_idx[parent_indices(pair_counts)]
        row, column = np.divmod(
            concat_ranges(0, pair_counts), right.tree.sizes[right_idx]
        )
        matches.append(
            (left.tree.starts[left_idx] + row, right.tree.starts[right_idx] + column)
        )
    left_idx, right_idx = (
        block.tree.order[np.concatenate(positions)]
        for block, positions in zip((left, right), zip(*matches))
    )
    if left is right:
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
    unique_left_idx, row = np.unique(left_idx, return_inverse=True)
    cosines = (left.tree.points[unique_left_idx] @ right.tree.points.T)[row, right_idx]
    ids = left.rows["first_id"].take(left_idx), right.rows["first_id"].take(right_idx)
    min_ids = pc.min_element_wise(*ids, skip_nulls=False)
    max_ids = pc.max_element_wise(*ids)
    return pa.table({"left_id": min_ids, "right_id": max_ids, "cosine": cosines})
