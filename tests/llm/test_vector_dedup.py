"""Test cover tree search against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from smeltery.llm.cover_tree import (
    CoverTree,
    distance,
    find_similar_node_pairs,
    normalize_vectors,
)
from smeltery.llm.vector_dedup import (
    find_near_duplicate_vectors,
    find_similar_vector_pairs,
)
from tests.llm.made_up import reference_component_ids
from tests.support import assert_rows, frame, rows

EMBEDDINGS_SCHEMA = (
    "vec_id bigint, embedding array<double>, label int, point string, block string"
)


def clustered(seed, size, dimensions):
    """Generate vector clusters whose spread ranges from near zero to wider than the similarity threshold."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(6, size=size)
    spread = np.array([1e-9, 0.02, 0.1, 0.25, 0.4, 5])[cluster_ids, None]
    return rng.normal(size=(6, dimensions))[cluster_ids] + spread * rng.normal(
        size=(size, dimensions)
    )


def test_tree_satisfies_nesting_covering_and_radius_halving_invariants():
    tree = CoverTree(normalize_vectors(clustered(0, 500, 4)))
    for node in np.flatnonzero(tree.sizes > 1)[:, None]:
        children = tree.children(node)
        members = tree.members(node)
        assert tree.centres[children[0]] == tree.centres[node] and np.array_equal(
            tree.members(children), members
        )
        assert (
            distance(tree.points[members] @ tree.points[members[0]]).max()
            <= tree.radii[node] + 1e-7
        )
        assert tree.radii[children].max() <= tree.radii[node] / 2 + 1e-7


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.2, 0.93, 0.999])
def test_traversal_yields_each_similar_pair_once(dimensions, threshold):
    points = normalize_vectors(clustered(dimensions, 330, dimensions))
    left = CoverTree(points[:180])
    for right in (left, CoverTree(points[180:]), CoverTree(points[:1])):
        pair_counts = np.zeros((180, len(right.points)), int)
        for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
            for left_node, right_node in zip(left_nodes[:, None], right_nodes[:, None]):
                pair_counts[
                    np.ix_(left.members(left_node), right.members(right_node))
                ] += 1
        assert np.array_equal(pair_counts, left.points @ right.points.T >= threshold)


def test_dense_cluster_yields_few_node_pairs():
    tree = CoverTree(
        normalize_vectors(1 + 0.01 * np.random.default_rng(0).normal(size=(2000, 3)))
    )
    assert (
        sum(
            len(left_nodes)
            for left_nodes, _ in find_similar_node_pairs(tree, tree, 0.93)
        )
        < 2000
    )


@pytest.mark.parametrize(("session", "block_points"), [("large", 16), ("spark", 2048)])
def test_near_duplicate_counts_and_components_match_brute_force(
    request, session, block_points
):
    vectors = clustered(1, 600, 6)
    vectors = np.concatenate(
        [
            vectors,
            vectors[:3].repeat(40, axis=0),
            vectors[:5] * 1e300,
            vectors[:5] * 1e-300,
        ]
    )
    labels = np.arange(len(vectors)) % 5 // 4
    ids = [None, 7, *range(2, len(vectors))]
    points = normalize_vectors(vectors)
    adjacency = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    components = reference_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = [
        (*row, row[0] is not None and row[0] == row[2])
        for row in zip(ids, adjacency.sum(axis=1) - 1, components)
    ]

    isolated_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
    ] * 2 + [vectors[0, :5].tolist()]
    edge_cases = [(-n, vector, 0) for n, vector in enumerate(isolated_vectors, 3)] + [
        (-n, [1.0], None) for n in (1, 2)
    ]
    data = [*zip(ids, vectors.tolist(), labels.tolist()), *edge_cases]
    result_df = find_near_duplicate_vectors(
        frame(request.getfixturevalue(session), EMBEDDINGS_SCHEMA, data),
        0.93,
        block_points,
    )
    assert_rows(
        result_df, expected + [(vec_id, 0, vec_id, True) for vec_id, *_ in edge_cases]
    )


def test_similar_pairs_include_cosine_similarity(spark):
    points = normalize_vectors(clustered(2, 150, 3))
    data = [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    actual = rows(
        find_similar_vector_pairs(
            frame(spark, EMBEDDINGS_SCHEMA, data), 0.95, block_points=40
        )
    )
    similarities = np.triu(points @ points.T, 1)
    expected = {
        pair: pytest.approx(similarities[pair])
        for pair in zip(*np.nonzero(similarities >= 0.95))
    }
    assert {row[:2]: row[2] for row in actual} == expected and actual.total() == len(
        expected
    )


def test_empty_input_returns_no_rows(large):
    assert_rows(find_near_duplicate_vectors(frame(large, EMBEDDINGS_SCHEMA, [])), [])
