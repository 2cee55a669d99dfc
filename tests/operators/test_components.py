"""Test connected components against an in-memory reference implementation."""

import random
from itertools import pairwise

from smeltery.operators.components import connected_components, shared_value_edges
from tests.support import assert_rows, by_key, frame


def reference_connected_components(edges):
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*[component_by_node.get(node, ()) for node in edge])
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in component_by_node.items()
        if node != min(component)
    }


def test_handles_chains_stars_cycles_and_self_loops(spark):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(-60, 60), 120)))
    star_edges = [(500, node) for node in range(300, 700)]
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges, (9000, 9000)]
    components_df = connected_components(
        frame(spark, "a bigint, b bigint", [*edges, (None, 9001)])
    )
    assert by_key(components_df, "node", "component") == reference_connected_components(
        edges
    )


def test_shared_value_produces_one_edge_per_node(large):
    nodes_df = frame(
        large,
        "id int, value string",
        [*[(node, "shared") for node in range(300)], (300, "own")],
    )
    assert_rows(
        shared_value_edges(nodes_df, "id", ["value"]),
        [(node, 0) for node in range(300)],
    )
