"""Tests for connected components against a pure Python reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from mastwatch.operators.components import connected_components
from mastwatch.session import create_small_df


def reference_components(edges) -> set[frozenset]:
    components = []
    for edge in map(set, edges):
        if len(edge) == 2:
            components = [nodes for nodes in components if not nodes & edge] + [
                edge.union(*filter(edge.__and__, components))
            ]
    return set(map(frozenset, components))


def run_connected_components(spark, edges, node_type, **options) -> set[frozenset]:
    labelled_nodes = connected_components(
        create_small_df(spark, edges, f"source {node_type}, target {node_type}"),
        **options,
    ).collect()
    components = defaultdict(set)
    for node, component_id in labelled_nodes:
        components[component_id].add(node)
    assert sum(map(len, components.values())) == len(labelled_nodes)
    assert all(component_id in nodes for component_id, nodes in components.items())
    return set(map(frozenset, components.values()))


@pytest.mark.parametrize("block_links", [10_000, 150])
def test_chain_star_and_random_graphs_match_reference(spark, block_links):
    rng = random.Random(3)
    chain = rng.sample(range(1_000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, 2**62 + leaf) for leaf in range(200)),
        *((-rng.randrange(1, 300), -rng.randrange(1, 300)) for _ in range(120)),
    ]
    assert run_connected_components(
        spark, edges, "bigint", block_links=block_links
    ) == reference_components(edges)


def test_string_nodes_with_duplicate_edges_and_self_loops(spark):
    edges = [
        ("", "a"),
        ("a", ""),
        ("a", "📶"),
        ("A", "a "),
        ("alone", "alone"),
        ("x\0y", "p"),
        ("x\0z", "q"),
    ]
    assert run_connected_components(spark, edges, "string") == reference_components(
        edges
    )


def test_empty_graph_has_no_components(spark):
    assert run_connected_components(spark, [], "string") == set()
