import random
from collections import defaultdict

import pytest

from tapewell.operators.graphs import (
    EDGES_PER_BATCH,
    connected_components,
    resolve_pointer_chains,
)
from tapewell.operators.relational import literal_table
from tests.compare import collect_sorted_rows


def group_by_label(labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


@pytest.mark.parametrize("edges_per_batch", [EDGES_PER_BATCH, 25])
def test_connected_components_match_naive_union_find(spark, edges_per_batch):
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(120)]
    star_edges = [(200, n) for n in range(201, 260)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)
    ]
    edges = [
        (f"\x00{a}", f"\x00{b}")
        for a, b in [
            *chain_edges,
            *chain_edges[:5],
            *star_edges,
            *random_edges,
            (500, 500),
        ]
    ]
    rng.shuffle(edges)

    expected = {node: node for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        expected = {
            node: expected[a] if label == expected.get(b) else label
            for node, label in expected.items()
        }

    actual = collect_sorted_rows(
        connected_components(
            literal_table(spark, edges, "a string, b string"), edges_per_batch
        )
    )
    assert len(actual) == len(expected)
    assert group_by_label(actual) == group_by_label(expected.items())


def test_resolve_pointer_chains_matches_sequential_traversal(spark):
    chain = {n: n + 1 for n in range(21)}
    side_branches = {50: 3, 51: 3, 52: 21}
    cycles = {60: 61, 61: 62, 62: 60, 63: 60, 64: 63, 70: 70}
    targets = chain | side_branches | cycles

    def traverse(node):
        for hops in range(len(targets) + 1):
            if node not in targets:
                return node, hops
            node = targets[node]
        return None, None

    resolved_df = resolve_pointer_chains(
        literal_table(spark, targets.items(), "node int, target int")
    )
    assert collect_sorted_rows(resolved_df) == [
        (node, *traverse(node)) for node in sorted(targets)
    ]
