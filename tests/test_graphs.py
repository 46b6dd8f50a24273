from __future__ import annotations

import random
from collections import defaultdict

from rolemirror.operators.graphs import connected_components, follow_chains
from tests.support import to_multiset, create_df


def test_follow_chains_matches_sequential_traversal(spark):
    rng = random.Random(6)
    links = {node: node + 1 for node in range(700)}
    links |= {1000 + node: 1000 + (node + 1) % 64 for node in range(64)}
    links |= {
        node: rng.choice([None, *range(1990, 2100)]) for node in range(2000, 2100)
    }
    links |= {3000: 3000, 3001: 1005, 3002: None}

    def traverse(node):
        path = [node]
        while links[path[-1]] in links:
            path.append(links[path[-1]])
            if len(path) > len(links):
                return node, None, None, None
        return node, path[-1], links[path[-1]], len(path) - 1

    chains_df = follow_chains(create_df(spark, "node int, target int", links.items()))
    assert to_multiset(chains_df, "node", "last", "target", "steps") == to_multiset(
        map(traverse, links)
    )


def test_connected_components_match_disjoint_set_union(spark):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1500, leaf) for leaf in range(1000, 1200)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)]
    edges += [(9000, 9000)]
    expected = {}
    for a, b in edges:
        if a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected |= dict.fromkeys(merged, merged)

    actual = defaultdict(list)
    for node, label in connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect():
        actual[label].append(node)
    assert to_multiset(map(sorted, actual.values())) == to_multiset(
        map(sorted, set(expected.values()))
    )
    assert all(label in nodes for label, nodes in actual.items())
