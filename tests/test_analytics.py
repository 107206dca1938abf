"""Test the iterative and approximate queries against brute-force reference implementations."""

import bisect
from collections import Counter

import pytest

from tests.support import run_domain_query, to_multiset, plain_graph
from threadkin.analytics.forests import find_roots


@pytest.fixture(
    scope="module",
    params=[("spark", "sample_dir"), ("strained", "awkward_dir")],
    ids=["sample", "awkward"],
)
def site(request):
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture
def plain(site):
    return plain_graph(site[1])


@pytest.fixture
def centers(site, plain):
    return {
        name for (name,) in run_domain_query(site[1], "FROM focus_users")
    } & plain.weights.keys()


def sequential_louvain(weights: dict[str, Counter]) -> float:
    """Return the modularity reached by sequential Louvain: move one node at a time, then contract communities."""
    strength = {node: edges.total() for node, edges in weights.items()}
    total_strength = sum(strength.values())
    community_of = {node: node for node in weights}
    community_strength = dict(strength)
    moved = True
    while moved:
        moved = False
        for node in sorted(weights):
            community_strength[community_of[node]] -= strength[node]
            weight_to_community = Counter({community_of[node]: 1e-9})
            for neighbor, weight in weights[node].items():
                weight_to_community[community_of[neighbor]] += weight * (
                    neighbor != node
                )
            best = max(
                weight_to_community,
                key=lambda target: weight_to_community[target]
                - strength[node] * community_strength[target] / total_strength,
            )
            moved, community_of[node] = moved or best != community_of[node], best
            community_strength[best] += strength[node]
    contracted = {community: Counter() for community in community_of.values()}
    for node, edges in weights.items():
        for neighbor, weight in edges.items():
            contracted[community_of[node]][community_of[neighbor]] += weight
    if len(contracted) < len(weights):
        return sequential_louvain(contracted)
    return sum(
        weights[node][node] / total_strength - (strength[node] / total_strength) ** 2
        for node in weights
    )


def test_find_roots_excludes_cycles_and_orphans(spark):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        100: 101,
        101: 102,
        102: 100,
        103: 100,
        104: 999,
    }
    roots_df = find_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert to_multiset(roots_df) == to_multiset((node, 0, node) for node in range(70))
