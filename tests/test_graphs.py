import random

import numpy as np
import pytest

from shelftide.operators.graph import connected_components, page_rank
from shelftide.operators.hierarchy import get_ancestors, walk_to_roots
from tests.support.compare import collect_records, collect_tuples
from tests.support.frames import make_df


def make_graph(spark, nodes, edges):
    return make_df(spark, "node string", [(node,) for node in nodes]), make_df(
        spark, "source string, target string", edges
    )


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path = [f"p{number}" for number in random.Random(0).sample(range(1000), 150)]
    star = [f"s{number}" for number in range(40)]
    edges = [
        *zip(path, path[1:]),
        *((leaf, "s9") for leaf in star),
        ("b", "a"),
        ("a", "b"),
        ("\U0001f9fa", "￮"),
    ]
    components = [path, star, ["a", "b"], ["alone"], ["\U0001f9fa", "￮"]]
    result = connected_components(
        *make_graph(
            spark, [node for component in components for node in component], edges
        )
    )
    assert collect_tuples(result) == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize("dead_ends", [0, 12])
def test_page_rank_matches_power_iteration(spark, dead_ends):
    rng, num_nodes = random.Random(0), 30
    edges = {
        (a, rng.choice([0, rng.randrange(num_nodes)]))
        for a in range(num_nodes - dead_ends)
        for _ in range(3)
    }
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        adjacency[source, target] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.2 / num_nodes + 0.8 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    graph = make_graph(
        spark,
        map(str, range(num_nodes)),
        [(str(source), str(target)) for source, target in edges],
    )
    ranked = page_rank(*graph, iterations=7, damping=0.8)
    assert dict(collect_tuples(ranked)) == pytest.approx(
        {str(node): score for node, score in enumerate(expected)}, rel=1e-12
    )


@pytest.fixture(scope="module")
def parents():
    """Return a child-to-parent mapping with a 40-node chain, an orphaned branch, a self-loop and a cycle with descendants."""
    chain = {1: None} | {n: n - 1 for n in range(2, 41)}
    return (
        chain | {50: 999, 51: 50} | {60: 60} | {70: 72, 71: 70, 72: 71, 73: 72, 74: 73}
    )


@pytest.fixture
def tree(spark, parents):
    return make_df(
        spark,
        "id long, parent_id long, name string",
        [(n, parent, f"n{n}") for n, parent in parents.items()],
    )


def test_walk_to_roots_classifies_rooted_orphaned_and_cyclic_nodes(tree):
    paths = {row["id"]: row for row in collect_records(walk_to_roots(tree))}
    assert (paths[40]["top_id"], paths[40]["names"]) == (
        1,
        [f"n{n}" for n in range(1, 41)],
    )
    expected = {
        n: "rooted" if n <= 40 else "orphaned" if n < 60 else "cyclic" for n in paths
    }
    assert (
        len(paths) == 48 and {n: row["state"] for n, row in paths.items()} == expected
    )


def test_each_ancestor_is_listed_once(tree, parents):
    expected = []
    for start in parents:
        node, seen = start, set()
        while node in parents and node not in seen:
            seen.add(node)
            node = parents[node]
        expected += [(start, ancestor) for ancestor in seen]
    assert collect_tuples(get_ancestors(tree)) == sorted(expected)
