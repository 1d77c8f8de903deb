from collections import defaultdict
from itertools import pairwise
from random import Random

from tests.support import assert_rows, create_df
from varve.operators.graphs import connected_components, resolve_pointer_chains


def traverse_pointers(
    pointers: dict[int, int], node: int
) -> tuple[int | None, int | None]:
    for hops in range(len(pointers) + 1):
        if node not in pointers:
            return node, hops
        node = pointers[node]
    return None, None


def test_resolve_pointer_chains_matches_sequential_traversal(spark):
    rng = Random(3)
    long_chain = dict(pairwise(range(1000, 1300)))
    chain_into_cycle = dict(pairwise(range(2000, 2700))) | {2699: 2696}
    pointers = (
        long_chain
        | chain_into_cycle
        | {node: rng.randrange(220) for node in range(200)}
        | {-1: -1}
    )
    assert_rows(
        resolve_pointer_chains(
            create_df(spark, "node int, next int", pointers.items())
        ),
        [
            (node, next_node, *traverse_pointers(pointers, node))
            for node, next_node in pointers.items()
        ],
    )


def test_connected_components_match_naive_union_find(spark):
    rng = Random(4)
    path = pairwise(range(1000, 1120))
    star = [(2000, leaf) for leaf in range(2001, 2200)]
    edges = [*path, *star, *(tuple(rng.sample(range(300), 2)) for _ in range(140))]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    actual = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, "a int, b int", [*edges, (-1, -1)])
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
