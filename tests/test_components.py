"""Connected components against union-find, and on long chains."""

from __future__ import annotations

import random

from rollcall.operators.components import connected_components


def _least_reachable(links):
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] + [(7, 7), (999, 999)]
    got = connected_components(spark.createDataFrame([*links, (None, 4)], "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == _least_reachable(links)


def test_chain_of_a_thousand_is_one_component(spark):
    chain = spark.range(1, 1000).selectExpr("id AS src", "id - 1 AS dst")
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_no_links_give_no_nodes(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []
