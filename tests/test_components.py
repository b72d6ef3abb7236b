"""Connected components: long chains, repeated rows, loops and random graphs."""

from __future__ import annotations

import random

from mailmetrics.operators.components import connected_components, min_label_components


def _expected(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_graphs_loops_and_nulls(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += edges[:20] + [(7, 7), (None, 3), (5, None)]
    got = connected_components(spark.createDataFrame(edges, "x long, y long"))
    assert {r.node: r.label for r in got.collect()} == _expected(edges)


def test_a_chain_of_three_hundred_nodes_is_one_component(spark):
    names = [f"{i:04d}" for i in random.Random(1).sample(range(1000), 300)]
    links = [(x, i) for i in range(299) for x in (names[i], names[i + 1])]
    nodes = spark.createDataFrame([(x,) for x in [*names, "alone"]], "node string")
    got = min_label_components(nodes, spark.createDataFrame(links, "node string, attr long"))
    assert {tuple(r) for r in got.collect()} == {(x, min(names)) for x in names} | {("alone", "alone")}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
