"""Connected components against a plain union of sets."""

import random

from webframes.operators.components import connected_components


def expected(edges):
    home = {}
    for a, b in edges:
        merged = home.get(a, {a}) | home.get(b, {b})
        for node in merged:
            home[node] = merged
    return {node: min(group) for node, group in home.items()}


def test_random_graph_star_and_long_chain(spark):
    rng = random.Random(8)
    edges = [(rng.randint(0, 900), rng.randint(0, 900)) for _ in range(500)]
    edges += [(5000, 5000 + i) for i in range(1, 300)] + [(7000, 7000), (5001, 5001)]
    chain = list(range(10_000, 11_500))
    rng.shuffle(chain)
    edges += list(zip(chain, chain[1:]))
    found = connected_components(spark.createDataFrame(edges + [(None, 1), (2, None)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
