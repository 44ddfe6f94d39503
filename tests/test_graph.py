"""Connected components against a plain-Python version."""

from __future__ import annotations

import random

import pytest

from ledgerlake.operators.graph import connected_components


def _expected(edges: list[tuple]) -> set[tuple]:
    group = {node: node for edge in edges if None not in edge and edge[0] != edge[1] for node in edge}

    def root(node):
        while group[node] != node:
            group[node] = node = group[group[node]]
        return node

    for a, b in edges:
        if a in group and b in group:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {(node, root(node)) for node in group}


@pytest.mark.parametrize("name", ["path", "star", "random", "text", "none"])
def test_components(spark, name):
    rng = random.Random(1)
    edges = {
        "path": [(i, i + 1) for i in range(300)],
        "star": [(500, i) for i in range(1_000)] + [(500, 500), (None, 3), (7, None), (2_000, 2_000)],
        "random": [(rng.randrange(900), rng.randrange(900)) for _ in range(500)],
        "text": [("é", "b"), ("b", "B"), ("x", "y"), ("y", "x")],
        "none": [],
    }[name]
    kind = "string" if name == "text" else "long"
    found = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()
    assert len(found) == len({r["node"] for r in found}) and set(map(tuple, found)) == _expected(edges)
