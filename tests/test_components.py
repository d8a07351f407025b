"""Connected components against a plain union of links."""

from __future__ import annotations

import random

from tenantlake.operators.components import connected_components


def plain(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {(x, find(x)) for x in root}


def test_chains_stars_and_odd_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(70)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    mixed = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)]
    edges = chain + star + mixed + [(1, 0), (5, None), (None, None), (7000, 7000)]
    rng.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert len(got) == len({r.node for r in got}) and {tuple(r) for r in got} == plain(edges)
    assert connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0
