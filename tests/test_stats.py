"""Skew-safe statistics against direct computation, with one group holding most rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from tenantlake.operators import clusters


def _groups(spark, n=60000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None, "c"])
        rows.append((g, float(rnd.randint(0, 500)), i))
    return rows, spark.createDataFrame(rows, "g string, x double, i long")


def test_connected_files_matches_union_find(spark):
    rnd = random.Random(2)
    edges = [(f"p{rnd.randint(0, 80):03d}", f"k{rnd.randint(0, 60)}") for _ in range(120)]
    edges += [(f"p{i:03d}", "hub") for i in range(90, 140)]
    got = {r.path: (r.cluster_id, r.cluster_size) for r in clusters.connected_files(
        spark.createDataFrame(edges, "path string, key string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for p, k in edges:
        by_key[k].add(p)
    for ps in by_key.values():
        ps = sorted(ps)
        for q in ps[1:]:
            a, b = find(ps[0]), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for p in {p for p, _ in edges}:
        comps[find(p)].append(p)
    expected = {}
    for members in comps.values():
        if len(members) > 1:
            for p in members:
                expected[p] = (min(members), len(members))
    assert got == expected
