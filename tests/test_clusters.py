"""Clusters of landing files that are nearly alike."""

from __future__ import annotations

import datetime as dt
import random

from tenantlake.operators.clusters import near_duplicate_files
from tenantlake.sources import landing


def test_near_copies_are_found_among_many_files_half_alike(spark):
    rng = random.Random(3)
    base = [f'{{"Id": {i}}}' for i in range(200)]
    files = {f"a{k:03}": rng.sample(base, 100) + [f'{{"Own": {k * 100 + i}}}' for i in range(30)] for k in range(300)}
    files |= {"x": base, "y": base[5:], "z": base[::-1], "other": ['{"Id": -1}']}
    rows = [(f"invoices/{name}.jsonl", dt.datetime(2024, 1, 2), 5000, bytearray("\n".join(lines), "utf-8")) for name, lines in files.items()]
    got = {r.path[9:-6]: r for r in near_duplicate_files(spark.createDataFrame(rows, landing.LISTING_SCHEMA)).collect()}
    assert got["x"].cluster_id == got["y"].cluster_id == got["z"].cluster_id and "other" not in got
    assert got["x"].similarity == got["z"].similarity and len({r.path for r in got.values()}) == len(got)
    sizes = {c: sum(r.cluster_id == c for r in got.values()) for c in {r.cluster_id for r in got.values()}}
    assert all(r.cluster_size == sizes[r.cluster_id] > 1 for r in got.values())
