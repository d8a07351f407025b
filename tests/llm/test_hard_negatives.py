"""Hard negatives against a plain scan of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tenantlake.llm import hard_negatives as H


def plain(rows, anchors, positives=5, negatives=5, percent=80):
    whole = {}
    for i, v, label in rows:
        if i is not None and v and label is not None and None not in v and all(map(math.isfinite, v)):
            cells = [math.floor(x * 256) for x in v]
            whole[i] = min(whole.get(i, (label, cells)), (label, cells))
    want = set()
    for a in filter(anchors, whole):
        label, mine = whole[a]
        score = {i: sum(x * y for x, y in zip(mine, v)) for i, (_, v) in whole.items() if i != a and len(v) == len(mine)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == label][:positives]:
            hard = [i for i in order if whole[i][0] != label and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            want |= {(a, p, r + 1, n, score[p], score[n]) for r, n in enumerate(hard[:negatives])}
    return want


def test_equal_a_scan_of_all_pairs(spark):
    rng = random.Random(3)
    centre = [[rng.gauss(0, 0.3) for _ in range(20)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.15) for x in rng.choice(centre)], rng.randrange(3)) for i in range(600)]
    rows += [(i, rows[7][1], i % 3) for i in range(600, 700)]  # many ties
    rows += [(1000, None, 0), (1010, [1.0, None], 0), (1020, [math.nan] * 20, 0), (1030, [math.inf] * 20, 0), (1040, [0.1] * 20, None), (1060, [], 1)]
    rows += [(1050, [0.5, 0.5], 0), (1051, [0.5, 0.4], 0), (1052, [0.5, 0.3], 1), (1070, [0.0] * 20, 2), (None, [0.1] * 20, 0), (20, rows[9][1], 2)]
    rows += rows[40:60]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, rank int").repartition(5)
    got = H.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want
    assert H.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert H.hard_negatives(df, F.col("vec_id") < 0).count() == 0


def test_partly_indexed_rows_lose_no_match():
    rng = np.random.default_rng(5)
    held = np.rint(rng.normal(0, 40, (500, 50)) * np.linspace(3, 0.1, 50))
    asked = held[:40] + np.rint(rng.normal(0, 5, (40, 50)))
    scores = asked @ held.T
    for share in (0.99, 0.9, 0.3, 0.0, -1.0):
        low = share * scores.max(1)
        a, r, s = H.matches(asked, low, held)
        assert set(zip(a, r)) == set(zip(*np.nonzero(scores >= low[:, None]))) and (scores[a, r] == s).all()
