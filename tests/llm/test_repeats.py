"""Removal of repeated passages against a brute-force comparison of all windows."""

from __future__ import annotations

import random
import re

from tenantlake.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, start int, spans string"


def brute(rows, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    out = set()
    for i, w in words.items():
        gone = {j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(k, k + size)}
        out.add((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(500)}"
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 70, 120, 300)] + [["la"] * 80, ["do", "re"] * 60]
    texts = [None, "", "  ", "short text"]
    for _ in range(150):
        text = [word() for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            cut = rng.randrange(0, 12)
            text += passage[cut:] + [word() for _ in range(rng.randrange(40))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(text))
    texts += texts[20:30]
    rows = [(5000 - 3 * i, t, 1, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    for size in (50, 12):
        assert {tuple(r) for r in remove_repeats(df, size).collect()} == brute(rows, size)


def test_odd_rows(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(60)))
    rows = [(None, text, 1, ""), (4, text, 1, ""), (4, text, 1, ""), (9, text, 1, "")]
    got = sorted(((r.doc_id, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(4, 0), (4, 0), (9, 60), (None, 0)]
