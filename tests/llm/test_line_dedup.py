"""Repeated lines against a plain dictionary of all lines, and the hash function on its own."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tenantlake.llm import line_dedup as L

BLANKS = " \t\n\v\f\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(rows, min_chars=10):
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                first[key_of(line)] = min(i, first.get(key_of(line), i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key_of(x)) < min_chars or first[key_of(x)] == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_lines", [L.BLOCK_LINES, 50])
def test_equal_a_dictionary_of_lines(spark, monkeypatch, block_lines):
    monkeypatch.setattr(L, "BLOCK_LINES", block_lines)
    rng = random.Random(6)
    stock = [f"  Line number {i} of them" for i in range(40)] + ["short", "", " ", "ÄÖÜäöüßéèê", "äöüÄÖÜßéèê", "exactly 10", "only nine", "\tLINE NUMBER 3 OF THEM\r", "x" * 70000]
    rows = [(i, "\n".join(rng.choice(stock + [f"own line {i} {j}" for j in range(20)]) for j in range(rng.randrange(12)))) for i in range(-20, 300)]
    rows += [(i, None) for i in (400, 401)] + [(402, ""), (403, "\n\n"), (404, "Line number 1 of them"), (404, "Line number 2 of them"), (None, "Line number 1 of them")]
    rows += rows[30:50] + [(405, "\n".join(["Line number 5 of them", "again and again"] * 3000))]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, gone int").repartition(6)
    got = L.remove_repeated_lines(df)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows)
    assert L.remove_repeated_lines(df.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 100_000])
def test_every_key_gets_its_own_slot(n):
    rng = np.random.default_rng(n)
    keys, prints = rng.integers(0, 2**63, n).astype(np.uint64), rng.integers(0, 2**63, n).astype(np.uint64)
    keys[: n // 10] = keys[n // 10 : 2 * (n // 10)]  # equal hashes with other fingerprints
    index = L.PerfectHash(keys, prints)
    assert sorted(index.slots(keys, prints)) == list(range(n))
    others = index.slots(prints, keys)
    assert ((others >= -1) & (others < max(n, 1))).all()
