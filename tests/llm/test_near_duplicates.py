"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from tenantlake.llm.near_duplicates import near_duplicates, without_near_duplicates

SCHEMA = "doc_id long, text string, n long, component string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(rows, size, percent=80):
    sets = {r[0]: shingles(r[1], size) for r in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_texts():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one two three", "One Two Three", "É é", "é é"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 200]))]
        texts += [" ".join(base)] * 2 + [" ".join(base).upper()]
        for _ in range(6):  # copies with a growing number of changed words, some of which only link in a chain
            base = base.copy()
            base[rng.randrange(len(base))] = rng.choice(vocabulary)
            texts.append("  ".join(base))
    return [(1000 - i, t, 1, "x") for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    for size in (4, 5):
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), size)
        assert {tuple(r) for r in got.collect()} == brute(rows, size)


def test_large_bucket_of_mutual_copies(spark):
    rng = random.Random(3)
    base = [f"b{i}" for i in range(300)]
    rows = []
    for i in range(150):
        copy = base.copy()
        for _ in range(5 if i != 77 else 0):  # most copies are too far from each other; all are near number 77
            copy[rng.randrange(300)] = f"x{rng.random()}"
        rows.append((i, " ".join(copy), 1, ""))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), 5)
    assert {tuple(r) for r in got.collect()} == brute(rows, 5)


def test_odd_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", 1, ""), (5, "a b c d e f", 1, ""), (5, "a b c d e f", 1, ""), (6, "a b c d e f", 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert got == [(5, 2, 5, True), (5, 2, 5, True), (6, 2, 5, False), (None, 2, None, True)]
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["5", "5", "None"]
