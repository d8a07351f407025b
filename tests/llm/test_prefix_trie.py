"""The prefix tree against one built of plain tuples. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tenantlake.llm import prefix_trie as P


def plain(conversations):
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    ends = lambda node: ",".join(map(str, sorted(i for i in members[node] if len(conversations[i]) == len(node))))
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), *totals[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    )


@pytest.mark.parametrize("shard", [P.SHARD_CONVERSATIONS, 7])
def test_equal_a_tree_of_tuples(spark, monkeypatch, shard):
    monkeypatch.setattr(P, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(2)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hi", "é" * 7, "", "what now?"]))
    conversations = {i: [say() for _ in range(rng.randrange(7))] for i in range(300)}
    conversations |= {i: [("user", "hi")] * 3 for i in range(300, 420)}
    conversations |= {500: [("user", "hi"), ("assistant", "x" * 50000)], 501: [("user", str(i)) for i in range(2000)], 502: [], -7: [("user", "hi")]}
    rows = [(i, [(r or None, t or None) for r, t in turns] or None, "x") for i, turns in conversations.items()] + [(None, [("user", "lost")], "x")]
    df = spark.createDataFrame(rows + rows[:20], "conv_id long, turns array<struct<role:string,text:string>>, depth string").repartition(5)
    got = sorted(tuple(-1 if v is None else v for v in r) for r in P.prefix_trie(df).collect())
    assert got == plain(conversations)
    assert P.prefix_trie(df.limit(0)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "a", "second"), (1, None, None, "first"), (1, 3, "b", None), (1, 3, "a", "x"), (1, 3, "a", "x"), (None, 1, "a", "x")]
    got = P.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("", "first"), ("a", "second"), ("a", "x"), ("a", "x"), ("b", "")])]
