"""URL rules and nearest vectors against plain loops over all rules and all vectors."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tenantlake.llm.url_rules import judge_urls
from tenantlake.llm.vector_search import nearest_vectors

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.example.com/de/x/yz", "allow"), ("bare.org", "block")]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, rest = rest[:end], rest[end:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in RULES:
        h, _, p = rule.partition("/")
        p = "/" + p if "/" in rule else ""
        if host and (host == h or host.endswith("." + h)) and path.startswith(p):
            fits.append((len(rule), len(h), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_equal_a_loop_over_all_rules(spark):
    rng = random.Random(4)
    hosts = ["net", "Example.NET", "m.example.net", "example.com", "A.example.com", "xexample.net", "x.org", "bare.org", "m.bare.org", "", ".net", "a..net", "é.org"]
    paths = ["", "/", "/en", "/en/", "/en/7", "/de/1.html", "/de/x/yz9", "/de/x/y", "/fr/", "//en/", "/fr/a/b/c/d"]
    urls = [None, "", "no scheme", "example.net/en/", "http://", "a://b.net/://c", "http://x.net\n/en/"]
    urls += [f"{rng.choice(['http', 'https'])}://{h}{p}{t}" for h in hosts for p in paths for t in ("", "?q=/en/", "#/fr/")]
    urls.append("http://" + "a." * 3000 + "net/" + "x/" * 3000)
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)] + [(None, "http://a.net/", "x", "y")] * 2, "page_id long, url string, rule string, host string")
    got = judge_urls(pages, spark.createDataFrame(RULES + RULES[:1] + [(None, "block")], "rule string, verdict string")).collect()
    assert len(got) == len(urls) + 2
    for r in got:
        url = urls[r.page_id] if r.page_id is not None else "http://a.net/"
        assert tuple(r)[1:] == plain_verdict(url), url
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0
    assert {r.verdict for r in judge_urls(pages, spark.createDataFrame([], "rule string, verdict string"), "block").collect()} == {"block"}


def test_nearest_vectors_equal_a_scan_of_all(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)], 0) for i in range(400)]
    rows += [(i, rows[7][1], 0) for i in range(400, 460)]  # many ties
    rows += [(1000, None, 0), (1001, [1.0, None], 0), (1002, [math.nan] * 8, 0), (1003, [math.inf] * 8, 0), (1050, [0.5, 0.5], 0), (1100, [0.25, -1.0], 0), (None, [0.1] * 8, 0)]
    rows += rows[40:60]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(7)
    whole = {i: [math.floor(x * 256) for x in v] for i, v, _ in rows if i is not None and v and None not in v and all(map(math.isfinite, v))}
    want = set()
    for q in whole:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    got = nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()
    assert len(got) == len(want) and {tuple(r)[:4] for r in got} == want
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_large_and_uneven_components(spark):
    rng = random.Random(1)
    size = lambda: 2 ** rng.choice([0, 3, 12, 28])
    rows = [(i, [float(rng.randrange(-w, w + 1)) for _ in range(5)]) for i, w in enumerate(size() for _ in range(300))]
    rows.append((300, [-(2.0**28), 127.0, -128.0, 0.0, -1.0]))
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=3, scale=1).collect()
    assert len(got) == 16 * 3
    score = lambda q, v: sum(int(a) * int(b) for a, b in zip(rows[q][1], rows[v][1]))
    for q in range(0, 301, 20):
        best = sorted((-score(q, v), v) for v in range(301) if v != q)[:3]
        assert sorted((-r.score, r.vec_id) for r in got if r.query_id == q) == best


def test_few_vectors_are_read_exactly(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)]) for i in range(5000)]
    rows[0] = (0, [1.0] * 16)
    rows += [(i, rows[0][1]) for i in range(5000, 8000)]  # more than a third are copies
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    assert len(got) == 80 * 5 and max(r.n_read for r in got) < 100
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0] == [5000, 5001, 5002, 5003, 5004]
