"""Lines recovered from the quarantine, against plain Python and a made-up file of broken lines."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.operators.recovery import recover_quarantined
from tenantlake.plans import ingest_jobs
from tenantlake.sources import landing
from tests import brute
from tests.conftest import data_dir

BROKEN = [
    (b'{"a":1}', None, 1), (b'\xef\xbb\xbf{"a":2}', "byte_order_mark", 1), (b'\xef\xbb\xbf\xef\xbb\xbf{"a":3}', None, 0), (b'{"a":"\xe5"}', "latin1", 1),
    (b'{"a":4}{"a":5}', "split", 2), (b' {"a":"}{"} \t {"b":{"c":{}}}{}', "split", 3), (b'{"a":6}{"a":7', None, 0), (b'{"a":6}[1]', None, 0), (b'{"a":8} x', None, 0),
    (b'{"a":"}{', None, 0), (b"{'a':1}", None, 0), (b"", None, 0), (b"[{}]", None, 0), (b'{"a":"\xe5"}{"a":1}', None, 0), (b'\xef\xbb\xbf{"a":1}{"a":2}', None, 0),
    (b'{"a":"\\"}{"}{"a":"' + b"x}{y" * 20000 + b'"}', "split", 2),
]


def test_only_known_faults_are_repaired(spark):
    content = b"\n".join(raw for raw, _, _ in BROKEN) + b"\n"
    files = spark.createDataFrame([("inv/OrgId=A/f.jsonl", dt.datetime(2024, 3, 1), len(content), bytearray(content))], landing.LISTING_SCHEMA)
    target = IG.new_target(spark, "inv")
    IG.ingest_full(spark, files, target, "inv")
    got = {r.line_no: (r.repair, r.records) for r in recover_quarantined(spark, target).collect()}
    assert got == {i: (repair, n) for i, (_, repair, n) in enumerate(BROKEN, 1) if i > 1}
    table, left = spark.table(T.quote(target.name)), spark.table(T.quote(target.quarantine))
    assert table.count() == sum(n for _, _, n in BROKEN) and {r._org_id for r in table.collect()} == {"A"} and "å" in {r.a for r in table.collect()} | {r.a_raw.strip('"') for r in table.collect() if r.a_raw}
    assert left.count() == sum(n == 0 for _, _, n in BROKEN)
    assert {r.records for r in recover_quarantined(spark, target).collect()} == {0}
    assert IG.ingest_incremental(spark, files, target, "inv").rows == 0


def plain_repair(raw):
    def objects(text):
        out, at = [], 0
        while text[at:].strip(" \t"):
            at += len(text[at:]) - len(text[at:].lstrip(" \t"))
            value, at = json.JSONDecoder().raw_decode(text, at)
            out.append(value)
        return len(out) if out and all(isinstance(v, dict) for v in out) else 0

    try:
        text, name = raw.decode(), "split"
        if text.startswith("\ufeff"):
            text, name = text[1:], "byte_order_mark"
    except UnicodeDecodeError:
        text, name = raw.decode("latin-1"), "latin1"
    try:
        n = objects(text)
    except ValueError:
        n = 0
    return (name, n) if (n > 1 if name == "split" else n == 1) else (None, 0)


def test_recovery_of_a_landing_folder(spark):
    folder = data_dir("sf0.01")
    want = Counter((rel, no, cls, *plain_repair(raw)) for _, _, rel, _, _, _, no, raw, cls, _ in brute.lines(folder) if cls != "object")
    got = Counter(tuple(r) for r in ingest_jobs.recover_quarantined_lines(spark, folder).collect())
    assert got == want and len({row[3] for row in want}) > 2
