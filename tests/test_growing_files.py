"""Growing files end with the rows of a full load, wherever they were cut while they grew."""

from __future__ import annotations

import datetime as dt
import random

from tenantlake.operators import ingest as IG
from tenantlake.operators import schema as SC
from tenantlake.operators import tables as T
from tenantlake.sources import landing
from tenantlake.streaming import growing as G
from tests.conftest import rows_of

# Made up for the test: every kind of line break, empty and broken lines, files with and without a last break.
FILES = {
    "inv/OrgId=1/SyncTs=2024/a.jsonl": b'{"k":1}\r\n{"k":2}\r{"k":3}\n\n\r\r\n{"k":4}',
    "inv/OrgId=1/SyncTs=2024/b.jsonl": '{"k":"é"}\nnot json\n{"k":"ü"}\r'.encode(),
    "inv/OrgId=2/SyncTs=2024/c.jsonl": b'{"k":5}\n' * 3 + b"\xff\n[1]\n",
    "inv/OrgId=2/SyncTs=2024/d.jsonl": b'{"k":6,"text":"one long open line"}',
}
TIME = dt.datetime(2024, 5, 1)


def _listing(spark, sizes):
    rows = [(p, TIME, n, bytearray(FILES[p][:n])) for p, n in sizes]
    return spark.createDataFrame(rows, landing.LISTING_SCHEMA)


def _stored(spark, target):
    good = spark.table(T.quote(target.name)).select("_org_id", "_source_full", "k")
    bad = spark.table(T.quote(target.quarantine)).select("_source_full", "line_no", "raw_line", "reason")
    return rows_of(good), rows_of(bad)


def test_any_growth_loads_each_line_once(spark):
    whole = _listing(spark, [(p, len(c)) for p, c in FILES.items()])
    full = IG.new_target(spark, "inv")
    IG.ingest_full(spark, whole, full, "inv")
    want, rng = _stored(spark, full), random.Random(5)
    target = IG.new_target(spark, "inv")
    IG.declare(spark, target, SC.infer_payload_schema(landing.object_records(whole, "inv")))
    cuts = {p: sorted(rng.sample(range(3, len(c)), 5)) for p, c in FILES.items()}
    for step in range(5):
        sizes = [(p, c[step]) for p, c in cuts.items()]
        G.load_grown(spark, _listing(spark, sizes + sizes[:2]), target, f"step-{step}", "inv")
    for _ in range(2):  # a load that was stopped at its end runs again
        G.load_grown(spark, whole, target, "whole", "inv")
    assert len(_stored(spark, target)[0]) == len(want[0]) - 3  # three files end with an open line
    for load in ("closed", "again"):
        result = G.load_grown(spark, whole, target, load, "inv")
        assert _stored(spark, target) == want
    assert result.rows == result.quarantined == 0


def test_finished_bytes(spark):
    cases = {b"": 0, b"a": 0, b"a\n": 2, b"a\r": 0, b"a\r\r": 2, b"a\r\n": 3, b"a\rb": 2, b"\n\nb": 2, b"\xe9\n\xe9": 2, b"\r": 0}
    df = spark.createDataFrame([(bytearray(c),) for c in cases], "content binary")
    assert {bytes(r[0]): r[1] for r in df.select("content", G.finished_bytes("content")).collect()} == cases
