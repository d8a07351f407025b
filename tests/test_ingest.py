"""Full, incremental and replayed loads on small landing zones built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.plans import ingest_jobs
from tenantlake.sources import landing
from tests.conftest import data_dir


def _listing(spark, files):
    rows = [(p, m, len(c), bytearray(c)) for p, m, c in files]
    return spark.createDataFrame(rows, landing.LISTING_SCHEMA)


def _day(d):
    return dt.datetime(2024, 3, d, 12, 0, 0)


def _count(spark, target):
    return spark.table(T.quote(target.name)).count() if spark.catalog.tableExists(target.name) else 0


def test_incremental_sequence(spark):
    files = {
        "inv/OrgId=A/SyncTs=2000-12-31/a.jsonl": (_day(1), b'{"n":1}\n'),
        "inv/OrgId=A/SyncTs=2001-01-01/a.jsonl": (_day(1), b'{"n":2}\n'),
        "inv/OrgId=A/SyncTs=2024-01-02/a.jsonl": (_day(1), b'{"n":3}\n'),
        "inv/OrgId=B/SyncTs=2024-01-01/a.jsonl": (_day(1), b'{"n":4}\n'),
    }
    target = IG.new_target(spark, "inv")
    expected = []

    def run():
        lst = _listing(spark, [(p, m, c) for p, (m, c) in files.items()])
        before = _count(spark, target)
        IG.ingest_incremental(spark, lst, target, "inv")
        return _count(spark, target) - before, IG.stored_cursor(spark, target)

    expected.append((run(), (3, "2024-01-02")))
    expected.append((run(), (0, "2024-01-02")))
    files["inv/OrgId=A/SyncTs=2024-01-02/b.jsonl"] = (_day(2), b'{"n":5}\n')
    expected.append((run(), (1, "2024-01-02")))
    files["inv/OrgId=A/SyncTs=2024-01-02/b.jsonl"] = (_day(2), b'{"n":5}\n{"n":5}\n')
    expected.append((run(), (1, "2024-01-02")))
    files["inv/OrgId=B/SyncTs=2024-01-01T12:00:00/c.jsonl"] = (_day(3), b'{"n":6}\n')
    expected.append((run(), (0, "2024-01-02")))
    files["inv/OrgId=B/SyncTs=2024-01-03/d.jsonl"] = (_day(4), b'{"n":7}\n')
    files["inv/OrgId=B/e.jsonl"] = (_day(4), b'{"n":8}\n')
    expected.append((run(), (2, "2024-01-03")))
    expected.append((run(), (0, "2024-01-03")))
    assert [g for g, _ in expected] == [e for _, e in expected]


def test_closed_form_replay_equals_daily_runs(spark):
    files = [
        ("inv/OrgId=A/SyncTs=2000-12-31/a.jsonl", _day(1), b'{"n":1}\n'),
        ("inv/OrgId=A/SyncTs=2024-01-02/a.jsonl", _day(1), b'{"n":2}\n{"n":2}\nnot json\n'),
        ("inv/OrgId=B/SyncTs=2024-01-01/a.jsonl", _day(2), b'{"n":3}\n'),
        ("inv/OrgId=B/SyncTs=2024-01-05/a.jsonl", _day(2), b"[]\n"),
        ("inv/OrgId=B/SyncTs=2024-01-04/a.jsonl", _day(3), b'{"n":4}\n'),
        ("inv/OrgId=C/a.jsonl", _day(3), b'{"n":5}\n'),
        ("inv/OrgId=C/SyncTs=1709604000/a.jsonl", _day(4), b'{"n":6}\n'),
        ("inv/OrgId=A/SyncTs=2024-01-03/z.jsonl", _day(4), b'{"n":7}\n'),
        ("inv/SyncTs=/q.jsonl", _day(5), b'{"n":8}\n'),
    ]
    for per_tenant in (False, True):
        target = IG.new_target(spark, "inv")
        real = {}
        days = sorted({m.date() for _, m, _ in files})
        for d in days:
            visible = [f for f in files if f[1].date() <= d]
            before = _count(spark, target)
            IG.ingest_incremental(spark, _listing(spark, visible), target, "inv", per_tenant=per_tenant)
            added = _count(spark, target) - before
            real[d] = added
        facts = IG.file_facts(_listing(spark, files), "inv")
        replayed = IG.replay(facts, per_tenant=per_tenant)
        closed = {r.arrival_day: r.added for r in replayed.groupBy("arrival_day").agg(
            F.sum(F.when(F.col("read"), F.col("object_lines")).otherwise(0)).alias("added")).collect()}
        assert closed == real, per_tenant


def test_full_load_twice_and_quarantine(spark):
    folder = data_dir("sf0.001")
    rerun = ingest_jobs.ingest_full_rerun(spark, folder).collect()
    assert rerun and all(r.stored == 2 * r.lines for r in rerun)
    lst = ingest_jobs.listing(spark, folder)
    target = IG.new_target(spark, "invoices_v2")
    result = IG.ingest_full(spark, lst, target)
    all_lines = landing.records(lst).count()
    assert result.rows + result.quarantined == all_lines
    assert spark.table(T.quote(target.quarantine)).count() == result.quarantined
    cols = spark.table(T.quote(target.name)).columns
    assert cols[:4] == list(landing.LINEAGE_COLUMNS)
    assert not any(c.lower() in ("_org_id", "_source_full") for c in cols[4:])


def test_second_incremental_run_adds_nothing(spark):
    rows = ingest_jobs.dedupe_cursor_boundary(spark, data_dir("odd")).collect()
    assert rows and all(r.rows_added == 0 for r in rows)
    assert any(r.object_lines > 0 for r in rows)
