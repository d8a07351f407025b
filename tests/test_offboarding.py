"""Tenants who leave move to the archive whole, also when the move was stopped half-way."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from tenantlake.operators import ingest as IG
from tenantlake.operators import offboarding as OFF
from tenantlake.operators import shared_table as SH
from tenantlake.operators import tables as T
from tenantlake.plans import ingest_jobs, inputs
from tenantlake.session import unique_name
from tests import brute
from tests.conftest import data_dir, rows_of

FOLDER = data_dir("sf0.001")


def _inactive():
    return {r[0] for r in duckdb.execute(f"SELECT org_id FROM read_parquet('{FOLDER}/tenants.parquet') WHERE NOT active").fetchall()}


def test_counts_per_tenant(spark):
    records = Counter(brute.tags(path)[0] for path, *_, cls, _ in brute.lines(FOLDER, None) if cls == "object")
    rows = dict(duckdb.execute(f"SELECT org_id, count(*) FROM read_parquet('{FOLDER}/writer_rows.parquet') GROUP BY org_id").fetchall())
    want, gone = set(), _inactive()
    for org in records.keys() | rows.keys():
        n, m = records[org], rows.get(org, 0)
        want.add((org, True, n, 0, m, 0) if org in gone else (org, False, 0, n, 0, m))
    got = [tuple(r) for r in ingest_jobs.offboard_inactive_tenants(spark, FOLDER).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_stopped_move_goes_on(spark, monkeypatch):
    broken = {brute.tags(path)[0] for path, *_, cls, _ in brute.lines(FOLDER) if cls != "object"} - {None}
    gone = _inactive() | {min(broken)}
    target, shared, archive = IG.new_target(spark, "invoices_v2"), SH.create(spark), unique_name("archive")
    T.ensure_namespace(spark, archive)
    for _ in range(2):
        IG.ingest_full(spark, inputs.listing(spark, FOLDER), target)
    rows = inputs.table(spark, FOLDER, "writer_rows").select("id", "org_id", "value", "source", "ts")
    SH.append(rows, shared)
    live = lambda: [rows_of(spark.table(T.quote(n)).select("_source_full", "_line_hash")) for n in (target.name,)] + [
        rows_of(spark.table(T.quote(target.quarantine)).select("_source_full", "line_no")), rows_of(spark.table(T.quote(shared.name)).select("org_id", "id"))
    ]
    tenant = [lambda r: brute.tags("x/" + r[0])[0], lambda r: brute.tags("x/" + r[0])[0], lambda r: r[0]]
    before = live()
    leaving = spark.createDataFrame([(o,) for o in gone], "org_id string")

    whole = OFF._remove
    def stops(spark, name, *rest):
        if name == target.quarantine:
            raise OSError("made-up stop between two tables")
        whole(spark, name, *rest)
    monkeypatch.setattr(OFF, "_remove", stops)
    with pytest.raises(OSError):
        OFF.offboard(spark, leaving, [target], shared, archive)
    monkeypatch.setattr(OFF, "_remove", whole)
    for _ in range(2):
        OFF.offboard(spark, leaving, [target], shared, archive)
        assert live() == [[r for r in part if of(r) not in gone] for part, of in zip(before, tenant)]
        kept = OFF.rows_per_tenant(spark, [OFF.archived(IG.version_table(spark, target), archive)], "_org_id")
        assert dict(map(tuple, kept.collect())) == Counter(tenant[0](r) for r in before[0] if tenant[0](r) in gone)
        moved = OFF.rows_per_tenant(spark, [OFF.archived(shared.rows, archive)], "org_id")
        assert dict(map(tuple, moved.collect())) == Counter(r[0] for r in before[2] if r[0] in gone)
