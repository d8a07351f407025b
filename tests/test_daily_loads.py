"""Daily, strict and backfilling loads and drifting columns against plain-Python versions of their rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import Decimal

from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.plans import ingest_jobs
from tests import brute
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")
LINEAGE = {"_org_id", "_sync_ts", "_source_file_name", "_source_full"}


def objects_by_day():
    days = defaultdict(list)
    for _, _, _, _, _, mtime, _, raw, cls, _ in brute.lines(FOLDER):
        if cls == "object":
            days[mtime.date()].append(json.loads(raw.decode(), parse_float=Decimal))
    return dict(sorted(days.items()))


def kind_of(values):
    """The type text of a column whose first load holds these values."""
    kinds = {"bool" if isinstance(v, bool) else type(v).__name__ for v in values if v is not None}
    if kinds == {"dict"}:
        names = sorted({k for v in values if v for k in v}, key=str.encode)
        return {k: kind_of([v.get(k) for v in values if v]) for k in names}
    if kinds == {"list"}:
        return [kind_of([x for v in values if v for x in v])]
    return "bigint" if kinds == {"int"} else "boolean" if kinds == {"bool"} else "double" if kinds and kinds <= {"int", "Decimal", "float"} else "string"


def grow(kind, value):
    """New nested fields of a value, with types from that value; the test data adds whole fields at once."""
    if isinstance(kind, dict) and isinstance(value, dict):
        for k, v in value.items():
            kind[k] = grow(kind[k], v) if k in kind else kind_of([v])
    elif isinstance(kind, list) and isinstance(value, list):
        for v in value:
            grow(kind[0], v)
    return kind


def fits(kind, v):
    if v is None:
        return True
    if isinstance(kind, dict):
        return isinstance(v, dict) and all(fits(kind[k], x) for k, x in v.items())
    if isinstance(kind, list):
        return isinstance(v, list) and all(fits(kind[0], x) for x in v)
    number = isinstance(v, (int, Decimal, float)) and not isinstance(v, bool)
    scalar = not isinstance(v, (dict, list))
    return {"bigint": number and isinstance(v, int), "double": number, "boolean": isinstance(v, bool), "string": scalar}[kind]


def test_drifting_loads_lose_no_value(spark):
    kinds, want, added = {}, {}, {}
    for day, records in objects_by_day().items():
        keys = defaultdict(list)
        for r in records:
            for k, v in r.items():
                if k.lower() not in LINEAGE:
                    keys[k].append(v)
        for k, values in keys.items():
            if k not in kinds:
                kinds[k], added[k] = kind_of(values), day
            for v in values:
                grow(kinds[k], v)
            sent = [v for v in values if v is not None]
            good = sum(fits(kinds[k], v) for v in sent)
            if sent:
                want[day, k] = (len(sent), good, len(sent) - good)
            if good < len(sent):
                added.setdefault(f"{k}_raw", day)
    got = {(r.load_date, r.column): (r.offered, r.stored, r.diverted) for r in ingest_jobs.ingest_drifting_loads(spark, FOLDER).collect()}
    assert got == want and any(n[2] for n in want.values())
    columns = {r.column: (r.data_type, r.added_on) for r in ingest_jobs.evolve_schema(spark, FOLDER).collect()}
    assert {c: day for c, (_, day) in columns.items()} == added
    assert all(columns[k][0] == kind for k, kind in kinds.items() if isinstance(kind, str))


def test_backfill_completes_daily_runs(spark):
    lst = ingest_jobs.listing(spark, FOLDER)
    cursor, top, want = IG.INITIAL_CURSOR, IG.INITIAL_CURSOR, Counter()
    day_before, everything = None, Counter()
    for path, _, rel, org, sync, mtime, _, raw, cls, _ in sorted(brute.lines(FOLDER), key=lambda x: x[5].date()):
        if mtime.date() != day_before:
            cursor, day_before = top, mtime.date()
        if cls == "object":
            everything[rel] += 1
            if sync and sync < cursor:
                want[rel] += 1
            elif sync:
                top = max(top, sync)
    target = IG.new_target(spark, "inv")
    facts = IG.ingest_daily(spark, lst, target)
    days = {r[0] for r in spark.table(T.quote(target.name)).select(T.LOAD_ID).distinct().collect()}
    assert days == {str(r.arrival_day) for r in facts.where("read and object_lines > 0").collect()}
    before = IG.stored_cursor(spark, target)
    late = IG.backfill(spark, lst, target)
    per_file = lambda t: {r._source_full: r["count"] for r in t.groupBy("_source_full").count().collect()}
    stored = spark.table(T.quote(target.name))
    assert per_file(stored.where(stored[T.LOAD_ID] == late.load_id)) == want and want
    assert per_file(stored) == everything
    assert IG.backfill(spark, lst, target).rows == 0 and IG.stored_cursor(spark, target) == before == top


def test_strict_runs_store_all_or_nothing(spark):
    runs = defaultdict(list)
    for _, _, rel, org, _, mtime, no, _, cls, _ in brute.lines(FOLDER):
        runs[org, mtime.date()].append((rel.encode(), no, cls))
    want = {}
    for run, lines in runs.items():
        stop = min((x for x in lines if x[2] in ("non_object", "bad_encoding")), default=None)
        good = sum(x[2] == "object" for x in lines)
        want[run] = ("stopped", 0, stop[0].decode(), *stop[1:]) if stop else ("loaded", good, None, None, None)
    got = {(r[0], r[1]): tuple(r[2:]) for r in ingest_jobs.ingest_strict(spark, FOLDER).collect()}
    assert got == want and {v[0] for v in want.values()} == {"stopped", "loaded"}
