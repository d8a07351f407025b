"""Line splitting, classification, tags and record reports against plain-Python oracles."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tenantlake.operators import record_reports as RR
from tenantlake.plans import landing_jobs
from tenantlake.sources import landing
from tests import brute
from tests.conftest import data_dir, rows_of

SCALES = ["sf0.01", "odd"]


def _listing(spark, rows):
    data = [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in rows]
    return spark.createDataFrame(data, landing.LISTING_SCHEMA)


def test_line_classes_of_made_up_lines(spark):
    # Deliberately malformed and oddly encoded lines, made up for this test.
    lines = [
        b'{"a":1}', b'{"a":1}', b'{"a":1,"a":2}', b'{"a":1,"_org_id":"spoof"}', b'\xef\xbb\xbf{"a":1}', b"",
        b'{"a":', b"{'a':1}", b'{"a":1} x', b'{"a":1}{"a":2}', b'{"a":NaN}', b'{"a":-Infinity,"b":"NaN"}',
        b"[]", b'[{"a":1}]', b"null", b"42", b"\xff{}", b'  {"b":2}\t', b'1, "x":2', b'{"a":NaN1}',
        b'{"a":"x\\"NaN"}', b'{"a":-NaN}', b'{"a":1Infinity}', b'{"a":Infinity1}',
    ]
    content = b"\r\n".join(lines[:5]) + b"\n" + b"\r".join(lines[5:]) + b"\n"
    lst = _listing(spark, [("f/OrgId=1/a.jsonl", content)])
    got = {r.line_no: (r["class"], r["keys"]) for r in RR.parse_json_records(lst, "f").collect()}
    expected = {}
    for i, raw in enumerate(brute.split_lines(content), start=1):
        cls, value = brute.parse(raw)
        keys = sorted(set(value), key=lambda k: k.encode()) if cls == "object" else None
        expected[i] = (cls, keys)
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_parse_json_records_matches_json_loads(spark, scale):
    folder = data_dir(scale)
    got = {(r._source_full, r.line_no): (r["class"], r["keys"]) for r in landing_jobs.parse_json_records(spark, folder).collect()}
    expected = {}
    for path, _, rel, _, _, _, i, raw, cls, value in brute.lines(folder):
        keys = sorted(set(value), key=lambda k: k.encode()) if cls == "object" else None
        expected[(rel, i)] = (cls, keys)
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_scan_lines_bytes_and_text(spark, scale):
    folder = data_dir(scale)
    got = {(r._source_full, r.line_no): (r.n_bytes, r.valid_utf8, r.value) for r in landing_jobs.scan_jsonl_lines(spark, folder).collect()}
    expected = {}
    for path, mtime, length, content in brute.listing(folder):
        if path.split("/")[0] != "invoices_v2" or not path.split("/")[-1].endswith(".jsonl"):
            continue
        for i, raw in enumerate(brute.split_lines(content), start=1):
            try:
                text, ok = raw.decode("utf-8"), True
            except UnicodeDecodeError:
                text, ok = None, False
            expected[(path.split("/", 1)[1], i)] = (len(raw), ok, text)
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_invoices_per_tenant_since_cursor(spark, scale):
    folder = data_dir(scale)
    acc = defaultdict(lambda: [0, 0, None])
    for _, _, _, org, sync, _, _, _, cls, value in brute.lines(folder):
        if cls != "object" or (sync and sync < "2001-01-01"):
            continue
        a = acc[org]
        a[0] += 1
        d = brute.amount(value.get("Total"))
        if d is not None:
            a[1] += brute.cents(d)
        if sync:
            a[2] = sync if a[2] is None else max(a[2], sync)
    expected = sorted(((k, *v) for k, v in acc.items()), key=repr)
    assert rows_of(landing_jobs.invoices_per_tenant_since_cursor(spark, folder)) == expected


@pytest.mark.parametrize("scale", ["odd"])
def test_record_reports(spark, scale):
    folder = data_dir(scale)
    rows = brute.lines(folder, None)
    # quarantine summary
    per = Counter()
    files = defaultdict(set)
    totals = Counter()
    for path, fld, _, org, _, _, _, _, cls, _ in rows:
        totals[(fld, org)] += 1
        if cls != "object":
            per[(fld, org, cls)] += 1
            files[(fld, org, cls)].add(path)
    expected = sorted(((f, o, c, n, len(files[(f, o, c)]), round(n / totals[(f, o)], 6)) for (f, o, c), n in per.items()), key=repr)
    assert rows_of(landing_jobs.quarantine_summary(spark, folder)) == expected
    # duplicate lines
    dup = defaultdict(Counter)
    for path, fld, _, org, _, _, _, raw, cls, _ in rows:
        if cls == "object":
            dup[(fld, org, hashlib.sha256(raw).hexdigest())][path] += 1
    expected = sorted(
        ((f, o, h, sum(c.values()), len(c), max(c.values()) >= 2) for (f, o, h), c in dup.items() if sum(c.values()) > 1),
        key=repr,
    )
    assert rows_of(landing_jobs.duplicate_lines(spark, folder)) == expected
    # fill rates
    recs = Counter()
    present = Counter()
    filled = Counter()
    for _, fld, _, org, _, _, _, _, cls, value in rows:
        if cls == "object":
            recs[(fld, org)] += 1
            for k, v in value.items():
                present[(fld, org, k)] += 1
                filled[(fld, org, k)] += v is not None
    expected = sorted(
        ((f, o, k, recs[(f, o)], n, filled[(f, o, k)], round(filled[(f, o, k)] / recs[(f, o)], 6)) for (f, o, k), n in present.items()),
        key=repr,
    )
    assert rows_of(landing_jobs.field_fill_rates(spark, folder)) == expected


def test_unnest_and_flatten(spark):
    folder = data_dir("odd")
    children = []
    flat = []
    for _, _, rel, _, _, _, i, _, cls, value in brute.lines(folder):
        if cls != "object":
            continue
        c = value.get("Customer")
        c = c if isinstance(c, dict) else {}
        cid = c.get("Id")
        flat.append((rel, i, cid if isinstance(cid, int) and not isinstance(cid, bool) else None,
                     c.get("Name") if isinstance(c.get("Name"), str) else None,
                     c.get("Country") if isinstance(c.get("Country"), str) else None))
        rows = value.get("Rows")
        if isinstance(rows, list):
            for pos, e in enumerate(rows):
                e = e if isinstance(e, dict) else {}

                def num(x):
                    return float(x) if isinstance(x, (int, type(brute.Decimal(0)))) and not isinstance(x, bool) else None

                line = e.get("Line")
                children.append((rel, i, pos, line if isinstance(line, int) and not isinstance(line, bool) else None,
                                 e.get("Article") if isinstance(e.get("Article"), str) else None, num(e.get("Qty")), num(e.get("Price"))))
    assert rows_of(landing_jobs.unnest_arrays(spark, folder)) == sorted((tuple(brute_norm(x) for x in r) for r in children), key=repr)
    assert rows_of(landing_jobs.flatten_objects(spark, folder)) == sorted(flat, key=repr)


def brute_norm(x):
    return round(x, 6) if isinstance(x, float) else x


def test_plan_reads_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    plan = landing_jobs.extract_path_tags(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert F is not None
