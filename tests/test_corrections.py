"""Corrected files replace the files they correct, found by comparing every pair in plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb
import pytest

from tenantlake.operators import corrections
from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.plans import ingest_jobs
from tenantlake.sources.landing import LISTING_SCHEMA
from tests import brute
from tests.conftest import data_dir, rows_of


def _families(landed, corrected):
    files = {}
    for again, listing in ((False, landed), (True, corrected)):
        for path, when, length, content in listing:
            if brute.eligible(path, length, None):
                objects = [raw for raw in brute.split_lines(content) if brute.parse(raw)[0] == "object"]
                files[path] = (path.split("/")[0], brute.tags(path)[0]), when, again, len(objects), {raw for raw in objects if len(raw) >= 20}
    root = {}
    for path in sorted(files, key=lambda p: files[p][1]):
        owner, when, again, _, lines = files[path]
        options = [(len(lines & f[4]), f[1], p.encode(), p) for p, f in files.items() if again and f[0] == owner and f[1] < when]
        best = max((o for o in options if o[0] and 4 * o[0] >= len(lines)), default=None)
        root[path] = root[best[3]] if best else path
    members = {}
    for path, first in root.items():
        members.setdefault(first, []).append(path)
    out = []
    for first, paths in members.items():
        if any(files[p][2] for p in paths):
            last = max(paths, key=lambda p: (files[p][1], p.encode()))
            out.append((first, len(paths) - 1, last, files[first][3], files[last][3]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_families_equal_a_comparison_of_all_pairs(spark, sf):
    read = lambda name: duckdb.execute(f"SELECT path, modification_time, length, content FROM read_parquet('{data_dir(sf)}/{name}.parquet')").fetchall()
    want = _families(read("landing_files"), read("corrected_files"))
    assert want and rows_of(ingest_jobs.apply_corrected_files(spark, data_dir(sf))) == want


def _file(name, day, *ids, org="000001"):
    content = "\n".join(json.dumps({"InvoiceId": i, "Remarks": "made up for the test"}) for i in ids).encode()
    return f"invoices/OrgId={org}/{name}.jsonl", dt.datetime(2024, 1, day), len(content), content


def test_tables_hold_the_latest_records_only(spark):
    landed = [_file("a", 1, *range(8)), _file("a-copy", 2, *range(8)), _file("other", 1, *range(50, 58)), _file("a", 1, *range(8), org="000002")]
    again = [
        _file("b", 3, *range(6), 90), _file("c", 4, *range(2, 6), 90, 91), _file("late", 4, *range(8)),
        _file("new", 5, 70, 71), _file("early", 1, *range(8), org="000002"),
    ]
    frame = lambda rows: spark.createDataFrame(rows, LISTING_SCHEMA)
    target = IG.new_target(spark, "invoices")
    IG.ingest_full(spark, frame(landed), target, "invoices")
    for _ in range(2):
        got = rows_of(corrections.apply_corrections(spark, frame(landed), frame(again), {"invoices": target}))
        assert got == _families(landed, again)
        families = {r[0].split("/", 1)[1]: r[2] for r in got}
        assert families["OrgId=000001/a-copy.jsonl"].endswith("late.jsonl")
        # Not corrected: a, other and the second tenant's files, of which neither came before the other.
        want = {"a": 8, "other": 8, "late": 8, "new": 2, "early": 8}
        stored = Counter(r[0] for r in spark.table(T.quote(target.name)).select("_source_full").collect())
        assert stored == {f"OrgId=000001/{k}.jsonl": n for k, n in want.items() if k != "early"} | {f"OrgId=000002/{k}.jsonl": 8 for k in ("a", "early")}
