"""Cases with long chains, large groups, odd amounts and real folders of files."""

from __future__ import annotations

import datetime as dt
import os

from tenantlake.operators import exports, record_reports
from tenantlake.sources import landing
from tenantlake.streaming import jobs


def test_real_folder_of_files(spark, tmp_path):
    root = tmp_path / "landing zone"
    names = ["invoices_v2/OrgId=007/SyncTs=2024-01-01/a.jsonl", "invoices_v2/OrgId=5%2B+ x/SyncTs=2024/b c.jsonl"]
    for name in names:
        os.makedirs(os.path.dirname(root / name))
        (root / name).write_bytes(b'{"Total": 1}\n')
    rows = landing.read_landing_root(spark, str(root)).collect()
    assert sorted(r.path for r in rows) == sorted(names) and {bytes(r.content) for r in rows} == {b'{"Total": 1}\n'}
    jobs.run_to_end(jobs.stream_landing_root(spark, str(root)).writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "state"))
    assert sorted(r.path for r in spark.read.parquet(str(tmp_path / "out")).collect()) == sorted(names)


def listing(spark, lines):
    content = bytearray("\n".join(lines), "utf-8")
    row = ("invoices_v2/OrgId=t/SyncTs=2024-01-01/a.jsonl", dt.datetime(2024, 1, 2), len(content), content)
    return spark.createDataFrame([row], landing.LISTING_SCHEMA)


def test_cents_are_rounded_once_and_large_totals_do_not_stop_the_report(spark):
    cents = lambda *totals: record_reports.invoices_per_tenant_since_cursor(listing(spark, [f'{{"Total": {t}}}' for t in totals])).first().total_cents
    assert cents("1.00499999999999") == 100 and cents("1.005", "-1.005", '"2.5"') == 250
    assert cents("1e20") is None and cents("1e20", "-1e20", "3") == 300


def test_constant_volume_shows_an_outlier(spark):
    rows = [("f", "t", str(i), 1, 100_000 if i == 11 else 100, None) for i in range(12)] + [("f", "new", "1", 1, 90_000, None), ("f", "new", "2", 1, 101, None)]
    df = spark.createDataFrame(rows, "folder string, org_id string, sync_ts string, landed_files int, landed_records long, expected_records long")
    assert {(r.org_id, r.sync_ts, r.anomaly) for r in exports.export_volume_anomalies(df).collect()} == {("t", "11", "high"), ("new", "1", "high")}
