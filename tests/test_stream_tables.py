"""Streams over stored tables read every row, whether a table is one file or a folder of files."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from tenantlake.plans import stream_jobs
from tenantlake.sources.landing import LISTING_SCHEMA
from tests.conftest import rows_of

JOBS = [
    stream_jobs.stream_arrivals_hourly,
    stream_jobs.stream_late_files,
    stream_jobs.stream_latest_invoice_state,
    stream_jobs.stream_quarantine,
    stream_jobs.stream_tenant_counts,
    stream_jobs.stream_writer_reconcile,
]




def _tables(spark):
    """Made-up files of one tenant, each a day newer by its tag and an hour older by its arrival, and two loads."""
    invoice = '{"InvoiceId": %d, "Total": 10, "Status": "sent", "UpdatedAt": "2024-01-0%dT00:00:00Z"}\nno record\n'
    texts = [(i, (invoice % (i % 2, i)).encode()) for i in range(1, 7)]
    files = [(f"invoices_v2/OrgId=1/SyncTs=2024-01-0{i}/{i}.jsonl", dt.datetime(2024, 2, 1, 12 - i), len(t), t) for i, t in texts]
    log = [(i, "1", status, 3) for i, status in (("a", "completed"), ("b", "failed"))]
    return {
        "landing_files": spark.createDataFrame(files, LISTING_SCHEMA),
        "load_log": spark.createDataFrame(log, "load_id string, org_id string, status string, rows_sent int"),
        "writer_rows": spark.createDataFrame([(str(i), "1", "a") for i in range(4)], "id string, org_id string, load_id string"),
    }


@pytest.mark.parametrize("job", JOBS)
def test_tables_of_several_files(spark, tmp_path, job):
    for name, rows in _tables(spark).items():
        rows.repartition(3).write.parquet(f"{tmp_path}/many/{name}.parquet")
        rows.coalesce(1).write.parquet(f"{tmp_path}/single/{name}")
        (tmp_path / "one").mkdir(exist_ok=True)
        shutil.copy(next((tmp_path / "single" / name).glob("*.parquet")), tmp_path / "one" / f"{name}.parquet")
    got = rows_of(job(spark, f"{tmp_path}/many"))
    assert got and got == rows_of(job(spark, f"{tmp_path}/one"))
