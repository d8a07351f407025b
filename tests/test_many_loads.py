"""Tables of many small loads are written in a few jobs, however many loads there are."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from tenantlake.plans import writer_jobs
from tests.conftest import rows_of

LOADS = 120


def _load(i):
    return f"load-{i:03d}"


# Made-up loads of up to four rows, some with none; each runs into the next two. Every seventh fails. The log holds some loads twice.
ROWS = [(f"r{k}", f"{i % 5:06d}", float(k), "w", "t", _load(i)) for i in range(LOADS) for k in range(i % 5)]
START = dt.datetime(2024, 1, 1)
LOG = [(_load(i), START + dt.timedelta(minutes=i), START + dt.timedelta(minutes=i + 2), "failed" if i % 7 == 0 else "completed") for i in range(LOADS)]
SIZES = Counter(r[5] for r in ROWS)
TENANTS = Counter(r[1] for r in ROWS)
STORED = [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in ROWS]
WANT = {
    "append_parallel_loads": [(i, "failed", 0, True) if status == "failed" else (i, "ok", SIZES[i], False) for i, _, _, status in LOG],
    "append_batches": STORED,
    "append_concurrent_tenants": [(t, n, len({r[5] for r in ROWS if r[1] == t})) for t, n in TENANTS.items()],
    "compact_tenant_table": STORED,
    "rerun_loads_idempotent": [(t, n, n) for t, n in TENANTS.items()],
}


@pytest.mark.parametrize("name", WANT)
def test_many_loads_take_few_jobs(spark, tmp_path, name):
    spark.createDataFrame(ROWS, "id string, org_id string, value double, source string, ts string, load_id string").write.parquet(f"{tmp_path}/writer_rows.parquet")
    spark.createDataFrame(LOG, "load_id string, started_at timestamp, finished_at timestamp, status string").write.parquet(f"{tmp_path}/load_log.parquet")
    spark.createDataFrame(LOG[1:9], "load_id string, started_at timestamp, finished_at timestamp, status string").write.mode("append").parquet(f"{tmp_path}/load_log.parquet")
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    before = last_job()
    got = getattr(writer_jobs, name)(spark, str(tmp_path))
    if "error" in got.columns:
        got = got.withColumn("error", got.error.isNotNull())
    assert rows_of(got) == sorted(WANT[name], key=repr)
    assert last_job() - before < LOADS
