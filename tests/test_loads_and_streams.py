"""Atomic loads, stream restarts and the failure model."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow.parquet as pq

from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.plans import ingest_jobs, landing_jobs, writer_jobs
from tenantlake.streaming import jobs as SJ
from tests.conftest import data_dir, rows_of


def test_write_by_tenant_keeps_text_ids(spark):
    got = {r.org_id: r.rows for r in writer_jobs.write_by_tenant(spark, data_dir("odd")).collect()}
    con = duckdb.connect()
    path = os.path.join(data_dir("odd"), "writer_rows.parquet")
    expected = dict(con.execute(f"SELECT org_id, count(*) FROM read_parquet('{path}') GROUP BY org_id").fetchall())
    assert got == expected


def _split_listing(folder, parts):
    """The stored listing rewritten as several files, in arrival order, so a stream sees several batches."""
    table = pq.read_table(os.path.join(folder, "landing_files.parquet")).sort_by([("modification_time", "ascending"), ("path", "ascending")])
    out = tempfile.mkdtemp(prefix="run-listing-")
    step = max(1, table.num_rows // parts + 1)
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if chunk.num_rows:
            name = os.path.join(out, f"part-{i:03d}.parquet")
            pq.write_table(chunk, name)
            # A file stream takes files oldest first; distinct whole-second times keep that order exact.
            os.utime(name, (1_000_000_000 + i, 1_000_000_000 + i))
    return out


def test_stream_ingest_batches_and_restart(spark):
    folder = data_dir("sf0.001")
    split = _split_listing(folder, 5)
    target = IG.new_target(spark, "invoices_v2")
    checkpoint = tempfile.mkdtemp(prefix="run-ckpt-")
    SJ.ingest_stream(SJ.stream_listing(spark, split, "*.parquet", max_files=2), target, checkpoint)
    SJ.ingest_stream(SJ.stream_listing(spark, split, "*.parquet", max_files=2), target, checkpoint)
    cols = ["_org_id", "_sync_ts", "_source_file_name", "_source_full"]
    streamed = spark.table(T.quote(target.name)).select(*cols)
    full = ingest_jobs.ingest_full(spark, folder).select(*cols)
    assert rows_of(streamed) == rows_of(full)


def test_stream_late_files_and_counts_across_batches(spark):
    folder = data_dir("sf0.01")
    split = _split_listing(folder, 7)
    ckpt = tempfile.mkdtemp(prefix="run-ckpt-")
    table = f"{IG.new_target(spark, 'late').name}_alerts"
    SJ.late_files_stream(SJ.stream_listing(spark, split, "*.parquet", max_files=1), table, ckpt + "/t", ckpt + "/c")
    got = spark.table(T.quote(table)).select("path", "folder", "org_id", "sync_ts", "newest_seen")
    assert rows_of(got) == rows_of(landing_jobs.late_files(spark, folder))
