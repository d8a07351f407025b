"""Running totals of arriving files for any batching, and commits that fail for good."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.sources import landing
from tenantlake.streaming import jobs as SJ
from tests import brute
from tests.conftest import data_dir, rows_of

FOLDER = data_dir("sf0.001")


def test_late_files_count_however_they_are_batched(spark):
    good, bad = Counter(), Counter()
    for path, *_, cls, _ in brute.lines(FOLDER, None):
        (good if cls == "object" else bad)[path] += 1
    hours, tenants = Counter(), Counter()
    for path, mtime, length, _ in brute.listing(FOLDER):
        hour = (mtime.replace(minute=0, second=0, microsecond=0, tzinfo=None), path.split("/")[0])
        hours.update({(*hour, "files"): 1, (*hour, "bytes"): length, (*hour, "records"): good[path]})
        if brute.eligible(path, length, None):
            tenant = (path.split("/")[0], brute.tags(path)[0])
            tenants.update({(*tenant, "files"): 1, (*tenant, "records"): good[path], (*tenant, "bad"): bad[path]})
    want_hours = sorted(((h, f, hours[h, f, "files"], hours[h, f, "bytes"], hours[h, f, "records"]) for h, f, what in hours if what == "files"), key=repr)
    want_tenants = sorted(((f, o, tenants[f, o, "files"], tenants[f, o, "records"], tenants[f, o, "bad"]) for f, o, what in tenants if what == "files"), key=repr)

    # Newest files first, so that most arrive far behind the batches before them.
    split = tempfile.mkdtemp(prefix="run-split-")
    listing = landing.read_listing(spark, f"{FOLDER}/landing_files.parquet")
    listing.repartitionByRange(4, listing.modification_time.desc()).write.mode("append").parquet(split)
    stream = SJ.stream_listing(spark, split, "*.parquet", max_files=1)
    for job, want in ((SJ.hourly_arrivals_stream, want_hours), (SJ.tenant_counts_stream, want_tenants)):
        name, ckpt = IG.new_target(spark, "totals").name, tempfile.mkdtemp(prefix="run-ckpt-")
        for _ in range(2):  # a restart adds nothing
            job(stream, name, f"{ckpt}/table", f"{ckpt}/checkpoint")
            assert rows_of(spark.table(T.quote(name))) == want
