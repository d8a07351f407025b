"""Exports published only when they landed as announced, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tenantlake.operators import exports as E
from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.plans import inputs
from tests import brute
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def test_exports_appear_whole_or_not_at_all(spark):
    records, files, announced = Counter(), Counter(), defaultdict(set)
    for path, *_, cls, _ in brute.lines(FOLDER, None):
        records[path.split("/")[0], *brute.tags(path)] += cls == "object"
    for path, _, length, _ in brute.listing(FOLDER):
        if brute.eligible(path, length, None) and None not in brute.tags(path):
            files[path.split("/")[0], *brute.tags(path)] += 1
    manifests = inputs.table(spark, FOLDER, "export_manifests")
    for m in manifests.collect():
        announced[m.folder, m.org_id, m.sync_ts].add((m.file_count, m.record_count))
    want = {}
    for key in files.keys() | announced.keys():
        sent = announced.get(key)
        n_files = sum(f for f, _ in sent) if sent else None
        n_records = sum(r for _, r in sent) if sent and all(r is not None for _, r in sent) else None
        good = files[key] > 0 and files[key] == n_files and n_records in (None, records[key])
        want[key] = (n_files, n_records, files[key], records[key], good, records[key] if good else 0)

    listing = inputs.listing(spark, FOLDER)
    targets = {folder: IG.new_target(spark, folder) for folder in {key[0] for key in files}}
    run = lambda given: {tuple(r)[:3]: tuple(r)[3:] for r in E.publish_verified_exports(spark, given, manifests, targets).collect()}
    late = listing.where(F.crc32("path") % 5 > 0)  # a fifth of the files has yet to land
    first = run(late)
    assert all(row[5] == (row[3] if row[4] else 0) for row in first.values())
    assert run(listing) == want and {row[4] for row in want.values()} == {True, False}
    rows = [spark.table(T.quote(t.name)).count() for t in targets.values()]
    assert run(listing) == want and rows == [spark.table(T.quote(t.name)).count() for t in targets.values()]
