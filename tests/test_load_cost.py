"""What loads spend on each line: how it is split off, compiled and staged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tenantlake.functions import jsonvalues as J
from tenantlake.functions import lines as L
from tenantlake.operators import ingest as IG
from tenantlake.operators import offboarding as OFF
from tenantlake.operators import schema as SC
from tenantlake.operators import tables as T
from tenantlake.plans import ingest_jobs
from tenantlake.sources import landing


def test_lines_end_at_every_kind_of_break(spark):
    contents = [b"", b"\n", b"a", b"a\r\nb\rc\nd", b"a\n\r", b"a\r\n\r\n", b"\r\r\n", b"\xff\x00 \xc3\xa9\r\n"]
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(contents)], "i int, content binary")
    found = df.select("i", L.line_array("content").alias("lines")).orderBy("i").collect()
    assert [[line.encode("latin-1") for line in r.lines] for r in found] == [c.splitlines() for c in contents]


def test_generated_methods_are_small_enough_to_be_compiled(spark):
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_new_files_are_staged_once(spark, monkeypatch):
    staged = []

    class Counted(IG.Staged):
        def __init__(self, *args):
            staged.append(args)
            super().__init__(*args)

    monkeypatch.setattr(IG, "Staged", Counted)
    file = ("inv/OrgId=A/SyncTs=2024-01-02/a.jsonl", dt.datetime(2024, 3, 1), 16, bytearray(b'{"k": 1}\nbroken\n'))
    target = IG.new_target(spark, "inv")
    result = IG.ingest_incremental(spark, spark.createDataFrame([file], landing.LISTING_SCHEMA), target, "inv")
    assert (len(staged), result.rows, result.quarantined) == (1, 1, 1)
    assert [r[0] for r in spark.table(T.quote(target.name)).select(T.LOAD_ID).collect()] == [result.load_id]


def test_only_lines_with_long_numbers_are_read_for_values_that_do_not_fit(spark):
    lines = ['{"k":1.5}', '{"k": [12, 123456789012.45]}', '{"k":1e5}', '{"k":"2024-01-01T00:00:00+00:00"}', '{"k":1234567890123456}', '{"k": [1,-0.12345678901234567]}', '{"k":1.5e-30}', '{"k":\t1E40}']
    df = spark.createDataFrame([(i, bytearray(line.encode())) for i, line in enumerate(lines)], "i int, raw_line binary")
    assert [r[0] for r in df.where(J.has_long_number("raw_line")).orderBy("i").collect()] == [4, 5, 6, 7]


def test_long_numbers_are_kept_as_text_among_short_ones(spark):
    rows = ['{"k": [1, 2.5]}', '{"k": [9007199254740993, 2.5]}', '{"k": [0.25, 3]}']
    file = ("inv/OrgId=A/SyncTs=2024-01-02/a.jsonl", dt.datetime(2024, 3, 1), 99, bytearray("\n".join(rows).encode()))
    target = IG.new_target(spark, "inv")
    IG.ingest_full(spark, spark.createDataFrame([file], landing.LISTING_SCHEMA), target, "inv")
    stored = {(tuple(r.k) if r.k else None, r.k_raw) for r in spark.table(T.quote(target.name)).collect()}
    assert stored == {((1.0, 2.5), None), (None, "[9007199254740993, 2.5]"), ((0.25, 3.0), None)}


def _files(spark, *tags, folder="inv"):
    """One file with one record for each sync tag, a day apart."""
    day = lambda i: dt.datetime(2024, 3, 1) + dt.timedelta(days=i)
    rows = [(f"{folder}/OrgId=A/SyncTs={tag}/{i}.jsonl", day(i), 9, bytearray(b'{"k": 1}\n')) for i, tag in enumerate(tags)]
    return spark.createDataFrame(rows, landing.LISTING_SCHEMA)


def test_types_that_many_loads_share_are_read_once(spark, monkeypatch):
    SC.seen_type.cache_clear()
    read, parse = [], SC._parse
    monkeypatch.setattr(SC, "_parse", lambda text, types: read.append(text) or parse(text, types))
    files = landing.object_records(_files(spark, *["2024-01-01"] * 200), "inv")
    seen = SC.seen_in_loads(files.withColumn("load", IG.by_arrival_day()), "load")
    assert (len(seen), len(read)) == (200, 1)


def test_daily_loads_do_not_join_lines_with_files(spark, monkeypatch):
    published, publish = [], IG.publish
    monkeypatch.setattr(IG, "publish", lambda spark, lines, target: published.extend(lines.inputFiles()) or publish(spark, lines, target))
    target = IG.new_target(spark, "inv")
    facts = IG.ingest_daily(spark, _files(spark, "2024-02-01", "2024-01-01", "2024-02-02"), target, "inv")
    assert {r._sync_ts: r.read for r in facts.collect()} == {"2024-02-01": True, "2024-01-01": False, "2024-02-02": True}
    assert sorted(r[0] for r in spark.table(T.quote(target.name)).select("_sync_ts").collect()) == ["2024-02-01", "2024-02-02"]
    assert published and not any("/file-facts-" in name for name in published)


def test_only_files_that_may_be_read_again_are_parsed_again(spark, monkeypatch):
    parsed, facts = [], IG.file_facts
    monkeypatch.setattr(ingest_jobs, "listing", lambda spark, data_dir: _files(spark, "2024-02-01", "2024-01-01", ""))
    monkeypatch.setattr(IG, "file_facts", lambda files, folder: parsed.append(files.count()) or facts(files, folder))
    assert sorted(tuple(r)[1:] for r in ingest_jobs.dedupe_cursor_boundary(spark, "", "inv").collect()) == [(1, 0), (1, 0)]
    assert parsed == [2]


def test_rows_that_stay_are_rewritten_without_a_copy(spark, monkeypatch):
    copies, stored = [], OFF.stored
    monkeypatch.setattr(OFF, "stored", lambda df, label: copies.append(label) or stored(df, label))
    target = IG.new_target(spark, "inv")
    IG.ingest_by_day(spark, _files(spark, "2024-01-01", "2024-01-02"), target, "inv")
    table = IG.version_table(spark, target)
    leaving = spark.createDataFrame([("2024-01-01",)], f"{OFF.PART} string")
    OFF._remove(spark, table, F.col("_sync_ts"), leaving, {"2024-03-01", "2024-03-02"})
    assert [r[0] for r in spark.table(T.quote(table)).select("_sync_ts").collect()] == ["2024-01-02"]
    assert copies == []
