"""Loads of a shared table appear whole or not at all, also while they are written, run again or compacted."""

from __future__ import annotations

import concurrent.futures as cf
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from tenantlake.operators import shared_table as SH
from tenantlake.operators import tables as T
from tests.conftest import rows_of


def _rows(spark, n, tag):
    """Made-up rows over seven tenants; every fourth row is there twice."""
    row = F.struct(F.format_string(f"{tag}%d", F.floor(F.col("id") * 4 / 5)).alias("id"), F.format_string("%06d", F.floor(F.col("id") * 4 / 5) % 7).alias("org_id"))
    return spark.range(n).select(row.alias("r")).select("r.*", F.lit(1.5).alias("value"), F.lit("w").alias("source"), F.lit("t").alias("ts"))


def _counts(spark, table):
    return {r[0]: r[1] for r in spark.table(T.quote(table.name)).groupBy(T.LOAD_ID).count().collect()}


def test_readers_never_see_part_of_a_load(spark):
    table = SH.create(spark)
    sizes = {f"load-{i}": 20 + i for i in range(6)}
    seen = []
    with cf.ThreadPoolExecutor(4) as pool:
        writers = [pool.submit(SH.append, _rows(spark, n, i), table, i) for i, n in sizes.items()]
        while not all(w.done() for w in writers):
            seen.append(_counts(spark, table))
    assert all(w.result() for w in writers) and _counts(spark, table) == sizes
    assert seen and all(found.items() <= sizes.items() for found in seen)


def test_compaction_keeps_rows_and_newer_loads(spark):
    table = SH.create(spark)
    for tag in "abc":
        SH.append(_rows(spark, 30, tag), table, tag)
    before = rows_of(spark.table(T.quote(table.name)))
    SH.compact(spark, table, 2)
    assert rows_of(spark.table(T.quote(table.name))) == before
    files = defaultdict(set)
    stored = spark.table(T.quote(table.rows)).select("org_id", SH.ATTEMPT, F.col("_metadata.file_path").alias("file"))
    for r in stored.join(SH.latest(spark, table), SH.ATTEMPT, "left_semi").collect():
        files[r.org_id].add(r.file)
    assert len(files) == 7 and max(map(len, files.values())) <= 2
    SH.append(_rows(spark, 12, "b"), table, "b")
    assert _counts(spark, table) == {"a": 30, "b": 12, "c": 30}


def test_many_loads_in_one_job(spark):
    table = SH.create(spark)
    rows = _rows(spark, 40, "x").withColumn(T.LOAD_ID, F.col("org_id"))
    for _ in range(2):
        SH.append_many(rows, table)
    want = Counter(r.org_id for r in rows.collect())
    assert _counts(spark, table) == dict(want)
