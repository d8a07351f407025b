"""Generated tenant rows: repeatable under any partitioning, and the Python generator agrees with Spark."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tenantlake.functions import generate as G
from tenantlake.sources import generated as GEN


def _tenants(spark, n=7):
    return spark.createDataFrame([(f"{i:06d}",) for i in range(n)], "org_id string")


def test_same_seed_same_rows_any_partitioning(spark):
    a = GEN.generate_tenant_rows(_tenants(spark), 25, "writer_A", 42, "2024-01-01 12:00:00")
    b = GEN.generate_tenant_rows(_tenants(spark).repartition(5), 25, "writer_A", 42, "2024-01-01 12:00:00")
    assert sorted(a.collect()) == sorted(b.collect())
    c = GEN.generate_tenant_rows(_tenants(spark), 25, "writer_A", 43, "2024-01-01 12:00:00")
    assert sorted(a.collect()) != sorted(c.collect())


def test_row_shapes(spark):
    rows = GEN.generate_tenant_rows(_tenants(spark), 30, "colab", 1, "2024-05-06 07:08:09.123456").collect()
    assert len(rows) == 7 * 30
    for r in rows:
        assert re.fullmatch(r"[a-z]{8}", r.id)
        assert 0 <= r.value <= 1000 and round(r.value, 2) == r.value
        assert r.ts == "2024-05-06T07:08:09.123456+00:00" and r.source == "colab"
    seq = GEN.generate_sequential_rows(_tenants(spark, 2), 12, 1, "2024-05-06 07:08:09").collect()
    assert sorted(r.id for r in seq if r.org_id == "000001") == sorted(f"id_{i}" for i in range(12))
    assert {r.ts for r in seq} == {"2024-05-06T07:08:09.000000+00:00"}


def test_python_generator_matches_spark(spark):
    args = spark.createDataFrame([("L1", 5, "000001", "w1"), ("L2", 3, "000002", "w2")], "load_id string, n int, org_id string, source string")
    got = sorted((r.load_id, r.id, r.org_id, r.value, r.source) for r in GEN.generator_source(args, "2024-01-01").collect())
    expected = sorted(
        (lid, G.python_random_id(lid, org, i), org, G.python_uniform_value(lid, org, i), src)
        for lid, n, org, src in [("L1", 5, "000001", "w1"), ("L2", 3, "000002", "w2")]
        for i in range(n)
    )
    assert got == expected
    jvm = GEN.generate_tenant_rows(spark.createDataFrame([("000001",)], "org_id string"), 5, "w1", "L1", "2024-01-01")
    assert sorted((r.id, r.value) for r in jvm.collect()) == sorted((e[1], e[3]) for e in expected if e[0] == "L1")
    assert F is not None
