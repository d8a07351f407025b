"""Jobs over the shared tenant table, its load log and generated tenant rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.operators import loads as LD
from tenantlake.operators import repairs as R
from tenantlake.operators import shared_table as SH
from tenantlake.operators import tables as T
from tenantlake.operators import writer_audit as W
from tenantlake.plans.inputs import table
from tenantlake.session import unique_name, workspace_dir
from tenantlake.sources import generated as GEN


def _rows(spark, data_dir):
    return table(spark, data_dir, "writer_rows")


def _log(spark, data_dir):
    return table(spark, data_dir, "load_log")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.count_rows(_rows(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.reconcile_counts(_rows(spark, data_dir), _log(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.load_report(_rows(spark, data_dir), _log(spark, data_dir))


def retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.retry_duplicates(_rows(spark, data_dir))


def orphan_writer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.orphan_writer_rows(_rows(spark, data_dir), _log(spark, data_dir))


def misrouted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.misrouted_rows(_rows(spark, data_dir), _log(spark, data_dir))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.load_latency(_log(spark, data_dir))


def concurrent_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.concurrent_overlap(_log(spark, data_dir))


def tenant_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.tenant_partition_skew(_rows(spark, data_dir))


def from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.from_records(_rows(spark, data_dir))


def _stored(spark: SparkSession, shared: SH.SharedTable) -> DataFrame:
    return spark.table(T.quote(shared.name)).select(*W.ROW_COLUMNS, "_load_id")


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored batch committed as its own load into a new tenant-partitioned table, read back."""
    shared = LD.append_batches(spark, _rows(spark, data_dir), _log(spark, data_dir))
    return _stored(spark, shared)


def append_concurrent_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads that overlapped in time written concurrently; rows and loads stored per tenant."""
    shared = LD.append_concurrent(spark, _rows(spark, data_dir), _log(spark, data_dir))
    return _stored(spark, shared).groupBy("org_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_load_id").alias("loads")
    )


def append_parallel_loads(spark: SparkSession, data_dir: str, max_parallel: int = 4) -> DataFrame:
    """One load per logged attempt, at most ``max_parallel`` at a time; logged failures are made to fail."""
    fault = F.when(F.col("status") == "failed", F.format_string("load %s failed while writing", "_load_id"))
    last = _log(spark, data_dir).groupBy(F.col("load_id").alias("_load_id")).agg(F.max_by("status", "started_at").alias("status"))
    log = last.select("_load_id", fault.alias(LD.FAULT))
    loads = log.join(LD.batches(_rows(spark, data_dir)), "_load_id", "left")
    shared, outcomes = LD.append_parallel_batches(loads, max_parallel)
    written = _stored(spark, shared).groupBy("_load_id").agg(F.count(F.lit(1)).alias("rows_written"))
    return outcomes.join(written, outcomes.load_id == written._load_id, "left").select(
        "load_id", "outcome", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"), "error"
    )


def rerun_loads_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table load by load, then re-run every load with its own id: counts per tenant do not change."""
    rows, log = _rows(spark, data_dir), _log(spark, data_dir)
    shared = LD.append_batches(spark, rows, log)
    before = (
        _stored(spark, shared).groupBy("org_id").agg(F.count(F.lit(1)).alias("rows_before")).checkpoint(eager=True)
    )
    rerun = rows.where(F.col("load_id").isNotNull()).select(*W.ROW_COLUMNS, F.col("load_id").alias("_load_id"))
    SH.append_many(rerun, shared)
    after = _stored(spark, shared).groupBy("org_id").agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, "org_id", "full").select(
        "org_id",
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
    )


def compact_tenant_table(spark: SparkSession, data_dir: str, max_files: int = 1) -> DataFrame:
    """The load-by-load table rewritten into at most ``max_files`` files per tenant partition."""
    shared = LD.append_batches(spark, _rows(spark, data_dir), _log(spark, data_dir))
    SH.compact(spark, shared, max_files)
    return _stored(spark, shared)


def write_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored rows written with one partition folder per tenant; rows per partition read back."""
    root = workspace_dir(spark, "by_tenant")
    ns = unique_name("lake")
    T.ensure_namespace(spark, ns, f"{root}/{ns}.db")
    name = f"{ns}.tenant_rows"
    schema = W.from_records(_rows(spark, data_dir)).schema
    T.ensure_table(spark, name, schema, ("org_id",), location=f"{root}/{ns}.db/tenant_rows")
    T.insert_rows(W.from_records(_rows(spark, data_dir)).hint("rebalance", "org_id"), name)
    return spark.table(T.quote(name)).groupBy("org_id").agg(F.count(F.lit(1)).alias("rows"))


def repair_shared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared table with every committed row once under its own tenant; removed rows go to a table beside it."""
    root, ns = workspace_dir(spark, "repaired"), unique_name("lake")
    T.ensure_namespace(spark, ns, f"{root}/{ns}.db")
    kept, aside = R.split_copies(_rows(spark, data_dir), _log(spark, data_dir))
    for name, rows in (("tenant_rows", kept), ("tenant_rows__removed", aside)):
        T.ensure_table(spark, f"{ns}.{name}", rows.schema, ("org_id",), location=f"{root}/{ns}.db/{name}")
        T.insert_rows(rows.hint("rebalance", "org_id"), f"{ns}.{name}")
    return spark.table(T.quote(f"{ns}.tenant_rows")).select(*kept.columns)


def generate_tenant_rows(
    spark: SparkSession, data_dir: str, n: int = 10, source: str = "writer_A", seed=0,
    ts: dt.datetime | str | None = None,
) -> DataFrame:
    return GEN.generate_tenant_rows(table(spark, data_dir, "tenants"), n, source, seed, ts)


def generate_sequential_rows(
    spark: SparkSession, data_dir: str, n: int = 10, seed=0, ts: dt.datetime | str | None = None
) -> DataFrame:
    return GEN.generate_sequential_rows(table(spark, data_dir, "tenants"), n, seed, ts)


def generator_source(spark: SparkSession, data_dir: str, ts: dt.datetime | str | None = None) -> DataFrame:
    """The Python row generator run once per logged load with a reported batch size."""
    args = _log(spark, data_dir).where(F.col("rows_sent").isNotNull()).select(
        "load_id", F.col("rows_sent").alias("n"), "org_id", F.col("writer").alias("source")
    )
    return GEN.generator_source(args, ts)


def append_parquet_dataset(
    spark: SparkSession, data_dir: str, runs: int = 20, n: int = 10, seed: int = 0,
    ts: dt.datetime | str | None = None,
) -> DataFrame:
    """``runs`` sequential batches appended as new loads to a plain Parquet folder, read back."""
    tenants = table(spark, data_dir, "tenants")
    stamp = ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    path = f"{workspace_dir(spark, 'parquet_dataset')}/tenant_rows"
    for k in range(1, runs + 1):
        T.append_path(GEN.generate_sequential_rows(tenants, n, seed + k, stamp), path)
    schema = "id string, org_id string, value double, ts string, _load_id string"
    return T.read_path(spark, path, schema).select("id", "org_id", "value", "ts", "_load_id")
