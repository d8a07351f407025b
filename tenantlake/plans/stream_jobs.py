"""Streaming jobs run to the end of the available input, then read back.

The stored landing listing, one file or many, is read as a file stream with a
checkpoint in the shared folder; each job returns its result table once every
available file has been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.operators import ingest as IG
from tenantlake.operators import invoices as INV
from tenantlake.operators import schema as SC
from tenantlake.operators import tables as T
from tenantlake.plans.inputs import listing
from tenantlake.session import configure_session, unique_name, workspace_dir
from tenantlake.sources import landing
from tenantlake.streaming import jobs as SJ


def _setup(spark: SparkSession, label: str) -> tuple[str, str]:
    configure_session(spark)
    root = workspace_dir(spark, label)
    ns = unique_name("stream")
    T.ensure_namespace(spark, ns, f"{root}/{ns}.db")
    return root, ns


def _landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return SJ.stream_table(spark, f"{data_dir.rstrip('/')}/landing_files.parquet", landing.LISTING_SCHEMA)


def ingest_stream(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    root, ns = _setup(spark, "ingest_stream")
    target = IG.Target(f"{ns}.{folder}", f"{root}/{ns}.db/{folder}")
    schema = SC.infer_payload_schema(landing.object_records(listing(spark, data_dir), folder))
    SJ.ingest_stream(_landing_stream(spark, data_dir), target, f"{root}/checkpoint", folder, schema)
    t = spark.table(T.quote(target.name))
    return t.select(*[T.quote(c) for c in t.columns if c not in IG.INTERNAL])


def stream_quarantine(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    root, ns = _setup(spark, "stream_quarantine")
    table = f"{ns}.quarantine"
    SJ.quarantine_stream(_landing_stream(spark, data_dir), table, f"{root}/{ns}.db/quarantine", f"{root}/checkpoint", folder)
    return spark.table(T.quote(table)).select("_source_full", "line_no", "raw_line", "reason")


def stream_tenant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ns = _setup(spark, "stream_tenant_counts")
    table = f"{ns}.tenant_counts"
    SJ.tenant_counts_stream(_landing_stream(spark, data_dir), table, f"{root}/{ns}.db/tenant_counts", f"{root}/checkpoint")
    return spark.table(T.quote(table))


def stream_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ns = _setup(spark, "stream_arrivals_hourly")
    table = f"{ns}.arrivals_hourly"
    SJ.hourly_arrivals_stream(_landing_stream(spark, data_dir), table, f"{root}/{ns}.db/arrivals_hourly", f"{root}/checkpoint")
    return spark.table(T.quote(table)).select("window_start", "folder", "files", "bytes", "records")


def stream_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ns = _setup(spark, "stream_late_files")
    table = f"{ns}.late_files"
    SJ.late_files_stream(_landing_stream(spark, data_dir), table, f"{root}/{ns}.db/late_files", f"{root}/checkpoint")
    return spark.table(T.quote(table)).select("path", "folder", "org_id", "sync_ts", "newest_seen")


def stream_latest_invoice_state(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ns = _setup(spark, "stream_latest_invoice_state")
    state = f"{ns}.invoices"
    SJ.latest_invoice_state_stream(_landing_stream(spark, data_dir), state, f"{root}/checkpoint")
    return INV.read_state(spark, state)


def stream_writer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    root, ns = _setup(spark, "stream_writer_reconcile")
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("load_log", "writer_rows")]
    log_stream, rows_stream = (SJ.stream_table(spark, path, spark.read.parquet(path).schema) for path in paths)
    table = f"{ns}.reconcile"
    SJ.writer_reconcile_stream(log_stream, rows_stream, table, f"{root}/{ns}.db/reconcile", f"{root}/checkpoint")
    return spark.table(T.quote(table)).select("org_id", "expected", "actual", "diff", "ok")
