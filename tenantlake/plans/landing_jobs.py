"""Jobs over the landing zone's files and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlake.operators import landing_reports as LR
from tenantlake.operators import record_reports as RR
from tenantlake.plans.inputs import listing, table


def list_landing_files(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    return LR.list_landing_files(listing(spark, data_dir), folder)


def scan_jsonl_lines(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    return LR.scan_jsonl_lines(listing(spark, data_dir), folder)


def extract_path_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return LR.extract_path_tags(listing(spark, data_dir))


def skip_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return LR.skip_small_files(listing(spark, data_dir))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return LR.landing_inventory(listing(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return LR.duplicate_files(listing(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return LR.late_files(listing(spark, data_dir))


def unknown_tenant_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return LR.unknown_tenant_files(listing(spark, data_dir), table(spark, data_dir, "tenants"))


def sync_tag_formats(spark: SparkSession, data_dir: str, cursor: str = "2001-01-01") -> DataFrame:
    return LR.sync_tag_formats(listing(spark, data_dir), cursor)


def export_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return LR.export_lag(listing(spark, data_dir))


def tenant_sync_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return LR.tenant_sync_freshness(listing(spark, data_dir), table(spark, data_dir, "tenants"))


def parse_json_records(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    return RR.parse_json_records(listing(spark, data_dir), folder)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.quarantine_summary(listing(spark, data_dir))


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.field_fill_rates(listing(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.schema_drift_report(listing(spark, data_dir))


def lineage_spoof_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.lineage_spoof_lines(listing(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.duplicate_lines(listing(spark, data_dir))


def flatten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.flatten_customer(listing(spark, data_dir))


def unnest_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    return RR.unnest_rows(listing(spark, data_dir))


def invoices_per_tenant_since_cursor(spark: SparkSession, data_dir: str, cursor: str = "2001-01-01") -> DataFrame:
    return RR.invoices_per_tenant_since_cursor(listing(spark, data_dir), cursor)
