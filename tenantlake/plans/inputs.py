"""Reading the input tables of a data folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlake.session import configure_session
from tenantlake.sources import landing


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing zone listing (path, modification_time, length, content)."""
    configure_session(spark)
    return landing.read_listing(spark, f"{data_dir.rstrip('/')}/landing_files.parquet")
