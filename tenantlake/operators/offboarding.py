"""Moving everything stored for tenants who left out of the live tables into an archive.

Every table is archived before any live row goes. The archive is partitioned by load and tenant,
and each such part is written whole and replaces itself, so that a run that was stopped is simply
run again: what had left the live tables stays archived, and the rest follows. Loaded files stay
on the tables' lists of files, so that incremental runs don't load a tenant's old files again.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions import paths as P
from tenantlake.operators import ingest as IG
from tenantlake.operators import schema as SC
from tenantlake.operators import shared_table as SH
from tenantlake.operators import tables as T
from tenantlake.session import stored

PART = "_tenant"
DROPPED_AT_ONCE = 200


def offboard(spark: SparkSession, leaving: DataFrame, targets: list[IG.Target], shared: SH.SharedTable, archive: str) -> None:
    """Move the rows and quarantined lines of tenants in ``leaving`` (``org_id``) to tables in the namespace ``archive``.

    Ids match by exact text. Rows without a tenant and all other tenants' rows stay as they are.
    """
    leaving = stored(leaving.where("org_id IS NOT NULL").select(F.col("org_id").alias(PART)).distinct(), "leaving")
    tables = []
    for target in targets:
        if IG.exists(spark, target.name):
            tables.append((IG.version_table(spark, target), F.col("_org_id")))
            tables.append((target.quarantine, P.path_tag("_source_full", P.TENANT_TAG)))
    touched = {name: _archive(_of(spark.table(T.quote(name)), tenant, leaving), archived(name, archive), T.LOAD_ID) for name, tenant in tables}
    finished = SH.latest(spark, shared).select(T.LOAD_ID, SH.ATTEMPT)
    live = spark.table(T.quote(shared.rows)).join(finished, [T.LOAD_ID, SH.ATTEMPT], "left_semi")
    _archive(_of(live, F.col(SH.TENANT), leaving), archived(shared.rows, archive), SH.ATTEMPT)

    for name, tenant in tables:
        if touched[name]:
            _remove(spark, name, tenant, leaving, touched[name])
    _drop_parts(spark, shared, leaving)


def archived(name: str, archive: str) -> str:
    """The archive's table for a live one."""
    return f"{archive}.{name.rsplit('.', 1)[1]}"


def _of(rows: DataFrame, tenant: Column, leaving: DataFrame) -> DataFrame:
    return rows.withColumn(PART, tenant).join(leaving, PART, "left_semi")


def _archive(rows: DataFrame, name: str, load: str) -> set[str]:
    """Write leaving rows to the archive, by load and tenant; returns the loads that hold some."""
    spark = rows.sparkSession
    loads = {r[0] for r in rows.select(load).distinct().collect()}
    if loads:
        if not IG.exists(spark, name):
            rows.limit(0).write.partitionBy(load, PART).format("parquet").saveAsTable(T.quote(name))
        held = T.table_schema(spark, name).names
        new = [f"{T.quote(f.name)} {SC.ddl(f.dataType)}" for f in rows.schema if f.name not in held]
        if new:
            spark.sql(f"ALTER TABLE {T.quote(name)} ADD COLUMNS ({', '.join(new)})")
        T.append_loads(rows, name)
    return loads


def _remove(spark: SparkSession, name: str, tenant: Column, leaving: DataFrame, loads: set[str]) -> None:
    """Rewrite the loads of a table without leaving tenants' rows."""
    rows = spark.table(T.quote(name)).where(F.col(T.LOAD_ID).isin(*loads)).withColumn(PART, tenant)
    kept = rows.join(leaving, PART, "left_anti").drop(PART)
    left = {r[0] for r in kept.select(T.LOAD_ID).distinct().collect()}
    # Spark puts new partitions in place once all are written, so the rows can be read from the table itself.
    T.append_loads(kept, name)
    for load in loads - left:
        T.empty_load(spark, name, load)


def _drop_parts(spark: SparkSession, shared: SH.SharedTable, leaving: DataFrame) -> None:
    """Take leaving tenants' partitions out of the shared table, those of broken-off loads included."""
    parts = _of(spark.table(T.quote(shared.rows)), F.col(SH.TENANT), leaving).select(SH.ATTEMPT, SH.TENANT).distinct()
    for some in batched(stored(parts, "parts").toLocalIterator(), DROPPED_AT_ONCE):
        specs = ", ".join(f"PARTITION ({SH.ATTEMPT} = {T.literal(r[0])}, {SH.TENANT} = {T.literal(r[1])})" for r in some)
        spark.sql(f"ALTER TABLE {T.quote(shared.rows)} DROP IF EXISTS {specs}")


def rows_per_tenant(spark: SparkSession, names: list[str], tenant: str) -> DataFrame:
    """Rows that several tables hold together, by tenant; missing tables hold none."""
    counts = spark.createDataFrame([], "org_id string, rows long")
    for name in names:
        if IG.exists(spark, name):
            counts = counts.union(spark.table(T.quote(name)).groupBy(tenant).count())
    return counts.groupBy("org_id").agg(F.sum("rows").alias("rows"))
