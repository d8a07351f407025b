"""Tables: namespaces, typed partitioned tables, and atomic, repeatable appends.

Without a table format that commits snapshots, concurrent Parquet appends
collide in a shared staging folder. Every load therefore writes into its own
``_load_id`` partition with dynamic partition overwrite: each job stages its
files separately and publishes only its own partitions, so loads of
different writers never touch each other, a failed load publishes nothing,
and re-running a load with the same id replaces it instead of doubling it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantlake.session import configure_session

LOAD_ID = "_load_id"


def new_load_id() -> str:
    return uuid.uuid4().hex


def quote(name: str) -> str:
    """A catalog identifier quoted part by part."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent (existing tables stay)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{loc}")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: tuple[str, ...] = (),
    fmt: str = "parquet",
    location: str | None = None,
) -> None:
    """Create a typed table if absent; an existing table and its rows are kept.

    Partition columns come last in the table, in ``partition_by`` order.
    """
    parts = list(partition_by)
    cols = [f for f in schema.fields if f.name not in parts] + [schema[p] for p in parts]
    ddl = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in cols)
    part = f" PARTITIONED BY ({', '.join(quote(p) for p in parts)})" if parts else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({ddl}) USING {fmt}{part}{loc}")


def table_schema(spark: SparkSession, name: str) -> StructType:
    return spark.table(quote(name)).schema


def append_load(df: DataFrame, name: str, load_id: str | None = None) -> str:
    """Append ``df`` to table ``name`` as one load and return its load id.

    The table must be partitioned by ``_load_id`` first. The rows are written
    in one job that replaces only the partitions of this load id: a new id
    appends, a reused id replaces that load, also where it now has fewer
    partitions or no rows.
    """
    spark = df.sparkSession
    configure_session(spark)
    reused = load_id is not None and not spark.sql(
        f"SHOW PARTITIONS {quote(name)} PARTITION ({quote(LOAD_ID)} = {literal(load_id)})"
    ).isEmpty()
    load_id = load_id or new_load_id()
    target = spark.table(quote(name))
    if LOAD_ID not in target.columns:
        raise ValueError(f"table {name} has no {LOAD_ID} partition column")
    if spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() != "dynamic":
        raise RuntimeError("dynamic partition overwrite must be on, or an append would replace the table")
    staged = df.withColumn(LOAD_ID, F.lit(load_id))
    missing = [c for c in target.columns if c not in staged.columns]
    for c in missing:
        staged = staged.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    ordered = staged.select(*[F.col(quote(c)).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    ordered.write.option("partitionOverwriteMode", "dynamic").insertInto(quote(name), overwrite=True)
    if reused:
        _withdraw_partitions(ordered, name, load_id)
    return load_id


def literal(value: object) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _withdraw_partitions(rows: DataFrame, name: str, load_id: str) -> None:
    """Take partitions of a load that ``rows``, its present content, does not have out of the table.

    Only the catalog entries go; the files stay in the table's folder, where nothing reads them.
    """
    spark = rows.sparkSession
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    stored = spark.table(quote(name)).where(F.col(LOAD_ID) == F.lit(load_id)).select(*parts).distinct()
    for old in stored.exceptAll(rows.select(*parts).distinct()).collect():
        spec = ", ".join(f"{quote(p)} = {literal(old[p])}" for p in parts)
        spark.sql(f"ALTER TABLE {quote(name)} DROP IF EXISTS PARTITION ({spec})")


def append_path(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), load_id: str | None = None) -> str:
    """Append ``df`` as one load to a plain Parquet folder (no catalog), partitioned by load id first."""
    load_id = load_id or new_load_id()
    (
        df.withColumn(LOAD_ID, F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_ID, *partition_by)
        .parquet(path)
    )
    return load_id


def read_path(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read a Parquet folder written by :func:`append_path`; partition values stay text."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_loads(df: DataFrame, name: str) -> None:
    """Write many loads in one job: each distinct ``_load_id`` in ``df`` replaces that load's partitions.

    Columns that ``df`` doesn't have are null in its rows.
    """
    spark = df.sparkSession
    configure_session(spark)
    target = spark.table(quote(name))
    value = lambda c: F.col(quote(c)) if c in df.columns else F.lit(None)
    ordered = df.select(*[value(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    ordered.write.option("partitionOverwriteMode", "dynamic").insertInto(quote(name), overwrite=True)


def insert_rows(df: DataFrame, name: str, replace_partitions: bool = False) -> None:
    """Append rows to a table, matching columns by name (insertInto alone is positional).

    ``replace_partitions`` replaces the partitions the rows fall in instead of appending.
    """
    target = df.sparkSession.table(quote(name))
    ordered = df.select(*[F.col(quote(c)).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    writer = ordered.write.option("partitionOverwriteMode", "dynamic")
    writer.insertInto(quote(name), overwrite=replace_partitions)


def empty_load(spark: SparkSession, name: str, load_id: str) -> None:
    """Take every row of a load out of a table that is partitioned by load id alone."""
    nothing = spark.createDataFrame([], StructType([f for f in table_schema(spark, name).fields if f.name != LOAD_ID]))
    spark.sql(f"INSERT OVERWRITE TABLE {quote(name)} PARTITION ({quote(LOAD_ID)} = {literal(load_id)}) SELECT * FROM {{nothing}}", nothing=nothing)


def stored_loads(spark: SparkSession, name: str) -> set[str]:
    """Load ids that a table partitioned by load id has partitions for."""
    return {r["p"] for r in spark.sql(f"SHOW PARTITIONS {quote(name)}").select(F.url_decode(F.substring_index("partition", "=", -1)).alias("p")).collect()}
