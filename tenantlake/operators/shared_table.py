"""One table for many writers, in which readers see every load whole or not at all.

A load may span any number of tenants. Its rows go to partitions of an attempt of their own,
which no reader sees. One small file then lists the load as finished with this attempt; the
table that readers query is a view of the rows whose attempt is the latest finished one of their
load. A writer that dies before leaves rows that never show; running a load again replaces it at
once; a rewrite into fewer files is one more attempt that holds many loads.

Readers in other applications see new loads after ``REFRESH TABLE <name>__finished``.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tenantlake.operators import tables as T
from tenantlake.session import stored, unique_name, workspace_dir

ATTEMPT = "_attempt"
COMMIT_GROUP = 1000
TENANT = "org_id"
ROWS_SCHEMA = StructType(
    [StructField(c, DoubleType() if c == "value" else StringType()) for c in ("id", "value", "source", "ts", T.LOAD_ID, ATTEMPT, TENANT)]
)
FINISHED_SCHEMA = StructType(
    [StructField(T.LOAD_ID, StringType()), StructField(ATTEMPT, StringType()), StructField("finished_at", LongType()), StructField("rewrites", LongType())]
)


@dataclass
class SharedTable:
    """The view that readers query, and the folder of the tables behind it."""

    name: str
    location: str

    @property
    def rows(self) -> str:
        return f"{self.name}__rows"

    @property
    def finished(self) -> str:
        return f"{self.name}__finished"


def create(spark: SparkSession, label: str = "tenant_rows") -> SharedTable:
    """A new namespace in the shared folder with an empty table."""
    root = workspace_dir(spark, label)
    ns = unique_name("lake")
    T.ensure_namespace(spark, ns, f"{root}/{ns}.db")
    table = SharedTable(f"{ns}.tenant_rows", f"{root}/{ns}.db/tenant_rows")
    ensure(spark, table)
    return table


def ensure(spark: SparkSession, table: SharedTable) -> None:
    """Create the table if absent; one that is there keeps its rows."""
    _folder(spark, f"{table.location}/finished")
    T.ensure_table(spark, table.rows, ROWS_SCHEMA, (ATTEMPT, TENANT), location=f"{table.location}/rows")
    T.ensure_table(spark, table.finished, FINISHED_SCHEMA, fmt="json", location=f"{table.location}/finished")
    columns = ", ".join(c for c in ROWS_SCHEMA.names if c != ATTEMPT)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {T.quote(table.name)} AS SELECT {columns} FROM {T.quote(table.rows)} r LEFT SEMI JOIN "
        f"(SELECT {T.LOAD_ID}, max_by({ATTEMPT}, struct(finished_at, rewrites)) AS {ATTEMPT} FROM {T.quote(table.finished)} GROUP BY {T.LOAD_ID}) f "
        f"ON r.{T.LOAD_ID} = f.{T.LOAD_ID} AND r.{ATTEMPT} = f.{ATTEMPT}"
    )


def append(rows: DataFrame, table: SharedTable, load_id: str | None = None) -> str:
    """Append ``rows`` as one load and return its id; a load id that was used before replaces that load."""
    load_id = load_id or T.new_load_id()
    attempt = write(rows.withColumn(T.LOAD_ID, F.lit(load_id)), table)
    finish(rows.sparkSession, table, [(load_id, attempt, time.time_ns(), 0)])
    return load_id


def append_each(rows: DataFrame, table: SharedTable, load_ids: Iterable[str]) -> None:
    """Append many loads, told apart by ``_load_id``, each with a commit record of its own, in the order of ``load_ids``.

    One job stores the rows of all loads. Commit records reach the list of finished loads in
    groups of ``COMMIT_GROUP``, as a file for each would soon be more than readers can open.
    Rows of loads that are not in ``load_ids`` never show.
    """
    attempt = write(rows.hint("rebalance", TENANT), table)
    for group in batched(load_ids, COMMIT_GROUP):
        finish(rows.sparkSession, table, ((load_id, attempt, time.time_ns(), 0) for load_id in group))


def append_many(rows: DataFrame, table: SharedTable) -> None:
    """Append many loads, told apart by ``_load_id``, in one job; they appear together."""
    rows = stored(rows, "loads")
    attempt, now = write(rows.hint("rebalance", TENANT), table), time.time_ns()
    loads = rows.select(T.LOAD_ID).distinct().toLocalIterator()
    finish(rows.sparkSession, table, ((r[0], attempt, now, 0) for r in loads))


def write(rows: DataFrame, table: SharedTable) -> str:
    """Store rows under a new attempt, whose id is returned; they show once :func:`finish` lists it."""
    attempt = uuid.uuid4().hex
    T.append_loads(rows.withColumn(ATTEMPT, F.lit(attempt)), table.rows)
    return attempt


def finish(spark: SparkSession, table: SharedTable, loads: Iterable[tuple[str, str, int, int]]) -> None:
    """List loads as finished, all at one moment: rows of ``FINISHED_SCHEMA``.

    The list is written under a hidden name, which Spark's readers pass over, and then renamed.
    """
    files, folder = _folder(spark, f"{table.location}/finished")
    path, name = spark._jvm.org.apache.hadoop.fs.Path, uuid.uuid4().hex
    hidden = path(folder, f".{name}")
    out = files.create(hidden)
    for group in batched(loads, COMMIT_GROUP):
        out.write(bytearray("".join(json.dumps(dict(zip(FINISHED_SCHEMA.names, load))) + "\n" for load in group), "utf-8"))
    out.close()
    if not files.rename(hidden, path(folder, f"{name}.json")):
        raise OSError(f"could not list finished loads in {folder}")
    spark.catalog.refreshTable(T.quote(table.finished))


def _folder(spark: SparkSession, name: str):
    """A folder, created if absent, with its file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(name)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    return files, folder


def latest(spark: SparkSession, table: SharedTable) -> DataFrame:
    """The finished attempt of every load that readers see, with its time and its number of rewrites."""
    order = F.struct("finished_at", "rewrites")
    top = F.max_by(F.struct(*FINISHED_SCHEMA.names[1:]), order).alias("top")
    return spark.table(T.quote(table.finished)).groupBy(T.LOAD_ID).agg(top).select(T.LOAD_ID, "top.*")


def compact(spark: SparkSession, table: SharedTable, max_files: int = 1) -> None:
    """Rewrite all finished loads into at most ``max_files`` files per tenant.

    Readers change over to the new files at one moment. Loads that finish during the rewrite
    stay as they are, and one that runs again meanwhile keeps its newer rows.
    """
    held = stored(latest(spark, table), "finished-loads")
    rows = spark.table(T.quote(table.rows)).join(held, [T.LOAD_ID, ATTEMPT], "left_semi").drop(ATTEMPT)
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(max_files))
    attempt = write(rows.repartition(TENANT, salt), table)
    finish(spark, table, ((r[T.LOAD_ID], attempt, r["finished_at"], r["rewrites"] + 1) for r in held.toLocalIterator()))
