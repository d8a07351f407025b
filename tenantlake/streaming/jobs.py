"""Streaming ingestion and monitoring of a landing zone.

Every job reads a stream of landing-listing rows (path, modification_time,
length, content) - from Spark's ``binaryFile`` source on a real landing
root, or from a folder of stored listings - and keeps its progress in a
checkpoint, so a stopped job resumes where it left off. Micro-batches are
written with load ids built from the query id and batch id: a batch that is
replayed after a failure replaces its own earlier output instead of adding
to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

from tenantlake.functions import jsonvalues as J
from tenantlake.functions import paths as P
from tenantlake.operators import ingest as IG
from tenantlake.operators import invoices as INV
from tenantlake.operators import tables as T
from tenantlake.session import configure_session
from tenantlake.sources import landing
from tenantlake.sources.tree import stream_tree, with_content


def stream_listing(spark: SparkSession, folder: str, pattern: str = "*", max_files: int | None = None) -> DataFrame:
    """Stored listing files under ``folder`` as a stream of landing-file rows."""
    configure_session(spark)
    reader = spark.readStream.schema(landing.LISTING_SCHEMA).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A stored Parquet table as a stream of its rows, whether ``path`` is one file or a folder of files."""
    configure_session(spark)
    # A file stream takes a single file only where a pattern names it; this one matches just the path.
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def stream_landing_root(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """A real landing root as a stream of landing-file rows, oldest files first."""
    configure_session(spark)
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    reader = reader.option("recursiveFileLookup", "true").option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return landing.relative_files(reader.load(root), root)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that the checkpoint gives its stream: kept over restarts, and another one for every new checkpoint."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


def batch_load_id(query_id: str, batch_id: int) -> str:
    return f"{query_id.replace('-', '')}{batch_id:012d}"


def run_to_end(writer, checkpoint: str) -> None:
    """Start ``writer`` with a checkpoint, consume everything available, and stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def ingest_stream(
    stream: DataFrame, target: IG.Target, checkpoint: str, folder: str = landing.DEFAULT_FOLDER, schema: StructType | None = None
) -> None:
    """Load each micro-batch's files of ``folder`` as one load (data and quarantine tables).

    ``schema`` declares the payload columns before the stream starts, so that their types
    do not depend on which records come first. Other keys add columns as they appear.
    """
    if schema is not None:
        IG.declare(stream.sparkSession, target, schema)

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        IG.store(spark, landing.records(batch, folder, ("length",)), target, batch_load_id(stream_id(spark, checkpoint), batch_id))

    run_to_end(stream.writeStream.foreachBatch(load), checkpoint)
    # Batches run in a session of their own; this one forgets what it knew of the table's columns.
    stream.sparkSession.catalog.refreshTable(T.quote(IG.version_table(stream.sparkSession, target)))


def ingest_tree_stream(
    spark: SparkSession, root: str, target: IG.Target, checkpoint: str, folder: str = landing.DEFAULT_FOLDER, settle_seconds: float = 10
) -> None:
    """Load new files of a real folder tree, whatever their names, each micro-batch as one load."""

    def load(batch: DataFrame, batch_id: int) -> None:
        files = with_content(IG.wanted(batch).where(P.folder("path") == folder), root)
        IG.store(batch.sparkSession, landing.records(files, folder, ("length",)), target, batch_load_id(stream_id(batch.sparkSession, checkpoint), batch_id))

    run_to_end(stream_tree(spark, root, settle_seconds).writeStream.foreachBatch(load), checkpoint)
    spark.catalog.refreshTable(T.quote(IG.version_table(spark, target)))


def quarantine_stream(stream: DataFrame, table: str, location: str, checkpoint: str, folder: str = landing.DEFAULT_FOLDER) -> None:
    """Append each micro-batch's non-object lines to a quarantine table."""
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        T.ensure_table(spark, table, IG.QUARANTINE_SCHEMA, (T.LOAD_ID,), location=location)
        bad = landing.records(batch, folder).where(F.col("class") != J.OBJECT).select(
            "_source_full", "line_no", "raw_line", F.col("class").alias("reason")
        )
        T.append_load(bad, table, batch_load_id(stream_id(spark, checkpoint), batch_id))

    run_to_end(stream.writeStream.foreachBatch(load), checkpoint)


def file_counts(batch: DataFrame) -> DataFrame:
    """Landing files of a batch with their object lines (``records``) and other lines; files that no load opens have none."""
    good = F.col("class") == J.OBJECT
    lines = landing.records(batch, None).groupBy("path").agg(F.count_if(good).alias("records"), F.count_if(~good).alias("bad_lines"))
    return landing.files(batch).drop("content").join(lines, "path", "left").fillna(0, ["records", "bad_lines"])


def _running_totals(stream: DataFrame, table: str, location: str, checkpoint: str, count, keys: list[str]) -> None:
    """Keep ``table``, a view, at the sums of what ``count`` makes of each micro-batch.

    Every batch adds its own counts as a load, so that files count however late they arrive, and
    a batch that runs again replaces its counts.
    """
    parts = f"{table}__batches"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark, counts = batch.sparkSession, count(batch)
        schema = StructType([*counts.schema.fields, StructField(T.LOAD_ID, StringType())])
        T.ensure_table(spark, parts, schema, (T.LOAD_ID,), location=location)
        T.append_load(counts, parts, batch_load_id(stream_id(spark, checkpoint), batch_id))
        names = [c if c in keys else f"CAST(sum({c}) AS BIGINT) AS {c}" for c in counts.columns]
        spark.sql(f"CREATE VIEW IF NOT EXISTS {T.quote(table)} AS SELECT {', '.join(names)} FROM {T.quote(parts)} GROUP BY {', '.join(keys)}")

    run_to_end(stream.writeStream.foreachBatch(add), checkpoint)


def tenant_counts_stream(stream: DataFrame, table: str, location: str, checkpoint: str) -> None:
    """Running files, records and bad lines per folder and tenant."""
    sums = [F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"), F.sum("bad_lines").alias("bad_lines")]
    count = lambda batch: file_counts(batch).where("eligible").groupBy("folder", "org_id").agg(*sums)
    _running_totals(stream, table, location, checkpoint, count, ["folder", "org_id"])


def hourly_arrivals_stream(stream: DataFrame, table: str, location: str, checkpoint: str) -> None:
    """Files, bytes and records per folder in hourly windows of arrival time, late files included."""
    sums = [F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.sum("records").alias("records")]
    count = lambda batch: file_counts(batch).groupBy(F.date_trunc("hour", "modification_time").alias("window_start"), "folder").agg(*sums)
    _running_totals(stream, table, location, checkpoint, count, ["window_start", "folder"])


LATE_SCHEMA = "path string, folder string, org_id string, sync_ts string, newest_seen string"
LATE_STATE = "last_time timestamp, max_at_last string, max_before_last string"


def _mark_late_arrivals(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Files of one folder and tenant in arrival order against the greatest sync tag that arrived before each."""
    files = pd.concat(list(batches)).sort_values(["modification_time", "path"])
    last_time, at_last, before_last = state.get if state.exists else (None, None, None)
    out = []
    for t, group in files.groupby("modification_time", sort=True):
        if last_time is None or t > last_time:
            before = max([x for x in (before_last, at_last) if x is not None], default=None)
            before_last, at_last, last_time = before, None, t
        seen = before_last
        for row in group.itertuples():
            if seen is not None and seen > row.sync_ts:
                out.append((row.path, row.folder, row.org_id, row.sync_ts, seen))
        top = group["sync_ts"].max()
        at_last = top if at_last is None else max(at_last, top)
    state.update((last_time, at_last, before_last))
    yield pd.DataFrame(out, columns=["path", "folder", "org_id", "sync_ts", "newest_seen"])


def late_files_stream(stream: DataFrame, table: str, location: str, checkpoint: str) -> None:
    """Alert once per arriving file that a newer export of its folder and tenant had already landed.

    State per (folder, tenant) is three values: the latest arrival time seen,
    the greatest sync tag at that time, and the greatest before it; files
    sharing one arrival time never mark each other late.
    """
    files = landing.files(stream).where(
        F.col("eligible") & F.col("org_id").isNotNull() & F.col("sync_ts").isNotNull() & (F.col("sync_ts") != "")
    ).select("path", "folder", "org_id", "sync_ts", "modification_time")
    alerts = files.groupBy("folder", "org_id").applyInPandasWithState(
        _mark_late_arrivals, LATE_SCHEMA, LATE_STATE, "append", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        T.ensure_table(spark, table, batch.schema.add(T.LOAD_ID, "string"), (T.LOAD_ID,), location=location)
        T.append_load(batch, table, batch_load_id(stream_id(spark, checkpoint), batch_id))

    run_to_end(alerts.writeStream.outputMode("append").foreachBatch(publish), checkpoint)


def latest_invoice_state_stream(stream: DataFrame, state: str, checkpoint: str) -> None:
    """Merge each micro-batch's invoice versions into the current-state table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        INV.merge_invoice_state(batch.sparkSession, state, INV.invoice_versions(batch))

    run_to_end(stream.writeStream.foreachBatch(merge), checkpoint)


def writer_reconcile_stream(log_stream: DataFrame, rows_stream: DataFrame, table: str, location: str, checkpoint: str) -> None:
    """Running expected (completed loads' reported rows) and stored rows per tenant from two streams."""
    expected = log_stream.where(F.col("status") == "completed").select(
        "org_id", F.coalesce(F.col("rows_sent"), F.lit(0)).cast("bigint").alias("_e"), F.lit(0).cast("bigint").alias("_a")
    )
    actual = rows_stream.select("org_id", F.lit(0).cast("bigint").alias("_e"), F.lit(1).cast("bigint").alias("_a"))
    running = expected.unionByName(actual).groupBy("org_id").agg(
        F.sum("_e").alias("expected"), F.sum("_a").alias("actual")
    ).select(
        "org_id", F.col("expected").cast("bigint").alias("expected"), F.col("actual").cast("bigint").alias("actual"),
        (F.col("actual") - F.col("expected")).cast("bigint").alias("diff"), (F.col("actual") == F.col("expected")).alias("ok"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("path", location).saveAsTable(table)

    run_to_end(running.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
