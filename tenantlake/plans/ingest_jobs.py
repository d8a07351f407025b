"""Jobs that load landing folders into tables and track the sync cursor."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions import paths as P
from tenantlake.operators import corrections, exports
from tenantlake.operators import ingest as IG
from tenantlake.operators import offboarding as OFF
from tenantlake.operators import schema as SC
from tenantlake.operators import shared_table as SH
from tenantlake.operators import tables as T
from tenantlake.operators.recovery import recover_quarantined
from tenantlake.operators.writer_audit import ROW_COLUMNS
from tenantlake.plans.inputs import listing, table
from tenantlake.session import unique_name, workspace_dir
from tenantlake.sources import landing


def _read_back(spark: SparkSession, target: IG.Target) -> DataFrame:
    t = spark.table(T.quote(target.name))
    return t.select(*[T.quote(c) for c in t.columns if c not in IG.INTERNAL])


def ingest_full(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """One full load of a folder into a new table, read back (lineage columns first)."""
    target = IG.new_target(spark, folder)
    IG.ingest_full(spark, listing(spark, data_dir), target, folder)
    return _read_back(spark, target)


def ingest_full_rerun(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """Two full loads into one table: every file's object lines are stored twice."""
    lst = listing(spark, data_dir)
    target = IG.new_target(spark, folder)
    IG.ingest_full(spark, lst, target, folder)
    IG.ingest_full(spark, lst, target, folder)
    stored = spark.table(T.quote(target.name)).groupBy("_source_full").agg(F.count(F.lit(1)).alias("stored"))
    lines = (
        IG.file_facts(lst, folder)
        .where(F.col("object_lines") > 0)
        .select("_source_full", F.col("object_lines").alias("lines"))
    )
    return lines.join(stored, "_source_full", "left").select(
        "_source_full", "lines", F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored")
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """The quarantine table a full load writes beside its data table."""
    target = IG.new_target(spark, folder)
    IG.ingest_full(spark, listing(spark, data_dir), target, folder)
    return spark.table(T.quote(target.quarantine)).select("_source_full", "line_no", "raw_line", "reason")


def ingest_incremental(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """One incremental run into an empty table, read back."""
    target = IG.new_target(spark, folder)
    IG.ingest_incremental(spark, listing(spark, data_dir), target, folder)
    return _read_back(spark, target)


def _after_one_run(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    target = IG.new_target(spark, folder)
    IG.ingest_incremental(spark, listing(spark, data_dir), target, folder)
    return spark.table(T.quote(target.name))


def _cursor(initial: str) -> F.Column:
    return F.greatest(F.lit(initial), F.coalesce(F.max("_sync_ts"), F.lit(initial)))


def sync_cursor(spark: SparkSession, data_dir: str, initial: str = "2001-01-01", folder: str = "invoices_v2") -> DataFrame:
    """The cursor a next run would use, from the table one incremental run left."""
    return _after_one_run(spark, data_dir, folder).agg(_cursor(initial).alias("cursor"))


def sync_cursor_per_tenant(
    spark: SparkSession, data_dir: str, initial: str = "2001-01-01", folder: str = "invoices_v2"
) -> DataFrame:
    """One cursor per stored tenant, from the table one incremental run left."""
    stored = _after_one_run(spark, data_dir, folder)
    return stored.groupBy(F.col("_org_id").alias("org_id")).agg(
        _cursor(initial).alias("cursor"), F.count(F.lit(1)).alias("rows")
    )


def prune_synced_files(spark: SparkSession, data_dir: str, cursor: str = "2001-01-01", folder: str = "invoices_v2") -> DataFrame:
    """Whether a run with ``cursor`` reads each eligible file or skips it unread."""
    files = landing.eligible_files(listing(spark, data_dir), folder)
    return files.select("path", "sync_ts", (~P.text_below("sync_ts", cursor)).alias("kept"))


def _stored_per(spark: SparkSession, target: IG.Target, *keys: str) -> DataFrame:
    """Rows that the table holds, by columns."""
    return spark.table(T.quote(target.name)).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def dedupe_cursor_boundary(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """Two incremental runs over the same files: files the second run may read again add no rows."""
    lst = listing(spark, data_dir)
    target = IG.new_target(spark, folder)
    IG.ingest_incremental(spark, lst, target, folder)
    cursor = IG.stored_cursor(spark, target)
    second = IG.ingest_incremental(spark, lst, target, folder)
    added = _stored_per(spark, target, "_source_full", T.LOAD_ID).where(F.col(T.LOAD_ID) == F.lit(second.load_id))
    # Tags are judged first, so that only files that may be read again are parsed.
    reread = IG.file_facts(landing.eligible_files(lst, folder).where(~P.text_below("sync_ts", cursor)).select(lst.columns), folder)
    return reread.join(added, "_source_full", "left").select("_source_full", "object_lines", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_added"))


def ingest_incremental_replay(spark: SparkSession, data_dir: str, initial: str = "2001-01-01", folder: str = "invoices_v2") -> DataFrame:
    """Daily incremental runs by arrival day with one global cursor: what each run stored and skipped."""
    target = IG.new_target(spark, folder)
    facts = IG.ingest_daily(spark, listing(spark, data_dir), target, folder, initial)
    runs = facts.groupBy(F.col("arrival_day").alias("run_date")).agg(F.count_if(~F.col("read")).alias("new_files_skipped"))
    rows = _stored_per(spark, target, T.LOAD_ID).select(F.to_date(T.LOAD_ID).alias("run_date"), "rows")
    return IG.cursor_steps(facts, initial).join(runs, "run_date").join(rows, "run_date", "left").select(
        "run_date", "cursor_before", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_added"), "new_files_skipped", "cursor_after"
    )


def ingest_incremental_per_tenant(spark: SparkSession, data_dir: str, initial: str = "2001-01-01", folder: str = "invoices_v2") -> DataFrame:
    """Daily incremental runs with one cursor per tenant: rows stored and files newly skipped per run and tenant."""
    target = IG.new_target(spark, folder)
    facts = IG.ingest_daily(spark, listing(spark, data_dir), target, folder, initial, per_tenant=True)
    skipped = facts.where("not read").select(F.col("arrival_day").alias("run_date"), "_org_id", F.lit(0).alias("rows"), F.lit(1).alias("files"))
    rows = _stored_per(spark, target, T.LOAD_ID, "_org_id").select(F.to_date(T.LOAD_ID).alias("run_date"), "_org_id", "rows", F.lit(0).alias("files"))
    return skipped.union(rows).groupBy("run_date", "_org_id").agg(F.sum("rows").alias("rows_added"), F.sum("files").alias("new_files_skipped"))


def backfill_skipped_files(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """Files that daily incremental runs left out for good, and the rows that one backfill stored for each."""
    lst = listing(spark, data_dir)
    target = IG.new_target(spark, folder)
    IG.ingest_daily(spark, lst, target, folder)
    late = IG.backfill(spark, lst, target, folder)
    added = spark.table(T.quote(target.name)).where(F.col(T.LOAD_ID) == F.lit(late.load_id))
    return added.groupBy("_source_full", "_org_id", "_sync_ts").agg(F.count(F.lit(1)).alias("rows_added"))


def ingest_strict(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """Daily runs per tenant that stop at the first line they can't take: outcome, stored rows and stopping line."""
    target = IG.new_target(spark, folder)
    runs = IG.ingest_strict(spark, listing(spark, data_dir), target, folder)
    rows = _stored_per(spark, target, T.LOAD_ID, "_org_id").select(F.to_date(T.LOAD_ID).alias("_day"), F.col("_org_id").alias("_org"), "rows")
    return runs.join(rows, runs["_org_id"].eqNullSafe(rows["_org"]) & (runs["run_date"] == rows["_day"]), "left").select(
        "_org_id", "run_date", "outcome", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_stored"), "stop_file", "stop_line", "reason"
    )


def recover_quarantined_lines(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """Every line that a full load quarantined, with the repair that made records of it, if one did."""
    target = IG.new_target(spark, folder)
    IG.ingest_full(spark, listing(spark, data_dir), target, folder)
    return recover_quarantined(spark, target)


def ingest_drifting_loads(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """Daily loads while keys and types change: per load and key, values offered, stored as typed and stored as text."""
    lst = listing(spark, data_dir)
    target = IG.new_target(spark, folder)
    IG.ingest_by_day(spark, lst, target, folder)
    columns = IG.payload_columns(spark, target)
    table = spark.table(T.quote(target.name))
    cells = lambda names: F.array(*[F.when(F.col(T.quote(name)).isNotNull(), F.lit(key)) for key, name in names.items()]).cast("array<string>")
    held = table.select(F.to_date(T.LOAD_ID).alias("load_date"), cells(columns.names).alias("typed"), cells(columns.diverted).alias("text"))
    part = lambda name: held.select("load_date", F.explode(F.array_compact(name)).alias("column"), F.lit(name).alias("at"))
    sent = landing.object_records(lst, folder).select(F.to_date("modification_time").alias("load_date"), F.explode("payload").alias("column", "_v"))
    sent = sent.where(~SC.is_lineage_name(F.col("column")) & (F.schema_of_variant("_v") != "VOID")).select("load_date", "column", F.lit("sent").alias("at"))
    count = lambda name: F.count_if(F.col("at") == name)
    return part("typed").union(part("text")).union(sent).groupBy("load_date", "column").agg(
        count("sent").alias("offered"), count("typed").alias("stored"), count("text").alias("diverted")
    )


def report_skipped_files(spark: SparkSession, data_dir: str, initial: str = "2001-01-01", folder: str = "invoices_v2") -> DataFrame:
    """Files the global-cursor replay skipped, when first, and whether none of their rows was stored."""
    facts = IG.file_facts(listing(spark, data_dir), folder)
    return IG.skipped_files(IG.replay(facts, initial), IG.cursor_steps(facts, initial))


def cursor_loss_by_tenant(spark: SparkSession, data_dir: str, initial: str = "2001-01-01", folder: str = "invoices_v2") -> DataFrame:
    """Rows kept per tenant by a global cursor against per-tenant cursors over the same replay."""
    facts = IG.file_facts(listing(spark, data_dir), folder).where(F.col("object_lines") > 0)
    both = IG.replay(facts, initial).withColumnRenamed("read", "_global").withColumnRenamed("cursor_before", "_gc")
    both = IG.replay(both, initial, per_tenant=True)
    return both.groupBy(F.col("_org_id").alias("org_id")).agg(
        F.sum("object_lines").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("_global"), F.col("object_lines")).otherwise(0)).cast("bigint").alias("global_rows"),
        F.sum(F.when(F.col("read"), F.col("object_lines")).otherwise(0)).cast("bigint").alias("tenant_rows"),
    ).withColumn("lost", F.col("tenant_rows") - F.col("global_rows"))


def _load_all_folders(spark: SparkSession, data_dir: str) -> dict[str, IG.Target]:
    """Every source folder loaded into a table of its own, all in one namespace."""
    lst = listing(spark, data_dir)
    folders = [r["folder"] for r in landing.files(lst).select("folder").distinct().orderBy("folder").collect()]
    namespace = unique_name("raw")
    targets = {folder: IG.new_target(spark, folder, namespace) for folder in folders}
    for folder, target in targets.items():
        IG.ingest_full(spark, lst, target, folder)
    return targets


def ingest_all_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source folder loaded into its own table in one namespace; rows per folder and tenant."""
    counts = None
    for folder, target in _load_all_folders(spark, data_dir).items():
        c = _stored_per(spark, target, "_org_id").select(F.lit(folder).alias("folder"), "_org_id", "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def apply_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All folders loaded, then files sent again after corrections put in the place of the files they correct."""
    corrected = table(spark, data_dir, "corrected_files").select("path", "modification_time", "length", "content")
    targets = _load_all_folders(spark, data_dir)
    for r in landing.eligible_files(corrected).select("folder").distinct().collect():
        if r["folder"] not in targets:
            targets[r["folder"]] = IG.new_target(spark, r["folder"])
    return corrections.apply_corrections(spark, listing(spark, data_dir), corrected, targets)


def offboard_inactive_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenants who are no longer customers moved from all folder tables and the shared table to an archive; rows moved and kept."""
    targets = list(_load_all_folders(spark, data_dir).values())
    shared = SH.create(spark)
    SH.append(table(spark, data_dir, "writer_rows").select(*ROW_COLUMNS), shared)
    archive = unique_name("archive")
    T.ensure_namespace(spark, archive, f"{workspace_dir(spark, 'archive')}/{archive}.db")
    folders = [t.name for t in targets]
    moved = [OFF.archived(IG.version_table(spark, t), archive) for t in targets if IG.exists(spark, t.name)]
    leaving = table(spark, data_dir, "tenants").where("NOT active").select("org_id")
    OFF.offboard(spark, leaving, targets, shared, archive)
    counted = {
        "records_archived": OFF.rows_per_tenant(spark, moved, "_org_id"), "records_kept": OFF.rows_per_tenant(spark, folders, "_org_id"),
        "rows_archived": OFF.rows_per_tenant(spark, [OFF.archived(shared.rows, archive)], "org_id"), "rows_kept": OFF.rows_per_tenant(spark, [shared.name], "org_id"),
    }
    parts = [rows.select("org_id", *[(F.col("rows") if name == mine else F.lit(0)).alias(name) for name in counted]) for mine, rows in counted.items()]
    total = reduce(DataFrame.union, parts).groupBy("org_id").agg(*[F.sum(name).alias(name) for name in counted])
    return total.select("org_id", (F.col("records_archived") + F.col("rows_archived") > 0).alias("offboarded"), *counted)


def publish_verified_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports that landed as announced, published in a table per folder, and the ones held back."""
    lst = listing(spark, data_dir)
    folders = [r[0] for r in landing.eligible_files(lst).select("folder").distinct().orderBy("folder").collect()]
    namespace = unique_name("published")
    targets = {folder: IG.new_target(spark, folder, namespace) for folder in folders}
    return exports.publish_verified_exports(spark, lst, table(spark, data_dir, "export_manifests"), targets)


def load_dataset_table(
    spark: SparkSession, data_dir: str, folder: str = "customers", dataset: str | None = None, table: str | None = None
) -> DataFrame:
    """A folder loaded into a dataset table that did not exist; the created columns and their types."""
    dataset = dataset or unique_name("dataset")
    table = table or folder
    target = IG.new_target(spark, table, dataset)
    IG.ingest_full(spark, listing(spark, data_dir), target, folder)
    fields = [f for f in T.table_schema(spark, target.name).fields if f.name not in IG.INTERNAL]
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in fields], "column string, data_type string"
    )


def infer_schema(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """One typed column per payload key of a folder's object lines."""
    objects = landing.object_records(listing(spark, data_dir), folder)
    rows = SC.key_schemas(objects).collect()
    return spark.createDataFrame(
        [(r["column"], SC.table_type(r["variant_schema"]).simpleString()) for r in rows],
        "column string, data_type string",
    )


def evolve_schema(spark: SparkSession, data_dir: str, folder: str = "invoices_v2") -> DataFrame:
    """Daily loads into one table whose columns grow: every final column, its type and the day that added it."""
    target = IG.new_target(spark, folder)
    added = dict(IG.ingest_by_day(spark, listing(spark, data_dir), target, folder).added)
    fields = [f for f in T.table_schema(spark, target.name).fields if f.name in added]
    rows = [(f.name, f.dataType.simpleString(), added[f.name]) for f in fields]
    return spark.createDataFrame(rows, "column string, data_type string, added_on string").withColumn("added_on", F.to_date("added_on"))
