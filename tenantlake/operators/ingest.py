"""Loading landing folders into append-only tables: full, incremental, daily, strict and backfilling runs.

A load first stages the classified lines of its files in the shared folder, then decides what
the table needs, and only then publishes: object lines become rows (lineage columns, one typed
column per payload key), all other lines go to a quarantine table, and a list of files says what
each load took from which file. A run that stops before has stored nothing.

The table is a view over versions of its definition. Its columns keep their types for good;
records with new keys add columns, new nested fields add a version that reads them as null in
older rows, and values that do not fit their column go as JSON text to a column of their own.

An incremental run passes over files that were read before and have not changed. Of those that
have, it stores only lines that the table does not hold yet, each as often as the file has it.
The sync cursor lives only in the target table: the greatest of the initial value and the
stored ``_sync_ts`` values, compared as text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tenantlake.functions import jsonvalues as J
from tenantlake.functions import paths as P
from tenantlake.functions.rawjson import written_values
from tenantlake.operators import schema as SC
from tenantlake.operators import tables as T
from tenantlake.session import discard, stored, unique_name, workspace_dir
from tenantlake.sources import landing
from tenantlake.sources.tree import list_tree, with_content

INITIAL_CURSOR = "2001-01-01"
LINE_HASH = "_line_hash"
LOAD_ROWS_PER_TASK = 1_000_000
LINEAGE = [StructField(c, StringType()) for c in landing.LINEAGE_COLUMNS]
OWN_COLUMNS = [StructField(LINE_HASH, BinaryType()), StructField(T.LOAD_ID, StringType())]
INTERNAL = tuple(f.name for f in OWN_COLUMNS)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("_source_full", StringType()),
        StructField("line_no", IntegerType()),
        StructField("raw_line", BinaryType()),
        StructField("reason", StringType()),
        StructField(T.LOAD_ID, StringType()),
    ]
)
FILES_SCHEMA = StructType(
    [
        StructField("_source_full", StringType()),
        StructField("length", LongType()),
        StructField("modification_time", TimestampType()),
        StructField("records", LongType()),
        StructField("bad_lines", LongType()),
        StructField(T.LOAD_ID, StringType()),
    ]
)


@dataclass
class Target:
    """A data table (a view over its versions) with its quarantine table and its list of loaded files."""

    name: str
    location: str

    @property
    def quarantine(self) -> str:
        return f"{self.name}__quarantine"

    @property
    def files(self) -> str:
        return f"{self.name}__files"


@dataclass
class LoadResult:
    """What a publication stored; ``added`` lists new columns with the load that added them."""

    load_id: str | None
    rows: int
    quarantined: int
    skipped_files: DataFrame | None = None
    added: list[tuple[str, object]] = field(default_factory=list)


def new_target(spark: SparkSession, table: str = "records", namespace: str | None = None) -> Target:
    """A new namespace (created if absent) in the shared folder, holding ``table``."""
    root = workspace_dir(spark, table)
    ns = namespace or unique_name("raw")
    T.ensure_namespace(spark, ns, f"{root}/{ns}.db")
    return Target(f"{ns}.{table}", f"{root}/{ns}.db/{table}")


def exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def version_table(spark: SparkSession, target: Target) -> str | None:
    """The latest version of the data table; loads write to it, and the view reads it."""
    namespace, name = target.name.rsplit(".", 1)
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {T.quote(namespace)}").collect()]
    versions = [int(n[len(name) + 3 :]) for n in names if n.lower().startswith(f"{name.lower()}__v") and n[len(name) + 3 :].isdigit()]
    return f"{target.name}__v{max(versions)}" if versions else None


def payload_columns(spark: SparkSession, target: Target) -> SC.PayloadColumns:
    """The payload columns that the data table has; none for a missing table."""
    current = version_table(spark, target)
    own = {*landing.LINEAGE_COLUMNS, *INTERNAL}
    fields = T.table_schema(spark, current).fields if current else []
    return SC.PayloadColumns([f for f in fields if f.name not in own], own)


def ensure_tables(spark: SparkSession, target: Target, columns: SC.PayloadColumns) -> str:
    """Create the tables if absent, or give the data table new columns and nested fields; returns its latest version."""
    for name, schema in ((target.quarantine, QUARANTINE_SCHEMA), (target.files, FILES_SCHEMA)):
        T.ensure_table(spark, name, schema, (T.LOAD_ID,), location=f"{target.location}{name[len(target.name):]}")
    current = version_table(spark, target)
    held = {f.name: f.dataType for f in T.table_schema(spark, current).fields} if current else {}
    wanted = columns.fields()
    text = lambda f: f"{T.quote(f.name)} {SC.ddl(f.dataType)}" + (f" COMMENT {T.literal(f.metadata['comment'])}" if f.metadata else "")
    if current and all(held.get(f.name, f.dataType) == f.dataType for f in wanted):
        new = [text(f) for f in wanted if f.name not in held]
        if new:
            spark.sql(f"ALTER TABLE {T.quote(current)} ADD COLUMNS ({', '.join(new)})")
    else:
        new = True
        version = int(current.rsplit("__v", 1)[1]) + 1 if current else 1
        current = f"{target.name}__v{version}"
        ddl = ", ".join(map(text, [*LINEAGE, *wanted, *OWN_COLUMNS]))
        spark.sql(f"CREATE TABLE {T.quote(current)} ({ddl}) USING parquet PARTITIONED BY ({T.LOAD_ID}) LOCATION {T.literal(target.location)}")
        if version > 1:
            spark.catalog.recoverPartitions(current)
    if new:
        spark.sql(f"CREATE OR REPLACE VIEW {T.quote(target.name)} AS SELECT * FROM {T.quote(current)}")
    return current


def declare(spark: SparkSession, target: Target, schema: StructType) -> None:
    """Give the data table payload columns before its first load, so that no load decides their types."""
    columns = payload_columns(spark, target)
    columns.declare(schema)
    ensure_tables(spark, target, columns)


class Staged:
    """Classified lines written once to the shared folder, each with the load that it belongs to."""

    COLUMNS = ("_source_full", "file_name", "org_id", "sync_ts", "length", "modification_time", "line_no", "raw_line", "class", "payload")

    def __init__(self, recs: DataFrame, load: Column):
        self.spark = recs.sparkSession
        self.folder = workspace_dir(self.spark, "staged")
        line_hash = F.col(LINE_HASH) if LINE_HASH in recs.columns else F.unhex(F.md5("raw_line")).alias(LINE_HASH)
        rows = recs.select(*self.COLUMNS, line_hash, load.cast("string").alias(T.LOAD_ID))
        rows.write.parquet(self.folder)
        self.lines = self.spark.read.schema(rows.schema).parquet(self.folder)

    def discard(self) -> None:
        discard(self.folder, self.spark)


def publish(spark: SparkSession, lines: DataFrame, target: Target) -> LoadResult:
    """Store staged lines, each load as a partition of its own: objects in the table, all others in quarantine.

    A load id that was used before replaces that load. Later loads add what their keys need
    (see :class:`schema.PayloadColumns`), in order of load id.
    """
    objects = lines.where(F.col("class") == J.OBJECT)
    seen = SC.seen_in_loads(objects, T.LOAD_ID)
    columns = payload_columns(spark, target)
    shapes: dict = {}
    for load in sorted(seen):
        columns.take(load, seen[load])
        for key, parts in seen[load].items():
            for shape, t in parts.items():
                own = shapes.setdefault(key, {})
                own[shape] = SC.merged(own[shape], t) if shape in own else t
    misfits = {key: SC.misfit(columns, key, shapes.get(key, {})) for key in columns.types}
    misfits = {key: test for key, test in misfits.items() if test is not None}
    if misfits:
        counts = objects.groupBy(T.LOAD_ID).agg(*[F.count_if(test).alias(f"k{i}") for i, test in enumerate(misfits.values())]).collect()
        for r in sorted(counts, key=lambda r: r[0]):
            columns.divert(r[0], [key for i, key in enumerate(misfits) if r[i + 1]])
        misfits = {key: test for i, (key, test) in enumerate(misfits.items()) if any(r[i + 1] for r in counts)}
    table = ensure_tables(spark, target, columns)

    values = {key: SC.payload_value(columns, key, shapes.get(key, {})) for key in columns.types}
    if misfits:
        objects = objects.withColumn("_misfits", F.array_compact(F.array(*[F.when(test, F.lit(key)) for key, test in misfits.items()])))
        objects = objects.withColumn("_written", written_values()(F.when(F.size("_misfits") > 0, F.col("raw_line").cast("string"))))
        values |= {key: F.when(~F.array_contains("_misfits", key), values[key]) for key in misfits}
    rows = objects.select(
        *SC.lineage_columns(), *[values[key].alias(name) for key, name in columns.names.items()],
        *[F.when(F.array_contains("_misfits", key), F.col("_written").getItem(key)).alias(columns.diverted[key]) for key in misfits],
        LINE_HASH, T.LOAD_ID,
    )
    is_object = F.col("class") == J.OBJECT
    files = lines.groupBy("_source_full", T.LOAD_ID).agg(
        F.first("length").alias("length"), F.first("modification_time").alias("modification_time"),
        F.count_if(is_object).alias("records"), F.count_if(~is_object).alias("bad_lines"),
    )
    counts = {r[0]: (r[1], r[2]) for r in lines.groupBy(T.LOAD_ID).agg(F.count_if(is_object), F.count_if(~is_object)).collect()}
    # Many loads are dealt out by load, and large ones over several tasks, so that each task writes few files.
    sizes = [sum(n) for n in counts.values()]
    tasks = max(spark.sparkContext.defaultParallelism, sum(sizes) // LOAD_ROWS_PER_TASK)
    share = F.pmod(F.hash("_source_full"), F.lit(max(sizes, default=0) // LOAD_ROWS_PER_TASK + 1))
    several = (lambda df: df.repartition(tasks, T.LOAD_ID, share)) if len(counts) > 1 else (lambda df: df)
    # The data come last: before that, a broken-off load shows no rows.
    for df, name, at in ((quarantine_of(lines), target.quarantine, 1), (files, target.files, None), (rows, table, 0)):
        before = T.stored_loads(spark, name)
        T.append_loads(several(df), name)
        for load in before & {load for load, n in counts.items() if at is not None and not n[at]}:
            T.empty_load(spark, name, load)
    loads = sorted(counts)
    return LoadResult(loads[0] if len(loads) == 1 else None, sum(n[0] for n in counts.values()), sum(n[1] for n in counts.values()), added=columns.added)


def store(spark: SparkSession, recs: DataFrame, target: Target, load_id: str | None = None) -> LoadResult:
    """Stage classified lines and publish them as one load."""
    load_id = load_id or T.new_load_id()
    staged = Staged(recs, F.lit(load_id))
    try:
        return _publish_load(spark, staged.lines, target, load_id)
    finally:
        staged.discard()


def _publish_load(spark: SparkSession, lines: DataFrame, target: Target, load_id: str) -> LoadResult:
    """Publish staged lines that all belong to one load."""
    result = publish(spark, lines, target)
    if result.load_id is None:  # no line at all: of an earlier load by this id, nothing stays
        for name in (target.quarantine, target.files, version_table(spark, target)):
            if load_id in T.stored_loads(spark, name):
                T.empty_load(spark, name, load_id)
    result.load_id = load_id
    return result


def quarantine_of(recs: DataFrame) -> DataFrame:
    return recs.where(F.col("class") != J.OBJECT).select("_source_full", "line_no", "raw_line", F.col("class").alias("reason"), T.LOAD_ID)


def ingest_full(spark: SparkSession, listing: DataFrame, target: Target, folder: str = landing.DEFAULT_FOLDER) -> LoadResult:
    """Append every line of the folder's eligible files as one load; a second run appends them all again."""
    return store(spark, landing.records(listing, folder, ("length",)), target)


def stored_cursor(spark: SparkSession, target: Target, initial: str = INITIAL_CURSOR, exclude_load: str | None = None) -> str:
    """Greatest of ``initial`` and every stored ``_sync_ts`` (text order); ``initial`` for a missing table."""
    return max(stored_cursors(spark, target, initial, exclude_load, per_tenant=False).values(), default=initial)


def stored_cursors(
    spark: SparkSession, target: Target, initial: str = INITIAL_CURSOR, exclude_load: str | None = None, per_tenant: bool = True
) -> dict[str | None, str]:
    """The cursor of every stored tenant, among them None for rows without one; one entry for all if not ``per_tenant``."""
    if not exists(spark, target.name):
        return {}
    t = spark.table(T.quote(target.name))
    if exclude_load:
        t = t.where(F.col(T.LOAD_ID) != F.lit(exclude_load))
    tops = t.groupBy(*(["_org_id"] if per_tenant else [])).agg(F.max("_sync_ts").alias("top")).collect()
    return {r["_org_id"] if per_tenant else None: max(initial, r["top"] or initial) for r in tops}


def unread(spark: SparkSession, files: DataFrame, target: Target, exclude_load: str | None = None) -> DataFrame:
    """Files that no load has read as they are now, by size and time of change."""
    if not exists(spark, target.files):
        return files
    known = spark.table(T.quote(target.files))
    if exclude_load:
        known = known.where(F.col(T.LOAD_ID) != F.lit(exclude_load))
    return files.join(known.select("_source_full", "length", "modification_time").distinct(), ["_source_full", "length", "modification_time"], "left_anti")


def without_stored_lines(spark: SparkSession, lines: DataFrame, target: Target, exclude_load: str | None = None) -> DataFrame:
    """Staged lines less those that the table or its quarantine holds from the same file, each as often as it is there."""
    if not exists(spark, target.files):
        return lines
    mine = F.lit(True) if exclude_load is None else F.col(T.LOAD_ID) != F.lit(exclude_load)
    again = spark.table(T.quote(target.files)).where(mine).select("_source_full", T.LOAD_ID).join(
        lines.select("_source_full").distinct(), "_source_full", "left_semi"
    )
    if again.isEmpty():
        return lines
    # Joined by load first, so that only the partitions that hold these files are read.
    rows = spark.table(T.quote(target.name)).select("_source_full", T.LOAD_ID, LINE_HASH)
    bad = spark.table(T.quote(target.quarantine)).select("_source_full", T.LOAD_ID, F.unhex(F.md5("raw_line")).alias(LINE_HASH))
    held = rows.join(again, [T.LOAD_ID, "_source_full"], "left_semi").unionByName(bad.join(again, [T.LOAD_ID, "_source_full"], "left_semi"))
    held = held.groupBy("_source_full", LINE_HASH).agg(F.count(F.lit(1)).alias("_held"))
    place = F.row_number().over(Window.partitionBy("_source_full", LINE_HASH).orderBy("line_no"))
    found = lines.select("_source_full", "line_no", LINE_HASH).join(held, ["_source_full", LINE_HASH])
    stored_before = found.withColumn("_place", place).where("_place <= _held").select("_source_full", "line_no")
    return lines.join(stored_before, ["_source_full", "line_no"], "left_anti")


def ingest_incremental(
    spark: SparkSession,
    listing: DataFrame,
    target: Target,
    folder: str = landing.DEFAULT_FOLDER,
    initial: str = INITIAL_CURSOR,
    load_id: str | None = None,
    per_tenant: bool = False,
) -> LoadResult:
    """One incremental run: skip files below the stored cursor unread, append only lines not yet stored.

    The cursor is read once from the target at the start and passed as a literal, so the file
    filter is applied before any content is read. With ``per_tenant`` each tenant has a cursor of
    its own. A retried load id is left out of both the cursor and the duplicate check.
    """
    files = landing.eligible_files(listing, folder)
    if per_tenant:
        tops = stored_cursors(spark, target, initial, load_id)
        known = F.from_json(F.lit(json.dumps({k: v for k, v in tops.items() if k is not None})), "map<string,string>")
        cursor = F.coalesce(F.when(F.col("org_id").isNull(), F.lit(tops.get(None))).otherwise(known[F.col("org_id")]), F.lit(initial))
    else:
        cursor = F.lit(stored_cursor(spark, target, initial, load_id))
    old = F.coalesce((F.col("sync_ts") != "") & (F.col("sync_ts") < cursor), F.lit(False))
    result = _load_unread(spark, files.where(~old), target, load_id)
    result.skipped_files = files.where(old).select("path", "sync_ts", cursor.alias("cursor"))
    return result


def backfill(spark: SparkSession, listing: DataFrame, target: Target, folder: str = landing.DEFAULT_FOLDER, load_id: str | None = None) -> LoadResult:
    """Load what incremental runs have left out, as one load: files they skipped, and lines missing from files they read.

    Rows that are there stay single, and a second run adds nothing. Skipped files carry sync
    tags below the cursor, so the cursor of the next incremental run stays the same.
    """
    return _load_unread(spark, landing.eligible_files(listing, folder), target, load_id)


def _load_unread(spark: SparkSession, files: DataFrame, target: Target, load_id: str | None) -> LoadResult:
    own_id = load_id or T.new_load_id()
    staged = Staged(landing.classified(landing.lines(unread(spark, files, target, load_id), ("length",))), F.lit(own_id))
    try:
        new = without_stored_lines(spark, staged.lines, target, load_id)
        # Lines are staged again only where some of them were stored before.
        return _publish_load(spark, new, target, own_id) if new is staged.lines else store(spark, new, target, own_id)
    finally:
        staged.discard()


def by_arrival_day() -> Column:
    """Load ids for daily runs: the UTC day on which a file arrived."""
    return F.date_format("modification_time", "yyyy-MM-dd")


def ingest_daily(
    spark: SparkSession, listing: DataFrame, target: Target, folder: str = landing.DEFAULT_FOLDER, initial: str = INITIAL_CURSOR, per_tenant: bool = False
) -> DataFrame:
    """Catch up on daily incremental runs: one load per arrival day, stored together in a new table.

    What each run reads follows from the files that arrived before it (see :func:`replay`), so
    that all days are written in one job, and the table ends as daily runs would leave it.
    Returns the files' facts with ``cursor_before`` and ``read``.
    """
    staged = Staged(landing.records(listing, folder, ("length",)), by_arrival_day())
    try:
        counted = stored(_with_line_counts(listing, folder, staged.lines), "file-facts")
        steps = stored(cursor_steps(counted, initial, per_tenant), "cursor-steps")
        # Lines are judged by their own tags and the few cursors, as a join with all files would shuffle every line.
        tags = {"_org_id": F.col("org_id"), "_sync_ts": F.col("sync_ts"), "arrival_day": F.to_date("modification_time")}
        publish(spark, _judged(staged.lines.withColumns(tags), steps, per_tenant).where("read").select(staged.lines.columns), target)
        return _judged(counted, steps, per_tenant)
    finally:
        staged.discard()


def ingest_by_day(spark: SparkSession, listing: DataFrame, target: Target, folder: str = landing.DEFAULT_FOLDER) -> LoadResult:
    """Load all files of a folder, one load per arrival day in order, into a table that grows with their keys."""
    staged = Staged(landing.records(listing, folder, ("length",)), by_arrival_day())
    try:
        return publish(spark, staged.lines, target)
    finally:
        staged.discard()


def ingest_strict(spark: SparkSession, listing: DataFrame, target: Target, folder: str = landing.DEFAULT_FOLDER) -> DataFrame:
    """One run per tenant and arrival day, which a line that is no object or no UTF-8 stops before it stores anything.

    Malformed lines are passed over and reported in the quarantine table. Returns a row per run:
    ``_org_id``, ``run_date``, ``outcome`` (loaded or stopped) and, for stopped runs, the first
    stopping line by file and position as ``stop_file``, ``stop_line`` and ``reason``.
    """
    staged = Staged(landing.records(listing, folder, ("length",)), by_arrival_day())
    try:
        stops = F.col("class").isin(J.NON_OBJECT, J.BAD_ENCODING)
        first = F.min(F.when(stops, F.struct("_source_full", "line_no", "class"))).alias("_stop")
        judged = staged.lines.groupBy("org_id", T.LOAD_ID).agg(first)
        runs = landing.eligible_files(listing, folder).select("org_id", by_arrival_day().alias(T.LOAD_ID)).distinct()
        same = lambda other: runs["org_id"].eqNullSafe(other["org_id"]) & (runs[T.LOAD_ID] == other[T.LOAD_ID])
        runs = stored(
            runs.join(judged, same(judged), "left").select(
                runs["org_id"].alias("_org_id"), F.to_date(runs[T.LOAD_ID]).alias("run_date"),
                F.when(F.col("_stop").isNull(), "loaded").otherwise("stopped").alias("outcome"),
                F.col("_stop._source_full").alias("stop_file"), F.col("_stop.line_no").alias("stop_line"), F.col("_stop.class").alias("reason"),
            ),
            "runs",
        )
        stopped = runs.where("outcome = 'stopped'").select("_org_id", F.date_format("run_date", "yyyy-MM-dd").alias("_day"))
        lines = staged.lines
        good = lines.join(stopped, lines["org_id"].eqNullSafe(stopped["_org_id"]) & (lines[T.LOAD_ID] == stopped["_day"]), "left_anti")
        publish(spark, good, target)
        return runs
    finally:
        staged.discard()


def file_facts(listing: DataFrame, folder: str | None = landing.DEFAULT_FOLDER) -> DataFrame:
    """Per eligible file (of every folder when ``folder`` is None): tags, arrival day, object and other lines."""
    return _with_line_counts(listing, folder, landing.records(listing, folder))


def _with_line_counts(listing: DataFrame, folder: str | None, lines: DataFrame) -> DataFrame:
    keys = ["folder", "_source_full"] if "folder" in lines.columns else ["_source_full"]
    per_file = lines.groupBy(*keys).agg(F.count_if(F.col("class") == J.OBJECT).alias("object_lines"), F.count_if(F.col("class") != J.OBJECT).alias("bad_lines"))
    files = landing.eligible_files(listing, folder).select(
        "path", "folder", "_source_full", F.col("org_id").alias("_org_id"), F.col("sync_ts").alias("_sync_ts"),
        "modification_time", F.to_date("modification_time").alias("arrival_day"),
    )
    return files.join(per_file, keys, "left").fillna(0, ["object_lines", "bad_lines"])


def replay(facts: DataFrame, initial: str = INITIAL_CURSOR, per_tenant: bool = False) -> DataFrame:
    """Daily incremental runs by arrival day, computed per file in closed form.

    Run d sees the files that arrived by the end of d and starts from the
    cursor the stored rows give. A file the cursor skips has a sync tag below
    the cursor, so it could never have raised it: the cursor before day d is
    the greatest of ``initial`` and the sync tags of files with object lines
    that arrived before d (per tenant when ``per_tenant``; a null tenant is a
    tenant of its own). A file is read on its arrival day exactly when its tag
    is missing, empty or not below that day's cursor; then all of its line
    occurrences are stored at once, and later re-reads add nothing.

    Returns the facts plus ``cursor_before`` (the cursor on the arrival day)
    and ``read`` (stored by that run).
    """
    return _judged(facts, cursor_steps(facts, initial, per_tenant), per_tenant)


def _judged(facts: DataFrame, steps: DataFrame, per_tenant: bool) -> DataFrame:
    """Files, or their lines, with the cursor of the run on their arrival day and whether that run read them."""
    steps = steps.select(
        *([F.col("_org_id").alias("_s_org")] if per_tenant else []),
        F.col("run_date").alias("_s_day"),
        "cursor_before",
    )
    cond = facts["arrival_day"] == steps["_s_day"]
    if per_tenant:
        cond = cond & facts["_org_id"].eqNullSafe(steps["_s_org"])
    joined = facts.join(steps, cond, "left").drop("_s_org", "_s_day")
    return joined.withColumn("read", ~_below("_sync_ts", "cursor_before"))


def _below(text: str, bound: str):
    t = F.col(text)
    return F.coalesce((t != F.lit("")) & (t < F.col(bound)), F.lit(False))


def cursor_steps(facts: DataFrame, initial: str = INITIAL_CURSOR, per_tenant: bool = False) -> DataFrame:
    """One row per run day (per tenant and day when ``per_tenant``) with cursor_before and cursor_after.

    The running maximum runs over days, not files, so its window stays small.
    """
    keys = ["_org_id"] if per_tenant else []
    days = facts.groupBy(*keys, F.col("arrival_day").alias("run_date")).agg(
        F.max(F.when(F.col("object_lines") > 0, F.col("_sync_ts"))).alias("_day_max")
    )
    order = Window.partitionBy(*keys).orderBy("run_date")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    init = F.lit(initial)
    return days.select(
        *keys,
        "run_date",
        F.greatest(init, F.coalesce(F.max("_day_max").over(before), init)).alias("cursor_before"),
        F.greatest(init, F.coalesce(F.max("_day_max").over(upto), init)).alias("cursor_after"),
    )


def replay_runs(replayed: DataFrame, steps: DataFrame) -> DataFrame:
    """What each global run added and newly skipped."""
    per_day = replayed.groupBy(F.col("arrival_day").alias("run_date")).agg(
        F.sum(F.when(F.col("read"), F.col("object_lines")).otherwise(0)).cast("bigint").alias("rows_added"),
        F.sum((~F.col("read")).cast("bigint")).alias("new_files_skipped"),
    )
    return steps.join(per_day, "run_date", "left").select(
        "run_date",
        "cursor_before",
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce("new_files_skipped", F.lit(0)).cast("bigint").alias("new_files_skipped"),
        "cursor_after",
    )


def skipped_files(replayed: DataFrame, steps: DataFrame) -> DataFrame:
    """Files some global run skipped: first run that skipped each, and whether any of its rows is stored.

    A file read on arrival is skipped from the first run whose cursor passes
    its tag. The run days and their cursors are few (one per calendar day), so
    they are handed to every task as a sorted literal list.
    """
    runs = sorted((r["run_date"], r["cursor_before"]) for r in steps.select("run_date", "cursor_before").collect())
    changes = []
    for day, cur in runs:
        if not changes or cur > changes[-1][1]:
            changes.append((day, cur))
    table = F.array(*[F.struct(F.lit(d).alias("d"), F.lit(c).alias("c")) for d, c in changes]) if changes else (
        F.array().cast("array<struct<d:date,c:string>>")
    )
    first_pass = F.try_element_at(F.filter(table, lambda x: x["c"] > F.col("_sync_ts")), F.lit(1))["d"]
    tagged = replayed.where(F.col("_sync_ts").isNotNull() & (F.col("_sync_ts") != ""))
    first = F.when(~F.col("read"), F.col("arrival_day")).otherwise(first_pass)
    out = tagged.withColumn("first_skipped_on", first).where(F.col("first_skipped_on").isNotNull())
    never = ~F.col("read") | (F.col("object_lines") == 0)
    return out.select("path", F.col("_sync_ts").alias("sync_ts"), "first_skipped_on", never.alias("never_loaded"))


def wanted(files: DataFrame) -> DataFrame:
    """Listed files that a load opens, judged before any is read."""
    return files.where(P.is_jsonl_name(P.file_name("path")) & (F.col("length") > 2))


def ingest_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Load every source folder below ``root`` into a table of its own; what each file contributed.

    Returns per JSON Lines file of more than two bytes ``path`` (relative to the root, as on
    disk), ``org_id`` and ``sync_ts`` (its tags), ``size_in_bytes``, ``rows_stored`` and ``bad_lines``.
    """
    files = stored(wanted(list_tree(spark, root)), "files")
    folders = [r[0] for r in files.select(P.folder("path")).distinct().collect()]
    namespace = unique_name("tree")
    counts = spark.createDataFrame([], "path string, rows_stored long, bad_lines long")
    for i, folder in enumerate(sorted(folders)):
        target = new_target(spark, f"folder_{i}", namespace)
        ingest_full(spark, with_content(files.where(P.folder("path") == folder), root), target, folder)
        path = F.concat(F.lit(f"{folder}/"), "_source_full").alias("path")
        good = spark.table(T.quote(target.name)).select(path, F.lit(1).alias("good"), F.lit(0).alias("bad"))
        bad = spark.table(T.quote(target.quarantine)).select(path, F.lit(0).alias("good"), F.lit(1).alias("bad"))
        counts = counts.union(good.union(bad).groupBy("path").agg(F.sum("good"), F.sum("bad")))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    tag = lambda key: P.path_tag(P.relative_path("path"), key)
    return files.join(counts, "path", "left").select(
        "path", tag(P.TENANT_TAG).alias("org_id"), tag(P.SYNC_TAG).alias("sync_ts"), F.col("length").alias("size_in_bytes"), count("rows_stored"), count("bad_lines")
    )
