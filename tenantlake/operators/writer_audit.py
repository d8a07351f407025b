"""Audits of the shared tenant table (writer_rows) against the writers' load log.

``rows`` holds what the table stores (id, org_id, value, source, ts, load_id);
``log`` holds one row per append attempt (load_id, writer, org_id, target,
started_at, finished_at, status, attempt, rows_sent, error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.functions import synctime as S
from tenantlake.operators import stats

ROW_COLUMNS = ("id", "org_id", "value", "source", "ts")
ROW_SCHEMA = "id string, org_id string, value double, source string, ts string"


def count_rows(rows: DataFrame) -> DataFrame:
    """Rows in the table, duplicates and untagged rows included."""
    return rows.agg(F.count(F.lit(1)).alias("cnt"))


def reconcile_counts(rows: DataFrame, log: DataFrame, keys: tuple[str, ...] = ("org_id",)) -> DataFrame:
    """Stored rows per key against rows the writers reported for completed loads.

    Both sides are stacked and summed in one aggregation (no join), so a key
    present on one side only still gets a row; ``keys=()`` gives one total row.
    """
    keys = list(keys)
    expected = log.where(F.col("status") == "completed").select(
        *keys, F.coalesce(F.col("rows_sent"), F.lit(0)).cast("bigint").alias("_e"), F.lit(0).cast("bigint").alias("_a")
    )
    actual = rows.select(*keys, F.lit(0).cast("bigint").alias("_e"), F.lit(1).cast("bigint").alias("_a"))
    both = expected.unionByName(actual)
    grouped = both.groupBy(*keys) if keys else both.groupBy()
    return grouped.agg(
        F.sum("_e").cast("bigint").alias("expected"), F.sum("_a").cast("bigint").alias("actual")
    ).select(
        *keys,
        F.coalesce("expected", F.lit(0)).alias("expected"),
        F.coalesce("actual", F.lit(0)).alias("actual"),
    ).withColumns({"diff": F.col("actual") - F.col("expected"), "ok": F.col("actual") == F.col("expected")})


def duration_ms(start: str = "started_at", end: str = "finished_at") -> F.Column:
    return S.micros_between(F.col(end), F.col(start)) / F.lit(1000.0)


def load_report(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Per load id: what the log says, what the table holds, and whether the log knows the load."""
    stored = rows.where(F.col("load_id").isNotNull()).groupBy("load_id").agg(F.count(F.lit(1)).alias("rows_stored"))
    logged = log.select(
        "load_id", "status", "attempt", "rows_sent", F.floor(duration_ms()).cast("bigint").alias("duration_ms"),
        F.lit(True).alias("in_log"),
    )
    out = logged.join(stored, "load_id", "full")
    return out.select(
        "load_id",
        "status",
        "attempt",
        "rows_sent",
        F.coalesce("rows_stored", F.lit(0)).cast("bigint").alias("rows_stored"),
        F.coalesce("in_log", F.lit(False)).alias("in_log"),
        "duration_ms",
    )


def retry_duplicates(rows: DataFrame) -> DataFrame:
    """Row tuples stored more than once, with the loads holding them."""
    cols = list(ROW_COLUMNS)
    per_load = rows.groupBy(*cols, "load_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_load.groupBy(*cols)
        .agg(
            F.sum("_n").cast("bigint").alias("copies"),
            F.count("load_id").alias("loads"),
            F.coalesce(F.max(F.when(F.col("load_id").isNotNull(), F.col("_n") >= 2)), F.lit(False)).alias("same_load"),
        )
        .where(F.col("copies") > 1)
    )


def orphan_writer_rows(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Stored rows that no completed load accounts for, per tenant and cause."""
    status = log.select("load_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    r = rows.select("org_id", "load_id").join(status, "load_id", "left")
    cause = (
        F.when(F.col("load_id").isNull(), F.lit("no_load_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_load"))
        .when(F.col("_status") == "failed", F.lit("failed_load"))
        .when(F.col("_status").isNull(), F.lit("unfinished_load"))
    )
    return (
        r.withColumn("cause", cause)
        .where(F.col("cause").isNotNull())
        .groupBy("org_id", "cause")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("load_id").alias("loads"))
    )


def misrouted_rows(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Rows stored under another tenant than the one their load was for."""
    loads = log.select("load_id", F.col("org_id").alias("load_org_id"))
    return (
        rows.select("load_id", "org_id")
        .join(loads, "load_id")
        .where(F.col("org_id") != F.col("load_org_id"))
        .groupBy("load_id", "org_id", "load_org_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("load_id", "org_id", "load_org_id", "rows")
    )


def load_latency(log: DataFrame) -> DataFrame:
    """Per writer: loads, failures and nearest-rank p50 / p95 / max append duration in ms."""
    counts = log.groupBy("writer").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum((F.col("status") == "failed").cast("bigint")).alias("failed"),
    )
    timed = log.select("writer", duration_ms().alias("ms")).where(F.col("ms").isNotNull())
    ranked = stats.rank_values(
        timed, ["writer"], "ms", [("p50_ms", 0.5, stats.nearest_rank(0.5)), ("p95_ms", 0.95, stats.nearest_rank(0.95))]
    )
    top = timed.groupBy("writer").agg(F.max("ms").alias("max_ms"))
    out = counts.join(ranked, "writer", "left").join(top, "writer", "left")
    return out.select(
        "writer",
        "loads",
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("timed"),
        "p50_ms",
        "p95_ms",
        "max_ms",
    )


def concurrent_overlap(log: DataFrame) -> DataFrame:
    """For every finished load: other loads of the same target (case-insensitive) running at the same time.

    Two closed intervals overlap unless one starts after the other ends, so
    overlapping = loads on the target - loads starting after this one ends -
    loads ending before this one starts - itself. Both counts come from a
    sweep over time, never from pairs of loads.
    """
    done = log.where(F.col("finished_at").isNotNull()).select(
        F.col("load_id").alias("_pid"),
        F.lower("target").alias("_target"),
        "started_at",
        "finished_at",
        F.lit(1).alias("n"),
        (F.col("status") == "failed").cast("int").alias("n_failed"),
    ).withColumn("n_failed", F.coalesce("n_failed", F.lit(0)))
    totals = done.groupBy("_target").agg(F.sum("n").alias("_all"), F.sum("n_failed").alias("_all_failed"))
    # Loads that started at or before this load's end.
    started = stats.count_events_before(
        done.select("_pid", "_target", F.col("finished_at").alias("t")),
        done.select("_target", F.col("started_at").alias("t"), "n", "n_failed"),
        ["_target"], "t", ["n", "n_failed"], inclusive=True,
    ).withColumnsRenamed({"n": "_started", "n_failed": "_started_failed"})
    # Loads that ended strictly before this load's start.
    ended = stats.count_events_before(
        done.select("_pid", "_target", F.col("started_at").alias("t")),
        done.select("_target", F.col("finished_at").alias("t"), "n", "n_failed"),
        ["_target"], "t", ["n", "n_failed"], inclusive=False,
    ).withColumnsRenamed({"n": "_ended", "n_failed": "_ended_failed"})
    out = done.join(totals, "_target").join(started, "_pid").join(ended, "_pid")
    overlapping = F.col("_started") - F.col("_ended") - F.lit(1)
    overlapping_failed = F.col("_started_failed") - F.col("_ended_failed") - F.col("n_failed")
    return out.select(
        F.col("_pid").alias("load_id"),
        overlapping.cast("bigint").alias("overlapping"),
        overlapping_failed.cast("bigint").alias("overlapping_failed"),
    )


def tenant_partition_skew(rows: DataFrame) -> DataFrame:
    """Tenant partitions ranked by rows, with their share of the table."""
    per = rows.groupBy("org_id").agg(F.count(F.lit(1)).alias("rows"))
    total = rows.agg(F.count(F.lit(1)).alias("t")).first()["t"]
    # One row per tenant: the ranking window runs over the small aggregate, not the rows.
    order = Window.orderBy(F.col("rows").desc(), F.col("org_id").asc())
    return per.select(
        "org_id",
        "rows",
        (F.col("rows") / F.lit(total)).cast("double").alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def from_records(rows: DataFrame) -> DataFrame:
    """Caller rows as the shared table's five typed columns, in order."""
    return rows.select(
        F.col("id").cast("string").alias("id"),
        F.col("org_id").cast("string").alias("org_id"),
        F.col("value").cast("double").alias("value"),
        F.col("source").cast("string").alias("source"),
        F.col("ts").cast("string").alias("ts"),
    )


# Reference SQL (DuckDB) over the tables writer_rows and load_log, one statement per report above.
COUNT_ROWS_SQL = "SELECT count(*) AS cnt FROM writer_rows"

RECONCILE_COUNTS_SQL = """
WITH e AS (SELECT org_id, sum(coalesce(rows_sent, 0)) AS expected FROM load_log WHERE status = 'completed' GROUP BY org_id),
     a AS (SELECT org_id, count(*) AS actual FROM writer_rows GROUP BY org_id)
SELECT coalesce(e.org_id, a.org_id) AS org_id,
       coalesce(expected, 0)::BIGINT AS expected,
       coalesce(actual, 0)::BIGINT AS actual,
       (coalesce(actual, 0) - coalesce(expected, 0))::BIGINT AS diff,
       coalesce(actual, 0) = coalesce(expected, 0) AS ok
FROM e FULL OUTER JOIN a ON e.org_id = a.org_id
"""

LOAD_REPORT_SQL = """
WITH s AS (SELECT load_id, count(*) AS rows_stored FROM writer_rows WHERE load_id IS NOT NULL GROUP BY load_id)
SELECT coalesce(l.load_id, s.load_id) AS load_id, l.status, l.attempt, l.rows_sent,
       coalesce(s.rows_stored, 0)::BIGINT AS rows_stored,
       l.load_id IS NOT NULL AS in_log,
       floor((epoch_us(l.finished_at) - epoch_us(l.started_at)) / 1000)::BIGINT AS duration_ms
FROM load_log l FULL OUTER JOIN s ON l.load_id = s.load_id
"""

RETRY_DUPLICATES_SQL = """
WITH per AS (SELECT id, org_id, value, source, ts, load_id, count(*) AS n FROM writer_rows GROUP BY ALL)
SELECT id, org_id, value, source, ts, sum(n)::BIGINT AS copies, count(load_id) AS loads,
       coalesce(bool_or(load_id IS NOT NULL AND n >= 2), false) AS same_load
FROM per GROUP BY id, org_id, value, source, ts HAVING sum(n) > 1
"""

ORPHAN_WRITER_ROWS_SQL = """
WITH c AS (
  SELECT r.org_id, r.load_id,
         CASE WHEN r.load_id IS NULL THEN 'no_load_id'
              WHEN l.load_id IS NULL THEN 'unknown_load'
              WHEN l.status = 'failed' THEN 'failed_load'
              WHEN l.status IS NULL THEN 'unfinished_load' END AS cause
  FROM writer_rows r LEFT JOIN load_log l ON r.load_id = l.load_id)
SELECT org_id, cause, count(*) AS rows, count(DISTINCT load_id) AS loads FROM c WHERE cause IS NOT NULL GROUP BY org_id, cause
"""

MISROUTED_ROWS_SQL = """
SELECT r.load_id, r.org_id, l.org_id AS load_org_id, count(*) AS rows
FROM writer_rows r JOIN load_log l ON r.load_id = l.load_id
WHERE r.org_id <> l.org_id GROUP BY r.load_id, r.org_id, l.org_id
"""

LOAD_LATENCY_SQL = """
WITH d AS (SELECT writer, (epoch_us(finished_at) - epoch_us(started_at)) / 1000.0 AS ms FROM load_log
           WHERE finished_at IS NOT NULL AND started_at IS NOT NULL),
     r AS (SELECT writer, ms, row_number() OVER (PARTITION BY writer ORDER BY ms) AS rn,
                  count(*) OVER (PARTITION BY writer) AS n FROM d),
     p AS (SELECT writer, max(n) AS timed,
                  min(ms) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50_ms,
                  min(ms) FILTER (WHERE rn >= (n * 95 + 99) // 100) AS p95_ms,
                  max(ms) AS max_ms FROM r GROUP BY writer),
     c AS (SELECT writer, count(*) AS loads, count(*) FILTER (WHERE status = 'failed') AS failed FROM load_log GROUP BY writer)
SELECT c.writer, c.loads, c.failed, coalesce(p.timed, 0)::BIGINT AS timed, p.p50_ms, p.p95_ms, p.max_ms
FROM c LEFT JOIN p ON c.writer = p.writer
"""

CONCURRENT_OVERLAP_SQL = """
WITH d AS (SELECT load_id, lower(target) AS t, started_at AS s, finished_at AS f, status FROM load_log WHERE finished_at IS NOT NULL)
SELECT a.load_id, count(b.load_id) AS overlapping,
       count(b.load_id) FILTER (WHERE b.status = 'failed') AS overlapping_failed
FROM d a LEFT JOIN d b ON a.t = b.t AND a.load_id <> b.load_id AND b.s <= a.f AND a.s <= b.f
GROUP BY a.load_id
"""

TENANT_PARTITION_SKEW_SQL = """
SELECT org_id, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY count(*) DESC, org_id))::INTEGER AS rank
FROM writer_rows GROUP BY org_id
"""

FROM_RECORDS_SQL = "SELECT id, org_id, value, source, ts FROM writer_rows"
