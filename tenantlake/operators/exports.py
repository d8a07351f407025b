"""Exporter manifests against landed files, and per-tenant overviews.

Both sides are reduced to one small row per (folder, tenant, sync tag)
before they meet, and they meet by stacking and summing rather than by an
outer join, so a side that is missing simply contributes zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions import synctime as S
from tenantlake.operators import stats
from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.operators.ingest import file_facts
from tenantlake.session import stored
from tenantlake.sources import landing

TRIPLE = ("folder", "org_id", "sync_ts")


def _zero(name: str, dtype: str = "bigint") -> F.Column:
    return F.lit(0).cast(dtype).alias(name)


RECONCILE_COLUMNS = (
    *TRIPLE, "manifests", "expected_files", "expected_records", "landed_files", "landed_records", "status",
)


def reconcile_exports(listing: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per (folder, tenant, sync tag): what manifests announced, what landed, and whether they agree."""
    return reconcile_with_dates(listing, manifests).select(*RECONCILE_COLUMNS)


def reconcile_with_dates(listing: DataFrame, manifests: DataFrame) -> DataFrame:
    """:func:`reconcile_exports` plus ``first_exported_at``, the earliest manifest time of each triple."""
    facts = file_facts(listing, None).where(F.col("_org_id").isNotNull() & F.col("_sync_ts").isNotNull())
    landed = facts.select(
        "folder",
        F.col("_org_id").alias("org_id"),
        F.col("_sync_ts").alias("sync_ts"),
        _zero("manifests"),
        _zero("expected_files"),
        F.lit(None).cast("bigint").alias("expected_records"),
        F.lit(False).alias("_null_records"),
        F.lit(None).cast("timestamp").alias("first_exported_at"),
        F.lit(1).cast("bigint").alias("landed_files"),
        F.col("object_lines").cast("bigint").alias("landed_records"),
    )
    announced = manifests.select(
        *TRIPLE,
        F.lit(1).cast("bigint").alias("manifests"),
        F.col("file_count").cast("bigint").alias("expected_files"),
        F.col("record_count").cast("bigint").alias("expected_records"),
        F.col("record_count").isNull().alias("_null_records"),
        F.col("exported_at").alias("first_exported_at"),
        _zero("landed_files"),
        _zero("landed_records"),
    )
    g = landed.unionByName(announced).groupBy(*TRIPLE).agg(
        F.sum("manifests").alias("manifests"),
        F.sum("expected_files").alias("expected_files"),
        F.sum("expected_records").alias("_records"),
        F.max("_null_records").alias("_any_null"),
        F.min("first_exported_at").alias("first_exported_at"),
        F.sum("landed_files").alias("landed_files"),
        F.sum("landed_records").alias("landed_records"),
    )
    expected_records = F.when(F.col("manifests") == 0, F.lit(0)).when(F.col("_any_null"), F.lit(None)).otherwise(
        F.coalesce("_records", F.lit(0))
    ).cast("bigint")
    g = g.withColumn("expected_records", expected_records)
    records_agree = F.col("expected_records").isNull() | (F.col("expected_records") == F.col("landed_records"))
    status = (
        F.when(F.col("landed_files") == 0, F.lit("no_files"))
        .when(F.col("manifests") == 0, F.lit("no_manifest"))
        .when((F.col("expected_files") == F.col("landed_files")) & records_agree, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return g.select(
        *TRIPLE, "manifests", "expected_files", "expected_records", "landed_files", "landed_records",
        status.alias("status"), "first_exported_at",
    )


def duplicate_manifests(manifests: DataFrame) -> DataFrame:
    """Manifests announcing the same export (tenant, folder, sync tag and counts) under several ids."""
    keys = ("org_id", "folder", "sync_ts", "file_count", "record_count")
    return (
        manifests.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("export_id").alias("first_export_id"),
            F.min("exported_at").alias("first_exported_at"),
        )
        .where(F.col("copies") >= 2)
    )


def verified_exports(listing: DataFrame, manifests: DataFrame) -> DataFrame:
    """Exports with what their manifests announced, each manifest counted once, and whether exactly that has landed."""
    once = manifests.dropDuplicates(["org_id", "folder", "sync_ts", "file_count", "record_count"])
    announced = lambda name: F.when(F.col("manifests") > 0, F.col(name))
    return reconcile_exports(listing, once).select(
        *TRIPLE, announced("expected_files").alias("announced_files"), announced("expected_records").alias("announced_records"),
        "landed_files", "landed_records", (F.col("status") == "match").alias("published"),
    )


def publish_verified_exports(spark: SparkSession, listing: DataFrame, manifests: DataFrame, targets: dict[str, IG.Target]) -> DataFrame:
    """Load exports that landed exactly as announced into their folder's table in ``targets``; all others are held back.

    What a run publishes for a folder is one load, so that readers see each export whole or not
    at all. Exports that are there already are not read again, and stay if more files land later.
    Returns :func:`verified_exports`
    with ``rows_published``, the rows that the tables hold from each export.
    """
    exports = stored(verified_exports(listing, manifests), "exports")
    files = landing.eligible_files(listing).select("path", "folder", "org_id", "sync_ts")
    chosen = listing.join(files.join(exports.where("published"), list(TRIPLE), "left_semi").select("path"), "path", "left_semi")
    rows = spark.createDataFrame([], "folder string, org_id string, sync_ts string, rows_published long")
    for folder, target in targets.items():
        IG.backfill(spark, chosen, target, folder)
        held = spark.table(T.quote(target.name)).groupBy(F.lit(folder).alias("folder"), "_org_id", "_sync_ts")
        rows = rows.union(held.agg(F.count(F.lit(1))))
    return exports.join(rows, list(TRIPLE), "left").fillna(0, ["rows_published"])


def export_completeness_by_month(reconciled: DataFrame) -> DataFrame:
    """Per tenant and month of announcement: announced exports, fully landed ones and missing ones."""
    announced = reconciled.where(F.col("manifests") > 0).withColumn(
        "month", F.trunc(F.to_date("first_exported_at"), "month")
    )
    return (
        announced.groupBy("org_id", "month")
        .agg(
            F.count(F.lit(1)).alias("announced"),
            F.sum((F.col("status") == "match").cast("bigint")).alias("matched"),
            F.sum((F.col("status") == "no_files").cast("bigint")).alias("missing"),
        )
        .withColumn("complete_share", (F.col("matched") / F.col("announced")).cast("double"))
    )


def export_volume_anomalies(
    reconciled: DataFrame, threshold: float = 3.5, own_history: int = 5, least_spread: float = 0.05
) -> DataFrame:
    """Exports whose landed record count is far from the tenant's usual volume for the folder.

    The usual volume is the median of log(1 + records) over the tenant's landed
    exports of that folder, or over all tenants' while the tenant has fewer than
    ``own_history`` of them. Distance is measured in median absolute deviations (a
    robust z-score, scaled by 1.4826 to match a standard deviation), of
    ``least_spread`` at least, so that a tenant with constant volumes is judged too.
    """
    landed = reconciled.where(F.col("landed_files") > 0).select(
        "folder", "org_id", "sync_ts", "landed_records", "expected_records",
        F.log1p(F.col("landed_records").cast("double")).alias("_v"),
    )
    keys = ["folder", "org_id"]
    own = stats.median_of(landed, keys, "_v", "_own")
    common = stats.median_of(landed, ["folder"], "_v", "_common").drop("n")
    out = stats.join_on(stats.join_on(landed, own, keys), common, ["folder"])
    out = out.withColumn("_median", F.when(F.col("n") < own_history, F.col("_common")).otherwise(F.col("_own")))
    out = out.withColumn("_dev", F.abs(F.col("_v") - F.col("_median"))).drop("n")
    own = stats.median_of(out, keys, "_dev", "_own_mad")
    common = stats.median_of(out, ["folder"], "_dev", "_common_mad").drop("n")
    out = stats.join_on(stats.join_on(out, own, keys), common, ["folder"])
    mad = F.when(F.col("n") < own_history, F.col("_common_mad")).otherwise(F.col("_own_mad"))
    out = out.withColumn("robust_z", (F.col("_v") - F.col("_median")) / (F.lit(1.4826) * F.greatest(mad, F.lit(least_spread))))
    direction = (
        F.when(F.col("robust_z") > threshold, F.lit("high"))
        .when(F.col("robust_z") < -threshold, F.lit("low"))
    )
    return out.select(
        *TRIPLE,
        F.col("landed_records").alias("records"),
        "expected_records",
        F.expm1("_median").alias("usual_records"),
        "robust_z",
        direction.alias("anomaly"),
    ).where(F.col("anomaly").isNotNull())


def tenant_activity_summary(listing: DataFrame, tenants: DataFrame, log: DataFrame, rows: DataFrame) -> DataFrame:
    """One overview row per registered tenant: files, records, bad lines, loads, failed loads, stored rows."""
    def part(df, **cols):
        names = ("files", "records", "bad_lines", "loads", "failed_loads", "stored_rows")
        return df.select(
            F.col("org_id"), *[(cols[n] if n in cols else F.lit(0)).cast("bigint").alias(n) for n in names]
        )

    facts = file_facts(listing, None).withColumnRenamed("_org_id", "org_id")
    stacked = (
        part(facts, files=F.lit(1), records=F.col("object_lines"), bad_lines=F.col("bad_lines"))
        .unionByName(part(log, loads=F.lit(1), failed_loads=(F.col("status") == "failed").cast("int")))
        .unionByName(part(rows, stored_rows=F.lit(1)))
    )
    totals = stacked.where(F.col("org_id").isNotNull()).groupBy("org_id").agg(
        *[F.sum(c).alias(c) for c in ("files", "records", "bad_lines", "loads", "failed_loads", "stored_rows")]
    )
    out = tenants.select("org_id", "plan", "active").join(totals, "org_id", "left")
    return out.select(
        "org_id", "plan", "active",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files", "records", "bad_lines", "loads", "failed_loads", "stored_rows")],
    )


def top_tenants_by_lines(listing: DataFrame, k: int = 10) -> DataFrame:
    """The k tenants with the most object lines, in one aggregation pass.

    Per-tenant counts are a small aggregate built with map-side partial
    counts, so the counts reported are exact (an estimate within any bound).
    """
    facts = file_facts(listing, None).where(F.col("_org_id").isNotNull())
    counts = facts.groupBy(F.col("_org_id").alias("org_id")).agg(F.sum("object_lines").cast("double").alias("est_lines"))
    counts = counts.where(F.col("est_lines") > 0)
    return stats.top_k(counts, k, F.col("est_lines").desc(), F.col("org_id").asc()).select(
        "org_id", "est_lines", F.col("_rank").cast("int").alias("rank")
    )


# Reference SQL (DuckDB) over export_manifests for :func:`duplicate_manifests`.
DUPLICATE_MANIFESTS_SQL = """
SELECT org_id, folder, sync_ts, file_count, record_count, count(*) AS copies,
       min(export_id) AS first_export_id, min(exported_at) AS first_exported_at
FROM export_manifests GROUP BY org_id, folder, sync_ts, file_count, record_count HAVING count(*) >= 2
"""
