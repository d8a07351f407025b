"""Repairing the shared tenant table: every committed row once, under its own tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.operators import stats

ROW = ("id", "value", "source", "ts")


def split_copies(rows: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows to keep, and those to set aside with the cause.

    Rows equal in id, value, source and ts are copies of one row. A copy is committed if
    it names no load, or one that the log calls completed. Of the committed copies, that
    of the smallest load id stays and moves to the tenant of its load; one without a load
    stays only if no other does, under the smallest tenant.

    Set-aside rows are counted in ``copies``; ``cause`` is ``uncommitted`` or ``repeated``.
    """
    completed = log.where(F.col("status") == "completed").groupBy("load_id").agg(F.min("org_id").alias("_tenant"), F.lit(True).alias("_completed"))
    copies = rows.groupBy(*ROW, "org_id", "load_id").agg(F.count(F.lit(1)).alias("copies")).join(completed, "load_id", "left")
    committed = F.col("load_id").isNull() | F.coalesce("_completed", F.lit(False))
    rank = F.struct(F.col("load_id").isNull().alias("loose"), "load_id", "org_id", "_tenant")
    copies = copies.select(*ROW, rank.alias("_copy"), "copies", committed.alias("_committed"))
    chosen = copies.where("_committed").groupBy(*ROW).agg(F.min("_copy").alias("_kept"))
    kept = chosen.select("id", F.coalesce("_kept._tenant", "_kept.org_id").alias("org_id"), "value", "source", "ts", F.col("_kept.load_id").alias("load_id"))
    judged = stats.join_on(copies, chosen, ROW, "left")
    stays = F.coalesce(F.col("_committed") & F.col("_copy").eqNullSafe(F.col("_kept")), F.lit(False))
    aside = judged.withColumn("copies", F.col("copies") - stays.cast("bigint")).where("copies > 0").select(
        *ROW, F.col("_copy.org_id").alias("org_id"), F.col("_copy.load_id").alias("load_id"), "copies",
        F.when(F.col("_committed"), "repeated").otherwise("uncommitted").alias("cause"),
    )
    return kept, aside
