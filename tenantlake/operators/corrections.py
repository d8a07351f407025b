"""Files sent again after corrections, matched by content to the files they replace.

No name tells what a file corrects. It is the earlier file of the same folder and tenant that
shares the most records with it, if that is at least a quarter of its own. Files with the same
records are compared once, and a pair is compared only if it shares one of the file's rarer
lines. Its most common lines, just under a quarter of them, can't make a match alone, so lines
that many files hold bring up few pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.functions import jsonvalues as J
from tenantlake.operators import ingest as IG
from tenantlake.operators import stats
from tenantlake.operators import tables as T
from tenantlake.operators.components import connected_components
from tenantlake.session import stored
from tenantlake.sources import landing

TELLING_BYTES = 20  # shorter records, such as {}, say nothing about where a file comes from
SHARED_PART = 4  # one line in four


def _files(landed: DataFrame, corrected: DataFrame) -> DataFrame:
    """Each eligible file with its number of records and the sorted set of its telling ones, as hashes that hold folder and tenant."""
    every = landed.withColumn("sent_again", F.lit(False)).unionByName(corrected.withColumn("sent_again", F.lit(True)))
    is_object = F.col("class") == J.OBJECT
    owner = F.to_json(F.struct("folder", "org_id")).cast("binary")
    line = F.when(is_object & (F.col("n_bytes") >= TELLING_BYTES), F.md5(F.concat(owner, "raw_line")))
    facts = ("folder", "_source_full", "modification_time", "sent_again")
    files = landing.records(every, None, ("sent_again",)).groupBy("path").agg(
        *[F.first(c).alias(c) for c in facts], F.count_if(is_object).alias("rows"), F.array_sort(F.collect_set(line)).alias("lines")
    )
    return stored(files.withColumn("content", F.when(F.size("lines") > 0, F.md5(F.array_join("lines", "")))), "files-by-content")


def _alike(files: DataFrame) -> DataFrame:
    """``content`` of files sent again, and every ``earlier`` content with enough of its lines: ``shared``, and ``since`` when it is there."""
    again = F.max(F.when(F.col("sent_again"), F.col("modification_time"))).alias("again")
    contents = files.where("content IS NOT NULL").groupBy("content").agg(F.first("lines").alias("lines"), F.min("modification_time").alias("since"), again)
    contents = stored(contents, "contents")
    held = contents.select("content", "since", F.explode("lines").alias("line"))
    mine = contents.where("again IS NOT NULL").select("content", "again", F.size("lines").alias("n"), F.explode("lines").alias("line"))
    rarest = F.row_number().over(Window.partitionBy("content").orderBy("holders", "line"))
    telling = mine.join(held.groupBy("line").agg(F.count("*").alias("holders")), "line").withColumn("place", rarest)
    telling = telling.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") / SHARED_PART) + 1)
    pairs = telling.join(held.withColumnRenamed("content", "earlier"), "line").where("since < again").select("content", "earlier", "since").distinct()
    both = pairs.join(contents.select("content", "lines"), "content").join(contents.select(F.col("content").alias("earlier"), F.col("lines").alias("others")), "earlier")
    both = both.withColumn("shared", F.size(F.array_intersect("lines", "others"))).where(F.col("shared") * SHARED_PART >= F.size("lines"))
    # A content that came later and shares less than one before it is never the best.
    best = F.max("shared").over(Window.partitionBy("content").orderBy("since"))
    return both.select("content", "earlier", "since", "shared", best.alias("best")).where("shared = best").drop("best")


def _links(files: DataFrame) -> DataFrame:
    """``path`` of each file that corrects another, and the path that it ``corrects``."""
    again = files.where("sent_again").select("path", "content", "modification_time")
    found = again.join(_alike(files), "content").where("since < modification_time")
    most = F.max("shared").over(Window.partitionBy("path"))
    asked = found.withColumn("most", most).where("shared = most").select(F.col("earlier").alias("content"), "modification_time", F.col("path").alias("asking"))
    # Of the files with that content, the last one before the correction.
    own = F.struct("modification_time", "path").alias("own")
    members = files.join(asked.select("content").distinct(), "content", "left_semi").select("content", "modification_time", own)
    before = stats.prior_max(members.unionByName(asked, allowMissingColumns=True), ["content"], "modification_time", "own", "last")
    return before.where("asking IS NOT NULL").groupBy(F.col("asking").alias("path")).agg(F.max("last")["path"].alias("corrects"))


def apply_corrections(spark: SparkSession, landed: DataFrame, corrected: DataFrame, targets: dict[str, IG.Target]) -> DataFrame:
    """Let each file's latest correction take its place in the folder's table.

    ``landed`` and ``corrected`` are listings; ``targets`` holds a table per folder, with the
    landed files in it. Corrections of corrections count for the first file. The latest file
    (by arrival, then path) is loaded with its own lineage, unless it is there already, and the
    rows of the others go; quarantined lines stay. Until both steps are done readers may see
    both versions, and a run that was stopped is simply run again.

    Returns a row for each file that corrects nothing and is corrected, or was itself sent as a
    correction: ``path``, ``corrections``, ``current_path``, ``rows_before`` and ``rows_now``.
    """
    files = _files(landed, corrected)
    family = connected_components(_links(files), "path", "corrects").withColumnRenamed("node", "path")
    files = files.join(family, "path", "left").withColumn("family", F.coalesce("component", "path"))
    # A correction arrives after what it corrects, so the first file of a family is the one that corrects nothing.
    state = F.struct("modification_time", "path", "rows")
    families = files.groupBy("family").agg(F.min(state).alias("first"), F.max(state).alias("last"), F.count("*").alias("n"), F.max("sent_again").alias("sent_again"))
    families = stored(families.where("sent_again"), "corrected-families")
    members = files.select("folder", "_source_full", "path", "family").join(families.select("family", F.col("last.path").alias("current")), "family")
    members = stored(members.drop("family"), "family-members")
    for folder, target in targets.items():
        here = members.where(F.col("folder") == folder)
        current = corrected.join(here.where("path = current").select("path"), "path", "left_semi")
        IG.backfill(spark, current, target, folder)
        _remove_files(spark, target, here.where("path <> current").select("_source_full"))
    return families.select(
        F.col("first.path").alias("path"), (F.col("n") - 1).alias("corrections"), F.col("last.path").alias("current_path"),
        F.col("first.rows").alias("rows_before"), F.col("last.rows").alias("rows_now"),
    )


def _remove_files(spark: SparkSession, target: IG.Target, gone: DataFrame) -> None:
    """Rewrite the loads that hold rows of these files without them."""
    name = IG.version_table(spark, target)
    rows = spark.table(T.quote(name))
    loads = {r[0] for r in rows.join(gone, "_source_full", "left_semi").select(T.LOAD_ID).distinct().collect()}
    if loads:
        kept = stored(rows.where(F.col(T.LOAD_ID).isin(*loads)).join(gone, "_source_full", "left_anti"), "kept-rows")
        T.append_loads(kept, name)
        for load in loads - {r[0] for r in kept.select(T.LOAD_ID).distinct().collect()}:
            T.empty_load(spark, name, load)
