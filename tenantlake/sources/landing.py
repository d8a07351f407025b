"""The landing zone as DataFrames: files, lines and parsed records.

A landing zone is any DataFrame shaped like Spark's ``binaryFile`` listing:
``path`` (relative to the landing root), ``modification_time``, ``length`` and
``content``. :func:`read_landing_root` reads a real folder tree that way;
:func:`read_listing` reads a table already stored in that shape.

Each stage is narrow (no shuffle): files are tagged, exploded into lines,
and lines are classified and parsed where they sit, one task per file split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions import jsonvalues as J
from tenantlake.functions import lines as L
from tenantlake.functions import paths as P

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"

# Lineage columns added to every loaded record, in table order.
LINEAGE_COLUMNS = ("_org_id", "_sync_ts", "_source_file_name", "_source_full")
DEFAULT_FOLDER = "invoices_v2"


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """A stored landing listing (path, modification_time, length, content)."""
    return spark.read.parquet(path).select("path", "modification_time", "length", "content")


def relative_files(files: DataFrame, root: str) -> DataFrame:
    """Rows of the ``binaryFile`` source as a landing listing, with paths relative to ``root``."""
    plain = lambda path: F.regexp_replace(path, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    base = F.concat(F.regexp_replace(plain(F.lit(root)), "/+$", ""), F.lit("/"))
    path = plain("path")
    return files.select(
        F.when(F.startswith(path, base), F.substring(path, F.length(base) + 1, F.length(path))).otherwise(path).alias("path"),
        F.col("modificationTime").alias("modification_time"), "length", "content",
    )


def read_landing_root(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` at any depth, with paths relative to ``root``.

    Uses the ``binaryFile`` source without partition discovery, so tag text is
    never reinterpreted (``OrgId=007`` stays ``007``). Spark's file sources skip
    names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return relative_files(reader.load(root), root)


def spread(df: DataFrame) -> DataFrame:
    """Split a listing held in few input partitions across the cluster.

    Large landing zones arrive in many input splits and are left alone (no
    shuffle of file content); a listing stored in one or two Parquet row groups
    is hash-spread by path so parsing runs in parallel.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target * 2, "path")


def files(listing: DataFrame, folder: str | None = None) -> DataFrame:
    """Landing files with folder, relative path, file name and path tags.

    ``folder`` keeps only files whose first path segment equals it.
    Adds: folder, _source_full, file_name, org_id, sync_ts, is_jsonl, eligible.
    ``eligible`` files are '*.jsonl' files of more than two bytes: the ones a load reads.
    """
    df = listing.withColumns(
        {
            "folder": P.folder("path"),
            "_source_full": P.relative_path("path"),
            "file_name": P.file_name("path"),
        }
    )
    if folder is not None:
        df = df.where(F.col("folder") == F.lit(folder))
    return df.withColumns(
        {
            "org_id": P.path_tag("_source_full", P.TENANT_TAG),
            "sync_ts": P.path_tag("_source_full", P.SYNC_TAG),
            "is_jsonl": P.is_jsonl_name("file_name"),
        }
    ).withColumn("eligible", F.col("is_jsonl") & (F.col("length") > 2))


def eligible_files(listing: DataFrame, folder: str | None = None) -> DataFrame:
    """Files a load reads: '*.jsonl' and longer than two bytes; others are never opened."""
    return files(listing, folder).where("eligible")


def lines(file_df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of each file's content.

    Columns: path, folder, _source_full, file_name, org_id, sync_ts,
    modification_time, the ``keep`` columns, line_no (1-based), raw_line
    (bytes without the break), n_bytes, valid_utf8 and value (text or null).
    """
    base = ["path", "folder", "_source_full", "file_name", "org_id", "sync_ts", "modification_time", *keep]
    exploded = spread(file_df.select(*base, "content")).select(*base, F.posexplode(L.line_array("content")).alias("pos", "_latin"))
    raw = L.line_bytes("_latin")
    return (
        exploded.select(*base, (F.col("pos") + 1).cast("int").alias("line_no"), raw.alias("raw_line"))
        .withColumn("n_bytes", F.octet_length("raw_line").cast("int"))
        .withColumn("valid_utf8", L.is_valid_utf8("raw_line"))
        .withColumn("value", L.utf8_text("raw_line", "valid_utf8"))
    )


def classified(line_df: DataFrame) -> DataFrame:
    """Lines with ``class`` and, for object lines, ``payload`` (map<string, variant>).

    ``class`` and ``payload`` come out of a one-row generator. A later filter
    on the class cannot be pushed below a generator, so the parse is not
    inlined into that filter and run a second time; filters on file columns
    (folder, tags) still move below it, ahead of the parse.
    """
    text = J.parse_ready_text("value")
    df = line_df.withColumn("_text", text).withColumn("_w", J.wrapped_variant("_text"))
    df = df.withColumn("_class", J.line_class("valid_utf8", "_text", "_w"))
    cls = F.col("_class")
    parsed = F.struct(cls.alias("class"), F.when(cls == J.OBJECT, J.payload_map("_w")).alias("payload"))
    return df.select(*line_df.columns, F.inline(F.array(parsed)))


def records(listing: DataFrame, folder: str | None = DEFAULT_FOLDER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line of the eligible files of ``folder`` (all folders when None), classified."""
    return classified(lines(eligible_files(listing, folder), keep))


def object_records(listing: DataFrame, folder: str | None = DEFAULT_FOLDER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the object lines: the records a load stores."""
    return records(listing, folder, keep).where(F.col("class") == J.OBJECT)
