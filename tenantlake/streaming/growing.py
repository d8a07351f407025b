"""Files that exporters are still writing: every finished line is loaded once, however often its file grows.

How far each file was read is kept beside the table, by load. A line counts as finished when its
break is there in full; a carriage return at the very end waits, as a line feed may follow. The
last line of a file may have no break: it is loaded when the file is seen again at the same length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tenantlake.functions import lines as L
from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.session import configure_session, stored
from tenantlake.sources import landing
from tenantlake.streaming import jobs as SJ

# Per file and load: its length when seen, the bytes loaded so far, and the lines in them.
PROGRESS_SCHEMA = StructType(
    [StructField("_source_full", StringType()), *[StructField(c, LongType()) for c in ("seen", "done", "lines")], StructField(T.LOAD_ID, StringType())]
)
FILE_COLUMNS = ("path", "folder", "_source_full", "file_name", "org_id", "sync_ts", "modification_time")


def progress_table(target: IG.Target) -> str:
    return f"{target.name}__progress"


def finished_bytes(content: str) -> Column:
    """Bytes of a binary column up to its last complete line break."""
    text = F.regexp_replace(F.decode(content, L.BYTE_CHARSET), r"\r\z", "")
    after = lambda mark: F.length(F.substring_index(text, mark, -1))
    return F.length(text) - F.least(after("\n"), after("\r"))


def load_grown(spark: SparkSession, listing: DataFrame, target: IG.Target, load_id: str, folder: str = landing.DEFAULT_FOLDER) -> IG.LoadResult:
    """Load what listed files have gained since earlier loads, as one load; a load that runs again replaces itself.

    Files may only grow: of one that is shorter than what was read of it, nothing is loaded. A file
    that is listed several times counts at its greatest length.
    """
    configure_session(spark)
    progress = progress_table(target)
    T.ensure_table(spark, progress, PROGRESS_SCHEMA, (T.LOAD_ID,), location=f"{target.location}__progress")
    before = spark.table(T.quote(progress)).where(F.col(T.LOAD_ID) != F.lit(load_id)).groupBy("_source_full").agg(
        F.max("seen").alias("_seen"), F.max("done").alias("_done"), F.max("lines").alias("_lines")
    )
    files = landing.eligible_files(listing, folder)
    now = files.groupBy("_source_full").agg(F.max("length").alias("length")).join(before, "_source_full", "left").fillna(0, ["_seen", "_done", "_lines"])
    grown = files.join(now.where("_done < length"), ["_source_full", "length"])
    gained = grown.withColumn("content", F.expr("substring(content, CAST(_done AS INT) + 1)"))
    size = F.when(F.col("_seen") == F.col("length"), F.octet_length("content")).otherwise(finished_bytes("content"))
    gained = gained.withColumn("_size", size).withColumn("content", F.expr("substring(content, 1, _size)"))
    parts = stored(
        gained.select(
            *FILE_COLUMNS, "content", F.col("length").alias("seen"), (F.col("_done") + F.col("_size")).alias("length"),
            "_lines", F.size(L.line_array("content")).alias("_gained"),
        ).dropDuplicates(["_source_full"]),
        "gained",
    )
    lines = landing.lines(parts.where("_gained > 0"), ("length", "_lines"))
    result = IG.store(spark, landing.classified(lines.withColumn("line_no", (F.col("line_no") + F.col("_lines")).cast("int"))), target, load_id)
    T.append_load(parts.select("_source_full", "seen", F.col("length").alias("done"), (F.col("_lines") + F.col("_gained")).alias("lines")), progress, load_id)
    return result


def ingest_growing_stream(
    stream: DataFrame, target: IG.Target, checkpoint: str, folder: str = landing.DEFAULT_FOLDER, schema: StructType | None = None
) -> None:
    """Follow a stream of landing files, in which a file appears again whenever it was looked at again.

    ``schema`` declares payload columns, whose types otherwise depend on which lines were finished first.
    """
    if schema is not None:
        IG.declare(stream.sparkSession, target, schema)

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load_grown(spark, batch, target, SJ.batch_load_id(SJ.stream_id(spark, checkpoint), batch_id), folder)

    SJ.run_to_end(stream.writeStream.foreachBatch(load), checkpoint)
    for name in (IG.version_table(stream.sparkSession, target), target.quarantine, progress_table(target)):
        stream.sparkSession.catalog.refreshTable(T.quote(name))
