"""Recovering records from the quarantine whose fault is known and can be undone without guessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlake.functions import jsonvalues as J
from tenantlake.functions import lines as L
from tenantlake.functions import paths as P
from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.session import stored
from tenantlake.sources import landing

_BYTE_ORDER_MARK = "\ufeff"


def _is_object(text: Column) -> Column:
    ready = J.parse_ready_text(text)
    return F.coalesce(J.line_class(F.lit(True), ready, J.wrapped_variant(ready)) == J.OBJECT, F.lit(False))


def repairs(raw: Column) -> Column:
    """The one repair that turns a line into objects and nothing else, with their texts; null if none does.

    ``byte_order_mark`` drops one leading mark, ``latin1`` reads a line that is no UTF-8 as
    ISO-8859-1, and ``split`` parts two or more objects that stand in a row.
    """
    text = L.utf8_text(raw, L.is_valid_utf8(raw))
    unmarked = F.when(text.startswith(_BYTE_ORDER_MARK), F.substring(text, F.lit(2), F.length(text)))
    latin = F.when(text.isNull(), F.decode(raw, L.BYTE_CHARSET))
    # Outside strings, a closing brace before an opening one only stands between two objects.
    ends = F.regexp_replace(text, rf'({J.STRING})|(\}}[ \t]*(?=\{{))', f"$1$2{J.MARK}")
    parts = F.when(F.instr(text, J.MARK) == 0, F.split(F.regexp_replace(ends, f'"{J.MARK}', '"'), J.MARK))
    repair = lambda name, texts: F.struct(F.lit(name).alias("repair"), texts.alias("texts"))
    return (
        F.when(_is_object(unmarked), repair("byte_order_mark", F.array(unmarked)))
        .when(_is_object(latin), repair("latin1", F.array(latin)))
        .when((F.size(parts) > 1) & F.forall(parts, _is_object), repair("split", parts))
    )


def recover_quarantined(spark: SparkSession, target: IG.Target) -> DataFrame:
    """Move lines that can be repaired from the quarantine to the table; what became of every line.

    Returns per line that was in quarantine ``_source_full``, ``line_no``, ``reason``, ``repair``
    (null if it stays) and ``records``, the rows added for it. What a load's quarantine gives goes
    into one load of its own, named after it, before it leaves the quarantine: a recovery that
    breaks off and runs again replaces its rows, and a second one finds nothing to do.
    """
    held = spark.table(T.quote(target.quarantine))
    judged = stored(held.withColumn("_fix", repairs(F.col("raw_line"))), "quarantine")
    fixed = judged.where("_fix is not null")
    source = F.col("_source_full")
    texts = fixed.select(
        source, P.file_name("_source_full").alias("file_name"), P.path_tag("_source_full", P.TENANT_TAG).alias("org_id"),
        P.path_tag("_source_full", P.SYNC_TAG).alias("sync_ts"), F.lit(None).cast("long").alias("length"), F.lit(None).cast("timestamp").alias("modification_time"),
        "line_no", F.unhex(F.md5("raw_line")).alias(IG.LINE_HASH), F.concat(F.col(T.LOAD_ID), F.lit("-recovered")).alias("_load"), F.explode("_fix.texts").alias("value"),
    )
    lines = landing.classified(texts.withColumn("valid_utf8", F.lit(True)).withColumn("raw_line", F.encode("value", "UTF-8")))
    staged = IG.Staged(lines, F.col("_load"))
    try:
        IG.publish(spark, staged.lines, target)
    finally:
        staged.discard()
    touched = fixed.select(T.LOAD_ID).distinct()
    rest = judged.where("_fix is null").join(touched, T.LOAD_ID, "left_semi")
    T.append_loads(rest.drop("_fix"), target.quarantine)
    for emptied in touched.join(rest, T.LOAD_ID, "left_anti").collect():
        T.empty_load(spark, target.quarantine, emptied[0])
    records = F.coalesce(F.size("_fix.texts"), F.lit(0)).cast("bigint")
    return judged.select("_source_full", "line_no", "reason", F.col("_fix.repair").alias("repair"), F.when(F.col("_fix").isNull(), 0).otherwise(records).cast("bigint").alias("records"))
