"""Reports over classified lines and parsed records of the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlake.functions import jsonvalues as J
from tenantlake.functions import paths as P
from tenantlake.sources import landing

LINEAGE_KEYS = {
    "_org_id": "org_id",
    "_sync_ts": "sync_ts",
    "_source_file_name": "file_name",
    "_source_full": "_source_full",
}


def parse_json_records(listing: DataFrame, folder: str = landing.DEFAULT_FOLDER) -> DataFrame:
    """Class of every line of the eligible files, and the sorted distinct top-level keys of objects."""
    r = landing.records(listing, folder)
    return r.select(
        "_source_full", "line_no", "class", F.array_sort(F.map_keys("payload")).alias("keys")
    )


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Lines that are not JSON objects, with their exact bytes and the reason."""
    return records.where(F.col("class") != J.OBJECT).select(
        "_source_full", "line_no", "raw_line", F.col("class").alias("reason")
    )


def quarantine_summary(listing: DataFrame) -> DataFrame:
    """Quarantined lines and files per folder, tenant and reason, with their share of the feed's lines."""
    r = landing.records(listing, None).select("folder", "org_id", "path", "class")
    per_class = r.groupBy("folder", "org_id", "class").agg(
        F.count("*").alias("lines"), F.countDistinct("path").alias("files")
    )
    feed = Window.partitionBy("folder", "org_id")
    return (
        per_class.withColumn("_all", F.sum("lines").over(feed))
        .where(F.col("class") != J.OBJECT)
        .select(
            "folder",
            "org_id",
            F.col("class").alias("reason"),
            "lines",
            "files",
            (F.col("lines") / F.col("_all")).cast("double").alias("share"),
        )
    )


def _entries(objects: DataFrame, *cols: str) -> DataFrame:
    """One row per (object line, top-level key) with the value and its JSON kind."""
    return objects.select(*cols, F.explode("payload").alias("key", "_v")).withColumn("kind", J.kind("_v"))


def _fill_entry(key: Column, filled: Column) -> Column:
    return F.struct(key.alias("key"), filled.alias("filled"))


def field_fill_rates(listing: DataFrame) -> DataFrame:
    """How often each top-level key is present and non-null per folder and tenant.

    One pass over the records: each record emits its keys plus one entry with a
    null key (JSON keys are never null) that counts the record itself, and a
    window over the small aggregate hands every key its group's record count.
    """
    objects = landing.object_records(listing, None).select("folder", "org_id", "payload")
    marker = F.array(_fill_entry(F.lit(None).cast("string"), F.lit(None).cast("boolean")))
    keys = F.transform(F.map_entries("payload"), lambda e: _fill_entry(e["key"], ~F.is_variant_null(e["value"])))
    entries = objects.select("folder", "org_id", F.explode(F.concat(marker, keys)).alias("_e"))
    counts = entries.groupBy("folder", "org_id", F.col("_e.key").alias("key")).agg(
        F.count(F.lit(1)).alias("present"), F.sum(F.col("_e.filled").cast("bigint")).alias("filled")
    )
    group = Window.partitionBy("folder", "org_id")
    records = F.max(F.when(F.col("key").isNull(), F.col("present"))).over(group)
    return counts.withColumn("records", records).where(F.col("key").isNotNull()).select(
        "folder",
        "org_id",
        "key",
        "records",
        "present",
        F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
        (F.coalesce("filled", F.lit(0)) / F.col("records")).cast("double").alias("fill_rate"),
    )


def schema_drift_report(listing: DataFrame) -> DataFrame:
    """Per folder, key and JSON kind: lines and the first and last arrival holding it."""
    objects = landing.object_records(listing, None).select("folder", "modification_time", "payload")
    return (
        _entries(objects, "folder", "modification_time")
        .groupBy("folder", "key", "kind")
        .agg(
            F.count("*").alias("lines"),
            F.min("modification_time").alias("first_seen"),
            F.max("modification_time").alias("last_seen"),
        )
    )


def lineage_spoof_lines(listing: DataFrame) -> DataFrame:
    """Records carrying a key named like a lineage column; the path-derived value is stored instead."""
    names = F.array(*[F.lit(k) for k in LINEAGE_KEYS])
    objects = landing.object_records(listing, None).where(
        F.exists(F.map_keys("payload"), lambda k: F.array_contains(names, F.lower(k)))
    )
    e = objects.select(
        "_source_full", "line_no", "org_id", "sync_ts", "file_name", F.explode("payload").alias("key", "_v")
    ).where(F.array_contains(names, F.lower("key")))
    lk = F.lower("key")
    stored = F.when(lk == "_org_id", F.col("org_id")).when(lk == "_sync_ts", F.col("sync_ts"))
    stored = stored.when(lk == "_source_file_name", F.col("file_name")).otherwise(F.col("_source_full"))
    return e.select(
        "_source_full",
        "line_no",
        "key",
        J.json_text("_v").alias("payload_value"),
        stored.alias("lineage_value"),
    ).withColumn("differs", ~F.col("payload_value").eqNullSafe(F.col("lineage_value")))


def duplicate_lines(listing: DataFrame) -> DataFrame:
    """Object lines repeated byte for byte within a folder and tenant feed."""
    objects = landing.object_records(listing, None).select(
        "folder", "org_id", "path", F.sha2(F.col("raw_line"), 256).alias("line_sha256")
    )
    per_file = objects.groupBy("folder", "org_id", "line_sha256", "path").agg(F.count("*").alias("_n"))
    return (
        per_file.groupBy("folder", "org_id", "line_sha256")
        .agg(
            F.sum("_n").cast("bigint").alias("copies"),
            F.count("*").alias("files"),
            (F.max("_n") >= 2).alias("same_file"),
        )
        .where(F.col("copies") > 1)
    )


def flatten_customer(listing: DataFrame) -> DataFrame:
    """The nested Customer object of each invoice as Customer__Id, Customer__Name, Customer__Country."""
    objects = landing.object_records(listing, landing.DEFAULT_FOLDER)
    customer = J.field("payload", "Customer")
    fields = F.when(J.kind(customer) == "object", F.try_variant_get(customer, "$", "map<string,variant>"))
    return objects.withColumn("_c", fields).select(
        "_source_full",
        "line_no",
        J.json_bigint(F.col("_c").getItem("Id")).alias("Customer__Id"),
        J.json_string(F.col("_c").getItem("Name")).alias("Customer__Name"),
        J.json_string(F.col("_c").getItem("Country")).alias("Customer__Country"),
    )


def unnest_rows(listing: DataFrame) -> DataFrame:
    """One child row per element of each invoice's top-level Rows array, linked to its line."""
    objects = landing.object_records(listing, landing.DEFAULT_FOLDER)
    rows = J.field("payload", "Rows")
    arr = F.when(J.kind(rows) == "array", F.try_variant_get(rows, "$", "array<variant>"))
    e = objects.select("_source_full", "line_no", F.posexplode(arr).alias("_pos", "_e"))
    elem = F.when(J.kind("_e") == "object", F.try_variant_get(F.col("_e"), "$", "map<string,variant>"))
    e = e.withColumn("_m", elem)
    return e.select(
        "_source_full",
        "line_no",
        F.col("_pos").cast("int").alias("_pos"),
        J.json_bigint(F.col("_m").getItem("Line")).alias("Line"),
        J.json_string(F.col("_m").getItem("Article")).alias("Article"),
        J.json_double(F.col("_m").getItem("Qty")).alias("Qty"),
        J.json_double(F.col("_m").getItem("Price")).alias("Price"),
    )


def invoices_per_tenant_since_cursor(listing: DataFrame, cursor: str = "2001-01-01") -> DataFrame:
    """Invoices per tenant from files at or past the cursor: count, total in cents and latest sync tag.

    Lines are first summed per file (a hash aggregate on the file, which the
    line split is already partitioned by), so the tenant-level aggregate with
    its text maximum only sees one row per file. A total that no 64-bit number holds is null.
    """
    objects = landing.object_records(listing, landing.DEFAULT_FOLDER).where(~P.text_below("sync_ts", cursor))
    total = J.with_fields(objects, "payload", {"_total": "Total"})
    # Rounded once, from all digits where they fit; very large amounts have few decimals.
    amount = F.coalesce(*[F.round(J.json_decimal_amount(*J.typed("_total"), scale), 2).try_cast("decimal(38,2)") for scale in (18, 2)])
    cents = (amount * 100).try_cast("decimal(38,0)")
    per_file = (
        total.select("path", "org_id", "sync_ts", cents.alias("_cents"))
        .groupBy("path", "org_id", "sync_ts")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_cents").alias("_cents"))
    )
    return per_file.groupBy("org_id").agg(
        F.sum("_n").cast("bigint").alias("cnt"),
        F.coalesce(F.sum("_cents"), F.lit(0)).try_cast("bigint").alias("total_cents"),
        F.max(F.when(F.col("sync_ts") != "", F.col("sync_ts"))).alias("last_sync_ts"),
    )
