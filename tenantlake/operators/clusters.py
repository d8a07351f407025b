"""Grouping landing files that share content, exactly or nearly.

Files and the keys they contain (a line digest, or a MinHash band) form a
bipartite graph; clusters are its connected components. Only links to the first
file of each key are stored, never all pairs of files, so a key shared by a third
of all files costs one row per file. Files that are only alike are compared in pairs,
and only the pairs found alike are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlake.functions import jsonvalues as J
from tenantlake.operators.components import connected_components
from tenantlake.session import stored
from tenantlake.sources import landing

# MinHash signature size and banding: 16 bands of 4 rows.
MINHASH_FUNCTIONS = 64
BAND_ROWS = 4


def connected_files(edges: DataFrame) -> DataFrame:
    """Components of a (path, key) edge list: path, cluster_id (smallest path), cluster_size.

    Each file is linked to the first file of every key it holds; keys held by a single file link nothing.
    """
    held = edges.select("path", "key").distinct()
    first = held.groupBy("key").agg(F.min("path").alias("first"))
    return _clusters(held.join(first, "key").select("path", "first"))


def _clusters(links: DataFrame) -> DataFrame:
    groups = stored(connected_components(links, "path", "first"), "file-clusters")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("path"), F.col("component").alias("cluster_id"), "cluster_size")


def duplicate_content_clusters(listing: DataFrame, min_bytes: int = 20) -> DataFrame:
    """Files of one folder linked by a shared byte-equal object line of at least ``min_bytes`` bytes."""
    objects = landing.object_records(listing, None).where(F.col("n_bytes") >= min_bytes)
    edges = objects.select("path", F.concat_ws(":", "folder", F.sha2("raw_line", 256)).alias("key"))
    return connected_files(edges)


def minhash_signatures(listing: DataFrame, functions: int = MINHASH_FUNCTIONS) -> DataFrame:
    """Per eligible file: the minimum of each of ``functions`` line hashes over its distinct lines."""
    lines = landing.lines(landing.eligible_files(listing, None)).select("path", "folder", F.sha2("raw_line", 256).alias("_h"))
    lines = lines.where(F.length("_h") > 0)
    mins = [F.min(F.xxhash64(F.lit(i), "_h")).alias(f"m{i}") for i in range(functions)]
    return lines.groupBy("path", "folder").agg(*mins)


def near_duplicate_files(listing: DataFrame, band_rows: int = BAND_ROWS, functions: int = MINHASH_FUNCTIONS, alike: float = 0.6) -> DataFrame:
    """Clusters of files of a folder whose line sets are alike (MinHash locality-sensitive hashing).

    Files that share a signature band are linked where their signatures agree on at
    least ``alike`` of all positions; clusters are the connected components. Files of
    equal signature are one from the start. A few files of each band are compared with
    all others first; bands that still hold files of several clusters go round again
    with further ones, until each pair is either joined or compared. ``similarity``
    estimates each file's Jaccard similarity of lines with the cluster's first file.
    """
    minima = F.array(*[f"m{i}" for i in range(functions)]).alias("sig")
    sig = stored(minhash_signatures(listing, functions).select("path", "folder", minima), "file-signatures")
    agree = sum((F.get("sig", F.lit(i)) == F.get("other", F.lit(i))).cast("int") for i in range(functions)) / F.lit(float(functions))
    band_keys = [
        F.concat_ws(":", "folder", F.lit(b), F.xxhash64(F.slice("sig", b * band_rows + 1, band_rows)).cast("string"))
        for b in range(functions // band_rows)
    ]
    classes = sig.groupBy("folder", "sig").agg(F.min("path").alias("path"))
    edges = classes.select("path", "sig", F.explode(F.array(*band_keys)).alias("key"))
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = stored(edges.join(shared, "key").withColumn("component", F.col("path")), "file-bands")
    links, heads = sig.join(classes.withColumnRenamed("path", "first"), ["folder", "sig"]).select("path", "first"), 4
    joined = None
    while not members.isEmpty():
        order = Window.partitionBy("key").orderBy("path")
        chosen = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= heads)
        head = chosen.select("key", F.col("path").alias("first"), F.col("sig").alias("other"), F.col("component").alias("first_component"))
        found = members.join(head, "key").where((F.col("component") != F.col("first_component")) & (agree >= alike)).select("path", "first").distinct()
        # What earlier rounds have joined goes on as one link for each file.
        joined = stored(connected_components(found if joined is None else found.union(joined), "path", "first").toDF("path", "component"), "file-links")
        # A head has met its whole band; what is left matters only where two clusters remain.
        rest = members.drop("component").join(chosen.select("key", "path"), ["key", "path"], "left_anti").join(joined, "path", "left")
        rest = rest.withColumn("component", F.coalesce("component", "path"))
        split = rest.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        members = stored(rest.join(split.select("key"), "key"), "file-bands")
        heads = 1000
    clusters = _clusters(links if joined is None else links.union(joined))
    first = sig.select(F.col("path").alias("cluster_id"), F.col("sig").alias("other"))
    return clusters.join(sig, "path").join(first, "cluster_id").select("path", "cluster_id", "cluster_size", agree.alias("similarity"))
