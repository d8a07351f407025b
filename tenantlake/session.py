"""Session settings the jobs rely on, and the shared scratch folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job in the package assumes.
REQUIRED_CONF = {
    # Timestamps are UTC throughout: months, days and hours are UTC buckets.
    "spark.sql.session.timeZone": "UTC",
    # JSON objects with a repeated key keep the last value, as json.loads does.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A write replaces only the partitions it touches; load ids make appends.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM never compiles methods of more than 8000 bytes; Spark then generates smaller ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


# Folders that this process has named and may delete again.
_OWN_FOLDERS: set[str] = set()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need; safe to call repeatedly."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be set by the deployment (a folder every executor
    sees). Only a local-mode session without one gets a private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tenantlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint root for one job's tables."""
    folder = f"{checkpoint_root(spark)}/tenantlake/{label}-{uuid.uuid4().hex[:12]}"
    _OWN_FOLDERS.add(folder)
    return folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint root, and read back.

    Cuts the lineage like a reliable checkpoint does, but compressed and with
    column pruning: later steps read it instead of computing ``df`` again, also
    after an executor is lost.
    """
    path = workspace_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(folder: str, spark: SparkSession) -> None:
    """Delete a folder that :func:`workspace_dir` named in this run, once nothing reads it any more."""
    if folder in _OWN_FOLDERS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _OWN_FOLDERS.discard(folder)


def unique_name(prefix: str) -> str:
    """A catalog-safe identifier that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
