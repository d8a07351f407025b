"""Real folder trees as a landing zone, with every file in them.

Spark's own file sources pass over names that begin with ``_`` or ``.`` and encode special
characters in paths. This source lists folders in tasks of its own, so that neither the listing
nor any file passes through the driver, and only files that are wanted are opened. It reads
every file system that Arrow knows: local and shared folders, S3, GCS, Azure and HDFS.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tenantlake.session import configure_session, stored
from tenantlake.sources.landing import LISTING_SCHEMA

# Tasks that list a tree, if it has that many folders; each lists several where there are more.
LISTING_TASKS = 64
TASK_BYTES = 64 << 20
BATCH_BYTES = 16 << 20


class Folders(InputPartition):
    """Folders to list, each with whether all below it counts or its own files only."""

    def __init__(self, folders: list[tuple[str, bool]]):
        self.folders = folders


class _Tree(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[Folders]:
        store, top = fs.FileSystem.from_uri(self.root)
        shallow, deep = [], [top]
        while deep and len(deep) < LISTING_TASKS:
            below = [i.path for folder in deep for i in store.get_file_info(fs.FileSelector(folder)) if i.type == fs.FileType.Directory]
            shallow, deep = shallow + deep, below
        found = [(path, False) for path in shallow] + [(path, True) for path in deep]
        return [Folders(found[i::LISTING_TASKS]) for i in range(min(LISTING_TASKS, len(found)))]

    def read(self, partition: Folders) -> Iterator[tuple]:
        store, top = fs.FileSystem.from_uri(self.root)
        waiting = list(partition.folders)
        while waiting:
            folder, deep = waiting.pop()
            for info in store.get_file_info(fs.FileSelector(folder)):
                if info.type == fs.FileType.File:
                    yield info.path[len(top.rstrip("/")) + 1 :], info.mtime, info.size
                elif deep:
                    waiting.append((info.path, True))


class _NewFiles(DataSourceStreamReader):
    """The files of a tree by the time at which they were last written."""

    def __init__(self, root: str, settle: float):
        self.tree, self.settle = _Tree(root), settle

    def initialOffset(self) -> dict:
        return {"until": 0.0}

    def latestOffset(self) -> dict:
        return {"until": time.time() - self.settle}

    def partitions(self, start: dict, end: dict) -> list[Folders]:
        self.start, self.end = start["until"], end["until"]
        parts = self.tree.partitions()
        for part in parts:
            part.start, part.end = self.start, self.end
        return parts

    def read(self, partition: Folders) -> Iterator[tuple]:
        return (row for row in self.tree.read(partition) if partition.start < row[1].timestamp() <= partition.end)


class FolderTree(DataSource):
    """Files below a folder: path relative to it, time of change and size."""

    @classmethod
    def name(cls) -> str:
        return "folder_tree"

    def schema(self) -> str:
        return "path string, modification_time timestamp, length bigint"

    def reader(self, schema) -> DataSourceReader:
        return _Tree(self.options["path"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _NewFiles(self.options["path"], float(self.options.get("settle", "10")))


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, whatever its name: ``path`` as it is written on disk, ``modification_time`` and ``length``."""
    configure_session(spark).dataSource.register(FolderTree)
    return spark.read.format("folder_tree").load(root)


def stream_tree(spark: SparkSession, root: str, settle_seconds: float = 10) -> DataFrame:
    """New files below ``root`` as a stream of the same rows.

    A file is new if it was written after the last batch looked, and shows once it has been
    unchanged for ``settle_seconds``. Files that arrive with an older time of change are for
    :func:`tenantlake.operators.ingest.backfill` to find.
    """
    configure_session(spark).dataSource.register(FolderTree)
    return spark.readStream.format("folder_tree").option("settle", str(settle_seconds)).load(root)


def _read_files(root: str):
    def run(batches):
        store, top = fs.FileSystem.from_uri(root)
        for batch in batches:
            start, size, contents = 0, 0, []
            for i, path in enumerate(batch["path"].to_pylist()):
                with store.open_input_stream(f"{top.rstrip('/')}/{path}") as file:
                    contents.append(file.read())
                size += len(contents[-1])
                if size >= BATCH_BYTES or i == batch.num_rows - 1:
                    rows = batch.slice(start, len(contents))
                    yield pa.record_batch({**{c: rows[c] for c in ("path", "modification_time", "length")}, "content": pa.array(contents, pa.binary())})
                    start, size, contents = i + 1, 0, []

    return run


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Listed files as a landing listing; each task opens files of about ``TASK_BYTES`` in all."""
    files = stored(files.select("path", "modification_time", "length"), "listing")
    size = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return files.repartition(tasks, "path").mapInArrow(_read_files(root), LISTING_SCHEMA)
