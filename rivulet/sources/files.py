"""What really lies in a folder: names, kinds and lengths of its files and subfolders."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import job_folder

LISTING_SCHEMA = "path STRING, kind STRING, length BIGINT"
# names are bytes until all folders are listed, as not every name is valid text
MOUNTED_SCHEMA = "path BINARY, kind STRING, length BIGINT"
ROWS_PER_WRITE = 10_000


def _entries(spark: SparkSession, root: str) -> Iterator[tuple[str, str, int | None]]:
    """Everything below ``root``, folder by folder."""
    start = spark._jvm.org.apache.hadoop.fs.Path(root)
    storage = start.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix = len(storage.makeQualified(start).toString().rstrip("/")) + 1
    folders = [start]
    while folders:
        for entry in storage.listStatus(folders.pop()):
            path = entry.getPath()
            if entry.isDirectory():
                folders.append(path)
                yield path.toString()[prefix:], "dir", None
            else:
                yield path.toString()[prefix:], "file", entry.getLen()


def _mounted_folder(root: bytes, folder: bytes) -> Iterator[tuple[bytes, str, int | None]]:
    """What lies directly in ``folder``, a path relative to ``root``."""
    with os.scandir(os.path.join(root, folder)) as found:
        for entry in found:
            # checksums that Spark keeps beside the files it writes, and never lists
            if entry.name.startswith(b".") and entry.name.endswith(b".crc"):
                continue
            try:
                length = None if entry.is_dir() else entry.stat().st_size
            except FileNotFoundError:  # deleted meanwhile, or a link to nothing
                continue
            yield os.path.join(folder, entry.name), "dir" if length is None else "file", length


def _list_mounted(spark: SparkSession, root: str, listing: str) -> None:
    """Store everything below ``root``, a path that all machines share, in ``listing``; tasks list the folders, level by level."""
    top = os.fsencode(root)
    columns = pa.schema([("path", pa.binary()), ("kind", pa.string()), ("length", pa.int64())])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                for rows in batched(_mounted_folder(top, folder), ROWS_PER_WRITE):
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), columns)], schema=columns)

    folders, level = spark.createDataFrame([(b"",)], "path BINARY"), 0
    while not folders.isEmpty():
        part = f"{listing}/level={level}"
        folders.repartition(spark.sparkContext.defaultParallelism).mapInArrow(entries, MOUNTED_SCHEMA).write.parquet(part)
        folders, level = spark.read.schema(MOUNTED_SCHEMA).parquet(part).where("kind = 'dir'").select("path"), level + 1


def file_metadata(spark: SparkSession, root: str) -> DataFrame:
    """``path, kind, length`` of every file and folder below ``root``, hidden ones included.

    Paths are relative to ``root``.  Works on any storage that Spark can read;
    a missing folder raises an error.  Folders on a shared mount are listed by
    tasks, others by Spark's storage client.  Entries are stored in the job
    folder as they are listed, so a large tree never lies in memory as a whole.
    """
    listing = job_folder(spark, "file-metadata")
    start = spark._jvm.org.apache.hadoop.fs.Path(root)
    status = start.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(start)
    found = status.getPath().toUri()
    if found.getScheme() == "file" and status.isDirectory():
        _list_mounted(spark, found.getPath(), listing)
        entries = spark.read.schema(MOUNTED_SCHEMA).parquet(f"{listing}/level=*")
        return entries.withColumn("path", F.make_valid_utf8(F.col("path").cast("string")))
    spark.createDataFrame([], LISTING_SCHEMA).write.parquet(listing)
    for rows in batched(_entries(spark, root), ROWS_PER_WRITE):
        spark.createDataFrame(rows, LISTING_SCHEMA).write.mode("append").parquet(listing)
    return spark.read.schema(LISTING_SCHEMA).parquet(listing)
