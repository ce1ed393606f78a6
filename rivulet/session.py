"""Session settings and shared work folders used by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Render and truncate times in UTC, as every job in this library expects."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def use_stream_settings(spark: SparkSession) -> None:
    """Settings that every job reads before it starts.

    Stream state is kept by RocksDB, on disk and outside the JVM's heap, and rows
    of a session are merged in each task before they are shuffled.  JSON objects
    that repeat a field name are read, with its last value.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Streams started inside run with this setting; afterwards the session has its own again."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def one_state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in as many partitions as the cluster has cores, or fewer if the session asks for fewer.

    Every batch writes files for every partition, whatever it holds.  With many
    small batches these files, not the rows, take the time.
    """
    name = "spark.sql.shuffle.partitions"
    with _setting(spark, name, str(min(int(spark.conf.get(name)), spark.sparkContext.defaultParallelism))):
        yield


COMMIT_FILES = "spark.sql.streaming.checkpointFileManagerClass"


@contextmanager
def quick_local_commits(spark: SparkSession) -> Iterator[None]:
    """Streams started inside commit to a local checkpoint folder without starting system programs.

    By default each renamed log or state file starts some, which takes a third
    of a small batch's time.  Other storage, where only the default replaces
    files atomically, and a session with a setting of its own are left alone.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(shared_root(spark))
    local = root.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    if not local or spark.conf.get(COMMIT_FILES, None) is not None:
        yield
        return
    manager = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    with _setting(spark, COMMIT_FILES, manager):
        yield


@contextmanager
def compact_join_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep a join's state in one store per core instead of four per shuffle partition.

    Every open store reserves some megabytes on the local disk, however few rows
    it holds.  Needs the RocksDB stores of :func:`use_stream_settings`.
    """
    with one_state_partition_per_core(spark), _setting(spark, "spark.sql.streaming.join.stateFormatVersion", "3"):
        yield


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system; any failure to look is raised."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Summed lengths of all files below ``path``, 0 while it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(hadoop_path).getLength() if files.exists(hadoop_path) else 0


def shared_root(spark: SparkSession) -> str:
    """The folder that jobs write their outputs and stream checkpoints under.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), which a cluster places on shared
    storage.  Only a local session without one gets a fresh temporary folder,
    so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: stream checkpoints "
                "and job outputs must survive the loss of an executor"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under :func:`shared_root` for one job run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
