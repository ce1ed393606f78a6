"""Inputs shared by the jobs: the topic, the lookup, the CSV drops, listings and result lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import job_folder, table_path, use_stream_settings, use_utc
from rivulet.sources.tables import read_table, stream_table
from rivulet.sources.csv_files import parse_csv_lines
from rivulet.sources.topic import decoded_readings

READING_SCHEMA = (
    "column_1 STRING, column_2 INT, event_time TIMESTAMP, partition INT, offset BIGINT"
)


def prepare(spark: SparkSession) -> None:
    use_utc(spark)
    use_stream_settings(spark)


def topic(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    prepare(spark)
    return read_table(spark, table_path(tables, "topic_log"), columns)


def topic_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The topic table as a stream from its earliest message."""
    prepare(spark)
    return stream_table(spark, table_path(tables, "topic_log"))


def readings(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded readings ``column_1, column_2, event_time, partition, offset`` (batch)."""
    return decoded_readings(topic(spark, tables, ["value", "partition", "offset"]))


def readings_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded readings as a stream."""
    return decoded_readings(topic_stream(spark, tables))


def lookup(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, table_path(tables, "ref_values"), ["column_1", "joined_value"])


def csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, table_path(tables, "csv_drops"))


def csv_lines_stream(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return stream_table(spark, table_path(tables, "csv_drops"))


READINGS_DIR = "landing/readings"
MATCHES_DIR = "landing/matches"


def csv_rows(spark: SparkSession, tables: str, folder: str, value_name: str) -> DataFrame:
    """Parsed data rows of one CSV landing folder: ``dir, file_name, line_no, column_1, <value_name>, event_time``."""
    lines = csv_lines(spark, tables).where(F.col("dir") == folder)
    return parse_csv_lines(lines, value_name)


def matches(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed rows of the second CSV feed, ``joined_value`` as the integer field."""
    return csv_rows(spark, tables, MATCHES_DIR, "joined_value")


def matches_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The second CSV feed's parsed rows as a stream."""
    lines = csv_lines_stream(spark, tables).where(F.col("dir") == MATCHES_DIR)
    return parse_csv_lines(lines, "joined_value")


def listing(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, table_path(tables, "fs_listing"))


def sink_lines(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, table_path(tables, "sink_lines"))


def run_tag() -> str:
    """A short unique tag for names that must not clash between runs, such as memory tables."""
    return uuid.uuid4().hex[:10]


def job_base(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the session's shared folder."""
    return job_folder(spark, label)


def work(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh (output folder, checkpoint folder) pair for one run of a job."""
    base = job_folder(spark, label)
    return f"{base}/out", f"{base}/chk"
