"""Topic messages: reading, decoding and encoding.

A topic source yields rows with the Kafka source's columns ``key, value,
topic, partition, offset, timestamp, timestampType``.  They come from a
broker through Spark's Kafka connector (:func:`kafka_stream`,
:func:`kafka_range`) or from a Parquet table of such rows
(:func:`topic_table`, :func:`topic_table_stream`).  :func:`decode_readings`
turns them into typed readings the same way for both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json_codec import (
    decode_payload,
    encode_json,
)
from rivulet.sources.tables import read_table, stream_table

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

# The declared payload of a reading message: field name and kind.
READING_FIELDS = (("column_1", "string"), ("column_2", "int"), ("event_time", "timestamp"))
READING_COLUMNS = ("column_1", "column_2", "event_time", "partition", "offset")


def topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a Parquet table holding topic messages."""
    return read_table(spark, path)


def topic_table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet table of topic messages, from its earliest row."""
    return stream_table(spark, path, max_files_per_trigger)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic through Spark's Kafka connector, from the earliest offset by default.

    Needs the ``spark-sql-kafka-0-10`` package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_range(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
) -> DataFrame:
    """Bounded batch read of a topic between offsets (JSON per-partition offsets or earliest/latest)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
    )


def offset_range(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages whose offset lies in their partition's ``[start_offset, end_offset)``.

    ``ranges`` holds one row per partition (``partition, start_offset,
    end_offset``); it has one row per topic partition, so it is broadcast.
    A partition without a range row contributes nothing.
    """
    r = ranges.select("partition", "start_offset", "end_offset")
    cond = (
        (messages["partition"] == r["partition"])
        & (messages["offset"] >= r["start_offset"])
        & (messages["offset"] < r["end_offset"])
    )
    return messages.join(F.broadcast(r), cond, "left_semi")


def decode_readings(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed readings ``column_1, column_2, event_time`` plus the ``keep`` columns.

    One row per message; a payload that is not exactly one JSON object gives
    nulls in all three fields, and a field of the wrong JSON type gives null.
    """
    return decode_payload(messages, READING_FIELDS, keep)


def decoded_readings(messages: DataFrame) -> DataFrame:
    """Readings in the standard column order ``column_1, column_2, event_time, partition, offset``."""
    return decode_readings(messages).select(*READING_COLUMNS)


def tag_messages(messages: DataFrame) -> DataFrame:
    """Decoded readings with ``reason`` (null for a usable payload), partition and offset; one parse per message."""
    return decode_payload(messages, READING_FIELDS, ("partition", "offset"), reason="reason")


def split_bad_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into (good decoded readings, quarantined ``partition, offset, reason``).

    ``messages`` may also be the output of :func:`tag_messages`, for
    example persisted once and routed to two sinks.
    """
    tagged = messages if "reason" in messages.columns else tag_messages(messages)
    good = tagged.where(F.col("reason").isNull()).select(*READING_COLUMNS)
    bad = tagged.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")
    return good, bad


def to_messages(rows: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Outgoing messages ``key STRING`` (null) and ``value STRING`` (compact JSON of the row)."""
    cols = columns or tuple(rows.columns)
    return rows.select(
        F.lit(None).cast("string").alias("key"), encode_json([F.col(c) for c in cols]).alias("value")
    )
