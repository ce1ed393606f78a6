"""Stream sinks: JSON-lines and Parquet folders, topics, memory tables and the console.

Every durable sink takes its own checkpoint folder, so a restarted query
resumes after its last committed batch.  Writers are returned configured
but unstarted by the ``*_writer`` functions; :func:`start_sink` picks one by
name and starts it, returning the running query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.functions.json_codec import JSON_WRITE_OPTIONS, encode_json, encode_struct_text
from pyspark.sql import functions as F

SINK_FORMATS = ("json", "parquet", "kafka", "memory", "console")


def with_trigger(
    writer: DataStreamWriter, processing_seconds: float | None = None, available_now: bool = False
) -> DataStreamWriter:
    """Apply a trigger: drain what is available and stop, or run every ``processing_seconds``.

    An interval of 0 starts each batch as soon as the previous one ends.
    """
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_seconds is not None:
        if processing_seconds < 0:
            raise ValueError("a trigger interval cannot be negative")
        return writer.trigger(processingTime=f"{processing_seconds} seconds")
    return writer


def _require(value: str | None, what: str) -> str:
    if not value:
        raise ValueError(f"a {what} is required for this sink")
    return value


def json_writer(
    df: DataFrame, path: str, checkpoint: str, mode: str = "append", query_name: str | None = None
) -> DataStreamWriter:
    """JSON-lines files: null fields left out, times with six fraction digits in UTC."""
    w = (
        df.writeStream.format("json")
        .options(**JSON_WRITE_OPTIONS)
        .option("path", path)
        .option("checkpointLocation", _require(checkpoint, "checkpoint"))
        .outputMode(mode)
    )
    return w.queryName(query_name) if query_name else w


def parquet_writer(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    query_name: str | None = None,
) -> DataStreamWriter:
    """Parquet files, optionally partitioned; the file sink's commit log makes writes exactly-once."""
    w = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", _require(checkpoint, "checkpoint"))
        .outputMode("append")
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.queryName(query_name) if query_name else w


def memory_writer(df: DataFrame, name: str, mode: str = "complete") -> DataStreamWriter:
    """A named in-memory table, readable with ``spark.table(name)`` while the query runs.

    It lives in the driver, so it suits small results only; it is not
    durable, and a restarted query starts it empty.
    """
    return df.writeStream.format("memory").queryName(name).outputMode(mode)


def console_writer(df: DataFrame, mode: str = "append", rows: int = 2**31 - 1) -> DataStreamWriter:
    """Print each micro-batch to the terminal, all rows in full; they pass through the driver, so send small results."""
    return (
        df.writeStream.format("console")
        .option("truncate", False)
        .option("numRows", rows)
        .outputMode(mode)
    )


def message_frame(df: DataFrame, as_json: bool = True) -> DataFrame:
    """Rows as outgoing messages: null ``key`` and the whole row as ``value``.

    JSON (null fields left out) is decodable; the struct text form is the
    one-way format of values in braces without names.
    """
    cols = [F.col(c) for c in df.columns]
    value = encode_json(cols) if as_json else encode_struct_text(cols)
    return df.select(F.lit(None).cast("string").alias("key"), value.alias("value"))


def kafka_writer(
    df: DataFrame,
    servers: str,
    topic: str,
    checkpoint: str,
    as_json: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataStreamWriter:
    """Publish rows to a topic through Spark's Kafka connector (at-least-once).

    Rows that already have ``key`` and ``value`` columns are sent as they
    are; any other row is encoded with :func:`message_frame`.
    """
    msgs = df if {"key", "value"} <= set(df.columns) else message_frame(df, as_json)
    w = (
        msgs.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", _require(checkpoint, "checkpoint"))
    )
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def sink_writer(
    df: DataFrame,
    form: str = "memory",
    path: str | None = None,
    checkpoint: str | None = None,
    processing_seconds: float | None = 5,
    available_now: bool = False,
    mode: str = "append",
    as_json: bool = False,
    servers: str | None = None,
) -> DataStreamWriter:
    """Configure a writer for one of :data:`SINK_FORMATS`, with trigger and checkpoint.

    ``path`` is the output folder (json, parquet), the table name (memory)
    or the topic (kafka).  Unknown formats raise instead of falling back.
    """
    if not isinstance(df, DataFrame):
        raise TypeError("sink_writer needs a DataFrame")
    if form == "json":
        w = json_writer(df, _require(path, "path"), checkpoint, mode)
    elif form == "parquet":
        w = parquet_writer(df, _require(path, "path"), checkpoint)
    elif form == "kafka":
        w = kafka_writer(df, _require(servers, "server list"), _require(path, "topic"), checkpoint, as_json)
    elif form == "memory":
        w = memory_writer(df, _require(path, "table name"), mode)
    elif form == "console":
        w = console_writer(df, mode)
    else:
        raise ValueError(f"unknown sink format {form!r}; expected one of {SINK_FORMATS}")
    return with_trigger(w, processing_seconds, available_now)


def start_sink(df: DataFrame, form: str = "memory", **kwargs) -> StreamingQuery:
    """Start :func:`sink_writer` and return the running query."""
    return sink_writer(df, form, **kwargs).start()


BATCH_COLUMN = "batch_id"
