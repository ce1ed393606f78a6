"""How much state streams hold, to size state stores before scaling up.

Captured inputs are replayed through the real query, one span of arrival time
after another.  All inputs take part in a span together, as they would live; with
everything in one batch, no window would close before the end.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rivulet.operators.dedup import dedup_per_window
from rivulet.plans import common
from rivulet.plans.stream_jobs import DEDUP_COLUMNS, join_deduplicated
from rivulet.session import one_state_partition_per_core, table_path
from rivulet.sources.csv_files import parse_csv_lines
from rivulet.sources.tables import read_table
from rivulet.sources.topic import decoded_readings
from rivulet.streaming.progress import PROGRESS_SCHEMA, progress_rows
from rivulet.streaming.runner import drain
from rivulet.streaming.sinks import json_writer, parquet_writer

OPERATORS = {"dedupe": "dedup", "symmetricHashJoin": "join"}


class Captured(NamedTuple):
    """Rows of one input and the column that says when each arrived."""

    rows: DataFrame
    arrival: str


def replay_by_span(
    spark: SparkSession, inputs: Sequence[Captured], query: Callable[[list[DataFrame]], DataStreamWriter], hours: int = 6
) -> Iterator[tuple[datetime, StreamingQuery]]:
    """Run ``query`` over streams of the ``inputs``, once for each UTC span with rows; yields the span's start and its run.

    Every run goes on from the checkpoint of the one before, so state and
    watermarks carry over, and reads all that arrived in its span as one batch.
    """
    size = hours * 3600
    folders = [common.job_base(spark, "captured-input") for _ in inputs]
    found: set[int] = set()
    for (rows, arrival), folder in zip(inputs, folders, strict=True):
        rows.limit(0).write.parquet(folder)
        found |= {r[0] for r in rows.select(F.floor(F.unix_seconds(arrival) / size)).distinct().collect()}  # spans, not rows
    streams = [spark.readStream.schema(rows.schema).parquet(folder) for (rows, _), folder in zip(inputs, folders, strict=True)]
    for span in sorted(found):
        start, end = (F.timestamp_seconds(F.lit(n * size)) for n in (span, span + 1))
        for (rows, arrival), folder in zip(inputs, folders, strict=True):
            rows.where((F.col(arrival) >= start) & (F.col(arrival) < end)).write.mode("append").parquet(folder)
        with one_state_partition_per_core(spark):
            run = drain(query(streams))
        yield datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=span * size), run


def first_batch(run: StreamingQuery) -> dict:
    """Progress of the batch that read a run's input; the one after it evicts what that input has closed."""
    return min((json.loads(p.json) for p in run.recentProgress if p.stateOperators), key=lambda p: p["batchId"])


def join_state_per_span(spark: SparkSession, messages: DataFrame, lines: DataFrame, hours: int = 6) -> DataFrame:
    """State of the deduplication and the join of topic ``messages`` and CSV ``lines``, after each span of arrival time."""
    out, chk = common.work(spark, "join-state")

    def joined(streams: list[DataFrame]) -> DataStreamWriter:
        return parquet_writer(join_deduplicated(decoded_readings(streams[0]), parse_csv_lines(streams[1], "joined_value")), out, chk)

    inputs = Captured(messages, "timestamp"), Captured(lines, "file_mtime")
    sizes = [
        (start, OPERATORS[held["operatorName"]], held["numRowsTotal"], held["memoryUsedBytes"])
        for start, run in replay_by_span(spark, inputs, joined, hours)
        for held in first_batch(run)["stateOperators"]
    ]
    return spark.createDataFrame(sizes, "span_start TIMESTAMP, operator STRING, state_rows BIGINT, state_bytes BIGINT")


def watermark_state_size_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """State rows and bytes of the deduplicating stream join after every six hours of arrivals."""
    messages = common.topic(spark, tables, ["value", "partition", "offset", "timestamp"])
    return join_state_per_span(spark, messages, common.csv_lines(spark, tables).where(F.col("dir") == common.MATCHES_DIR))


def _deduplicated(messages: DataFrame, out: str, checkpoint: str, hours: int) -> Iterator[tuple[datetime, StreamingQuery]]:
    """Replay topic messages through the windowed deduplication."""

    def deduplicated(streams: list[DataFrame]) -> DataStreamWriter:
        return json_writer(dedup_per_window(decoded_readings(streams[0])).select(*DEDUP_COLUMNS), out, checkpoint)

    return replay_by_span(messages.sparkSession, [Captured(messages, "timestamp")], deduplicated, hours)


def state_rows_per_batch(spark: SparkSession, tables: str, hours: int = 6) -> DataFrame:
    """State rows kept, removed and dropped as late by the deduplication after every batch.

    Each span of arrivals gives two batches: one reads it, and one evicts the windows that it has closed.
    """
    messages = common.topic(spark, tables, ["value", "partition", "offset", "timestamp"])
    runs = _deduplicated(messages, *common.work(spark, "state-rows"), hours)
    return spark.createDataFrame([row for _, run in runs for row in progress_rows(run)], PROGRESS_SCHEMA)


def state_turnover(messages: DataFrame, hours: int = 6) -> DataFrame:
    """Keys that enter and leave the deduplication's state in each span of arrivals, read from the saved states."""
    spark = messages.sparkSession
    out, chk = common.work(spark, "state-turnover")
    batches = [(start, first_batch(run)["batchId"]) for start, run in _deduplicated(messages, out, chk, hours)]
    spans = spark.createDataFrame([(i, start) for i, (start, _) in enumerate(batches)], "span INT, span_start TIMESTAMP")
    if not batches:
        return spans.select("span_start", *[F.lit(0).cast("bigint").alias(c) for c in ("entered", "expired", "held")])
    saved = [spark.read.format("statestore").option("batchId", batch).load(chk).select("key", F.lit(i).alias("span")) for i, (_, batch) in enumerate(batches)]
    # a key stays for a few spans, and its window is part of it, so none has many rows
    stays = reduce(DataFrame.union, saved).groupBy("key").agg(F.collect_set("span").alias("spans")).select("spans", F.explode("spans").alias("span"))
    came, left = ~F.array_contains("spans", F.col("span") - 1), ~F.array_contains("spans", F.col("span") + 1)
    changes = stays.select(F.explode(F.array(
        F.struct("span", came.cast("int").alias("entered"), F.lit(0).alias("expired"), F.lit(1).alias("held")),
        F.struct((F.col("span") + 1).alias("span"), F.lit(0).alias("entered"), left.cast("int").alias("expired"), F.lit(0).alias("held")),
    )).alias("change")).groupBy("change.span").agg(*[F.sum(f"change.{c}").alias(c) for c in ("entered", "expired", "held")])
    return spans.join(changes, "span", "left").select("span_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("entered", "expired", "held")])


def state_turnover_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Keys entering and leaving the state of the deduplicated readings feed, every six hours of arrivals."""
    common.prepare(spark)
    messages = read_table(spark, table_path(tables, "feed_log")).where(F.col("topic") == "readings")
    return state_turnover(messages.select("value", "partition", "offset", "timestamp"))
