"""Stream jobs over the topic: windowed dedup, sliding counts, enrichment, stream joins and archives.

Each job runs a real Structured Streaming query with a watermark on event
time, so state for closed windows is evicted; writes to a sink with its own
checkpoint under the session's shared folder; drains the input present at
start; and returns the written rows read back under their schema.  The
topic is taken as one bounded intake, so no message is late however the
table is split into files; the watermark only bounds state.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json_codec import JSON_WRITE_OPTIONS
from rivulet.functions.times import utc_date
from rivulet.operators.dedup import dedup_per_window, dedup_rows, windowed
from rivulet.operators.joins import lookup_left_join, window_join
from rivulet.operators.windows import count_per_window
from rivulet.plans import common
from rivulet.session import compact_join_state, path_exists, stored_bytes
from rivulet.sources.topic import decode_readings, decoded_readings, split_bad_messages, tag_messages
from rivulet.streaming.progress import keep_progress, progress_frame, sampled_sizes
from rivulet.streaming.runner import await_drained, drain
from rivulet.streaming.sinks import (
    BATCH_COLUMN,
    console_writer,
    json_writer,
    memory_writer,
    parquet_writer,
    sink_writer,
)

DEDUP_SCHEMA = (
    "column_1 STRING, window_start TIMESTAMP, window_end TIMESTAMP, column_2 INT, "
    "event_time TIMESTAMP, partition INT, offset BIGINT"
)
DEDUP_COLUMNS = [c.split()[0] for c in DEDUP_SCHEMA.split(", ")]
READING_SCHEMA = common.READING_SCHEMA
READING_COLUMNS = [c.split()[0] for c in READING_SCHEMA.split(", ")]
WINDOW_COUNT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT"


def read_json_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows a JSON file sink committed, read under ``schema`` (the sink's commit log is honoured)."""
    return spark.read.schema(schema).options(**JSON_WRITE_OPTIONS).json(path)


def topic_message_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Subscribe to the topic from its earliest message and archive the decoded rows as Parquet."""
    out, chk = common.work(spark, "topic_message_decode")
    drain(parquet_writer(common.readings_stream(spark, tables), out, chk))
    return spark.read.schema(READING_SCHEMA).parquet(out)


def dedup_topic_window(spark: SparkSession, tables: str) -> DataFrame:
    """One message per record key and 2-minute event-time window, from the topic stream."""
    out, chk = common.work(spark, "dedup_topic_window")
    deduped = dedup_per_window(common.readings_stream(spark, tables)).select(*DEDUP_COLUMNS)
    drain(json_writer(deduped, out, chk))
    return read_json_result(spark, out, DEDUP_SCHEMA)


def sliding_count_closed(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per 1-minute window sliding every 30 s; only windows the 2-minute watermark closed."""
    out, chk = common.work(spark, "sliding_count_closed")
    counts = count_per_window(
        common.readings_stream(spark, tables), size="1 minute", slide="30 seconds", delay="2 minutes"
    )
    drain(json_writer(counts, out, chk, mode="append"))
    return read_json_result(spark, out, WINDOW_COUNT_SCHEMA)


def sliding_counts_in_memory(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Complete-mode sliding counts kept as the in-memory table ``name``, read once drained.

    Complete mode keeps every window, open ones included, so the table
    equals the batch count over all input.  It lives in the driver and
    suits small results such as per-window counts.
    """
    counts = count_per_window(common.readings_stream(spark, tables), size="1 minute", slide="30 seconds")
    query = memory_writer(counts, name, mode="complete").trigger(availableNow=True).start()
    await_drained(query)
    return spark.table(name)


def sliding_count_complete(spark: SparkSession, tables: str) -> DataFrame:
    """Every 1-minute window sliding every 30 s with its count, open windows included."""
    return sliding_counts_in_memory(spark, tables, "sliding_counts_" + common.run_tag())


def memory_table_sink(spark: SparkSession, tables: str) -> DataFrame:
    """The sliding counts exposed as the in-memory table ``slide_counts``."""
    return sliding_counts_in_memory(spark, tables, "slide_counts")


def dedup_enrich_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Windowed dedup of the topic, then a left join to the static lookup."""
    out, chk = common.work(spark, "dedup_enrich_lookup")
    deduped = dedup_per_window(common.readings_stream(spark, tables)).select(*DEDUP_COLUMNS)
    enriched = lookup_left_join(deduped, common.lookup(spark, tables))
    drain(json_writer(enriched.select(*DEDUP_COLUMNS, "joined_value"), out, chk))
    return read_json_result(spark, out, DEDUP_SCHEMA + ", joined_value STRING")


def stream_static_left_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every decoded topic message with its lookup value; the join holds no state."""
    out, chk = common.work(spark, "stream_static_left_join")
    joined = lookup_left_join(common.readings_stream(spark, tables), common.lookup(spark, tables))
    cols = ["partition", "offset", "column_1", "column_2", "event_time", "joined_value"]
    drain(parquet_writer(joined.select(*cols), out, chk))
    return spark.read.schema(
        "partition INT, offset BIGINT, column_1 STRING, column_2 INT, event_time TIMESTAMP, joined_value STRING"
    ).parquet(out)


def join_deduplicated(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """The first reading of each key and 2-minute window with every row of ``matches`` of that key and window."""
    left = windowed(readings).dropDuplicates(["column_1", "window"])
    right = matches.select("column_1", "joined_value", F.col("event_time").alias("right_time"))
    joined = window_join(
        left.select("column_1", "column_2", "event_time", "window"),
        right,
        left_time="event_time",
        right_time="right_time",
        left_windowed=True,
    )
    return joined.select("column_1", "column_2", "joined_value", "window_start", "window_end")


def dedup_join_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated topic messages joined to second-feed rows of the same key and 2-minute window."""
    out, chk = common.work(spark, "dedup_join_matches")
    with compact_join_state(spark):
        drain(json_writer(join_deduplicated(common.readings_stream(spark, tables), common.matches_stream(spark, tables)), out, chk))
    return read_json_result(
        spark, out, "column_1 STRING, column_2 INT, joined_value INT, window_start TIMESTAMP, window_end TIMESTAMP"
    )


def stream_stream_window_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic message joined to every second-feed row of the same key and 2-minute window."""
    out, chk = common.work(spark, "stream_stream_window_join")
    left = common.readings_stream(spark, tables).select("column_1", "column_2", "event_time", "partition", "offset")
    right = common.matches_stream(spark, tables).select(
        "column_1", "joined_value", F.col("event_time").alias("right_time")
    )
    joined = window_join(left, right, left_time="event_time", right_time="right_time")
    cols = ["column_1", "window_start", "window_end", "partition", "offset", "column_2", "joined_value"]
    with compact_join_state(spark):
        drain(json_writer(joined.select(*cols), out, chk))
    return read_json_result(
        spark,
        out,
        "column_1 STRING, window_start TIMESTAMP, window_end TIMESTAMP, partition INT, offset BIGINT, "
        "column_2 INT, joined_value INT",
    )


def retry_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per identical reading (key, value, event time), however often it was sent.

    The event time is part of the key and carries the watermark, so state
    for a reading is dropped once the watermark passes its time.
    """
    out, chk = common.work(spark, "retry_dedup")
    rows = dedup_rows(
        common.readings_stream(spark, tables),
        ["column_1", "column_2", "event_time"],
        time_col="event_time",
        delay="2 minutes",
    )
    drain(json_writer(rows.select(*READING_COLUMNS), out, chk))
    return read_json_result(spark, out, READING_SCHEMA)


def daily_active_keys_enriched(spark: SparkSession, tables: str) -> DataFrame:
    """Keys active on each UTC day with their lookup value, written from the stream as Parquet."""
    out, chk = common.work(spark, "daily_active_keys_enriched")
    days = dedup_per_window(common.readings_stream(spark, tables), size="1 day", delay="2 minutes")
    enriched = lookup_left_join(
        days.select("column_1", F.col("window_start").alias("day_start")), common.lookup(spark, tables)
    )
    drain(parquet_writer(enriched.select("column_1", "day_start", "joined_value"), out, chk))
    return spark.read.schema("column_1 STRING, day_start TIMESTAMP, joined_value STRING").parquet(out)


def archive_topic_json(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every decoded message as JSON lines; the checkpoint lets a restart resume.

    While it runs, the sizes of checkpoint and output are sampled into a table beside them.
    """
    base = common.job_base(spark, "archive_topic_json")
    out, chk = f"{base}/out", f"{base}/chk"
    query = json_writer(common.readings_stream(spark, tables), out, chk).trigger(availableNow=True).start()
    sampled_sizes(spark, query, chk, out).write.parquet(f"{base}/sizes")
    return read_json_result(spark, out, READING_SCHEMA)


GROWTH_SCHEMA = "batch_id BIGINT, messages BIGINT, checkpoint_bytes BIGINT, output_bytes BIGINT"


def archive_growth(messages: DataFrame, base: str) -> DataFrame:
    """Archive a stream of topic messages as JSON lines under ``base``; one row per batch with the sizes after it.

    Sizes are measured between a batch's last write and the next batch.  Every
    batch has its own folders, written anew if it runs again, so a restart
    repeats neither messages nor rows of the report.
    """
    spark = messages.sparkSession
    out, chk, report = f"{base}/out", f"{base}/chk", f"{base}/growth"

    def archive(batch: DataFrame, batch_id: int) -> None:
        part = f"{BATCH_COLUMN}={batch_id}"
        decoded_readings(batch).write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(f"{out}/{part}")
        taken = spark.read.text(f"{out}/{part}").count()
        row = (batch_id, taken, stored_bytes(spark, chk), stored_bytes(spark, out))
        spark.createDataFrame([row], GROWTH_SCHEMA).write.mode("overwrite").parquet(f"{report}/part={batch_id}")

    drain(messages.writeStream.foreachBatch(archive).option("checkpointLocation", chk))
    return spark.read.schema(GROWTH_SCHEMA).parquet(f"{report}/part=*")


ARCHIVE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, column_1 STRING, "
    "column_2 INT, event_time TIMESTAMP, event_date DATE"
)


def archive_topic_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Archive decoded messages as Parquet partitioned by event date, each position once.

    Each batch drops its own repeated positions, then any position the
    archive already holds: copies of a message share its payload, so only
    the archive's partitions for the batch's event dates are read.
    """
    out, chk = common.work(spark, "archive_topic_parquet")
    stream = decode_readings(
        common.topic_stream(spark, tables), keep=("topic", "partition", "offset", "timestamp")
    ).withColumn("event_date", utc_date(F.col("event_time")))
    cols = [c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")]
    position = ["topic", "partition", "offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*cols).dropDuplicates(position)
        if path_exists(spark, out):
            written = spark.read.schema(ARCHIVE_SCHEMA).parquet(out)
            dates = [r[0] for r in fresh.select("event_date").distinct().collect()]
            known = [d for d in dates if d is not None]
            scope = F.col("event_date").isin(known) if known else F.lit(False)
            if None in dates:
                scope = scope | F.col("event_date").isNull()
            fresh = fresh.join(written.where(scope).select(*position), position, "left_anti")
        fresh.write.mode("append").partitionBy("event_date").parquet(out)

    query = (
        stream.writeStream.foreachBatch(write).option("checkpointLocation", chk).trigger(availableNow=True).start()
    )
    await_drained(query)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(out)


def arrival_stamp(spark: SparkSession, tables: str) -> DataFrame:
    """Each streamed message stamped with its micro-batch's processing time."""
    out, chk = common.work(spark, "arrival_stamp")
    stamped = common.topic_stream(spark, tables).select(
        "partition", "offset", F.current_timestamp().alias("receive_time")
    )
    drain(parquet_writer(stamped, out, chk))
    return spark.read.schema("partition INT, offset BIGINT, receive_time TIMESTAMP").parquet(out)


SESSION_SCHEMA = "column_1 STRING, session_start TIMESTAMP, session_end TIMESTAMP, n BIGINT"


def session_windows_per_key(spark: SparkSession, tables: str, gap: str = "5 minutes") -> DataFrame:
    """Activity sessions per key, split by at least ``gap`` of event-time silence.

    The stream runs in append mode under a 2-minute watermark: a session is
    written once the watermark passes its end, and its state is evicted.
    Sessions still open when the input is drained stay in the operator's
    state; they are read from the checkpoint with Spark's state-store
    reader, so the result holds every session exactly once.
    """
    from rivulet.operators.aggregates import sessions

    out, chk = common.work(spark, "session_windows_per_key")
    stream = sessions(common.readings_stream(spark, tables), gap=gap, delay="2 minutes")
    drain(parquet_writer(stream, out, chk))
    closed = spark.read.schema(SESSION_SCHEMA).parquet(out)
    return closed.unionByName(open_sessions(spark, chk))


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions held in a session-window count's state at its last committed batch."""
    state = spark.read.format("statestore").load(checkpoint)
    value_fields = state.schema["value"].dataType.fieldNames()
    count_field = value_fields[-1]
    return state.select(
        F.col("value")[value_fields[0]].alias("column_1"),
        F.col("value.session_window.start").alias("session_start"),
        F.col("value.session_window.end").alias("session_end"),
        F.col("value")[count_field].cast("bigint").alias("n"),
    )


LATEST_SCHEMA = "column_1 STRING, column_2 INT, event_time TIMESTAMP, timestamp TIMESTAMP, partition INT, offset BIGINT"


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The row with the greatest (event_time, timestamp, partition, offset) per key."""
    best = F.max(F.struct("event_time", "timestamp", "partition", "offset", "column_2")).alias("_b")
    return rows.groupBy("column_1").agg(best).select(
        "column_1",
        F.col("_b.column_2").alias("column_2"),
        F.col("_b.event_time").alias("event_time"),
        F.col("_b.timestamp").alias("timestamp"),
        F.col("_b.partition").alias("partition"),
        F.col("_b.offset").alias("offset"),
    )


def topic_latest_per_key_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """A keyed table of each key's latest reading, merged batch by batch.

    Batch N merges its best row per key into the newest earlier version and
    writes version N with overwrite, so a batch run again after a failure
    rewrites the same version.  The merge keeps the greater row in a fixed
    order, so batch order never matters and late rows never win.
    """
    out, chk = common.work(spark, "topic_latest_per_key_upsert")
    stream = decode_readings(
        common.topic_stream(spark, tables), keep=("timestamp", "partition", "offset")
    ).where(F.col("column_1").isNotNull() & F.col("event_time").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = latest_per_key(batch)
        prev = _latest_version(spark, out, below=batch_id)
        if prev is not None:
            current = latest_per_key(
                spark.read.schema(LATEST_SCHEMA).parquet(f"{out}/version={prev}").unionByName(current)
            )
        current.write.mode("overwrite").parquet(f"{out}/version={batch_id}")

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", chk).trigger(availableNow=True).start()
    await_drained(query)
    last = _latest_version(spark, out)
    if last is None:
        return spark.createDataFrame([], "column_1 STRING, column_2 INT, event_time TIMESTAMP, partition INT, offset BIGINT")
    table = spark.read.schema(LATEST_SCHEMA).parquet(f"{out}/version={last}")
    return table.select("column_1", "column_2", "event_time", "partition", "offset")


def _latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """The greatest table version written under ``path`` (optionally below a batch id)."""
    if not path_exists(spark, path):
        return None
    versions = spark.read.parquet(path).select("version").distinct()
    if below is not None:
        versions = versions.where(F.col("version") < below)
    top = versions.agg(F.max("version")).first()[0]
    return None if top is None else int(top)


def malformed_message_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Bad messages go to a quarantine table with their reason; good ones flow on decoded."""
    base = common.job_base(spark, "malformed_message_quarantine")
    topic = common.topic_stream(spark, tables)
    tagged_schema = "partition INT, offset BIGINT, reason STRING"

    def route(batch: DataFrame, batch_id: int) -> None:
        # Decode once per batch; both sinks read the persisted result.
        tagged = tag_messages(batch).persist()
        good, bad = split_bad_messages(tagged)
        bad.write.mode("overwrite").parquet(f"{base}/quarantine/{BATCH_COLUMN}={batch_id}")
        good.write.mode("overwrite").parquet(f"{base}/decoded/{BATCH_COLUMN}={batch_id}")
        tagged.unpersist()

    query = topic.writeStream.foreachBatch(route).option("checkpointLocation", f"{base}/chk").trigger(
        availableNow=True
    ).start()
    await_drained(query)
    return spark.read.schema(tagged_schema).parquet(f"{base}/quarantine").select("partition", "offset", "reason")


def processing_time_trigger(spark: SparkSession, tables: str, intervals=(0, 1, 5)) -> DataFrame:
    """Run the sliding count on fixed processing-time triggers, and once as a bounded run.

    Each timed run processes all available input, then stops; the report
    gives per trigger the batches run and rows read, from the progress log.
    """
    keep_progress(spark)
    rows = []
    settings = [(f"{s} seconds", s, False) for s in intervals] + [("available now", None, True)]
    for label, seconds, now in settings:
        counts = count_per_window(common.readings_stream(spark, tables), size="1 minute", slide="30 seconds")
        name = "trigger_counts_" + common.run_tag()
        writer = sink_writer(counts, "memory", path=name, processing_seconds=seconds, available_now=now, mode="complete")
        started = time.time()
        query = writer.start()
        if now:
            await_drained(query)
        else:
            query.processAllAvailable()
            query.stop()
        progress = progress_frame(spark, query)
        stats = progress.agg(F.count(F.lit(1)).alias("batches"), F.sum("input_rows").alias("input_rows")).first()
        rows.append((label, int(stats["batches"]), int(stats["input_rows"] or 0), spark.table(name).count(), time.time() - started))
    return spark.createDataFrame(
        rows, "trigger STRING, batches BIGINT, input_rows BIGINT, windows BIGINT, seconds DOUBLE"
    )


def console_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Print the hourly message counts after each micro-batch, in full; report the query's progress."""
    keep_progress(spark)
    counts = count_per_window(common.readings_stream(spark, tables), size="1 hour", slide="1 hour")
    query = console_writer(counts, mode="complete").trigger(availableNow=True).start()
    await_drained(query)
    return progress_frame(spark, query)


def sink_by_format(spark: SparkSession, tables: str) -> DataFrame:
    """Start hourly message counts into a memory table and a Parquet folder by format name; report what each wrote.

    A memory table lives in the driver, so counts of closed hours go there and
    not the messages.  The topic format needs Spark's Kafka connector and a broker, so it is
    started only when servers are configured.
    """
    keep_progress(spark)
    rows = []
    for form in ("memory", "parquet"):
        out, chk = common.work(spark, f"sink_by_format_{form}")
        target = "sink_memory_" + common.run_tag() if form == "memory" else out
        counts = count_per_window(common.readings_stream(spark, tables), size="1 hour", delay="2 minutes")
        query = sink_writer(counts, form, path=target, checkpoint=chk, available_now=True).start()
        await_drained(query)
        written = spark.table(target) if form == "memory" else spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(out)
        progress = progress_frame(spark, query)
        rows.append((form, target, progress.count(), written.count()))
    return spark.createDataFrame(rows, "format STRING, target STRING, batches BIGINT, rows_written BIGINT")
