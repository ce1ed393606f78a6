"""Jobs over a feed of several topics, and joins by time instead of by window.

One subscription delivers readings, matches and lookup changes.  Each topic
numbers its own partitions and offsets, so a message is known by topic,
partition and offset together.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.json_codec import decode_payload, payload_text, with_parsed_payload
from rivulet.functions.times import utc_date
from rivulet.operators.audits import POSITION, offset_gaps
from rivulet.plans import common
from rivulet.session import path_exists, table_path
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.runner import drain

TOPICS = ("readings", "matches", "lookup")
MESSAGE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, column_1 STRING, n INT, "
    "event_time TIMESTAMP, lookup_value STRING"
)
MESSAGE_COLUMNS = [c.split()[0] for c in MESSAGE_SCHEMA.split(", ")]
_PAYLOAD_FIELDS = (("column_1", "string"), ("column_2", "int"), ("joined_value", "int"), ("event_time", "timestamp"))


def decode_feed(messages: DataFrame) -> DataFrame:
    """Messages of the three topics in :data:`MESSAGE_SCHEMA`, each read under its own topic's schema.

    ``n`` is ``column_2`` of a reading and ``joined_value`` of a match.  A lookup
    change holds its key and value as plain text.  What does not decode is null.
    """
    change = F.col("topic") == "lookup"
    known = messages.where(F.col("topic").isin(*TOPICS)).select(
        *POSITION,
        "timestamp",
        F.when(~change, F.col("value")).alias("body"),
        F.when(change, payload_text(F.col("key"))).alias("change_key"),
        F.when(change, payload_text(F.col("value"))).alias("lookup_value"),
    )
    decoded = decode_payload(known, _PAYLOAD_FIELDS, (*POSITION, "timestamp", "change_key", "lookup_value"), value_col="body")
    number = F.when(F.col("topic") == "readings", F.col("column_2")).when(F.col("topic") == "matches", F.col("joined_value"))
    return decoded.withColumn("n", number).withColumn("column_1", F.coalesce("change_key", "column_1")).select(*MESSAGE_COLUMNS)


def write_topic_tables(messages: DataFrame, out: str, checkpoint: str) -> None:
    """Drain a stream of messages into one table per topic, ``out/topic=...``, every message once.

    Copies of a message share its create time, so a batch is compared only with
    the days it has messages of.  A batch that runs again finds what it wrote.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(POSITION).withColumn("day", utc_date(F.col("timestamp")))
        if path_exists(spark, out):
            days = [r[0] for r in batch.select(utc_date(F.col("timestamp"))).distinct().collect()]
            written = spark.read.schema(f"{MESSAGE_SCHEMA}, day DATE").parquet(out).where(F.col("day").isin(days))
            fresh = fresh.join(written.select(*POSITION), [*POSITION], "left_anti")
        decode_feed(fresh).withColumn("day", utc_date(F.col("timestamp"))).write.mode("append").partitionBy("topic", "day").parquet(out)

    drain(messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def _topic_tables(spark: SparkSession, tables: str, label: str) -> DataFrame:
    common.prepare(spark)
    out, checkpoint = common.work(spark, label)
    write_topic_tables(stream_table(spark, table_path(tables, "feed_log")), out, checkpoint)
    return spark.read.schema(f"{MESSAGE_SCHEMA}, day DATE").parquet(out).select(*MESSAGE_COLUMNS)


def multi_topic_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Subscribe to three topics with one stream and keep each decoded in its own table.

    An audit of each topic partition's offsets, gaps and repeats is stored too.
    """
    feed = read_table(spark, table_path(tables, "feed_log"), [*POSITION]).where(F.col("topic").isin(*TOPICS))
    offset_gaps(feed).write.parquet(common.job_base(spark, "feed_offset_audit"))
    return _topic_tables(spark, tables, "multi_topic_tables")


def value_in_force(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """``readings`` with ``joined_value``, the value their key had at ``event_time``.

    A change (``column_1, timestamp, partition, offset, lookup_value``) holds
    until the key's next one; a null value withdraws the key.  Keys are split
    into hours, so that the rows of a busy key spread over tasks: the latest
    change is looked for within the hour, then among the last changes of the
    key's earlier hours, of which there is one row each.
    """
    usable = F.col("column_1").isNotNull() & F.col("event_time").isNotNull()
    change = F.struct("timestamp", "partition", "offset", "lookup_value")
    rows = readings.select(
        "column_1",
        F.col("event_time").alias("at"),
        # rows that no change can reach are spread by position
        F.when(usable, _hour("event_time")).otherwise(F.xxhash64("partition", "offset")).alias("hour"),
        F.struct(*readings.columns).alias("reading"),
    )
    updates = changes.where(F.col("column_1").isNotNull()).select(
        "column_1", F.col("timestamp").alias("at"), _hour("timestamp").alias("hour"), change.alias("change")
    )
    both = rows.unionByName(updates, allowMissingColumns=True)

    hourly = both.where(F.col("column_1").isNotNull() & F.col("at").isNotNull()).groupBy("column_1", "hour").agg(F.max("change").alias("last"))
    before = Window.partitionBy("column_1").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select("column_1", "hour", F.max("last").over(before).alias("carried"))

    so_far = Window.partitionBy("column_1", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.withColumn("seen", F.max("change").over(so_far)).where(F.col("reading").isNotNull())
    return seen.join(carried, ["column_1", "hour"], "left").select(
        "reading.*", F.coalesce("seen", "carried")["lookup_value"].alias("joined_value")
    )


def _hour(time: str) -> Column:
    return F.floor(F.unix_micros(F.col(time)) / 3_600_000_000)


def lookup_value_in_force(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading with the lookup value in force at its event time, from the topic of changes."""
    messages = _topic_tables(spark, tables, "lookup_value_in_force")
    readings = messages.where("topic = 'readings'").select("partition", "offset", "column_1", F.col("n").alias("column_2"), "event_time")
    return value_in_force(readings, messages.where("topic = 'lookup'"))


def nearest_matches(left: DataFrame, right: DataFrame, seconds: int = 120) -> DataFrame:
    """``left`` rows with ``match_time, joined_value`` of the nearest ``right`` row of their key.

    Candidates lie at most ``seconds`` before or after ``event_time``; ties go to
    the earlier time, then to the smaller value, null last.  Right rows are laid
    into their own span of ``seconds`` and both next to it, where two running
    maxima find the neighbours of each left row: no pairs are listed, and the
    rows of a busy key spread over its spans.
    """
    reach = seconds * 1_000_000
    span = F.floor(F.col("at") / reach)
    rows = left.select("column_1", F.unix_micros("event_time").alias("at"), F.struct(*left.columns).alias("row")).withColumn("span", span)
    points = (
        right.where(F.col("column_1").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("column_1", F.unix_micros("event_time").alias("at"))
        .agg(F.min("joined_value").alias("joined_value"))
        .select("column_1", "at", F.struct("at", "joined_value").alias("point"), F.explode(F.sequence(span - 1, span + 1)).alias("span"))
    )
    both = rows.unionByName(points, allowMissingColumns=True)
    up = Window.partitionBy("column_1", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy("column_1", "span").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("earlier", F.max("point").over(up)).withColumn("later", F.min("point").over(down)).where(F.col("row").isNotNull())
    back, ahead = F.col("at") - F.col("earlier.at"), F.col("later.at") - F.col("at")
    nearest = F.when((back <= reach) & (ahead.isNull() | (back <= ahead)), F.col("earlier")).when(ahead <= reach, F.col("later"))
    return found.withColumn("nearest", nearest).select(
        "row.*", F.timestamp_micros("nearest.at").alias("match_time"), F.col("nearest.joined_value").alias("joined_value")
    )


def nearest_match_join(spark: SparkSession, tables: str) -> DataFrame:
    """Each topic message with the second-feed row of its key nearest in time, within 2 minutes."""
    left = common.readings(spark, tables).where(F.col("event_time").isNotNull())
    return nearest_matches(left.select("partition", "offset", "column_1", "column_2", "event_time"), common.matches(spark, tables))


_JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def _field_types(text: str) -> list[dict[str, str]]:
    """Distinct (field, json_type) of a JSON object's own fields, repeated names included."""
    own: list[tuple[str, object]] = []

    def keep(pairs: list[tuple[str, object]]) -> dict:
        own[:] = pairs  # the outermost object is closed last
        return {}

    json.loads(text, object_pairs_hook=keep, parse_int=float, strict=False)
    kinds = {(name.encode("utf-8", "replace").decode(), _JSON_TYPES[type(value)]) for name, value in own}
    return [{"field": name, "json_type": kind} for name, kind in sorted(kinds)]


def _all_field_types(texts: pd.Series) -> pd.Series:
    return texts.map(_field_types)


def field_profile(messages: DataFrame) -> DataFrame:
    """How many messages of each topic carry each JSON field, by type, with their share and times.

    Messages that are not exactly one JSON object are left out.  Counts are
    summed within tasks first; the total of a topic is the count of a row
    without a field, which every object adds.
    """
    # a parsed VARIANT keeps only one value of a repeated name, so the fields are read from the text
    field_types = F.pandas_udf(_all_field_types, "array<struct<field: string, json_type: string>>")
    text = payload_text(F.col("value"))
    objects = with_parsed_payload(messages.dropDuplicates(POSITION).select("topic", "timestamp", "value")).where("_payload IS NOT NULL")
    whole = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    fields = objects.select("topic", "timestamp", field_types(text).alias("found")).select(
        "topic", "timestamp", F.explode(F.concat("found", whole)).alias("f")
    )
    counts = fields.groupBy("topic", "f.field", "f.json_type").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    total = F.max(F.when(F.col("json_type").isNull(), F.col("n"))).over(Window.partitionBy("topic"))
    return counts.withColumn("share", F.col("n") / total).where(F.col("json_type").isNotNull()).select(
        "topic", "field", "json_type", "n", "share", "first_seen", "last_seen"
    )


def topic_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """JSON fields and types that the messages of each topic really carry."""
    common.prepare(spark)
    return field_profile(read_table(spark, table_path(tables, "feed_log"), [*POSITION, "timestamp", "value"]))
