"""Data-quality audits of topic messages, the lookup and record keys.

Each audit is a grouped aggregation or an equi-join on evenly spread keys
(message positions, payload bytes, record keys), so none needs a global
sort or a single task per topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json_codec import (
    PARSED,
    object_field,
    payload_text,
    with_parsed_object,
)
from rivulet.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, parse_iso_time

POSITION = ("topic", "partition", "offset")

# Event-time statuses, in the order they are checked.
EVENT_TIME_STATUSES = ("bad_message", "missing", "null", "unparsed", "ok")


def event_time_status(messages: DataFrame, field: str = "event_time") -> DataFrame:
    """Messages per event-time status: bad message, field missing, JSON null, unparsable, ok."""
    parsed = with_parsed_object(messages.select("value"), payload_text(F.col("value")), PARSED)
    value = object_field(F.col(PARSED), field)
    vtype = F.schema_of_variant(value)
    text = F.when(vtype == "STRING", F.try_variant_get(F.col(PARSED), f"$['{field}']", "string"))
    status = (
        F.when(F.col(PARSED).isNull(), F.lit("bad_message"))
        .when(value.isNull(), F.lit("missing"))
        .when(vtype == "VOID", F.lit("null"))
        .when(parse_iso_time(text).isNull(), F.lit("unparsed"))
        .otherwise(F.lit("ok"))
    )
    return parsed.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per message position (topic, partition, offset): redelivered copies removed."""
    return messages.dropDuplicates(list(POSITION))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, messages, repeats, missing offsets and gap runs.

    A gap run ends just before an offset whose predecessor is absent, so
    runs are counted with an anti-join of the offsets against themselves
    shifted by one, partitioned by position rather than by topic partition.
    """
    pos = messages.select(*POSITION)
    offsets = pos.distinct()
    run_starts = offsets.join(
        offsets.select("topic", "partition", (F.col("offset") + 1).alias("offset")),
        list(POSITION),
        "left_anti",
    )
    starts = run_starts.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_runs"))
    summary = pos.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("messages"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return summary.join(starts, ["topic", "partition"]).select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "messages",
        (F.col("_rows") - F.col("messages")).alias("repeats"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("_runs") - 1).alias("gaps"),
    )


def retried_payloads(messages: DataFrame) -> DataFrame:
    """Payloads sent at two or more positions: first position by time, copies and last time."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (
        distinct_positions(messages.select(*POSITION, "timestamp", "value"))
        .where(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("value")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("last_timestamp"))
        .where(F.col("copies") >= 2)
        .select(
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            "copies",
            "last_timestamp",
        )
    )


def partition_throughput(messages: DataFrame, period_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Messages and payload bytes per partition and create-time minute, each position once."""
    us = F.unix_micros(F.col("timestamp"))
    minute = F.timestamp_micros(us - F.pmod(us, F.lit(period_micros)))
    return (
        distinct_positions(messages.select(*POSITION, "timestamp", "value"))
        .groupBy("partition", minute.alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("bigint").alias("bytes"),
        )
    )


# Lateness buckets: name and upper bound in microseconds (exclusive), smallest first.
LATENESS_BUCKETS = (
    ("ahead", 0),
    ("under_2m", 2 * MICROS_PER_MINUTE),
    ("2m_30m", 30 * MICROS_PER_MINUTE),
    ("30m_12h", 12 * MICROS_PER_HOUR),
    ("over_12h", None),
)


def lateness_profile(readings: DataFrame, arrival: str = "timestamp", event: str = "event_time") -> DataFrame:
    """Rows per lateness bucket (arrival minus event time) and their share of all timed rows."""
    lag = F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(event))
    bucket = None
    for name, upper in LATENESS_BUCKETS:
        if upper is None:
            bucket = bucket.otherwise(F.lit(name))
        elif bucket is None:
            bucket = F.when(lag < upper, F.lit(name))
        else:
            bucket = bucket.when(lag < upper, F.lit(name))
    counts = (
        readings.where(F.col(event).isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("bucket", "n", (F.col("n") / total).alias("share"))


def lookup_conflicts(lookup: DataFrame, key: str = "column_1", value: str = "joined_value") -> DataFrame:
    """Lookup keys listed more than once, with how many distinct values (null counts as one)."""
    return (
        lookup.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.count_distinct(value) + F.max(F.col(value).isNull().cast("int"))).alias("n_values"),
        )
        .where(F.col("n_rows") >= 2)
        .withColumn("conflict", F.col("n_values") > 1)
    )


def unmatched_keys(readings: DataFrame, lookup: DataFrame, key: str = "column_1") -> DataFrame:
    """Keys the lookup lacks: messages, first and last event time per key.

    Messages are aggregated per key first, so only one row per key meets
    the anti-join.
    """
    per_key = (
        readings.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    listed = lookup.where(F.col(key).isNotNull()).select(key).distinct()
    return per_key.join(listed, [key], "left_anti")


# White space removed around keys: ASCII white space and the Unicode space separators.
_EDGE_SPACE = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+"


def canonical_key(key):
    """Key with surrounding white space removed, then lower-cased."""
    trimmed = F.regexp_replace(key, f"^{_EDGE_SPACE}|{_EDGE_SPACE}$", "")
    return F.lower(trimmed)


def key_variants(keys: DataFrame, key: str = "column_1") -> DataFrame:
    """Canonical forms shared by two or more distinct keys, with the sorted variants."""
    distinct = keys.where(F.col(key).isNotNull()).select(key).distinct()
    return (
        distinct.groupBy(canonical_key(F.col(key)).alias("canonical"))
        .agg(F.array_sort(F.collect_list(key)).alias("variants"))
        .withColumn("n_variants", F.size("variants").cast("bigint"))
        .where(F.col("n_variants") >= 2)
    )
