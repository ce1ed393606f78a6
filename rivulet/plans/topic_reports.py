"""Batch reports over the topic and the lookup: traffic, skew, lateness and data quality.

Each job reads the topic table with only the columns it needs, decodes the
payload once and aggregates with built-in expressions, so scans are
column-pruned and every stage stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import aggregates, audits, sketches
from rivulet.operators.joins import broadcast_if_small
from rivulet.operators.windows import assign_sliding, assign_tumbling
from rivulet.plans import common
from rivulet.sources.csv_files import parse_csv_lines
from rivulet.sources.topic import (
    decode_readings,
    offset_range,
    to_messages,
)
from rivulet.functions.json_codec import encode_struct_text
from rivulet.functions.times import MICROS_PER_HOUR, floor_time


def topic_message_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Typed readings for every message; undecodable payloads give null fields."""
    return common.readings(spark, tables)


def tumbling_window_assign(spark: SparkSession, tables: str, size: str = "2 minutes") -> DataFrame:
    """Each timed reading with its epoch-aligned tumbling window."""
    rows = assign_tumbling(common.readings(spark, tables), size=size)
    return rows.select("partition", "offset", "event_time", "window_start", "window_end")


def sliding_window_assign(
    spark: SparkSession, tables: str, size: str = "1 minute", slide: str = "30 seconds"
) -> DataFrame:
    """Each timed reading once per sliding window that holds it."""
    rows = assign_sliding(common.readings(spark, tables), size=size, slide=slide)
    return rows.select("partition", "offset", "event_time", "window_start", "window_end")


def key_window_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, values present, sum, min, max and mean per key and 2-minute window."""
    return aggregates.window_value_stats(common.readings(spark, tables))


def top_keys_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest keys of each event-time hour."""
    return aggregates.top_keys_per_period(common.readings(spark, tables))


def hot_key_share(spark: SparkSession, tables: str) -> DataFrame:
    """Keys with at least 1% of keyed messages."""
    return aggregates.key_shares(common.readings(spark, tables), min_share=0.01)


def distinct_keys_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct keys and messages per 2-minute window."""
    return aggregates.distinct_keys_per_window(common.readings(spark, tables))


def sliding_sum_per_key(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and value sums per key over 10-minute windows sliding every 5 minutes."""
    return aggregates.sliding_value_sum(common.readings(spark, tables))


def window_count_anomaly(spark: SparkSession, tables: str) -> DataFrame:
    """2-minute windows whose count is more than three standard deviations from the mean."""
    return aggregates.window_count_outliers(common.readings(spark, tables))


def match_rate_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Per 2-minute window: active keys and how many of them the lookup lists."""
    pairs = (
        assign_tumbling(common.readings(spark, tables).where(F.col("column_1").isNotNull()))
        .select("column_1", "window_start", "window_end")
        .distinct()
    )
    listed = broadcast_if_small(
        common.lookup(spark, tables).where(F.col("column_1").isNotNull()).select("column_1").distinct()
    ).withColumn("_listed", F.lit(1))
    return (
        pairs.join(listed, ["column_1"], "left")
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("keys"), F.count("_listed").alias("matched"))
        .withColumn("rate", F.col("matched") / F.col("keys"))
    )


def join_fanout_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Second-feed rows joined per deduplicated key and window.

    The second feed is counted per (key, window) before the join, so the
    join meets one row per pair on each side and never materialises the
    fan-out itself.
    """
    left = (
        assign_tumbling(common.readings(spark, tables).where(F.col("column_1").isNotNull()))
        .select("column_1", "window_start")
        .distinct()
    )
    right = (
        assign_tumbling(common.matches(spark, tables).where(F.col("column_1").isNotNull()))
        .groupBy("column_1", "window_start")
        .agg(F.count(F.lit(1)).alias("right_rows"))
    )
    return left.join(right, ["column_1", "window_start"])


def approx_distinct_keys_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per event-time hour (1% standard error)."""
    rows = common.readings(spark, tables).where(
        F.col("column_1").isNotNull() & F.col("event_time").isNotNull()
    )
    hourly = rows.select("column_1", floor_time(F.col("event_time"), MICROS_PER_HOUR).alias("hour_start"))
    return sketches.approx_distinct(hourly, ["hour_start"], "column_1", relative_sd=0.01)


def approx_lateness_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 95th and 99th percentile of create-time lag per partition (rank error 1e-4)."""
    rows = decode_readings(
        common.topic(spark, tables, ["value", "partition", "timestamp"]), keep=("partition", "timestamp")
    ).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1e6)
    return sketches.approx_quantiles(
        rows.withColumn("lag", lag), ["partition"], "lag", {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def approx_heavy_hitters(spark: SparkSession, tables: str) -> DataFrame:
    """Keys with at least 1% of keyed messages, from Misra-Gries summaries."""
    return sketches.heavy_hitters(common.readings(spark, tables), "column_1", 0.01, 0.0005)


def approx_value_quantiles_per_key(spark: SparkSession, tables: str, min_rows: int = 100) -> DataFrame:
    """Median and 90th percentile of values for keys with at least ``min_rows`` values."""
    rows = common.readings(spark, tables).where(
        F.col("column_1").isNotNull() & F.col("column_2").isNotNull()
    )
    est = sketches.approx_quantiles(
        rows, ["column_1"], "column_2", {"p50": 0.5, "p90": 0.9}, extra=[F.count(F.lit(1)).alias("n")]
    )
    return est.where(F.col("n") >= min_rows).select("column_1", "n", "p50", "p90")


def sampled_message_preview(
    spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A seeded Bernoulli sample of decoded messages, each row kept with probability ``fraction``."""
    messages = common.topic(spark, tables, ["value", "partition", "offset"])
    rows = decode_readings(messages.sample(withReplacement=False, fraction=fraction, seed=seed))
    return rows.select("partition", "offset", "column_1", "column_2", "event_time")


def partition_throughput(spark: SparkSession, tables: str) -> DataFrame:
    """Messages and payload bytes per partition and create-time minute."""
    topic = common.topic(spark, tables, ["topic", "partition", "offset", "timestamp", "value"])
    return audits.partition_throughput(topic)


def event_time_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Messages by event-time status."""
    return audits.event_time_status(common.topic(spark, tables, ["value"]))


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per lateness bucket of create time behind event time."""
    rows = decode_readings(common.topic(spark, tables, ["value", "timestamp"]), keep=("timestamp",))
    return audits.lateness_profile(rows)


def offset_gap_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Offset range, repeats, missing offsets and gap runs per topic partition."""
    return audits.offset_gaps(common.topic(spark, tables, ["topic", "partition", "offset"]))


def retry_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Payloads sent at two or more distinct positions."""
    topic = common.topic(spark, tables, ["topic", "partition", "offset", "timestamp", "value"])
    return audits.retried_payloads(topic)


def redelivered_rows_removed(spark: SparkSession, tables: str) -> DataFrame:
    """One row per message position."""
    return audits.distinct_positions(common.topic(spark, tables))


def lookup_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Lookup keys listed twice or more, and whether their values disagree."""
    return audits.lookup_conflicts(common.lookup(spark, tables))


def unmatched_keys_report(spark: SparkSession, tables: str) -> DataFrame:
    """Topic keys the lookup lacks, with counts and event-time range."""
    return audits.unmatched_keys(common.readings(spark, tables), common.lookup(spark, tables))


def key_variant_report(spark: SparkSession, tables: str) -> DataFrame:
    """Keys that differ only in case or surrounding white space, across topic, CSV feeds and lookup."""
    csv_keys = parse_csv_lines(common.csv_lines(spark, tables)).select("column_1")
    keys = (
        common.readings(spark, tables)
        .select("column_1")
        .unionByName(csv_keys)
        .unionByName(common.lookup(spark, tables).select("column_1"))
    )
    return audits.key_variants(keys)


def json_message_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded readings as outgoing JSON messages with a null key."""
    return to_messages(common.readings(spark, tables))


def text_message_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded readings as one-way struct text messages with a null key."""
    rows = common.readings(spark, tables)
    return rows.select(
        F.lit(None).cast("string").alias("key"),
        encode_struct_text([F.col(c) for c in rows.columns]).alias("value"),
    )


def topic_snapshot_range(
    spark: SparkSession, tables: str, skip: int = 100, count: int = 2000
) -> DataFrame:
    """Messages from ``skip`` past each partition's first offset, ``count`` offsets on, decoded.

    The per-partition ranges are one small row per partition; the read is a
    bounded batch that ends at the ending offsets.
    """
    topic = common.topic(spark, tables, ["topic", "partition", "offset", "timestamp", "value"])
    ranges = topic.groupBy("partition").agg(
        (F.min("offset") + skip).alias("start_offset"), (F.min("offset") + skip + count).alias("end_offset")
    )
    picked = offset_range(topic, ranges)
    return decode_readings(picked, keep=("topic", "partition", "offset", "timestamp")).select(
        "topic", "partition", "offset", "timestamp", "column_1", "column_2", "event_time"
    )


# Reference SQL (DuckDB) stating what several of these reports return, over
# views named after the tables.  DECODED_TOPIC_SQL decodes the topic the same
# way as rivulet.sources.topic: exactly one JSON object, typed fields, ISO
# times with UTC as the default zone; times come out as UTC wall-clock.
DECODED_TOPIC_SQL = r"""
WITH raw AS (
  SELECT *, try(decode(value)) AS _txt FROM topic_log
), obj AS (
  SELECT *, CASE WHEN regexp_matches(_txt, '^[ \t\n\r]*\{') AND json_valid(_txt) THEN _txt::JSON END AS _j
  FROM raw
), decoded AS (
  SELECT
    CASE WHEN json_type(_j, '$.column_1') = 'VARCHAR' THEN _j ->> '$.column_1' END AS column_1,
    CASE WHEN json_type(_j, '$.column_2') IN ('BIGINT', 'UBIGINT')
          AND try_cast(_j ->> '$.column_2' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(_j ->> '$.column_2' AS INTEGER) END AS column_2,
    CASE WHEN json_type(_j, '$.event_time') = 'VARCHAR'
          AND regexp_matches(_j ->> '$.event_time',
                '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
         THEN CAST(try_cast(CASE WHEN regexp_matches(_j ->> '$.event_time', '(Z|[+-]\d{2}:\d{2})$')
                                 THEN _j ->> '$.event_time' ELSE (_j ->> '$.event_time') || 'Z' END
                            AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS event_time,
    "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", topic, value, _j
  FROM obj
), timed AS (
  SELECT *, make_timestamp(epoch_us(event_time) // 120000000 * 120000000) AS window_start
  FROM decoded WHERE event_time IS NOT NULL
)
"""

TOPIC_MESSAGE_DECODE_SQL = DECODED_TOPIC_SQL + """
SELECT column_1, column_2, event_time, "partition", "offset" FROM decoded
"""

TUMBLING_WINDOW_ASSIGN_SQL = DECODED_TOPIC_SQL + """
SELECT "partition", "offset", event_time, window_start, window_start + INTERVAL 2 MINUTE AS window_end FROM timed
"""

SLIDING_WINDOW_ASSIGN_SQL = DECODED_TOPIC_SQL + """
SELECT "partition", "offset", event_time, s AS window_start, s + INTERVAL 1 MINUTE AS window_end
FROM (SELECT *, make_timestamp((epoch_us(event_time) // 30000000 - k) * 30000000) AS s
      FROM timed, range(2) r(k))
"""

KEY_WINDOW_STATS_SQL = DECODED_TOPIC_SQL + """
SELECT column_1, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
       count(*) AS n, count(column_2) AS n_values, sum(column_2)::BIGINT AS total,
       min(column_2) AS min_value, max(column_2) AS max_value, avg(column_2) AS mean
FROM timed GROUP BY column_1, window_start
"""

TOP_KEYS_PER_HOUR_SQL = DECODED_TOPIC_SQL + """
SELECT hour_start, rank::INTEGER AS rank, column_1, n FROM (
  SELECT hour_start, column_1, n,
         row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, column_1 COLLATE "C" ASC) AS rank
  FROM (SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start, column_1,
               count(*) AS n
        FROM timed WHERE column_1 IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
"""

HOT_KEY_SHARE_SQL = DECODED_TOPIC_SQL + """
SELECT column_1, n, n / t AS share FROM (
  SELECT column_1, count(*) AS n, sum(count(*)) OVER () AS t FROM decoded WHERE column_1 IS NOT NULL GROUP BY 1
) WHERE n >= 0.01 * t
"""

DISTINCT_KEYS_PER_WINDOW_SQL = DECODED_TOPIC_SQL + """
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, count(DISTINCT column_1) AS keys, count(*) AS n
FROM timed GROUP BY window_start
"""

SLIDING_SUM_PER_KEY_SQL = DECODED_TOPIC_SQL + """
SELECT column_1, s AS window_start, s + INTERVAL 10 MINUTE AS window_end, count(*) AS n, sum(column_2)::BIGINT AS total
FROM (SELECT *, make_timestamp((epoch_us(event_time) // 300000000 - k) * 300000000) AS s FROM timed, range(2) r(k))
GROUP BY column_1, s
"""

WINDOW_COUNT_ANOMALY_SQL = DECODED_TOPIC_SQL + """
SELECT window_start, n, (n - mu) / sigma AS z FROM (
  SELECT window_start, n, avg(n) OVER () AS mu, stddev_pop(n) OVER () AS sigma
  FROM (SELECT window_start, count(*) AS n FROM timed GROUP BY 1)
) WHERE sigma > 0 AND abs((n - mu) / sigma) > 3
"""

MATCH_RATE_PER_WINDOW_SQL = DECODED_TOPIC_SQL + """
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, count(*) AS keys,
       count(*) FILTER (WHERE column_1 IN (SELECT column_1 FROM ref_values WHERE column_1 IS NOT NULL)) AS matched,
       matched / keys AS rate
FROM (SELECT DISTINCT column_1, window_start FROM timed WHERE column_1 IS NOT NULL)
GROUP BY window_start
"""

PARTITION_THROUGHPUT_SQL = DECODED_TOPIC_SQL + """
SELECT "partition", make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS minute_start,
       count(*) AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM decoded) GROUP BY 1, 2
"""

EVENT_TIME_AUDIT_SQL = DECODED_TOPIC_SQL + """
SELECT status, count(*) AS n FROM (
  SELECT CASE WHEN _j IS NULL THEN 'bad_message'
              WHEN json_type(_j, '$.event_time') IS NULL THEN 'missing'
              WHEN json_type(_j, '$.event_time') = 'NULL' THEN 'null'
              WHEN event_time IS NULL THEN 'unparsed'
              ELSE 'ok' END AS status
  FROM decoded
) GROUP BY status
"""

LATE_ARRIVAL_PROFILE_SQL = DECODED_TOPIC_SQL + """
SELECT bucket, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT CASE WHEN lag < 0 THEN 'ahead' WHEN lag < 120000000 THEN 'under_2m'
              WHEN lag < 1800000000 THEN '2m_30m' WHEN lag < 43200000000 THEN '30m_12h'
              ELSE 'over_12h' END AS bucket
  FROM (SELECT epoch_us("timestamp") - epoch_us(event_time) AS lag FROM timed)
) GROUP BY bucket
"""

OFFSET_GAP_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log)
SELECT s.topic, s."partition", min_offset, max_offset, messages, rows_ - messages AS repeats,
       max_offset - min_offset + 1 - messages AS missing, runs - 1 AS gaps
FROM (SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
             count(DISTINCT "offset") AS messages, count(*) AS rows_ FROM topic_log GROUP BY 1, 2) s
JOIN (SELECT topic, "partition", count(*) AS runs FROM o a
      WHERE NOT EXISTS (SELECT 1 FROM o b WHERE b.topic = a.topic AND b."partition" = a."partition"
                        AND b."offset" = a."offset" - 1)
      GROUP BY 1, 2) r USING (topic, "partition")
"""

RETRY_DUPLICATE_REPORT_SQL = """
SELECT first."partition" AS first_partition, first."offset" AS first_offset, copies, last_timestamp FROM (
  SELECT value, count(*) AS copies,
         max("timestamp") AT TIME ZONE 'UTC' AS last_timestamp,
         min_by({'partition': "partition", 'offset': "offset"}, ("timestamp", "partition", "offset")) AS first
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_log)
  WHERE value IS NOT NULL AND octet_length(value) > 0
  GROUP BY value HAVING count(*) >= 2
)
"""

REDELIVERED_ROWS_REMOVED_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", timestampType
FROM topic_log
"""

LOOKUP_CONFLICTS_SQL = """
SELECT column_1, count(*) AS n_rows,
       count(DISTINCT joined_value) + max(CASE WHEN joined_value IS NULL THEN 1 ELSE 0 END) AS n_values,
       n_values > 1 AS conflict
FROM ref_values GROUP BY column_1 HAVING count(*) >= 2
"""

UNMATCHED_KEYS_REPORT_SQL = DECODED_TOPIC_SQL + """
SELECT column_1, count(*) AS messages, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM decoded WHERE column_1 IS NOT NULL
  AND column_1 NOT IN (SELECT column_1 FROM ref_values WHERE column_1 IS NOT NULL)
GROUP BY column_1
"""

STREAM_STATIC_LEFT_JOIN_SQL = DECODED_TOPIC_SQL + """
SELECT d."partition", d."offset", d.column_1, d.column_2, d.event_time, r.joined_value
FROM decoded d LEFT JOIN ref_values r ON r.column_1 = d.column_1
"""

DAILY_ACTIVE_KEYS_ENRICHED_SQL = DECODED_TOPIC_SQL + """
SELECT d.column_1, d.day_start, r.joined_value
FROM (SELECT DISTINCT column_1, make_timestamp(epoch_us(event_time) // 86400000000 * 86400000000) AS day_start
      FROM timed) d
LEFT JOIN ref_values r ON r.column_1 = d.column_1
"""

SLIDING_COUNT_COMPLETE_SQL = DECODED_TOPIC_SQL + """
SELECT s AS window_start, s + INTERVAL 1 MINUTE AS window_end, count(*) AS n
FROM (SELECT make_timestamp((epoch_us(event_time) // 30000000 - k) * 30000000) AS s FROM timed, range(2) r(k))
GROUP BY s
"""

SLIDING_COUNT_CLOSED_SQL = DECODED_TOPIC_SQL + """
SELECT s AS window_start, s + INTERVAL 1 MINUTE AS window_end, count(*) AS n
FROM (SELECT make_timestamp((epoch_us(event_time) // 30000000 - k) * 30000000) AS s FROM timed, range(2) r(k))
GROUP BY s
HAVING epoch_us(s) + 60000000 <= (SELECT epoch_us(max(event_time)) // 1000 * 1000 - 120000000 FROM timed)
"""

SESSION_WINDOWS_PER_KEY_SQL = DECODED_TOPIC_SQL + """
SELECT column_1, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end, count(*) AS n
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR event_time >= prev + INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY column_1 ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, lag(event_time) OVER (PARTITION BY column_1 ORDER BY event_time) AS prev
            FROM timed WHERE column_1 IS NOT NULL))
GROUP BY column_1, sid
"""

TOPIC_LATEST_PER_KEY_UPSERT_SQL = DECODED_TOPIC_SQL + """
SELECT column_1, b.column_2, b.event_time, b."partition", b."offset" FROM (
  SELECT column_1, arg_max({'column_2': column_2, 'event_time': event_time, 'partition': "partition",
                            'offset': "offset"}, (event_time, "timestamp", "partition", "offset")) AS b
  FROM timed WHERE column_1 IS NOT NULL GROUP BY column_1
)
"""

ARCHIVE_TOPIC_PARQUET_SQL = DECODED_TOPIC_SQL + """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", column_1, column_2,
       event_time, CAST(event_time AS DATE) AS event_date
FROM decoded
"""

TOPIC_SNAPSHOT_RANGE_SQL = DECODED_TOPIC_SQL + """
SELECT topic, d."partition", "offset", "timestamp", column_1, column_2, event_time
FROM decoded d JOIN (SELECT "partition", min("offset") AS lo FROM topic_log GROUP BY 1) m USING ("partition")
WHERE "offset" >= lo + 100 AND "offset" < lo + 2100
"""

MALFORMED_MESSAGE_QUARANTINE_SQL = """
SELECT "partition", "offset", reason FROM (
  SELECT "partition", "offset",
         CASE WHEN value IS NULL THEN 'null'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN try(decode(value)) IS NULL THEN 'encoding'
              WHEN json_valid(decode(value)) AND NOT regexp_matches(decode(value), '^[ \t\n\r]*\\{') THEN 'not_object'
              WHEN NOT json_valid(decode(value)) THEN 'malformed' END AS reason
  FROM topic_log
) WHERE reason IS NOT NULL
"""
