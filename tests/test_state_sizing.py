"""State of the stream join after each span of arrivals, against counts worked out from the rows."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from conftest import data_root
from pyspark.sql import functions as F

from rivulet.plans import common, state_sizing
from rivulet.sources.topic import decoded_readings

SPAN, WINDOW = 6 * 3600, 120


def expected_state(left, right):
    """Per span: pairs of key and window, and these plus the right rows, whose window ends after the watermark.

    ``left`` and ``right`` are (arrival, key, event time) in seconds.
    """
    found = {}
    for span in sorted({int(row[0] // SPAN) for row in left + right}):
        before = [[t for a, _, t in side if a // SPAN < span and t is not None] for side in (left, right)]
        mark = min(map(max, before)) - WINDOW if all(before) else float("-inf")
        held = [[(k, t // WINDOW) for a, k, t in side if a // SPAN <= span and t is not None and (t // WINDOW + 1) * WINDOW > mark] for side in (left, right)]
        for null_keys in (True, False):
            pairs, rows = len({p for p in held[0] if null_keys or p[0]}), len([p for p in held[1] if null_keys or p[0]])
            found.setdefault(span * SPAN, []).append((pairs, pairs + rows))
    return found


def test_state_equals_what_the_watermark_leaves(spark):
    tables = os.path.join(data_root(), "sf0.001")
    seconds = [(F.unix_micros(c) / 1e6).alias(c) for c in ("arrival", "event_time")]
    messages = common.topic(spark, tables)
    times = messages.select("partition", "offset", F.col("timestamp").alias("arrival")).distinct()
    left = common.readings(spark, tables).join(times, ["partition", "offset"]).select(seconds[0], "column_1", seconds[1])
    times = common.csv_lines(spark, tables).select("dir", "file_name", F.col("file_mtime").alias("arrival")).distinct()
    right = common.matches(spark, tables).join(times, ["dir", "file_name"]).select(seconds[0], "column_1", seconds[1])
    expected = expected_state([tuple(r) for r in left.collect()], [tuple(r) for r in right.collect()])

    report = state_sizing.watermark_state_size_per_batch(spark, tables).select(F.unix_seconds("span_start").alias("span"), "operator", "state_rows", "state_bytes").collect()
    assert len(report) == 2 * len({r["span"] for r in report}) and {r["span"] for r in report} >= set(expected)
    for r in report:
        (most, most_join), (least, least_join) = expected.get(r["span"], [(0, 0), (0, 0)])
        low, high = (least, most) if r["operator"] == "dedup" else (least_join, 2 * most_join)
        assert low <= r["state_rows"] <= high and r["state_bytes"] >= 0, r
    dedup = [r["state_rows"] for r in sorted(report) if r["operator"] == "dedup"]
    assert max(dedup) < sum(dedup) and dedup[-1] < max(dedup)  # closed windows leave


def test_inputs_of_a_span_share_one_batch(spark):
    # arrivals made up for the test
    start = datetime(2024, 3, 4, tzinfo=timezone.utc)
    one = spark.createDataFrame([(start + timedelta(hours=h), h) for h in (0, 1, 7)], "at timestamp, n int")
    two = spark.createDataFrame([(start + timedelta(hours=h), h) for h in (2, 20)], "at timestamp, n int")
    out, chk = common.work(spark, "spans")
    inputs = [state_sizing.Captured(one, "at"), state_sizing.Captured(two, "at")]
    runs = state_sizing.replay_by_span(spark, inputs, lambda s: state_sizing.parquet_writer(s[0].union(s[1]), out, chk))
    taken = [(span, [p.numInputRows for p in run.recentProgress if p.numInputRows]) for span, run in runs]
    assert taken == [(start, [3]), (start + timedelta(hours=6), [1]), (start + timedelta(hours=18), [1])]


def test_turnover_adds_up_to_the_saved_state(spark):
    tables = os.path.join(data_root(), "sf0.001")
    messages = common.topic(spark, tables, ["value", "partition", "offset", "timestamp"])
    rows = decoded_readings(messages).join(messages.select("partition", "offset", "timestamp").distinct(), ["partition", "offset"])
    left = [tuple(r) for r in rows.select(F.unix_micros("timestamp") / 1e6, "column_1", F.unix_micros("event_time") / 1e6).collect()]
    before, expected = set(), []
    for span in sorted({int(a // SPAN) for a, _, _ in left}):
        earlier = [t for a, _, t in left if a // SPAN < span and t is not None]
        mark = max(earlier) - WINDOW if earlier else float("-inf")
        held = {(k, t // WINDOW) for a, k, t in left if a // SPAN <= span and t is not None and (t // WINDOW + 1) * WINDOW > mark}
        expected.append((span * SPAN, len(held - before), len(before - held), len(held)))
        before = held
    found = state_sizing.state_turnover(messages).select(F.unix_seconds("span_start"), "entered", "expired", "held").collect()
    assert sorted(map(tuple, found)) == expected and sum(r["expired"] for r in found) > 0


def test_state_rows_fall_when_windows_close(spark):
    report = state_sizing.state_rows_per_batch(spark, os.path.join(data_root(), "sf0.001"), hours=24).orderBy("batch_id").collect()
    assert len(report) >= 6 and sum(r["rows_removed"] for r in report) > 0
    assert any(later["state_rows"] < r["state_rows"] for r, later in zip(report, report[1:], strict=False))
