"""Jobs over several topics and joins by time, against brute force over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from rivulet.plans import common, feed_jobs, stream_jobs
from rivulet.sources.results import folder_lines, is_log_file, result_rows
from rivulet.streaming.runner import drain
from rivulet.streaming.sinks import json_writer

START = dt.datetime(2024, 3, 4, 12)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_feed_messages_are_written_once_and_replays_add_nothing(spark, tables):
    common.prepare(spark)
    out, checkpoint = common.work(spark, "feed")
    for folder in (checkpoint, checkpoint + "-replay"):
        feed_jobs.write_topic_tables(feed_jobs.stream_table(spark, f"{tables}/feed_log.parquet"), out, folder)
    positions = spark.read.parquet(out).select(*feed_jobs.POSITION)
    expected = spark.read.parquet(f"{tables}/feed_log.parquet").select(*feed_jobs.POSITION).distinct()
    assert Counter(map(tuple, positions.collect())) == Counter(map(tuple, expected.collect()))


def test_lookup_value_in_force_against_brute_force(spark, tables):
    messages = feed_jobs.multi_topic_tables(spark, tables).collect()
    changes = defaultdict(list)
    for m in messages:
        if m["topic"] == "lookup" and m["column_1"] is not None:
            changes[m["column_1"]].append((m["timestamp"], m["partition"], m["offset"], m["lookup_value"]))
    expected = {}
    for m in messages:
        if m["topic"] == "readings":
            before = [c for c in changes[m["column_1"]] if m["event_time"] and c[0] <= m["event_time"]]
            expected[m["partition"], m["offset"]] = max(before, key=lambda c: c[:3])[3] if before else None
    got = feed_jobs.lookup_value_in_force(spark, tables).collect()
    assert len(got) == len(expected) and any(expected.values())
    assert {(r["partition"], r["offset"]): r["joined_value"] for r in got} == expected


def test_nearest_match_against_brute_force(spark, tables):
    points = defaultdict(list)
    for r in common.matches(spark, tables).collect():
        if r["event_time"] is not None:
            points[r["column_1"]].append((r["event_time"], r["joined_value"]))
    reach = dt.timedelta(minutes=2)
    out = feed_jobs.nearest_match_join(spark, tables).collect()
    assert len(out) == common.readings(spark, tables).where("event_time IS NOT NULL").count()
    assert any(r["match_time"] for r in out)
    for r in out:
        near = [p for p in points[r["column_1"]] if abs(p[0] - r["event_time"]) <= reach] if r["column_1"] is not None else []
        best = min(near, key=lambda p: (abs(p[0] - r["event_time"]), p[0], p[1] is None, p[1] or 0), default=(None, None))
        assert (r["match_time"], r["joined_value"]) == best


def test_nearest_match_at_the_edges(spark):
    left = spark.createDataFrame([("a", at(0)), ("b", at(0)), ("c", at(0)), (None, at(0))], "column_1 string, event_time timestamp")
    right = spark.createDataFrame(
        [("a", at(-120), 1), ("a", at(120), 2), ("b", at(120.000001), 3), ("c", at(5), None), ("c", at(5), 4), (None, at(0), 5)],
        "column_1 string, event_time timestamp, joined_value int",
    )
    got = {r["column_1"]: (r["match_time"], r["joined_value"]) for r in feed_jobs.nearest_matches(left, right).collect()}
    assert got == {"a": (at(-120), 1), "b": (None, None), "c": (at(5), 4), None: (None, None)}


def test_field_profile_counts_types_and_repeated_names(spark):
    common.prepare(spark)
    values = ['{"a": 1, "a": "1", "b": {"c": 2}}', '{"b": [1], "a": 2.5}', "{} x", "[1]", None, '{"a": null, "d": true}']
    rows = [("t", 0, i, at(i), None if v is None else v.encode()) for i, v in enumerate([*values, values[0]])]
    rows.append(rows[0])
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {(r["field"], r["json_type"]): (r["n"], r["share"]) for r in feed_jobs.field_profile(messages).collect()}
    assert got == {
        ("a", "number"): (3, 0.75), ("a", "string"): (2, 0.5), ("a", "null"): (1, 0.25),
        ("b", "object"): (2, 0.5), ("b", "array"): (1, 0.25), ("d", "boolean"): (1, 0.25),
    }


def test_archive_grows_with_every_batch_and_a_restart_adds_no_row(spark, tables):
    topic = common.topic(spark, tables)
    base = common.job_base(spark, "growth")
    topic.repartition(3).write.parquet(f"{base}/source")
    for _ in range(2):
        stream = feed_jobs.stream_table(spark, f"{base}/source", max_files_per_trigger=1)
        rows = stream_jobs.archive_growth(stream, base).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in rows] == [0, 1, 2]
    assert sum(r["messages"] for r in rows) == topic.count()
    sizes = [r["output_bytes"] for r in rows]
    assert sizes == sorted(set(sizes)) and all(r["checkpoint_bytes"] > 0 for r in rows)


def test_folder_lines_hold_the_commit_log(spark):
    out, checkpoint = common.work(spark, "lines")
    source = common.job_base(spark, "lines-source")
    spark.createDataFrame([("a", 1), ("b", 2)], "column_1 string, column_2 int").write.parquet(source)
    drain(json_writer(feed_jobs.stream_table(spark, source), out, checkpoint))
    lines = folder_lines(spark, out)
    assert lines.where(is_log_file(F.col("file"))).count() > 0
    assert {(r["column_1"], r["column_2"]) for r in result_rows(lines).collect()} == {("a", 1), ("b", 2)}


def test_archive_and_sinks_by_format(spark, tables):
    archived = stream_jobs.archive_topic_json(spark, tables)
    assert Counter(map(tuple, archived.collect())) == Counter(map(tuple, common.readings(spark, tables).select(*archived.columns).collect()))
    written = {r["format"]: r["rows_written"] for r in stream_jobs.sink_by_format(spark, tables).collect()}
    assert written["memory"] == written["parquet"] > 0
