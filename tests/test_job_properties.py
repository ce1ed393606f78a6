"""Jobs whose result SQL cannot pin down exactly, checked by their laws and error bounds.

Exact counts come from DuckDB over the same tables, or from brute-force
Python over the few thousand lines of the sf0.01 tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from rivulet.plans import storage_reports as sr
from rivulet.plans import stream_jobs as sj
from rivulet.plans import topic_reports as tr
from rivulet.session import shared_root

from compare import duck, norm


def decoded(tables, cols):
    return duck(tables).execute(tr.DECODED_TOPIC_SQL + f"SELECT {cols} FROM decoded").fetchall()


def test_dedup_keeps_one_input_row_per_key_and_window(spark, tables):
    out = sj.dedup_topic_window(spark, tables).collect()
    inputs = {
        (r[0], r[1], r[2], r[3], r[4])
        for r in decoded(tables, 'column_1, column_2, event_time, "partition", "offset"')
        if r[2] is not None
    }
    pairs = {(r[0], r[1]) for r in duck(tables).execute(
        tr.DECODED_TOPIC_SQL + "SELECT DISTINCT column_1, window_start FROM timed").fetchall()}
    assert len(out) == len(pairs)
    assert {(r["column_1"], r["window_start"]) for r in out} == pairs
    for r in out:
        assert (r["column_1"], r["column_2"], r["event_time"], r["partition"], r["offset"]) in inputs
        assert r["window_start"] <= r["event_time"] < r["window_end"]


def test_enrichment_gives_one_row_per_lookup_match(spark, tables):
    out = sj.dedup_enrich_lookup(spark, tables)
    con = duck(tables)
    expected = Counter(
        (k, w, v) for k, w, v in con.execute(
            tr.DECODED_TOPIC_SQL
            + "SELECT d.column_1, d.window_start, r.joined_value FROM (SELECT DISTINCT column_1, window_start FROM timed) d "
            "LEFT JOIN ref_values r ON r.column_1 = d.column_1"
        ).fetchall()
    )
    got = Counter((r["column_1"], r["window_start"], r["joined_value"]) for r in out.collect())
    assert got == expected


def test_retry_dedup_keeps_each_reading_once(spark, tables):
    out = sj.retry_dedup(spark, tables).collect()
    readings = Counter((r[0], r[1], r[2]) for r in decoded(tables, "column_1, column_2, event_time") if r[2] is not None)
    assert Counter((r["column_1"], r["column_2"], r["event_time"]) for r in out) == Counter(set(readings))


def test_stream_join_equals_batch_join_and_fanout_sums(spark, tables):
    from rivulet.operators.windows import assign_tumbling
    from rivulet.plans import common

    joined = sj.stream_stream_window_join(spark, tables)
    left = assign_tumbling(common.readings(spark, tables)).where(F.col("column_1").isNotNull())
    right = assign_tumbling(common.matches(spark, tables)).select("column_1", "window_start", "joined_value")
    batch = left.join(right, ["column_1", "window_start"]).select(*joined.columns)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, batch.collect()))
    matches = sj.dedup_join_matches(spark, tables).count()
    fanout = tr.join_fanout_stats(spark, tables).agg(F.sum("right_rows")).first()[0]
    assert matches == fanout


def test_stream_join_keeps_one_state_store_per_core(spark, tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        sj.stream_stream_window_join(spark, tables)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    newest = max(Path(shared_root(spark).removeprefix("file:")).glob("stream_stream_window_join-*"), key=lambda p: p.stat().st_mtime)
    partitions = [p for p in (newest / "chk/state/0").iterdir() if p.name.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert not [store for p in partitions for store in p.glob("left-*")]  # the folders of separate stores


def test_approx_distinct_within_five_percent(spark, tables):
    exact = dict(duck(tables).execute(
        tr.DECODED_TOPIC_SQL
        + "SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000), count(DISTINCT column_1) "
        "FROM timed WHERE column_1 IS NOT NULL GROUP BY 1").fetchall())
    est = {r["hour_start"]: r["est_keys"] for r in tr.approx_distinct_keys_per_hour(spark, tables).collect()}
    assert set(est) == set(exact)
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= 0.05 * n


def _rank_ok(values, q, v, eps=0.01):
    n = len(values)
    return sum(x <= v for x in values) >= (q - eps) * n and sum(x >= v for x in values) >= (1 - q - eps) * n


def test_lateness_quantiles_within_rank_error(spark, tables):
    lags = {}
    for p, lag in duck(tables).execute(
        tr.DECODED_TOPIC_SQL + 'SELECT "partition", (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 FROM timed'
    ).fetchall():
        lags.setdefault(p, []).append(lag)
    for r in tr.approx_lateness_quantiles(spark, tables).collect():
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert _rank_ok(lags[r["partition"]], q, r[name])


def test_value_quantiles_per_busy_key(spark, tables):
    values = {}
    for k, v in decoded(tables, "column_1, column_2"):
        if k is not None and v is not None:
            values.setdefault(k, []).append(v)
    busy = {k for k, vs in values.items() if len(vs) >= 100}
    out = tr.approx_value_quantiles_per_key(spark, tables).collect()
    assert {r["column_1"] for r in out} == busy
    for r in out:
        assert r["n"] == len(values[r["column_1"]])
        assert _rank_ok(values[r["column_1"]], 0.5, r["p50"]) and _rank_ok(values[r["column_1"]], 0.9, r["p90"])


def test_heavy_hitters_guarantees(spark, tables):
    counts = Counter(k for (k,) in decoded(tables, "column_1") if k is not None)
    total = sum(counts.values())
    out = {r["column_1"]: r["est_n"] for r in tr.approx_heavy_hitters(spark, tables).collect()}
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in out
        if n < 0.009 * total:
            assert k not in out
    for k, est in out.items():
        assert abs(est - counts[k]) <= 0.001 * total


def test_sample_is_a_seeded_subset_of_the_right_size(spark, tables):
    first = tr.sampled_message_preview(spark, tables).collect()
    again = tr.sampled_message_preview(spark, tables).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    inputs = Counter(decoded(tables, '"partition", "offset", column_1, column_2, event_time'))
    got = Counter(tuple(r) for r in first)
    assert not (got - inputs)
    n = sum(inputs.values())
    assert abs(len(first) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)


def test_json_messages_decode_back_exactly(spark, tables):
    msgs = tr.json_message_encode(spark, tables)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    schema = "column_1 STRING, column_2 INT, event_time TIMESTAMP, partition INT, offset BIGINT"
    from rivulet.functions.json_codec import decode_json

    back = msgs.select(decode_json(F.col("value"), schema).alias("r")).select("r.*")
    original = tr.topic_message_decode(spark, tables)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, original.collect()))


def _struct_text(v):
    if v is None:
        return "null"
    if isinstance(v, dt.datetime):
        text = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            text += ("." + f"{v.microsecond:06d}").rstrip("0")
        return text
    return str(v)


def test_struct_text_messages(spark, tables):
    rows = tr.topic_message_decode(spark, tables).collect()
    expected = Counter("{" + ", ".join(_struct_text(x) for x in r) + "}" for r in rows)
    got = Counter(r["value"] for r in tr.text_message_encode(spark, tables).collect())
    assert got == expected


def test_nested_payloads_round_trip(spark, tables):
    out = sr.nested_payload_round_trip(spark, tables)
    assert out.count() > 0
    assert out.where(~F.col("same")).count() == 0


INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
TIME_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$")


def _valid_time(text):
    if not TIME_TEXT.match(text):
        return False
    body = re.sub(r"(Z|[+-]\d{2}:\d{2})$", "", text).replace(" ", "T")
    try:
        dt.datetime.fromisoformat(body if "T" in body else body + "T00:00:00")
        return True
    except ValueError:
        return False


def _reason(line):
    line = line[:-1] if line.endswith("\r") else line
    fields = next(csv.reader([line]))
    if len(fields) < 3:
        return "short"
    if len(fields) > 3:
        return "long"
    key, num, when = fields
    if key == "":
        return "no_key"
    if not INT_TEXT.match(num) or not -(2**31) <= int(num) < 2**31:
        return "bad_int"
    if not _valid_time(when):
        return "bad_time"
    return None


def test_bad_csv_lines_against_python(spark, tables):
    from rivulet.plans import common

    lines = common.csv_lines(spark, tables).collect()
    expected = {
        (r["dir"], r["file_name"], r["line_no"], _reason(r["line"]))
        for r in lines
        if r["line_no"] > 1 and r["line"].rstrip("\r") != "" and _reason(r["line"])
    }
    got = {tuple(r) for r in sr.csv_bad_line_quarantine(spark, tables).collect()}
    assert got == expected


def test_result_scan_reads_committed_lines_only(spark, tables):
    rows = sr.json_result_scan(spark, tables)
    audit = sr.sink_commit_audit(spark, tables).collect()
    committed_lines = sum(r["lines"] for r in audit if r["logged"] and r["present"])
    assert rows.count() <= committed_lines
    assert rows.count() == len(rows.collect())
    compacted = sr.sink_output_compaction(spark, tables)
    assert Counter(map(norm, map(tuple, compacted.collect()))) == Counter(
        map(norm, set(map(tuple, rows.select(*compacted.columns).collect())))
    )

