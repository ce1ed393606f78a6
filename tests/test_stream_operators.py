"""Streaming semantics on small made-up rows: windows, dedup, late rows, eviction, restart and joins.

Inputs are staged as Parquet files in a fresh folder and streamed one file
per batch, with an available-now trigger, so batches are deterministic.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from rivulet.operators.windows import count_per_window
from rivulet.sources.tables import stream_table
from rivulet.streaming.runner import drain
from rivulet.streaming.sinks import json_writer, parquet_writer

SCHEMA = "k STRING, n INT, ts TIMESTAMP"


def t(minutes, seconds=0, micros=0):
    return dt.datetime(2024, 1, 1, 0, 0, 0) + dt.timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def stage(spark, folder, batches):
    """Write each batch of rows as its own Parquet file, oldest first by modification time."""
    for i, rows in enumerate(batches):
        part = os.path.join(folder, f"b{i:03d}")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(folder, f"batch-{i:03d}.parquet"))
                stamp = 1_700_000_000 + i
                os.utime(os.path.join(folder, f"batch-{i:03d}.parquet"), (stamp, stamp))


def test_sliding_count_append_emits_closed_windows_only(spark):
    base = tempfile.mkdtemp(prefix="rivulet-count-")
    folder = os.path.join(base, "in")
    os.makedirs(folder)
    stage(spark, folder, [[("a", 1, t(0, 10)), ("b", 1, t(0, 20))], [("c", 1, t(5))]])
    stream = stream_table(spark, folder, max_files_per_trigger=1)
    counts = count_per_window(stream, time_col="ts", size="1 minute", slide="30 seconds", delay="2 minutes")
    out = os.path.join(base, "out")
    drain(json_writer(counts, out, os.path.join(base, "chk")))
    got = sorted((r["window_start"], r["n"]) for r in spark.read.schema("window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT").json(out).collect())
    assert got == [(t(-1, 30), 2), (t(0), 2)]
