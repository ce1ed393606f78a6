"""Codec rules on small made-up rows: payload decoding, CSV lines, times and size labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from rivulet.functions.json_codec import bad_payload_reason, decode_json, encode_json, encode_struct_text
from rivulet.sources.topic import decode_readings

UTC = dt.timezone.utc


def _decode(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "offset BIGINT, value BINARY")
    df = df.withColumn("partition", F.lit(0))
    return {r["offset"]: r for r in decode_readings(df).collect()}


def test_decode_types_and_shapes(spark):
    rows = _decode(
        spark,
        [
            b'{"column_1":"a","column_2":7,"event_time":"2024-03-04T10:15:30.123456Z"}',
            b'{"event_time": "2024-03-04 10:15:30", "column_1": "b", "column_2": "17"}',
            b'{"column_1":"c","column_2":12.5,"event_time":"2024-03-04T10:15:30+00:00"}',
            b'{"column_1":"d","column_2":3000000000,"event_time":"2024-03-04"}',
            b'{"column_1":"e","column_2":null,"event_time":null,"note":"x"}',
            b"oops",
            b"",
            None,
            b'[{"column_1":"f"}]',
            b'{"column_1":"g","column_2":1',
            b'\xff\xfe{"column_1":"h"}',
            b'{"column_1":"i"} {"column_1":"j"}',
            b'  {"column_1":"k","column_2":-5,"event_time":"2024-03-04T10:15:30.5+02:00"}',
        ],
    )
    assert (rows[0]["column_1"], rows[0]["column_2"]) == ("a", 7)
    assert rows[0]["event_time"].replace(tzinfo=UTC) == dt.datetime(2024, 3, 4, 10, 15, 30, 123456, UTC)
    assert rows[1]["column_1"] == "b" and rows[1]["column_2"] is None
    assert rows[1]["event_time"].replace(tzinfo=UTC) == dt.datetime(2024, 3, 4, 10, 15, 30, tzinfo=UTC)
    assert rows[2]["column_2"] is None and rows[2]["event_time"] is not None
    assert rows[3]["column_2"] is None and rows[3]["event_time"] is None
    assert rows[4]["column_1"] == "e" and rows[4]["column_2"] is None and rows[4]["event_time"] is None
    for bad in (5, 6, 7, 8, 9, 10, 11):
        assert (rows[bad]["column_1"], rows[bad]["column_2"], rows[bad]["event_time"]) == (None, None, None)
    assert rows[12]["column_2"] == -5
    assert rows[12]["event_time"].replace(tzinfo=UTC) == dt.datetime(2024, 3, 4, 8, 15, 30, 500000, UTC)


def test_bad_payload_reasons(spark):
    values = [None, b"", b"\xff\xfe{}", b"[1,2]", b"oops", b'{"a":1', b'{"column_1":"x","column_2":"3"}']
    df = spark.createDataFrame([(v,) for v in values], "value BINARY")
    got = [r[0] for r in df.select(bad_payload_reason(F.col("value"))).collect()]
    assert got == ["null", "empty", "encoding", "not_object", "malformed", "malformed", None]


def test_json_round_trip_keeps_nested_values_and_microseconds(spark):
    schema = "k STRING, n INT, ts TIMESTAMP, tags ARRAY<STRING>, dims MAP<STRING,INT>, d DECIMAL(10,2), s STRUCT<a: INT>"
    row = ("x", None, dt.datetime(2024, 1, 1, 0, 0, 10, 123456), ["b", "a"], {"p": 1}, __import__("decimal").Decimal("12.30"), (5,))
    df = spark.createDataFrame([row], schema)
    text = df.select(encode_json([F.col(c) for c in df.columns]).alias("v"))
    assert '"n"' not in text.first()["v"]
    back = text.select(decode_json(F.col("v"), schema).alias("r")).select("r.*").first()
    assert back["k"] == "x" and back["n"] is None and back["tags"] == ["b", "a"]
    assert back["dims"] == {"p": 1} and str(back["d"]) == "12.30" and back["s"]["a"] == 5
    assert back["ts"] == row[2]


def test_struct_text_is_values_in_braces(spark):
    df = spark.createDataFrame([("x", None)], "k STRING, n INT")
    assert df.select(encode_struct_text(["k", "n"])).first()[0] == "{x, null}"
